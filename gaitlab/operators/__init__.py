"""DataFrame-to-DataFrame steps over readings and window features."""
