"""Live scoring with Structured Streaming: decoded lines, sliding windows,
sensor fusion, model scoring and output sinks."""
