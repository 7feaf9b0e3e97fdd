"""End-to-end batch jobs. Each job takes a SparkSession and the folder holding the
tables and returns a lazy DataFrame (jobs that save models or files do so as
they run)."""
