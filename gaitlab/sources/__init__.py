"""Reading recordings: Parquet tables, headed CSV files, raw text lines and live sockets."""

from gaitlab.sources.tables import read_sensor_tables, read_table

__all__ = ["read_sensor_tables", "read_table"]
