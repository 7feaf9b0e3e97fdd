"""Parquet tables of a data folder.

A data folder holds one Parquet dataset per table: ``acc_readings``,
``gyr_readings``, ``sensor_feed``, ``group_feed``, ``user_aliases`` and ``activity_vocab``.
Reads are lazy; column pruning and filters reach the scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACC_TABLE = "acc_readings"
GYR_TABLE = "gyr_readings"
FEED_TABLE = "sensor_feed"
GROUP_FEED_TABLE = "group_feed"
ALIAS_TABLE = "user_aliases"
VOCAB_TABLE = "activity_vocab"


def table_path(data_dir: str, name: str) -> str:
    """Location of a table's Parquet dataset inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder as a lazy DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def read_sensor_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The accelerometer and gyroscope reading tables of a data folder."""
    return read_table(spark, data_dir, ACC_TABLE), read_table(spark, data_dir, GYR_TABLE)


RECORDING_FORMATS = ("parquet", "csv", "text")


def read_recordings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One sensor's readings from Parquet, or from headed recording CSV files
    (``Index,Arrival_Time,Creation_Time,x,y,z,User,Model,Device,gt``), or from text with
    the same fields by position."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        from gaitlab.sources.csv import read_sensor_csv

        return read_sensor_csv(spark, path)
    if fmt == "text":
        from gaitlab.sources.csv import read_sensor_lines

        return read_sensor_lines(spark, path)
    raise ValueError(f"unknown recording format {fmt!r}; expected one of {list(RECORDING_FORMATS)}")
