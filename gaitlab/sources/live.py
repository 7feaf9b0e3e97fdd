"""Streaming sources of raw sensor lines.

Every live job takes a streaming DataFrame with a string column ``value`` (one
line each), so any of these sources -- or a message bus -- can feed it:

* a TCP socket, as phones or a relay deliver lines;
* a folder of text files, such as the CSV feed written by ``merge_recordings``;
* a folder of Parquet files with ``line_no, received_at, value``.

Creating the DataFrame opens no connection; the socket is opened when the
query starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP server, stamped with their receipt time as ``received_at``."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", True).load()
            .select(F.col("value"), F.col("timestamp").alias("received_at")))


def text_lines(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of the text files arriving in a folder, oldest files first."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder).select("value", F.current_timestamp().alias("received_at"))


def parquet_lines(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Recorded lines (``line_no, received_at, value``) from Parquet files arriving in a folder."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def order_file_times(spark: SparkSession, folder: str) -> None:
    """Give the part files of ``folder`` modification times in the order of their names.

    A file stream takes the oldest files first, while parallel tasks finish in any
    order. Times are one second apart and end at the latest one found. HDFS and local
    or mounted disks keep them; object stores ignore the change, so there a stream has
    to read the whole folder in one batch.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted((f for f in fs.listStatus(path) if f.getPath().getName().startswith("part-")),
                   key=lambda f: f.getPath().getName())
    latest = max((f.getModificationTime() for f in parts), default=0)
    for back, part in enumerate(reversed(parts)):
        fs.setTimes(part.getPath(), latest - 1000 * back, -1)
