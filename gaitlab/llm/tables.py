"""Reading corpus tables and sizing work by their bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table name of the folder data_dir, as Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text, plus 16 for the row; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def parts_for(docs: DataFrame, part_bytes: int, text: str = "text") -> int:
    """How many parts of about part_bytes hold all texts, and no fewer than Spark shuffles into."""
    total = docs.agg(F.sum(text_size(F.col(text)))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // part_bytes))


def small_or_shuffled(side: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """A narrow join side, marked for broadcast only if its counted rows are few.

    Beyond max_rows Spark joins by a shuffle. side is read twice; pass a checkpoint.
    """
    return F.broadcast(side) if side.count() <= max_rows else side


def written(frame: DataFrame) -> DataFrame:
    """frame as a checkpoint, whose shuffle files are removed as soon as it is written.

    Otherwise they stay until the driver collects garbage, and a job of many steps fills
    the executors' disks with them.
    """
    conf, cleanup = frame.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(cleanup)
    conf.set(cleanup, "true")
    try:
        return frame.select("*").checkpoint()  # a plan of its own, which takes the setting
    finally:
        conf.set(cleanup, before)
