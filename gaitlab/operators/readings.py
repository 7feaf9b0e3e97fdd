"""Row-level operators on sensor readings: tagging, filtering, routing, union,
user aliases and global ordering by arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaitlab.functions.scalars import bucket_index, has_all_axes, is_labelled
from gaitlab.schema import ACC, GYR, READING_COLUMNS, TAGGED_COLUMNS
from gaitlab.session import ensure_checkpoint_dir

# Sort order of a merged recording: time first, then a fixed tie-break so that
# only exact copies are interchangeable.
ARRIVAL_ORDER = ["arrival_ms", "sensor", "user_id", "device", "idx"]


def tag_sensor(readings: DataFrame, tag: str) -> DataFrame:
    """Add a constant ``sensor`` column naming the table's sensor."""
    return readings.select(*READING_COLUMNS, F.lit(tag).alias("sensor"))


def union_sensors(acc: DataFrame, gyr: DataFrame) -> DataFrame:
    """Accelerometer rows followed by gyroscope rows, each tagged; duplicates kept."""
    return tag_sensor(acc, ACC).unionByName(tag_sensor(gyr, GYR))


def drop_unlabelled(readings: DataFrame) -> DataFrame:
    """Keep readings with an activity label (not NULL, empty or the text 'null')."""
    return readings.where(is_labelled("gt"))


def invalid_readings(readings: DataFrame) -> DataFrame:
    """Readings with a missing axis value, which no feature can use."""
    return readings.where(~has_all_axes())


def complete_readings(readings: DataFrame) -> DataFrame:
    """Readings with all three axes present."""
    return readings.where(has_all_axes())


def route_by_sensor(tagged: DataFrame, tag: str) -> DataFrame:
    """Readings of one sensor from a mixed, tagged table or stream (exact, case-sensitive tag)."""
    return tagged.where(F.col("sensor") == F.lit(tag))


def with_bucket(readings: DataFrame, width_ms: int = 10_000) -> DataFrame:
    """Add ``bucket``: the epoch-aligned, half-open time bucket of ``arrival_ms``."""
    return readings.withColumn("bucket", bucket_index("arrival_ms", width_ms))


def alias_users(readings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Attach ``display_name`` from the user lookup, matched exactly on ``user_id``.

    Names are copied as they are. A reading whose code has no alias fails the
    job with an error naming the code. The lookup is joined by Catalyst, which
    broadcasts it while its size statistics stay under the broadcast threshold
    and shuffles it otherwise.
    """
    names = aliases.select("user_id", F.col("display_name").alias("_alias"))
    joined = readings.join(names, "user_id", "left")
    # The check is a filter, so it runs even when a caller keeps other columns
    # or only counts rows.
    known = F.when(
        F.col("_alias").isNull(),
        F.raise_error(F.concat(F.lit("unknown user code: "), F.coalesce(F.col("user_id"), F.lit("NULL")))),
    ).otherwise(F.lit(True))
    return joined.where(known).select(*readings.columns, F.col("_alias").alias("display_name"))


def sort_by_arrival(tagged: DataFrame) -> DataFrame:
    """Globally ordered tagged readings (range-partitioned sort, no single-task step)."""
    return tagged.orderBy(*ARRIVAL_ORDER)


def number_rows(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add a 1-based position following a global order, without a single-task step.

    The rows are range-partitioned and sorted, tagged with a per-partition
    sequence id, and checkpointed to the session's checkpoint folder so the
    numbering cannot change on recomputation. Per-partition counts (one row per
    partition, a bounded set) are turned into offsets and broadcast back.

    Rows that tie on the whole order -- exact copies -- are told apart by an id
    taken before the sort, so the range partitioner can spread even a group of
    copies holding a large share of the rows over many partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    ordered = tagged.orderBy(*order, "_tie").drop("_tie").withColumn(
        "_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = ordered.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    in_part = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = ordered.withColumn("_pid", part).join(F.broadcast(offsets), "_pid")
    return numbered.select(
        *[F.col(c) for c in df.columns],
        (F.col("_off") + in_part + F.lit(1)).cast("bigint").alias(name),
    )


__all__ = [
    "ARRIVAL_ORDER",
    "TAGGED_COLUMNS",
    "alias_users",
    "complete_readings",
    "drop_unlabelled",
    "invalid_readings",
    "number_rows",
    "route_by_sensor",
    "sort_by_arrival",
    "tag_sensor",
    "union_sensors",
    "with_bucket",
]
