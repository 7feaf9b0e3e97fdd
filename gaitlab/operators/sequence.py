"""Order-dependent operators over very long sequences, without a single-task step."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(df: DataFrame, order_col: str, value_col: str, out: str,
                       block_size: int = 1 << 20) -> DataFrame:
    """Add ``out``: the largest ``value_col`` among rows with a smaller ``order_col``.

    The order is cut into blocks of ``block_size`` consecutive order values.
    Each block's maximum is a small table (one row per block, so the range of
    the order divided by ``block_size`` rows) whose exclusive prefix maximum is
    joined back; within a block a windowed running maximum covers the rows
    before. No task ever holds more than one block, and the result is NULL for
    the first row. The join is left to the planner: the rows already sit
    partitioned by block, and adaptive execution broadcasts the prefix table
    once its measured size is known to be small.
    """
    block = F.floor(F.col(order_col) / F.lit(block_size)).cast("bigint")
    with_block = df.withColumn("_block", block)
    per_block = with_block.groupBy("_block").agg(F.max(value_col).alias("_bmax"))
    prefix = per_block.select(
        "_block",
        F.max("_bmax").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before_block"))
    inside = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = with_block.withColumn("_in_block", F.max(value_col).over(inside))
    joined = within.join(prefix, "_block", "left")
    return joined.withColumn(out, F.greatest("_before_block", "_in_block")).drop(
        "_block", "_before_block", "_in_block")
