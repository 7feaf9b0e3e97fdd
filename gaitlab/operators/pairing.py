"""Pairing each reading of one sensor with the latest one of the other.

Time is cut into stretches as long as a partner may lie back. The partner is then in the
reading's own stretch or is the last one of the stretch before, which is handed on. So the
work is split by phone and stretch, and no task holds a phone's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaitlab.functions.scalars import bucket_index, finite_axes
from gaitlab.schema import AXES

LOOK_BACK_MS = 10_000


def pair_latest(acc: DataFrame, gyr: DataFrame, look_back_ms: int = LOOK_BACK_MS) -> DataFrame:
    """Each accelerometer reading with the phone's latest gyroscope reading up to then.

    A partner lies at most ``look_back_ms`` back; of several at the same time the one with
    the largest ``idx`` counts. Readings without a partner keep NULLs. Rows with equal
    ``idx`` are copies and count once.
    """
    stretch = ["user_id", "device", "_stretch"]
    partner = F.struct("arrival_ms", "idx", *AXES)

    def cut(readings: DataFrame) -> DataFrame:
        return readings.where(finite_axes()).withColumn("_stretch", bucket_index("arrival_ms", look_back_ms))

    own = cut(acc).select(*stretch, "arrival_ms", "idx", "gt", *AXES, F.lit(None).cast(cut(gyr).select(partner.alias("p")).schema["p"].dataType).alias("_partner"))
    others = cut(gyr).select(*stretch, "arrival_ms", partner.alias("_partner"))
    last = others.groupBy(*stretch).agg(F.max("_partner").alias("_partner"))
    handed_on = last.select("user_id", "device", (F.col("_stretch") + 1).alias("_stretch"), F.col("_partner.arrival_ms").alias("arrival_ms"), "_partner")
    rows = own.unionByName(others, allowMissingColumns=True).unionByName(handed_on, allowMissingColumns=True)
    # at equal times partners come first, the largest idx last
    upto = Window.partitionBy(*stretch).orderBy("arrival_ms", F.col("_partner").isNull(), "_partner.idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.repartition(*stretch).withColumn("_found", F.last("_partner", ignorenulls=True).over(upto)).where("_partner is null")
    near = F.when(F.col("arrival_ms") - F.col("_found.arrival_ms") <= look_back_ms, F.col("_found"))
    found = found.dropDuplicates([*stretch, "idx"]).withColumn("_found", near)
    return found.select(
        "idx", "arrival_ms", "user_id", "device", "gt", *[F.col(a).alias(f"acc_{a}") for a in AXES],
        F.col("_found.idx").alias("gyr_idx"), *[F.col(f"_found.{a}").alias(f"gyr_{a}") for a in AXES],
        (F.col("arrival_ms") - F.col("_found.arrival_ms")).alias("gap_ms"))
