"""Moments of windows of any length, from a table of moments per second.

Readings are summed up once, per sensor, second, user, phone and activity. Central moments
can be merged exactly, so windows of any whole number of seconds follow from that table,
which is hundreds of times smaller than the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaitlab.functions.moments import feature_names
from gaitlab.functions.scalars import bucket_start, finite_axes, is_labelled
from gaitlab.schema import AXES

SECOND_KEYS = ["sensor", "second_ms", "user_id", "device", "gt"]
PAIRS = [(a, b) for i, a in enumerate(AXES) for b in AXES[i + 1:]]


def sums_per_second(tagged: DataFrame) -> DataFrame:
    """Count, means, extremes and central moment sums of each second of labelled readings.

    ``m2``, ``m3`` and ``m4`` are sums of powers of the distance to the second's mean,
    ``c`` sums of products of two axes' distances.
    """
    n = F.count(F.lit(1))
    columns = [n.alias("n")]
    for a in AXES:
        v = F.col(a)
        m2 = F.when(F.min(v) == F.max(v), 0.0).otherwise(F.var_pop(v) * n)
        columns += [
            F.avg(v).alias(f"mean_{a}"), F.min(v).alias(f"min_{a}"), F.max(v).alias(f"max_{a}"), m2.alias(f"m2_{a}"),
            F.when(m2 > 0, F.skewness(v) * F.pow(m2, F.lit(1.5)) / F.sqrt(n)).otherwise(0.0).alias(f"m3_{a}"),
            F.when(m2 > 0, (F.kurtosis(v) + 3) * m2 * m2 / n).otherwise(0.0).alias(f"m4_{a}"),
        ]
    columns += [(F.covar_pop(a, b) * n).alias(f"c_{a}{b}") for a, b in PAIRS]
    usable = tagged.where(finite_axes() & is_labelled("gt"))
    return usable.withColumn("second_ms", bucket_start("arrival_ms", 1000)).groupBy(*SECOND_KEYS).agg(*columns)


def _merged(stat: str, a: str) -> Column:
    """A moment sum about the window's mean, from the seconds' sums about their own."""
    n, d = F.col("n"), F.col(f"d_{a}")
    m2, m3, m4 = (F.col(f"{m}_{a}") for m in ("m2", "m3", "m4"))
    return F.sum({
        "m2": m2 + n * d * d,
        "m3": m3 + 3 * d * m2 + n * d * d * d,
        "m4": m4 + 4 * d * m3 + 6 * d * d * m2 + n * d * d * d * d,
    }[stat])


def features_from_sums(sums: DataFrame, lengths_s: Sequence[int]) -> DataFrame:
    """Full-profile features of every window of each length, from :func:`sums_per_second`.

    Windows start at multiples of their length since the epoch. A length must be a whole
    number of seconds, 1 or more.
    """
    if not lengths_s or any(length != int(length) or length < 1 for length in lengths_s):
        raise ValueError(f"window lengths must be whole numbers of seconds from 1 on, not {list(lengths_s)}")
    each = sums.withColumn("length_s", F.explode(F.array(*[F.lit(int(length)) for length in dict.fromkeys(lengths_s)])))
    each = each.withColumn("window_start_ms", F.col("second_ms") - F.pmod("second_ms", F.col("length_s").cast("bigint") * 1000))
    keys = ["length_s", "sensor", "window_start_ms", "user_id", "device", "gt"]
    # the aggregation below takes over the partitioning of this window
    whole = Window.partitionBy(*keys)
    mean = lambda a: F.sum(F.col("n") * F.col(f"mean_{a}")).over(whole) / F.sum("n").over(whole)
    each = each.select("*", *[(F.col(f"mean_{a}") - mean(a)).alias(f"d_{a}") for a in AXES])
    n, columns = F.sum("n"), []
    constant = {a: F.min(f"min_{a}") == F.max(f"max_{a}") for a in AXES}
    for a in AXES:
        m2 = _merged("m2", a)
        columns += [
            F.when(~constant[a], _merged("m3", a) / F.pow(m2 / n, F.lit(1.5))).alias(f"skew_{a}"),
            F.when(~constant[a], _merged("m4", a) / F.pow(m2 / n, F.lit(2.0))).alias(f"kurt_{a}"),
            F.when(constant[a], 0.0).otherwise(m2 / n).alias(f"var_{a}"),
            (F.sum(F.col("n") * F.col(f"mean_{a}")) / n).alias(f"mean_{a}"),
        ]
    for a, b in PAIRS:
        product = F.sum(F.col(f"c_{a}{b}") + F.col("n") * F.col(f"d_{a}") * F.col(f"d_{b}")) / n
        columns.append(F.when(constant[a] | constant[b], 0.0).otherwise(product).alias(f"cov_{a}{b}"))
    return each.groupBy(*keys).agg(n.alias("n"), *columns).select(*keys, "n", *feature_names("full"))
