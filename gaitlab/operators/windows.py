"""Windowed features of sensor readings and the fusion of two sensors.

A batch window is an epoch-aligned 10 s bucket of one user, phone and true
activity. Readings enter a window when they carry a label and all three axes;
repeated rows count each time. Features are computed per sensor with the shared
moment aggregates, then the two sensors are joined on the window key.

Plan shape: each sensor's aggregate runs a partial (map-side) aggregation, so a
hot key -- one user holding a third of all readings -- shrinks to one buffer
per task before the shuffle. The join of the two feature tables reuses the
aggregates' hash partitioning on the window key, so it adds no exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaitlab.functions.moments import get_profile, moment_aggregates
from gaitlab.functions.scalars import bucket_start, has_all_axes, is_labelled
from gaitlab.schema import ACC, AXES, GYR, SENSOR_PREFIX, WINDOW_KEYS, WINDOW_MS


def feature_readings(readings: DataFrame, labelled_only: bool = True,
                     width_ms: int = WINDOW_MS) -> DataFrame:
    """Readings usable for features, with ``window_start_ms`` added.

    Keeps rows with all axes present (and, by default, a label); adds the
    start of the epoch-aligned bucket of ``arrival_ms``.
    """
    cond = has_all_axes()
    if labelled_only:
        cond = cond & is_labelled("gt")
    return readings.where(cond).withColumn("window_start_ms", bucket_start("arrival_ms", width_ms))


def window_features(readings: DataFrame, profile: str = "full",
                    keys: Sequence[str] = WINDOW_KEYS, labelled_only: bool = True,
                    normalize: bool = False, width_ms: int = WINDOW_MS,
                    with_count: bool = True) -> DataFrame:
    """One row per window key with ``n`` and the profile's features, in order.

    ``keys`` may be any grouping columns of the prepared readings; the default
    is (window_start_ms, user_id, device, gt).
    """
    prof = get_profile(profile)
    prepared = feature_readings(readings, labelled_only, width_ms)
    return prepared.groupBy(*keys).agg(
        *moment_aggregates(prof, AXES, normalize=normalize, with_count=with_count)
    )


def tagged_window_features(tagged: DataFrame, profile: str = "full",
                           keys: Sequence[str] = WINDOW_KEYS, labelled_only: bool = True,
                           normalize: bool = False, width_ms: int = WINDOW_MS,
                           with_count: bool = True) -> DataFrame:
    """Window features of tagged readings of both sensors, with ``sensor`` as the first key."""
    return window_features(tagged, profile, ["sensor", *keys], labelled_only,
                           normalize, width_ms, with_count)


def prefixed(features: DataFrame, sensor: str, profile: str = "full",
             keys: Sequence[str] = WINDOW_KEYS, extra: Sequence[str] = ()) -> DataFrame:
    """Key columns plus the profile's features renamed ``acc_*`` or ``gyr_*``."""
    pre = SENSOR_PREFIX[sensor]
    names = [*get_profile(profile).features(AXES), *extra]
    return features.select(*keys, *[F.col(c).alias(f"{pre}_{c}") for c in names])


def fused_columns(profile: str = "full") -> list[str]:
    """Feature columns of a fused window: the accelerometer block then the gyroscope block."""
    names = get_profile(profile).features(AXES)
    return [f"{SENSOR_PREFIX[s]}_{c}" for s in (ACC, GYR) for c in names]


def fuse_sensors(acc_features: DataFrame, gyr_features: DataFrame, profile: str = "full",
                 keys: Sequence[str] = WINDOW_KEYS) -> DataFrame:
    """Inner join of the two sensors' window features; a window with one sensor is absent."""
    a = prefixed(acc_features, ACC, profile, keys)
    g = prefixed(gyr_features, GYR, profile, keys)
    return a.join(g, list(keys), "inner").select(*keys, *fused_columns(profile))


def fused_windows(acc: DataFrame, gyr: DataFrame, profile: str = "full",
                  keys: Sequence[str] = WINDOW_KEYS, labelled_only: bool = True) -> DataFrame:
    """Readings of both sensors to one fused feature row per window key."""
    return fuse_sensors(
        window_features(acc, profile, keys, labelled_only, with_count=False),
        window_features(gyr, profile, keys, labelled_only, with_count=False),
        profile,
        keys,
    )


def window_counts(readings: DataFrame, keys: Sequence[str] = WINDOW_KEYS,
                  labelled_only: bool = True) -> DataFrame:
    """Readings per window key (the ``n`` of the features, without the moments)."""
    return feature_readings(readings, labelled_only).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def unmatched_windows(acc_counts: DataFrame, gyr_counts: DataFrame,
                      keys: Sequence[str] = WINDOW_KEYS) -> DataFrame:
    """Window keys present for one sensor only, with that sensor and its count.

    A full outer join on the key, planned over the counts' shared partitioning.
    """
    a = acc_counts.select(*keys, F.col("n").alias("_n_acc"))
    g = gyr_counts.select(*keys, F.col("n").alias("_n_gyr"))
    both = a.join(g, list(keys), "full_outer")
    one = both.where(F.col("_n_acc").isNull() != F.col("_n_gyr").isNull())
    return one.select(
        *keys,
        F.when(F.col("_n_acc").isNotNull(), F.lit(ACC)).otherwise(F.lit(GYR)).alias("sensor"),
        F.coalesce(F.col("_n_acc"), F.col("_n_gyr")).alias("n"),
    )


def feature_array(columns: Sequence[str]) -> Column:
    """The given feature columns packed, in order, into one ``array<double>``."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def null_feature_count(columns: Sequence[str]) -> Column:
    """How many of the given feature columns are NULL in a row."""
    total = None
    for c in columns:
        term = F.col(c).isNull().cast("int")
        total = term if total is None else total + term
    return total


def complete_features(columns: Sequence[str]) -> Column:
    """True when none of the given feature columns is NULL."""
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return cond


def assemble_features(fused: DataFrame, profile: str = "full",
                      keys: Sequence[str] = WINDOW_KEYS, out: str = "features") -> DataFrame:
    """Key columns plus one ordered feature array (accelerometer block then gyroscope block)."""
    return fused.select(*keys, feature_array(fused_columns(profile)).alias(out))


def training_examples(fused: DataFrame, profile: str = "full",
                      keys: Sequence[str] = WINDOW_KEYS) -> DataFrame:
    """Usable examples: fused windows with every feature defined, labelled by their activity."""
    cols = fused_columns(profile)
    return fused.where(complete_features(cols)).select(
        *keys, F.col("gt").alias("string_label"), feature_array(cols).alias("features")
    )


def degenerate_windows(fused: DataFrame, profile: str = "full",
                       keys: Sequence[str] = WINDOW_KEYS) -> DataFrame:
    """Fused windows with at least one undefined feature, and how many are undefined."""
    cols = fused_columns(profile)
    return fused.select(*keys, null_feature_count(cols).alias("null_features")).where(
        F.col("null_features") > 0
    )
