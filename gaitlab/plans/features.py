"""Feature jobs over the two reading tables.

Every job here reads ``acc_readings`` and ``gyr_readings`` from a data folder
and returns a lazy DataFrame. Window features are per epoch-aligned 10 s bucket,
user, phone and true activity, over labelled readings with all three axes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitlab.functions.moments import feature_names
from gaitlab.functions.scalars import bucket_start, has_all_axes
from gaitlab.operators import readings as R
from gaitlab.operators import windows as W
from gaitlab.schema import WINDOW_KEYS
from gaitlab.sources.tables import read_sensor_tables

SENSOR_WINDOW_KEYS = ["sensor", *WINDOW_KEYS]


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    acc, gyr = read_sensor_tables(spark, data_dir)
    return R.union_sensors(acc, gyr)


def fused_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 full-profile features per labelled window present in both sensor tables."""
    acc, gyr = read_sensor_tables(spark, data_dir)
    return W.fused_windows(acc, gyr, "full")


# ---------------------------------------------------------------- per sensor


def sensor_window_features(spark: SparkSession, data_dir: str, profile: str = "full",
                           normalize: bool = False) -> DataFrame:
    """Features of every labelled window of each sensor, keyed by sensor first."""
    return W.tagged_window_features(_tagged(spark, data_dir), profile, normalize=normalize)


def window_features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and 15 full-profile features per labelled window and sensor."""
    return sensor_window_features(spark, data_dir, "full").select(
        *SENSOR_WINDOW_KEYS, "n", *feature_names("full"))


def window_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance, population covariance and mean per labelled window and sensor."""
    return sensor_window_features(spark, data_dir, "basic").select(
        *SENSOR_WINDOW_KEYS, *feature_names("basic"))


def window_features_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-profile features with skew and kurtosis averaged over the window (standard moments)."""
    return sensor_window_features(spark, data_dir, "full", normalize=True).select(
        *SENSOR_WINDOW_KEYS, "n", *feature_names("full"))


def _sensor_stats(spark: SparkSession, data_dir: str, cols: list[str],
                  profile: str = "full") -> DataFrame:
    return sensor_window_features(spark, data_dir, profile).select(*SENSOR_WINDOW_KEYS, *cols)


def axis_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each axis per labelled window and sensor."""
    return _sensor_stats(spark, data_dir, ["mean_x", "mean_y", "mean_z"])


def axis_var_pop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population variance of each axis per labelled window and sensor (0 for one reading)."""
    return _sensor_stats(spark, data_dir, ["var_x", "var_y", "var_z"])


def axis_var_samp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance of each axis per labelled window and sensor (NULL for one reading)."""
    return _sensor_stats(spark, data_dir, ["var_x", "var_y", "var_z"], "basic")


def axis_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population covariance of xy, xz and yz per labelled window and sensor."""
    return _sensor_stats(spark, data_dir, ["cov_xy", "cov_xz", "cov_yz"])


def axis_skew_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undivided third standardised moment sum of each axis per labelled window and sensor."""
    return _sensor_stats(spark, data_dir, ["skew_x", "skew_y", "skew_z"])


def axis_kurtosis_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undivided fourth standardised moment sum of each axis per labelled window and sensor."""
    return _sensor_stats(spark, data_dir, ["kurt_x", "kurt_y", "kurt_z"])


def window_sample_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per labelled window and sensor."""
    return W.window_counts(_tagged(spark, data_dir), SENSOR_WINDOW_KEYS)


def recording_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-profile moments of each whole labelled recording (sensor, user, phone, activity)."""
    keys = ["sensor", "user_id", "device", "gt"]
    return W.tagged_window_features(_tagged(spark, data_dir), "full", keys[1:]).select(
        *keys, "n", *feature_names("full"))


# ---------------------------------------------------------------- fused


def fuse_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 features per labelled window present in both sensor tables."""
    return fused_full(spark, data_dir)


def fuse_sensors_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """18 basic-profile features per labelled window present in both sensor tables."""
    acc, gyr = read_sensor_tables(spark, data_dir)
    return W.fused_windows(acc, gyr, "basic")


def unmatched_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled windows with readings of one sensor only, lost by fusion."""
    acc, gyr = read_sensor_tables(spark, data_dir)
    return W.unmatched_windows(W.window_counts(acc), W.window_counts(gyr))


def example_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of fused labelled windows, including those with undefined features."""
    return fused_full(spark, data_dir).agg(F.count(F.lit(1)).alias("examples"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fused window's 30 features packed into one ordered array."""
    return W.assemble_features(fused_full(spark, data_dir))


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fused windows with every feature defined, paired with their activity label."""
    return W.training_examples(fused_full(spark, data_dir))


def degenerate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fused windows left out of training for an undefined feature, with how many are undefined."""
    return W.degenerate_windows(fused_full(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activity: labelled readings in each table and fused windows.

    One scan of each table: the first aggregate counts every labelled row and
    the complete ones per sensor and window; the second joins the sensors of a
    window by regrouping on the window key; the last sums per activity. Each
    level is smaller than the one before, and the first runs map-side.
    """
    tagged = R.drop_unlabelled(_tagged(spark, data_dir)).withColumn(
        "window_start_ms", bucket_start("arrival_ms"))
    complete = has_all_axes()
    per_sensor = tagged.groupBy("sensor", *WINDOW_KEYS).agg(
        F.count(F.lit(1)).alias("_rows"), F.count(F.when(complete, 1)).alias("_usable"))
    is_acc, is_gyr = F.col("sensor") == "ACC", F.col("sensor") == "GYR"
    per_window = per_sensor.groupBy(*WINDOW_KEYS).agg(
        F.sum(F.when(is_acc, F.col("_rows")).otherwise(0)).alias("_acc"),
        F.sum(F.when(is_gyr, F.col("_rows")).otherwise(0)).alias("_gyr"),
        (F.max(is_acc & (F.col("_usable") > 0)) & F.max(is_gyr & (F.col("_usable") > 0))).alias("_fused"),
    )
    return per_window.groupBy("gt").agg(
        F.sum("_acc").cast("bigint").alias("acc_readings"),
        F.sum("_gyr").cast("bigint").alias("gyr_readings"),
        F.count(F.when(F.col("_fused"), 1)).alias("windows"),
    )


def user_activity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and activity: fused windows, phones, first and last window start."""
    keys = fused_full(spark, data_dir).select(*WINDOW_KEYS)
    return keys.groupBy("user_id", "gt").agg(
        F.count(F.lit(1)).alias("windows"),
        F.countDistinct("device").alias("devices"),
        F.min("window_start_ms").alias("first_ms"),
        F.max("window_start_ms").alias("last_ms"),
    )


def split_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of one phone and sensor whose labelled readings carry several activities.

    Counts per activity first (map-side combined), so the distinct-label list of
    a window is built from at most one row per activity.
    """
    keys = ["sensor", "window_start_ms", "user_id", "device"]
    per_label = W.feature_readings(_tagged(spark, data_dir)).groupBy(*keys, "gt").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_label.groupBy(*keys).agg(
        F.sort_array(F.collect_list("gt")).alias("activities"),
        F.sum("_n").alias("n"),
    ).where(F.size("activities") >= 2)


def device_sample_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each phone's sampling rate per sensor: readings / (10 s x active buckets).

    All rows count, labelled or not. The model is the phone's most frequent
    model, ties to the smallest name. One scan; the distinct buckets are
    counted after a partial aggregation on (sensor, device, bucket).
    """
    tagged = R.with_bucket(_tagged(spark, data_dir))
    totals = tagged.groupBy("sensor", "device").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("bucket").alias("buckets"),
        F.mode("model", deterministic=True).alias("model"),
    )
    return totals.select(
        "sensor", "device", "model", "readings", "buckets",
        (F.col("readings") / (F.lit(10.0) * F.col("buckets"))).alias("rate_hz"))
