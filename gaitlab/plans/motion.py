"""Jobs on the motion within windows and between them: any window length, rhythm, single moments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitlab.functions.scalars import finite_axes
from gaitlab.operators.frequencies import strongest_frequencies
from gaitlab.operators.neighbours import nearest_vectors
from gaitlab.operators.pairing import pair_latest
from gaitlab.operators.readings import union_sensors
from gaitlab.operators.second_sums import features_from_sums, sums_per_second
from gaitlab.operators.windows import fused_windows, training_examples
from gaitlab.schema import WINDOW_KEYS
from gaitlab.session import ensure_checkpoint_dir, scratch_path
from gaitlab.sources.tables import read_sensor_tables


def features_any_length(spark: SparkSession, data_dir: str, lengths_s: Sequence[int] = (10, 30, 60),
                        sums_path: str | None = None) -> DataFrame:
    """Full-profile features of labelled windows of several lengths, from one table of sums per second.

    The table is written to ``sums_path``, or a fresh folder under the checkpoint root;
    :func:`second_sums.features_from_sums` gives further lengths from it at any time.
    """
    path = sums_path or scratch_path(spark, "second-sums")
    sums_per_second(union_sensors(*read_sensor_tables(spark, data_dir))).write.parquet(path)
    return features_from_sums(spark.read.parquet(path), lengths_s)


def window_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step rhythm of each labelled window: the strongest frequency per sensor and axis."""
    return strongest_frequencies(union_sensors(*read_sensor_tables(spark, data_dir)))


def pair_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accelerometer reading with the phone's latest gyroscope reading of the last 10 s."""
    return pair_latest(*read_sensor_tables(spark, data_dir))


def similar_examples(examples: DataFrame, k: int = 10) -> DataFrame:
    """The k examples whose motion resembles each example most, one row per rank.

    ``examples`` has the window keys and ``features``. Features are scaled to [0, 1] by
    their range over all examples, so that none outweighs the others; constant ones add
    nothing. See :func:`neighbours.nearest_vectors` for how the search scales.
    """
    ensure_checkpoint_dir(examples.sparkSession)
    known = examples.select(F.monotonically_increasing_id().alias("id"), *WINDOW_KEYS, "features").checkpoint()
    size = known.agg(F.max(F.size("features"))).first()[0] or 0
    feature = [F.col("features")[i] for i in range(size)]
    ranges = known.agg(F.array(*map(F.min, feature)), F.array(*map(F.max, feature))).first()
    scaled = [(v - low) / (high - low) if high > low else F.lit(0.0) for v, low, high in zip(feature, *ranges)]
    vectors = known.select("id", F.array(*scaled).cast("array<double>").alias("vector"))
    near = nearest_vectors(vectors.checkpoint(), k).select("id", F.posexplode("near").alias("at", "other"))
    keys = known.select("id", *WINDOW_KEYS)
    others = known.select(F.col("id").alias("near_id"), *[F.col(c).alias(f"near_{c}") for c in WINDOW_KEYS])
    pairs = near.select("id", (F.col("at") + 1).alias("rank"), F.col("other.id").alias("near_id"), "other.distance")
    return pairs.join(keys, "id").join(others, "near_id").select(
        *WINDOW_KEYS, "rank", *[f"near_{c}" for c in WINDOW_KEYS], "distance")


def similar_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every labelled window the ten windows with the most similar motion, to check labels."""
    acc, gyr = (readings.where(finite_axes()) for readings in read_sensor_tables(spark, data_dir))
    return similar_examples(training_examples(fused_windows(acc, gyr)))
