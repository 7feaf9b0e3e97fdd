"""Watching whether live motion still resembles what a model was trained on.

The distribution of each feature over the training windows is saved beside the model, as
the shares of windows up to and below some hundred values. Live windows are counted at the
same values, so the recordings are not read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitlab.functions.scalars import finite_axes
from gaitlab.operators import windows as W
from gaitlab.plans.training import saved_model_for
from gaitlab.schema import ACC, GYR
from gaitlab.session import ensure_checkpoint_dir
from gaitlab.sources.feed import decode_lines, in_milliseconds
from gaitlab.sources.tables import FEED_TABLE, read_sensor_tables, read_table

STEPS = 500  # shares are known to a step of 0.2 %
ACCURACY = 10_000


def distribution_path(model_path: str) -> str:
    return model_path.rstrip("/") + "_distribution"


def _shares(windows: DataFrame, values: dict[str, np.ndarray]) -> DataFrame:
    """How many windows are up to (upto) and below each value of each feature. A last row,
    after all values, counts all windows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {name: np.zeros((2, len(own) + 1), np.int64) for name, own in values.items()}
        for batch in batches:
            for name, own in values.items():
                column = batch.column(name).to_numpy()
                for row, side in enumerate(("left", "right")):
                    found[name][row] += np.bincount(np.searchsorted(own, column, side), minlength=len(own) + 1)
        for name, counts in found.items():
            below = np.arange(counts.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_pydict({"feature": [name] * len(below), "at": below, "upto": counts[0].cumsum(), "below": counts[1].cumsum()})

    return windows.select(*values).mapInArrow(count, "feature string, at int, upto long, below long").groupBy("feature", "at").agg(
        F.sum("upto").alias("upto"), F.sum("below").alias("below"))


def save_distribution(windows: DataFrame, path: str) -> None:
    """Save the distribution of each feature of complete windows: feature, at, value, upto, below, windows."""
    spark, names = windows.sparkSession, windows.columns
    ranks = [step / STEPS for step in range(STEPS + 1)]
    quantiles = windows.agg(*[F.percentile_approx(name, ranks, ACCURACY).alias(name) for name in names]).first()
    values = {name: np.unique(quantiles[name] or []).astype(float) for name in names}
    places = [(name, at, value) for name, own in values.items() for at, value in enumerate([*own.tolist(), None])]
    named = spark.createDataFrame(places, "feature string, at int, value double")
    counted = named.join(_shares(windows, values), ["feature", "at"], "left").fillna(0, ["upto", "below"])
    counted.withColumn("windows", F.lit(windows.count())).coalesce(1).write.parquet(path)


def drift(live: DataFrame, path: str) -> DataFrame:
    """How far each feature of live windows has moved from a saved distribution.

    ``distance`` is the largest difference between the shares of training and live windows up
    to any value (0: alike, 1: apart), to 0.003. It is NULL if there are no windows on either side.
    """
    saved = live.sparkSession.read.parquet(path)
    values: dict[str, list[float]] = {}
    for row in saved.select("feature", "at", "value").orderBy("feature", "at").collect():  # some hundred for each feature
        values.setdefault(row.feature, []).extend([] if row.value is None else [row.value])
    total = live.count()
    now = _shares(live, {name: np.array(own, float) for name, own in values.items()}).select("feature", "at", F.col("upto").alias("_upto"), F.col("below").alias("_below"))
    share = lambda name, whole: F.col(name) / F.when(whole > 0, whole)
    apart = [F.abs(share(name, F.col("windows")) - share(f"_{name}", F.lit(total))) for name in ("upto", "below")]
    return saved.join(now, ["feature", "at"], "left").groupBy("feature").agg(
        F.max("windows").alias("training_windows"), F.lit(total).cast("long").alias("live_windows"), F.max(F.greatest(*apart)).alias("distance"))


def _complete(acc: DataFrame, gyr: DataFrame, labelled_only: bool) -> DataFrame:
    """The features of all fused windows that have them all."""
    columns = W.fused_columns("full")
    fused = W.fused_windows(acc.where(finite_axes()), gyr.where(finite_axes()), "full", labelled_only=labelled_only)
    return fused.where(W.complete_features(columns)).select(*columns).checkpoint()


def feature_drift(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """How far the features of the live feed's windows are from those that a model was trained on."""
    ensure_checkpoint_dir(spark)
    model_path = model_path or saved_model_for(spark, data_dir, "full", "dt")
    save_distribution(_complete(*read_sensor_tables(spark, data_dir), labelled_only=True), distribution_path(model_path))
    lines = decode_lines(read_table(spark, data_dir, FEED_TABLE), keep=()).where(in_milliseconds())
    live = _complete(*[lines.where(F.col("sensor") == sensor) for sensor in (ACC, GYR)], labelled_only=False)
    return drift(live, distribution_path(model_path))
