"""The strongest frequency in each window of readings.

Phones sample at different and uneven rates. So amplitudes are taken at fixed frequencies,
0.1 Hz apart, from the readings' own times. Readings of the same millisecond are added up
before the shuffle, which bounds a window's rows by its length, however often rows repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaitlab.functions.scalars import bucket_start, finite_axes, is_labelled
from gaitlab.schema import AXES, WINDOW_KEYS, WINDOW_MS

MOST_CYCLES = 100  # in a window: 10 Hz in one of 10 s
KEYS = ["sensor", *WINDOW_KEYS]


def amplitudes(offsets: np.ndarray, values: np.ndarray, cycles: np.ndarray, readings: float,
               window_ms: int = WINDOW_MS) -> np.ndarray:
    """Amplitude at each number of cycles a window, from sums of centred values at offsets in ms."""
    angle = 2 * np.pi * np.arange(window_ms) / window_ms
    turns = np.outer(cycles, offsets) % window_ms
    return 2 / readings * np.hypot(np.cos(angle)[turns] @ values, np.sin(angle)[turns] @ values)


def strongest_frequencies(tagged: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Per labelled window and sensor: readings, and each axis's strongest frequency and its amplitude.

    Candidates are whole numbers of cycles a window, up to 10 Hz in 10 s and half the
    readings. The lowest of equally strong ones counts. Both are NULL for a constant axis and
    for readings of a single moment.
    """
    usable = tagged.where(finite_axes() & is_labelled("gt")).withColumn("window_start_ms", bucket_start("arrival_ms", window_ms))
    moments = usable.groupBy(*KEYS, (F.col("arrival_ms") - F.col("window_start_ms")).cast("int").alias("offset")).agg(
        F.count(F.lit(1)).alias("n"), *[f(a).alias(f"{name}_{a}") for a in AXES for name, f in (("sum", F.sum), ("min", F.min), ("max", F.max))])

    def measure(key: tuple, rows: pa.Table) -> pa.Table:
        offsets, counts = rows["offset"].to_numpy(), rows["n"].to_numpy()
        n = int(counts.sum())
        cycles = np.arange(1, min(MOST_CYCLES, n // 2) + 1)
        found = {name: [value] for name, value in zip(KEYS, key, strict=True)} | {"n": [n]}
        for a in AXES:
            total, low, high = (rows[f"{name}_{a}"].to_numpy() for name in ("sum", "min", "max"))
            best = (None, None)
            if low.min() < high.max() and len(offsets) > 1:
                strength = amplitudes(offsets, total - counts * (total.sum() / n), cycles, n, window_ms)
                at = int(strength.argmax())
                best = float(cycles[at]) * 1000 / window_ms, float(strength[at])
            found[f"freq_{a}"], found[f"amp_{a}"] = ([value] for value in best)
        return pa.table([pa.array(found[field.name], field.type) for field in schema], schema=schema)

    names = [f"{stat}_{a}" for stat in ("freq", "amp") for a in AXES]
    texts = {name: pa.string() for name in KEYS} | {"window_start_ms": pa.int64(), "n": pa.int64()}
    schema = pa.schema({**texts, **{name: pa.float64() for name in names}})
    spark_schema = ", ".join(f"{name} {'bigint' if kind == pa.int64() else 'string'}" for name, kind in texts.items())
    return moments.groupBy(*KEYS).applyInArrow(measure, spark_schema + "".join(f", {name} double" for name in names))
