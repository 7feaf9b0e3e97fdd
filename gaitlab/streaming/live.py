"""Sliding-window features of live sensor lines.

Live lines are decoded with the same rules as the batch feed jobs; headers and
malformed lines are quarantined, and only accelerometer and gyroscope lines are
used. Unlabelled lines (``gt`` = 'null') are kept, because live data is scored
whatever its label.

Windows are 10 s long and start every 5 s at multiples of 5 s since the epoch,
on event time (``arrival_ms``) by default. A 10 s watermark closes a window;
in append mode a window is emitted once, when it is final, and lines that
arrive after both of their windows closed are dropped by Spark. Every feature
is the same moment aggregate as in the batch jobs, so a closed live window has
the batch features of its lines.

Sensor fusion groups the per-sensor window features a second time by window,
user, phone and activity; both aggregations keep their state in the state
store, partitioned by the grouping key, and both run partial aggregation
before their shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaitlab.functions.moments import get_profile, moment_aggregates
from gaitlab.functions.scalars import has_all_axes, subject_full
from gaitlab.operators.windows import complete_features, feature_array, fused_columns
from gaitlab.schema import ACC, AXES, GYR, SENSOR_PREFIX, SENSORS
from gaitlab.sources.feed import ahead_of_receipt, check_lines, check_times, decode_lines, in_milliseconds

WINDOW = "10 seconds"
SLIDE = "5 seconds"
DELAY = "10 seconds"
LIVE_KEYS = ["user_id", "device", "gt"]


def used_lines(lines: DataFrame, keep: Sequence[str] = ("line_no",),
               event_time: str = "arrival") -> DataFrame:
    """Valid accelerometer and gyroscope lines with an ``event_time`` timestamp.

    ``event_time="arrival"`` stamps each line with its ``arrival_ms``;
    ``"received"`` uses the column ``received_at`` (processing time). With arrival
    times, lines dated over a minute past their receipt are left out, so that one
    phone's wrong clock closes nobody's windows.
    """
    keep = tuple(keep)
    dated = "received_at" in lines.columns
    if event_time == "received" and "received_at" not in keep:
        keep = (*keep, "received_at")
    read = (*keep, "received_at") if dated and "received_at" not in keep else keep
    decoded = decode_lines(lines, keep=read)
    used = decoded.where(F.col("sensor").isin(*SENSORS) & has_all_axes())
    if event_time == "arrival":
        used = used.where(in_milliseconds())
        if dated:
            used = used.where(~ahead_of_receipt())
        ts = F.when(in_milliseconds(), F.timestamp_millis(F.col("arrival_ms")))
    elif event_time == "received":
        ts = F.col("received_at").cast("timestamp")
    else:
        raise ValueError(f"event_time must be 'arrival' or 'received', not {event_time!r}")
    used = used.withColumn("event_time", ts)
    return used if read == keep else used.drop("received_at")


def quarantined_lines(lines: DataFrame, keep: Sequence[str] = ("line_no",)) -> DataFrame:
    """The lines that live jobs leave out as unreadable, with the reason.

    Reasons are those of the line check, without headers, and of the check of times.
    Write this stream beside the live job.
    """
    read = dict.fromkeys([*keep, *(["received_at"] if "received_at" in lines.columns else [])])
    checked = check_times(check_lines(lines, keep=tuple(read)))
    return checked.select(*keep, "value", "reason").where("reason <> 'header'")


def sliding_groups(used: DataFrame, keys: Sequence[str], window: str = WINDOW,
                   slide: str = SLIDE, delay: str = DELAY):
    """Group lines by sliding event-time window and keys, behind a watermark."""
    return used.withWatermark("event_time", delay).groupBy(
        F.window("event_time", window, slide).alias("window"), *keys)


def _ms(c: Column) -> Column:
    return F.unix_millis(c)


def window_bounds() -> list[Column]:
    """Window start and end of a sliding-window aggregate as epoch milliseconds."""
    return [_ms(F.col("window.start")).alias("window_start_ms"),
            _ms(F.col("window.end")).alias("window_end_ms")]


def window_counts(used: DataFrame, keys: Sequence[str] = ("sensor", *LIVE_KEYS),
                  **win) -> DataFrame:
    """Lines per sliding window and key."""
    agg = sliding_groups(used, keys, **win).agg(F.count(F.lit(1)).alias("n"))
    return agg.select(*window_bounds(), *keys, "n")


def window_features(used: DataFrame, profile: str = "full",
                    keys: Sequence[str] = ("sensor", *LIVE_KEYS), keep_window: bool = False,
                    **win) -> DataFrame:
    """Per sliding window and key: ``n`` and the profile's features (the batch aggregates)."""
    prof = get_profile(profile)
    agg = sliding_groups(used, keys, **win).agg(*moment_aggregates(prof, AXES))
    front = ["window"] if keep_window else []
    return agg.select(*front, *window_bounds(), *keys, "n", *prof.features(AXES))


def _sensor_block(features: Sequence[str], sensor: str) -> list[Column]:
    pre = SENSOR_PREFIX[sensor]
    is_sensor = F.col("sensor") == F.lit(sensor)
    return [F.max(F.when(is_sensor, F.col(c))).alias(f"{pre}_{c}") for c in features]


def fused_windows(used: DataFrame, profile: str = "full", keys: Sequence[str] = LIVE_KEYS,
                  keep_window: bool = False, **win) -> DataFrame:
    """Per sliding window, user, phone and activity: both sensors' features side by side.

    The first aggregation keys on sensor as well; the second gathers the two
    sensor rows of a window (at most one each) into one row. ``n_acc`` and
    ``n_gyr`` count each sensor's lines; a window missing a sensor has 0 there
    and NULL features for it. ``keep_window`` keeps the column ``window``, which later
    steps with state need to follow the watermark.
    """
    prof = get_profile(profile)
    names = prof.features(AXES)
    per_sensor = window_features(used, profile, ("sensor", *keys), keep_window=True, **win)
    regrouped = per_sensor.groupBy("window", *keys).agg(
        F.coalesce(F.max(F.when(F.col("sensor") == ACC, F.col("n"))), F.lit(0)).alias("n_acc"),
        F.coalesce(F.max(F.when(F.col("sensor") == GYR, F.col("n"))), F.lit(0)).alias("n_gyr"),
        *_sensor_block(names, ACC),
        *_sensor_block(names, GYR),
    )
    front = ["window"] if keep_window else []
    return regrouped.select(*front, *window_bounds(), *keys, "n_acc", "n_gyr", *fused_columns(profile))


def both_sensors(fused: DataFrame) -> DataFrame:
    """Fused live windows that have lines of both sensors."""
    return fused.where((F.col("n_acc") > 0) & (F.col("n_gyr") > 0))


def one_sensor(fused: DataFrame, keys: Sequence[str] = LIVE_KEYS) -> DataFrame:
    """Live windows with lines of exactly one sensor, naming it and its line count."""
    return fused.where((F.col("n_acc") > 0) != (F.col("n_gyr") > 0)).select(
        "window_start_ms", "window_end_ms", *keys,
        F.when(F.col("n_acc") > 0, F.lit(ACC)).otherwise(F.lit(GYR)).alias("sensor"),
        F.greatest("n_acc", "n_gyr").cast("bigint").alias("n"))


def scorable(fused: DataFrame, profile: str = "full") -> DataFrame:
    """Windows with both sensors and every feature defined, with ``base_features`` vectors."""
    from pyspark.ml.functions import array_to_vector

    cols = fused_columns(profile)
    ready = both_sensors(fused).where(complete_features(cols))
    return ready.withColumn("base_features", array_to_vector(feature_array(cols)))


def classify(fused: DataFrame, model, profile: str = "full",
             keys: Sequence[str] = LIVE_KEYS) -> DataFrame:
    """Score live fused windows with a trained model; adds ``predicted_label``."""
    if model.profile != get_profile(profile).name:
        raise ValueError(
            f"the model was trained on the {model.profile!r} feature profile, not {profile!r}")
    scored = model.transform(scorable(fused, profile))
    front = ["window"] if "window" in fused.columns else []
    return scored.select(*front, "window_start_ms", "window_end_ms", *keys, "predicted_label")


def prediction_lines(predictions: DataFrame, subject: Column | None = None) -> DataFrame:
    """Text of each live prediction: ``[<subject>,<label>]``.

    The subject is ``<user> with <device> does <gt>`` unless the caller gives another.
    """
    subject = subject_full() if subject is None else subject
    return predictions.select(
        "window_end_ms", subject.alias("subject"), "predicted_label",
        F.concat(F.lit("["), subject, F.lit(","), F.col("predicted_label"), F.lit("]")).alias("line"))
