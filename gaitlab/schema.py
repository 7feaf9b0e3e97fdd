"""Column names, schemas and fixed vocabularies shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of one sensor reading, in recording-file order.
READING_COLUMNS = [
    "idx", "arrival_ms", "creation_ns", "x", "y", "z",
    "user_id", "model", "device", "gt",
]

# Header names of the recording CSV files, in the same order as READING_COLUMNS,
# followed by the sensor tag column of a merged feed.
CSV_HEADER = [
    "Index", "Arrival_Time", "Creation_Time", "x", "y", "z",
    "User", "Model", "Device", "gt",
]
SENSOR_HEADER = "Type"

READING_SCHEMA = T.StructType([
    T.StructField("idx", T.LongType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("creation_ns", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("gt", T.StringType()),
])

TAGGED_COLUMNS = READING_COLUMNS + ["sensor"]

# Sensor tags carried by tagged readings and live lines.
ACC = "ACC"
GYR = "GYR"
SENSORS = (ACC, GYR)
SENSOR_PREFIX = {ACC: "acc", GYR: "gyr"}

# The text the recordings use for "no activity label".
UNLABELLED_TEXT = "null"

# Activities in the class-index order of saved models: 0 walk, 1 bike,
# 2 stairsup, 3 stand, 4 stairsdown, 5 sit.
ACTIVITIES = ["walk", "bike", "stairsup", "stand", "stairsdown", "sit"]

AXES = ("x", "y", "z")

# Window key of batch features: bucket start, user, phone and true activity.
WINDOW_KEYS = ["window_start_ms", "user_id", "device", "gt"]

WINDOW_MS = 10_000
SLIDE_MS = 5_000
