"""Headed CSV recordings and headerless text recordings.

Recording files carry the header
``Index,Arrival_Time,Creation_Time,x,y,z,User,Model,Device,gt`` (plus ``Type``
in a merged feed). Reading binds columns by header name with a declared schema
-- nothing is inferred -- and checks the header against it, then renames the
columns to the library's names. ``creation_ns`` is read as a bigint, so its 19
digits never pass through a double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaitlab.schema import CSV_HEADER, READING_COLUMNS, READING_SCHEMA, SENSOR_HEADER
from gaitlab.sources.feed import DECIMAL_PATTERN, HEADER_FIRST_FIELD, INTEGER_PATTERN

# Text comes back as it was: quotes are doubled, backslashes and outer spaces are kept.
EXACT_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
FILE_RECORDS = 5_000_000  # a file whose text holds line breaks is read by one task


def _header_schema(with_sensor: bool) -> T.StructType:
    fields = [T.StructField(h, f.dataType) for h, f in zip(CSV_HEADER, READING_SCHEMA.fields)]
    if with_sensor:
        fields.append(T.StructField(SENSOR_HEADER, T.StringType()))
    return T.StructType(fields)


def read_sensor_csv(spark: SparkSession, path: str, with_sensor: bool = False,
                    on_malformed: str = "fail", line_breaks: bool = False) -> DataFrame:
    """Read headed recording CSV files into typed reading columns.

    Many tasks share a large file. If quoted text may hold line breaks, files cannot be
    split: with ``line_breaks=True`` one task reads each file whole.

    ``on_malformed`` is ``"fail"`` (default: a bad number or short line fails the
    job) or ``"drop"``. An empty ``gt`` reads back as NULL, which every job
    treats as unlabelled.
    """
    if on_malformed not in ("fail", "drop"):
        raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")
    mode = "FAILFAST" if on_malformed == "fail" else "DROPMALFORMED"
    df = (
        spark.read.schema(_header_schema(with_sensor))
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", mode)
        .option("multiLine", line_breaks)
        .options(**EXACT_TEXT)
        .csv(path)
    )
    names = READING_COLUMNS + (["sensor"] if with_sensor else [])
    df = df.toDF(*names)
    # The CSV reader parses only the columns a query needs, so a malformed
    # field in an unused column -- or any field, when rows are only counted --
    # would go unnoticed. This always-true filter references every column, so
    # every field is parsed and checked whatever the caller selects later.
    every_field = F.greatest(F.lit(True), *[F.col(c).isNull() for c in names])
    return df.where(every_field)


def write_sensor_csv(readings: DataFrame, path: str, with_sensor: bool = False,
                     mode: str = "overwrite") -> None:
    """Write readings as UTF-8 CSV files with the recording header.

    Rows keep the DataFrame's order: an ordered DataFrame is written in order,
    part file after part file. Doubles are written in their shortest exact form.
    """
    names = READING_COLUMNS + (["sensor"] if with_sensor else [])
    header = CSV_HEADER + ([SENSOR_HEADER] if with_sensor else [])
    out = readings.select(*[F.col(c) for c in names]).toDF(*header)
    _write(out, path, mode, header=True)


def _write(rows: DataFrame, path: str, mode: str, header: bool) -> None:
    (rows.write.mode(mode).option("header", header).option("encoding", "UTF-8")
     .option("maxRecordsPerFile", FILE_RECORDS).option("emptyValue", "").options(**EXACT_TEXT).csv(path))


def write_sensor_lines(readings: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write readings as comma-separated text without a header, in the order of READING_COLUMNS."""
    _write(readings.select(*READING_COLUMNS), path, mode, header=False)


def read_sensor_lines(spark: SparkSession, path: str, on_malformed: str = "fail",
                      line_breaks: bool = False) -> DataFrame:
    """Read headerless comma-separated recording text by position (10 fields per line).

    Header lines anywhere in the files are dropped, and empty fields are NULL. A
    malformed line fails the job by default; ``on_malformed="drop"`` leaves it out
    instead. ``line_breaks`` is that of :func:`read_sensor_csv`.
    """
    if on_malformed not in ("fail", "drop"):
        raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")
    names = [*READING_COLUMNS, "_malformed"]  # the last one takes lines with too few or too many fields
    rows = (spark.read.schema(", ".join(f"{name} string" for name in names))
            .option("columnNameOfCorruptRecord", "_malformed").option("columnPruning", False)
            .option("multiLine", line_breaks).options(**EXACT_TEXT).csv(path))
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in READING_SCHEMA}
    patterns = [INTEGER_PATTERN] * 3 + [DECIMAL_PATTERN] * 3
    good = F.col("_malformed").isNull()
    for name, pattern in zip(READING_COLUMNS, patterns):
        good = good & (F.col(name).isNull() | (F.col(name).rlike(pattern) & typed[name].isNotNull()))
    if on_malformed == "fail":
        # A filter, not a projection, carries the check, so it runs even when rows are only counted.
        line = F.coalesce("_malformed", F.concat_ws(",", *READING_COLUMNS))
        good = F.when(good, True).otherwise(F.raise_error(F.concat(F.lit("malformed line: "), line)))
    is_header = F.coalesce(F.col("idx") == F.lit(HEADER_FIRST_FIELD), F.lit(False))
    return rows.where(F.when(is_header, False).otherwise(good)).select(
        *[typed[name].alias(name) for name in READING_COLUMNS])
