"""Decoding comma-separated sensor lines, batch or streaming.

A line carries eleven fields in recording order::

    Index,Arrival_Time,Creation_Time,x,y,z,User,Model,Device,gt,Type

Lines may end in one carriage return, repeat the header anywhere, or be
malformed. Every decision here is a built-in column expression, so the same
function decodes a static table and a streaming DataFrame and never leaves the
JVM (no Python runs per line).

Each line is checked in this order:

``header``       its first field is ``Index``;
``field_count``  it does not split into exactly 11 fields;
``bad_number``   one of the first three fields is not an integer (optional
                 minus, digits, fits a bigint) or one of fields 4-6 is not a
                 finite decimal number (exponent allowed).

Lines with no reason are decoded; the others go to a quarantine with theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaitlab.schema import READING_COLUMNS

FIELD_COUNT = 11
INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
HEADER_FIRST_FIELD = "Index"
# An arrival time with more digits is in another unit than milliseconds. It would overflow
# a timestamp or push a watermark past all lines to come.
ARRIVAL_DIGITS = 13
# Phone clocks run a few seconds ahead. A line dated further past its receipt has a wrong clock,
# and would close the windows of all other phones.
MAX_AHEAD_MS = 60_000

# Decoded columns of a tagged line, in field order.
LINE_COLUMNS = READING_COLUMNS + ["sensor"]
_INT_FIELDS = ("idx", "arrival_ms", "creation_ns")
_DEC_FIELDS = ("x", "y", "z")


def strip_carriage_return(value: str | Column = "value") -> Column:
    """The line without one trailing carriage return."""
    c = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(c, r"\r\z", "")


def _field(fields: Column, i: int) -> Column:
    return F.try_element_at(fields, F.lit(i + 1))


def _finite(d: Column) -> Column:
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def line_pattern(expected: int = FIELD_COUNT) -> str:
    """One regular expression for the number syntax of a whole line of ``expected`` fields."""
    integer = INTEGER_PATTERN.strip("^$")
    decimal = DECIMAL_PATTERN.strip("^$")
    text = "[^,]*"
    parts = [integer] * 3 + [decimal] * 3 + [text] * (expected - 6)
    return "^" + ",".join(parts) + "$"


def _check(line: Column, expected: int) -> tuple[Column, dict]:
    """Reason and typed fields of a line without its carriage return.

    The reason is decided by cheap whole-line tests first -- the first field,
    the number of commas, one regular expression for the number syntax -- so
    that Catalyst can push the validity filter down to the scan without
    splitting each line many times. Only lines that pass are split and cast,
    which also rejects integers beyond a bigint and decimals beyond a double.
    """
    names = LINE_COLUMNS[:expected]
    fields = F.split(line, ",", -1)
    raw = {name: _field(fields, i) for i, name in enumerate(names)}
    typed: dict[str, Column] = {}
    for name in _INT_FIELDS:
        typed[name] = raw[name].try_cast("bigint")
    for name in _DEC_FIELDS:
        typed[name] = raw[name].try_cast("double")
    for name in names:
        if name not in typed:
            typed[name] = raw[name]
    # Two small array tests rather than six inlined casts keep the generated
    # filter code compact once Catalyst pushes it down to the scan.
    fits = F.forall(F.slice(fields, 1, len(_INT_FIELDS)),
                    lambda v: v.try_cast("bigint").isNotNull()) & F.forall(
        F.slice(fields, len(_INT_FIELDS) + 1, len(_DEC_FIELDS)),
        lambda v: _finite(v.try_cast("double")))
    commas = F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))
    reason = (
        F.when(F.substring_index(line, ",", 1) == F.lit(HEADER_FIRST_FIELD), F.lit("header"))
        .when(commas != F.lit(expected - 1), F.lit("field_count"))
        .when(~line.rlike(line_pattern(expected)), F.lit("bad_number"))
        .when(~F.coalesce(fits, F.lit(False)), F.lit("bad_number"))
    )
    return reason, typed


def decode_fields(value: str | Column = "value", expected: int = FIELD_COUNT) -> tuple[Column, dict]:
    """Column expressions for the reason and the typed fields of a raw line.

    Returns ``(reason, columns)`` where ``reason`` is NULL for a valid line and
    ``columns`` maps each decoded column name to its expression. The columns
    are meaningful only where ``reason`` is NULL; filter on it first.
    """
    return _check(strip_carriage_return(value), expected)


def check_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_no",),
                expected: int = FIELD_COUNT) -> DataFrame:
    """Every line with its decoded fields and ``reason`` (NULL when valid)."""
    stripped = lines.select(*keep, F.col(value).alias("value"),
                            strip_carriage_return(value).alias("_line"))
    reason, typed = _check(F.col("_line"), expected)
    names = LINE_COLUMNS[:expected]
    return stripped.select(
        *keep, "value", reason.alias("reason"), *[typed[n].alias(n) for n in names],
    )


def decode_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_no",),
                 expected: int = FIELD_COUNT) -> DataFrame:
    """Valid lines decoded into typed columns (the kept columns first)."""
    names = LINE_COLUMNS[:expected]
    checked = check_lines(lines, value, keep, expected)
    return checked.where(F.col("reason").isNull()).select(*keep, *names)


def in_milliseconds(arrival: str = "arrival_ms") -> Column:
    """Whether an arrival time has no more digits than epoch milliseconds have."""
    return F.abs(F.col(arrival)) < F.lit(10**ARRIVAL_DIGITS)


def ahead_of_receipt(arrival: str = "arrival_ms", received: str = "received_at") -> Column:
    """Whether a line is dated over a minute past its receipt; an unknown receipt time is no fault."""
    late = F.col(arrival) > F.unix_millis(F.col(received).cast("timestamp")) + F.lit(MAX_AHEAD_MS)
    return F.coalesce(late, F.lit(False))


def check_times(checked: DataFrame) -> DataFrame:
    """Checked lines, where a wrong arrival time is a reason too.

    ``time_range`` is one in another unit than milliseconds. If the lines have
    ``received_at``, ``ahead_of_receipt`` is one over a minute past it.
    """
    wrong = F.when(~in_milliseconds(), F.lit("time_range"))
    if "received_at" in checked.columns:
        wrong = wrong.when(ahead_of_receipt(), F.lit("ahead_of_receipt"))
    return checked.withColumn("reason", F.coalesce("reason", wrong))


def rejected_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_no",),
                   expected: int = FIELD_COUNT) -> DataFrame:
    """The quarantine: lines that cannot be decoded, with the original text and the reason."""
    checked = check_lines(lines, value, keep, expected)
    return checked.where(F.col("reason").isNotNull()).select(*keep, "value", "reason")


def drop_header_rows(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines whose first comma-separated field is not exactly ``Index``, unchanged."""
    first = F.substring_index(strip_carriage_return(value), ",", 1)
    return lines.where(first != F.lit(HEADER_FIRST_FIELD))
