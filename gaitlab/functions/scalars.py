"""Row-level column expressions. All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaitlab.schema import AXES, UNLABELLED_TEXT, WINDOW_MS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_index(ms: str | Column = "arrival_ms", width_ms: int = WINDOW_MS) -> Column:
    """Epoch-aligned, half-open bucket number: floor(ms / width).

    Floors rather than truncates, so times before 1970 land in the right
    bucket: 9999 -> 0, 10000 -> 1, -1 -> -1.
    """
    c = _col(ms)
    # The numerator is an exact multiple of the width, so the quotient is exact
    # for every epoch-millisecond value (|ms| < 2**53).
    return ((c - F.pmod(c, F.lit(width_ms))) / F.lit(width_ms)).cast("bigint")


def bucket_start(ms: str | Column = "arrival_ms", width_ms: int = WINDOW_MS) -> Column:
    """Start of the epoch-aligned bucket holding ``ms``: floor(ms / width) * width."""
    c = _col(ms)
    return c - F.pmod(c, F.lit(width_ms))


def is_labelled(gt: str | Column = "gt") -> Column:
    """True when a reading carries an activity: not NULL, not empty and not the text 'null'."""
    c = _col(gt)
    return c.isNotNull() & (c != F.lit("")) & (c != F.lit(UNLABELLED_TEXT))


def has_all_axes(axes=AXES) -> Column:
    """True when no axis value is missing; readings failing this feed no feature."""
    cond = None
    for a in axes:
        term = F.col(a).isNotNull()
        cond = term if cond is None else cond & term
    return cond


def finite_axes(axes=AXES) -> Column:
    """True when every axis is a finite number."""
    cond = has_all_axes(axes)
    for a in axes:
        cond = cond & ~F.isnan(a) & (F.abs(F.col(a)) < F.lit(float("inf")))
    return cond


def subject_full(user: str | Column = "user_id", device: str | Column = "device",
                 gt: str | Column = "gt") -> Column:
    """Display subject of a full-profile live window: '<user> with <device> does <gt>'."""
    return F.concat(_col(user), F.lit(" with "), _col(device), F.lit(" does "), _col(gt))


def subject_basic(user: str | Column = "user_id", gt: str | Column = "gt") -> Column:
    """Display subject of a basic-profile live window: '<user>(<gt>)'."""
    return F.concat(_col(user), F.lit("("), _col(gt), F.lit(")"))
