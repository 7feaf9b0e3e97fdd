"""Moment aggregates of three-axis readings.

One list of aggregate columns defines the features of a window for every job:
batch windows, whole recordings and live sliding windows all call
:func:`moment_aggregates`. The aggregates are Spark's built-in central-moment
functions, which update in one pass, merge partial results exactly and run
map-side before any shuffle.

Two feature profiles exist:

``full`` (15 per sensor, in this order)
    skew sum x, y, z; kurtosis sum x, y, z; population variance x, y, z;
    population covariance xy, xz, yz; mean x, y, z.

``basic`` (9 per sensor)
    sample variance x, y, z; population covariance xy, xz, yz; mean x, y, z.

The skew and kurtosis "sums" are the standardised moments summed over the
window's readings, not averaged: with ``z = (v - mean) / sqrt(var_pop)`` they are
``sum(z**3)`` and ``sum(z**4)``. They therefore grow with the number of
readings. Spark's ``skewness`` and ``kurtosis`` are the averaged forms, so the
sums are ``n * skewness`` and ``n * (kurtosis + 3)``. Both are NULL when the
population variance is 0 (a constant axis or a single reading). With
``normalize=True`` the averaged forms are returned instead (kurtosis not excess).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaitlab.schema import AXES


def _pairs(axes):
    return [(a, b) for i, a in enumerate(axes) for b in axes[i + 1:]]


@dataclass(frozen=True)
class FeatureProfile:
    """A named, ordered feature layout of one sensor's window."""

    name: str
    stats: tuple[str, ...]
    variance: str  # "pop" or "samp"

    def features(self, axes=AXES) -> list[str]:
        """Feature column names in model-vector order."""
        out: list[str] = []
        for stat in self.stats:
            if stat == "cov":
                out += [f"cov_{a}{b}" for a, b in _pairs(axes)]
            else:
                out += [f"{stat}_{a}" for a in axes]
        return out

    def width(self, axes=AXES) -> int:
        return len(self.features(axes))


PROFILES = {
    "full": FeatureProfile("full", ("skew", "kurt", "var", "cov", "mean"), "pop"),
    "basic": FeatureProfile("basic", ("var", "cov", "mean"), "samp"),
}


def get_profile(profile: str | FeatureProfile) -> FeatureProfile:
    """Look up a profile by name; an unknown name is rejected before any job runs."""
    if isinstance(profile, FeatureProfile):
        return profile
    try:
        return PROFILES[profile]
    except KeyError:
        raise ValueError(
            f"unknown feature profile {profile!r}; expected one of {sorted(PROFILES)}"
        ) from None


def feature_names(profile: str | FeatureProfile = "full", axes=AXES) -> list[str]:
    """Feature column names of one sensor for a profile, in model-vector order."""
    return get_profile(profile).features(axes)


def _is_constant(axis: str) -> Column:
    return F.min(F.col(axis)) == F.max(F.col(axis))


def _stat(stat: str, axis: str, n: Column, variance: str, normalize: bool) -> Column:
    v = F.col(axis)
    if stat == "mean":
        return F.avg(v)
    # Merging partial moments leaves a rounding remainder, so equal readings are
    # recognised by their range, not by a variance of exactly 0.
    constant = _is_constant(axis)
    if stat == "var":
        if variance == "pop":
            return F.when(constant, 0.0).otherwise(F.var_pop(v))
        return F.when(constant & (n > 1), 0.0).otherwise(F.var_samp(v))
    if stat == "skew":
        return F.when(~constant, F.skewness(v) if normalize else n * F.skewness(v))
    if stat == "kurt":
        k = F.kurtosis(v) + F.lit(3.0)
        return F.when(~constant, k if normalize else n * k)
    raise ValueError(f"unknown statistic {stat!r}")


def moment_aggregates(profile: str | FeatureProfile = "full", axes=AXES,
                      normalize: bool = False, with_count: bool = True) -> list[Column]:
    """Aggregate columns for one sensor's window features, in profile order.

    Use inside ``groupBy(keys).agg(*moment_aggregates(...))`` over readings whose
    axes are all present. ``with_count`` prepends ``n``, the number of readings.
    """
    prof = get_profile(profile)
    n = F.count(F.lit(1)).cast("double")
    cols: list[Column] = []
    if with_count:
        cols.append(F.count(F.lit(1)).alias("n"))
    for stat in prof.stats:
        if stat == "cov":
            for a, b in _pairs(axes):
                constant = _is_constant(a) | _is_constant(b)
                covariance = F.when(constant, 0.0).otherwise(F.covar_pop(F.col(a), F.col(b)))
                cols.append(covariance.alias(f"cov_{a}{b}"))
        else:
            for a in axes:
                cols.append(_stat(stat, a, n, prof.variance, normalize).alias(f"{stat}_{a}"))
    return cols
