"""Column expressions: time buckets, label tests, subject strings and moment aggregates."""

from gaitlab.functions.moments import (
    PROFILES,
    FeatureProfile,
    feature_names,
    get_profile,
    moment_aggregates,
)
from gaitlab.functions.scalars import (
    bucket_index,
    bucket_start,
    has_all_axes,
    is_labelled,
    subject_basic,
    subject_full,
)

__all__ = [
    "PROFILES",
    "FeatureProfile",
    "bucket_index",
    "bucket_start",
    "feature_names",
    "get_profile",
    "has_all_axes",
    "is_labelled",
    "moment_aggregates",
    "subject_basic",
    "subject_full",
]
