"""Reusable table operators built from DataFrame operations."""

from growthkit.operators.ranking import first_per_key, number_in_order, top_k, ranked_top_k
from growthkit.operators.rolling import trailing_mean
from growthkit.operators.stats import (
    histogram,
    box_stats,
    box_outliers,
    approx_quartiles,
    correlation_matrix,
    correlation_extremes,
    correlation_with,
    linear_fit,
)
from growthkit.operators.profile import (
    preview,
    schema_profile,
    describe,
    value_counts,
)
from growthkit.operators.published import publish, read_published, superseded
from growthkit.operators.running import exact_quantiles, number_rows, running_totals
from growthkit.operators.upsert import replace_partitions, read_partitioned

__all__ = [
    "first_per_key",
    "top_k",
    "ranked_top_k",
    "number_in_order",
    "trailing_mean",
    "histogram",
    "box_stats",
    "box_outliers",
    "approx_quartiles",
    "correlation_matrix",
    "correlation_extremes",
    "correlation_with",
    "linear_fit",
    "preview",
    "schema_profile",
    "describe",
    "value_counts",
    "publish",
    "read_published",
    "superseded",
    "exact_quantiles",
    "number_rows",
    "running_totals",
    "replace_partitions",
    "read_partitioned",
]
