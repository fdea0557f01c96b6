"""Reusable DataFrame operators; each works on column names of any table."""

from salarium.operators.aggregates import (
    count_by,
    count_distinct,
    distinct_values,
    exact_mean,
    extrema_by,
    hierarchy_totals,
    mean_by,
    pivot_table,
    weighted_grid,
)
from salarium.operators.basic import (
    drop_blank,
    drop_nulls,
    drop_self_flows,
    filter_equals,
    project,
    sample_rows,
    tag,
)
from salarium.operators.clustering import assign_nearest, kmeans
from salarium.operators.ordering import preview, sort_by, sort_by_levels, top_k
from salarium.operators.sets import append_periods, node_set, union_all
from salarium.operators.stats import (
    box_summary,
    correlation_matrix,
    grouped_kde,
    histogram,
    kde,
    linear_forecast,
    melt,
    ols_fit,
    ols_trend,
    pair_profile,
    pearson,
    standardize,
)

__all__ = [
    "append_periods", "assign_nearest", "box_summary", "correlation_matrix", "count_by",
    "count_distinct", "distinct_values", "drop_blank", "drop_nulls",
    "drop_self_flows", "exact_mean", "extrema_by", "filter_equals",
    "grouped_kde", "hierarchy_totals", "histogram", "kde",
    "kmeans", "linear_forecast", "mean_by", "melt", "node_set",
    "ols_fit", "ols_trend", "pair_profile", "pearson", "pivot_table", "preview",
    "project", "sample_rows",
    "sort_by", "sort_by_levels", "standardize", "tag", "top_k",
    "union_all", "weighted_grid",
]
