"""Generic relational operators built from DataFrame primitives."""

from emporia.operators.grouped import (
    with_dense_rank_desc,
    with_group_mean,
    with_group_sum,
    with_group_value,
    with_table_value,
)
from emporia.operators.keys import assign_consecutive_keys
from emporia.operators.impute import impute_mean, impute_median, mean_of, median_of
from emporia.operators.ordering import slice_rows, sort_rows, total_order
from emporia.operators.profile import (
    approx_quantiles,
    column_max,
    column_means,
    describe_basic,
    describe_full,
    table_shape,
)
from emporia.operators.rows import (
    coerce_numeric,
    dedup_rows,
    fill_constant,
    filter_above,
    filter_above_mean,
    filter_in,
    filter_not_null,
    group_count,
    group_sum,
    join_lookup,
    normalize_headers,
    one_row_per_key,
    project,
)

__all__ = [
    "approx_quantiles",
    "assign_consecutive_keys",
    "coerce_numeric",
    "group_count",
    "group_sum",
    "join_lookup",
    "normalize_headers",
    "project",
    "column_max",
    "column_means",
    "dedup_rows",
    "describe_basic",
    "describe_full",
    "fill_constant",
    "filter_above",
    "filter_above_mean",
    "filter_in",
    "filter_not_null",
    "impute_mean",
    "impute_median",
    "mean_of",
    "median_of",
    "one_row_per_key",
    "slice_rows",
    "sort_rows",
    "table_shape",
    "total_order",
    "with_dense_rank_desc",
    "with_group_mean",
    "with_group_sum",
    "with_group_value",
    "with_table_value",
]
