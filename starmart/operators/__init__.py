"""Reusable DataFrame -> DataFrame steps of the warehouse jobs."""

from starmart.operators.dedupe import distinct_by_copy_key, first_per_key
from starmart.operators.filters import (
    drop_columns, drop_incomplete, filter_not_equal, filter_not_in, filter_sentinels, require_columns,
)
from starmart.operators.keys import dense_row_ids, small_dense_key
from starmart.operators.reshape import append_relabelled_copies, carry_forward, unpivot_years
from starmart.operators.spatial import nearest_within
from starmart.operators.stats import correlation, least_squares, linear_trend

__all__ = [
    "distinct_by_copy_key", "first_per_key", "drop_columns", "drop_incomplete", "filter_not_equal",
    "filter_not_in", "filter_sentinels", "require_columns", "dense_row_ids", "small_dense_key",
    "append_relabelled_copies", "carry_forward", "unpivot_years", "nearest_within", "correlation",
    "least_squares", "linear_trend",
]
