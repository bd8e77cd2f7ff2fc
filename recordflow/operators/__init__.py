"""DataFrame -> DataFrame operators, written with built-in Spark expressions."""

from recordflow.operators.aggregates import (
    conditional_counters,
    count_by_field,
    count_by_route,
    count_flagged_by_key,
    counters_observation,
    delimited_token_count,
    delimited_tokens,
    filter_with_counters,
    last_value_per_key,
    latest_per_key,
    most_frequent_word,
    total_word_count,
    word_count,
)
from recordflow.operators.filters import (
    drop_empty_lines,
    drop_malformed,
    equals_ignore_case,
    filter_above_threshold,
    filter_by_age,
    filter_by_parameter,
    filter_equals,
    filter_key_ignore_case,
    project_concat,
    project_fields,
)
from recordflow.operators.ordering import (
    ordered_groups,
    secondary_sort,
    sort_by_key,
    sort_dedup_by_key,
    top_k_distinct,
    top_k_per_group,
    top_k_rows,
    with_position,
)
from recordflow.operators.positions import batch_rows, running_offsets
from recordflow.operators.routing import range_bucket, route_by_range, route_by_rules, rule_bucket
from recordflow.operators.stats import least_squares_by
from recordflow.operators.unions import union_inputs, union_tagged

__all__ = [
    "batch_rows",
    "conditional_counters",
    "count_by_field",
    "count_by_route",
    "count_flagged_by_key",
    "counters_observation",
    "delimited_token_count",
    "delimited_tokens",
    "drop_empty_lines",
    "drop_malformed",
    "equals_ignore_case",
    "filter_above_threshold",
    "filter_by_age",
    "filter_by_parameter",
    "filter_equals",
    "filter_key_ignore_case",
    "filter_with_counters",
    "last_value_per_key",
    "latest_per_key",
    "least_squares_by",
    "most_frequent_word",
    "ordered_groups",
    "project_concat",
    "project_fields",
    "range_bucket",
    "route_by_range",
    "route_by_rules",
    "rule_bucket",
    "running_offsets",
    "secondary_sort",
    "sort_by_key",
    "sort_dedup_by_key",
    "top_k_distinct",
    "top_k_per_group",
    "top_k_rows",
    "total_word_count",
    "union_inputs",
    "union_tagged",
    "with_position",
    "word_count",
]
