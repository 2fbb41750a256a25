"""Stateless column functions: each takes and returns a ``Column``.

They compile to native Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from spark_tabular.functions.columns import (
    age_in_days,
    bathroom_score,
    classify,
    clip,
    is_blank,
    is_missing,
    is_list_literal,
    is_valid_date,
    linear_score,
    list_elements,
    list_length,
    logistic_probability,
    nan_to_null,
    ordinal_score,
    parse_percent,
    response_time_score,
    room_type_score,
    sigmoid,
)

__all__ = [
    "age_in_days",
    "bathroom_score",
    "classify",
    "clip",
    "is_blank",
    "is_missing",
    "is_list_literal",
    "is_valid_date",
    "linear_score",
    "list_elements",
    "list_length",
    "logistic_probability",
    "nan_to_null",
    "ordinal_score",
    "parse_percent",
    "response_time_score",
    "room_type_score",
    "sigmoid",
]
