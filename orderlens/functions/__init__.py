"""Column expressions shared by the operators."""

from orderlens.functions.expressions import (
    blank_to_null,
    category_key,
    flag,
    is_blank,
    month_index,
    month_string,
    parse_mixed_date,
    pct,
    quantile_bucket,
    ratio,
    round_half_even,
    round_half_up,
    utc_date,
)

__all__ = [
    "blank_to_null",
    "category_key",
    "flag",
    "is_blank",
    "month_index",
    "month_string",
    "parse_mixed_date",
    "pct",
    "quantile_bucket",
    "ratio",
    "round_half_even",
    "round_half_up",
    "utc_date",
]
