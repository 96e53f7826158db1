"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from yearpanel.functions.columns import (
    first_four_year,
    is_digit_text,
    is_ranked_region,
    is_usable_value,
    text_year,
    whole_year,
)

__all__ = [
    "first_four_year",
    "is_digit_text",
    "is_ranked_region",
    "is_usable_value",
    "text_year",
    "whole_year",
]
