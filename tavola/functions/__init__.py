"""Column expressions shared by the queries; all are built-in Spark expressions."""

from tavola.functions.text import (
    delivered, digits_value, first_number, id_tokens, id_values, is_blank_list,
    missing_to_null, read_wall_clock, text_before,
)
from tavola.functions.numbers import round_ratio
from tavola.functions.periods import anchored_week, month_start, monday_week, seconds_between

__all__ = [
    "delivered", "digits_value", "first_number", "id_tokens", "id_values", "is_blank_list",
    "missing_to_null", "read_wall_clock", "text_before", "round_ratio", "anchored_week",
    "month_start", "monday_week", "seconds_between",
]
