"""Column expressions shared by the rankflow jobs."""

from rankflow.functions.text import (
    ascii_digits,
    digits_to_long,
    double_text,
    finite_decimal,
    is_sink,
)

__all__ = ["ascii_digits", "digits_to_long", "double_text", "finite_decimal", "is_sink", "rank"]
