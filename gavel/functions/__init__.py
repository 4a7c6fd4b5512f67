"""Column functions: built-in Spark expressions, evaluated inside codegen."""

from gavel.functions.columns import (
    MONEY,
    cents,
    has_email,
    is_truthy_text,
    micros_between,
    reminder_name,
    shift_hours,
    to_gmt,
    truncate_to_second,
    ts_literal,
    window_bounds,
)

__all__ = [
    "MONEY",
    "cents",
    "has_email",
    "is_truthy_text",
    "micros_between",
    "reminder_name",
    "shift_hours",
    "to_gmt",
    "truncate_to_second",
    "ts_literal",
    "window_bounds",
]
