"""Column functions: keys, text checks and date parsing."""

from lamina.functions.keys import (
    NUMERIC_TEXT,
    is_cancelled,
    is_numeric_text,
    line_value,
    month_key_from_date,
    month_key_from_parts,
    month_key_order,
    state_code,
)

__all__ = [
    "NUMERIC_TEXT", "is_cancelled", "is_numeric_text",
    "line_value", "month_key_from_date", "month_key_from_parts",
    "month_key_order", "state_code",
]
