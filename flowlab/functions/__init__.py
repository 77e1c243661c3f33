"""Column expressions: everything here runs inside Spark's code generation."""

from flowlab.functions.labels import DEFAULT_CLASS_PATTERNS, collapse_label, usable_pattern
from flowlab.functions.numeric import (
    is_bad_number,
    is_missing_text,
    is_number_text,
    is_valid_start_time,
    number_or_zero,
    parse_number,
    parse_start_time,
)

__all__ = [
    "DEFAULT_CLASS_PATTERNS",
    "collapse_label",
    "usable_pattern",
    "is_bad_number",
    "is_missing_text",
    "is_number_text",
    "is_valid_start_time",
    "number_or_zero",
    "parse_number",
    "parse_start_time",
]
