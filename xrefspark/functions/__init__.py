"""Column expressions shared by the operators."""

from xrefspark.functions.ids import (
    fold,
    invalid_reason,
    is_valid_feed_id,
    split_numeric,
    split_prefix,
    trailing_digits,
)
from xrefspark.functions.text import bulk_line, pad_line

__all__ = [
    "fold",
    "invalid_reason",
    "is_valid_feed_id",
    "split_numeric",
    "split_prefix",
    "trailing_digits",
    "bulk_line",
    "pad_line",
]
