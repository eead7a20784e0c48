"""Expressions over identifier text.

IDs are compared ignoring case only through :func:`fold`; nothing is ever
trimmed. All expressions are built-in Spark functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Unicode lower-casing, the only normalisation used for matching."""
    return F.lower(_col(c))


def is_valid_feed_id(c: Column | str) -> Column:
    """A feed line can be staged when it is not empty and holds no tab or line break."""
    c = _col(c)
    return (
        (c != "")
        & ~c.contains("\t")
        & ~c.contains("\n")
        & ~c.contains("\r")
    )


def invalid_reason(c: Column | str) -> Column:
    """Why a feed line cannot be staged: 'empty', 'tab' or 'line break'; NULL if valid."""
    c = _col(c)
    return (
        F.when(c == "", F.lit("empty"))
        .when(c.contains("\t"), F.lit("tab"))
        .when(c.contains("\n") | c.contains("\r"), F.lit("line break"))
    )


def trailing_digits(c: Column | str) -> Column:
    """The trailing run of ASCII digits, '' when there is none."""
    # \z is the absolute end; $ would also match before a final line break.
    return F.regexp_extract(_col(c), r"([0-9]+)\z", 1)


def split_prefix(c: Column | str) -> Column:
    """Everything before the trailing digit run; the whole ID when there is none."""
    c = _col(c)
    return F.left(c, F.length(c) - F.length(trailing_digits(c)))


def split_numeric(c: Column | str) -> Column:
    """Value of the trailing digit run; NULL without one or when it overflows BIGINT."""
    return trailing_digits(c).try_cast("bigint")
