"""Formatting of report lines and bulk-file lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from xrefspark.schemas import REGISTRY_COLUMNS

ID_WIDTH = 15
MESSAGE_WIDTH = 75


def pad_right(c: Column, width: int) -> Column:
    """``c`` followed by spaces up to ``width`` characters; longer text is kept whole.

    Widths count characters (code points), as ``length`` does; ``rpad`` would
    truncate and ``format_string`` counts UTF-16 units.
    """
    return F.concat(c, F.repeat(F.lit(" "), F.greatest(F.lit(0), F.lit(width) - F.length(c))))


def pad_line(ext_id: Column | str, message: Column | str) -> Column:
    """ID padded right to 15, two spaces, message padded to 75; never truncated."""
    e = F.col(ext_id) if isinstance(ext_id, str) else ext_id
    m = F.col(message) if isinstance(message, str) else message
    return F.concat(pad_right(e, ID_WIDTH), F.lit("  "), pad_right(m, MESSAGE_WIDTH))


def bulk_line(columns: list[str] | None = None) -> Column:
    """The 13 registry columns joined by tabs; NULL becomes an empty field."""
    cols = columns or REGISTRY_COLUMNS
    return F.concat_ws(
        "\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    )
