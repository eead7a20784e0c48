"""What the text operators share: table reads, the word rule and small expression helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Lower-cases A-Z and leaves every other byte alone. With ``bytes.split()``, which
#: separates at exactly the white space of WORD, it yields the lower-cased words.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def whole_row(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """The rows of ``docs`` as one column ``_doc`` beside ``columns``.

    Working columns can then be added whatever names ``docs`` has; ``select("_doc.*")``
    gives the rows back.
    """
    return docs.select(F.struct("*").alias("_doc"), *columns)


def with_text(docs: DataFrame, text: Column) -> Column:
    """``_doc`` with another text, and with ``n_chars`` to match if ``docs`` has it."""
    row = F.col("_doc").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.char_length(text).cast(docs.schema["n_chars"].dataType))
    return row


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def crc32_of_id(column: str = "doc_id") -> Column:
    """crc32 of the ID written as text (NULL: of the empty text)."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary"))
