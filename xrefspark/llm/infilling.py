"""Fill-in-middle texts: cut a text in three and move its middle to the end.

A model learns to fill gaps from texts whose middle follows what stands around it. Cuts
fall between code points, and their places are drawn in code points, but texts are bytes.
So all texts of a batch are viewed as one row of 64-bit words. A byte ends a code point
if the next one doesn't continue it, which is told for eight bytes at once by arithmetic
on their top bits. Counts of the marked bytes per word, summed up, say which word holds
the n-th end, and clearing its lowest marks one by one finds the byte. Texts are never
taken apart into characters, and the three parts are slices of the same bytes.

The draws come from a hash of the seed and the document's ID, so every run gives the
same texts.

Defined results: a NULL or empty text stays empty and plain, and so does one that
holds a mark already; a NULL ID draws like an empty one; repeated rows are cut alike;
texts may be as long as a column value can be; an empty table gives an empty result;
further columns stay as they are, whatever their names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xrefspark.llm.documents import let, read_table, whole_row, whole_text, with_text

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 1
#: Of 100 texts so many are rearranged, and of 100 rearranged ones so many begin with the suffix.
REARRANGED = 90
SUFFIX_FIRST = 20

CUT = "struct<n: bigint, prefix_chars: bigint, middle_chars: bigint, parts: array<string>>"

_TOPS = np.uint64(0x8080808080808080)
_ONE, _BYTE, _LAST_BYTE = np.uint64(1), np.uint64(8), np.uint64(56)


class UnitEnds:
    """Counts and places of code points in UTF-8 bytes, eight bytes at a time."""

    def __init__(self, data: np.ndarray):
        # A zero ends the last code point; what fills up the word continues it.
        words = np.full(len(data) // 8 + 2, _TOPS).view(np.uint8)
        words[: len(data)], words[len(data)] = data, 0
        words = words.view("<u8")
        begins = ~(words & ~(words << _ONE)) & _TOPS
        self.ends = begins >> _BYTE
        self.ends[:-1] |= (begins[1:] & np.uint64(0x80)) << _LAST_BYTE
        self.until = np.concatenate([[0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)])

    def count(self, at: np.ndarray) -> np.ndarray:
        """Code points that end before each byte position."""
        word, byte = np.divmod(at, 8)
        below = (_ONE << (byte.astype(np.uint64) * _BYTE)) - _ONE
        return self.until[word] + np.bitwise_count(self.ends[word] & below)

    def find(self, n: np.ndarray) -> np.ndarray:
        """The byte position after the n-th code point; 0 for the 0th."""
        word = np.searchsorted(self.until, n, "left") - 1
        word = np.maximum(word, 0)
        left, marks = n - self.until[word], self.ends[word]
        for _ in range(7):
            marks = np.where(left > 1, marks & (marks - _ONE), marks)
            left = np.where(left > 1, left - 1, left)
        byte = np.bitwise_count((marks & (~marks + _ONE)) - _ONE) // 8
        return np.where(n > 0, word * 8 + byte + 1, 0)


def cut_texts(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> pa.StructArray:
    """Cut each text after ``first % (n + 1)`` and ``second % (n + 1)`` of its ``n`` code points."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2] or pa.py_buffer(b"")
    units = UnitEnds(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]])
    before = units.count(offsets - offsets[0])
    n = np.diff(before)
    low, high = np.sort([first % (n + 1), second % (n + 1)], axis=0)
    cuts = [offsets[0] + units.find(before[:-1] + k) for k in (low, high)]
    # The end of a text is where the next one begins.
    places = np.append(np.stack([offsets[:-1], *cuts], axis=1).ravel(), offsets[-1])
    slices = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), data)
    parts = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * 3, slices.cast(pa.string()))
    return pa.StructArray.from_arrays(
        [pa.array(n), pa.array(low), pa.array(high - low), parts], ["n", "prefix_chars", "middle_chars", "parts"]
    )


def _cut(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    return cut_texts(text, first.to_numpy(), second.to_numpy())


def draws(key: str, seed: int = SEED) -> Column:
    """Four random but repeatable 32-bit numbers for each ``key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return let(
        digest, lambda d: F.array(*[F.conv(F.substring(d, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)])
    )


def rearranged(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``_doc`` with each row of ``docs`` as it was, and ``form``, ``output`` and the cut beside it.

    ``form`` is ``plain`` for texts that stay as they are, ``psm`` for prefix, suffix and
    middle, ``spm`` for suffix, prefix and middle.
    """
    text = F.col("_text")
    cut = whole_row(docs, whole_text().alias("_text"), draws("doc_id", seed).alias("_draws")).withColumn(
        "_cut", F.arrow_udf(_cut, CUT)("_text", F.get("_draws", F.lit(0)), F.get("_draws", F.lit(1)))
    )
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (F.get("_draws", F.lit(2)) % 100 >= REARRANGED), "plain")
        .when(F.get("_draws", F.lit(3)) % 100 < SUFFIX_FIRST, "spm")
        .otherwise("psm")
    )
    prefix, middle, suffix = (F.get("_cut.parts", F.lit(i)) for i in range(3))
    before, after, last = F.concat(F.lit(PREFIX), prefix), F.concat(F.lit(SUFFIX), suffix), F.concat(F.lit(MIDDLE), middle)
    return cut.withColumn("form", form).select(
        "_doc",
        "form",
        F.when(F.col("form") == "psm", F.concat(before, after, last))
        .when(F.col("form") == "spm", F.concat(after, before, last))
        .otherwise(text)
        .alias("output"),
        F.col("_cut.n").alias("n"),
        *[F.when(F.col("form") != "plain", F.col(f"_cut.{c}")).alias(c) for c in ("prefix_chars", "middle_chars")],
    )


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""

    def in_order(parts: Column) -> Column:
        first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
        return F.when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))

    marks = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
    return F.when(form == "plain", output).otherwise(let(F.split(output, marks, -1), in_order))


def rearrange(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` with the texts a model is trained on to fill gaps; ``n_chars`` follows the text."""
    return rearranged(docs, seed).select(with_text(docs, F.col("output")).alias("_doc")).select("_doc.*")


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for infilling, with checksums of the result and of the text rebuilt from it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return rearranged(docs).select(
        "_doc.doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
