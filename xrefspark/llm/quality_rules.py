"""Quality rules: a table of thresholds compiled into one projection.

The measures of a text are counts (words, characters, symbols, stop words, lines,
repeated 8-word windows). A rule bounds the ratio of two counts. All rules together
become one Spark projection of built-in functions, so a pass over the documents reads
each text once, needs no shuffle and runs no user function.

Defined results: a NULL or empty text has zero for every count and is rejected for its
length; a ratio with a zero denominator counts as zero; stop words are only asked for in
languages that have a list, so not where the language is NULL. Every row is judged by itself,
so repeated rows get equal results, and an empty table gives an empty result. Columns
of the input other than ``doc_id``, ``lang`` and ``text`` are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xrefspark.llm.documents import WORD, let, read_table, whole_text

WINDOW = 8

#: Frequent short words by language.
STOP_WORDS = {
    "en": "the of and to in a is that it for on was be with as by this are",
    "fr": "de la le et les des un une du que en est qui dans pour",
    "de": "der die und das den von zu mit ist ein eine",
    "es": "el los las y por con del se no",
}


class Rule(NamedTuple):
    """``low <= numerator / denominator <= high`` for a text to be kept."""

    name: str
    numerator: str
    denominator: str
    low: float
    high: float


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols", "n_symbols", "n_words", 0.0, 0.25),
    Rule("exclamations", "n_exclamations", "n_words", 0.0, 0.25),
    Rule("stop_words", "n_stop_words", "n_words", 0.02, 1.0),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.0, 0.6),
)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def _repeated_words(words: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in ``words``.

    The windows are hashed; sorting (hash, position) brings equal windows together, and
    the positions of repeated ones, sorted again, each add the words that the previous
    one has not covered. Texts without a repeated window skip both sorts.
    """

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            placed,
            lambda s: F.filter(
                s,
                lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)),
            ),
        )
        starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda acc, i: F.struct(
                (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")
            ),
            lambda acc: acc["n"],
        )

    def windows(h: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(h) - WINDOW),
            lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]),
        )

    return let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.when(F.size(h) <= WINDOW, F.lit(0)).otherwise(
            let(
                windows(h),
                lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)),
            )
        ),
    )


def measure(docs: DataFrame) -> DataFrame:
    """The counts of every text: one row per row of ``docs``. A count that doesn't apply is NULL."""
    text = whole_text()
    # Texts mix languages, so the words of any list count.
    stop_words = F.array(*[F.lit(w) for w in sorted({w for words in STOP_WORDS.values() for w in words.split()})])

    def counts(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.char_length(F.array_join(words, "")).alias("word_chars"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            F.size(lines).alias("n_lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.when(
                F.lower("lang").isin(*STOP_WORDS),
                F.size(F.filter(words, lambda w: F.array_contains(stop_words, F.lower(w)))),
            ).alias("n_stop_words"),
        )

    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    found = docs.select(
        "doc_id",
        (F.size(F.split(text, r"[#*$%&|<>]", -1)) - 1).alias("n_symbols"),
        (F.size(F.split(text, "!", -1)) - 1).alias("n_exclamations"),
        let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: let(lines, lambda x: counts(w, x))).alias("m"),
    )
    return found.select("doc_id", "n_symbols", "n_exclamations", "m.*")


def judge(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept`` to measured documents."""

    def broken(rule: Rule) -> Column:
        ratio = F.coalesce(F.try_divide(F.col(rule.numerator), F.col(rule.denominator)), F.lit(0.0))
        return F.when(F.col(rule.numerator).isNotNull() & ((ratio < rule.low) | (ratio > rule.high)), F.lit(rule.name))

    base_failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    )
    return (
        measured.withColumn("base_failed", base_failed)
        .withColumn("failed_rules", F.array_join(F.array(*[broken(r) for r in rules]), ","))
        .withColumn("kept", ~F.col("base_failed") & (F.col("failed_rules") == ""))
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document, to filter junk before training."""
    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = judge(measure(read_table(spark, tables_dir, "documents")))
    return judged.select(
        "doc_id", *[F.col(c).cast("bigint") for c in longs], "base_failed", "kept", "failed_rules"
    )
