"""Mixing sources to target weights, exact to the word and repeatable.

Every document draws a number from the hash of its ID and text, so the order within a
source is random but the same in every run. The draws of a source are cut into ranges
of similar size; the word counts of the ranges are summed up in order, which tells the
range where the source's budget ends, and only that range is sorted. What draws less
than the cut is in, what draws more is out, and the document at the cut gives the words
that are missing. A source whose target exceeds its size is repeated whole first.

No source is gathered in one task: the ranges of a source hold about RANGE_ROWS rows
each, and the sums per range are combined before the shuffle.

Defined results: a NULL text has no words and is never taken; documents without a
source form a source of their own, listed last; identical rows share a draw and divide
equally what the cut leaves them; an empty table gives an empty result; texts of any
length are counted whole; further columns stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xrefspark.llm.documents import WORD, read_table, whole_row, whole_text, with_text
from xrefspark.session import checkpoint_root

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A document is taken this many times at most.
MAX_EPOCHS = 3
RANGE_ROWS = 5_000
#: Up to so many sources their plan is broadcast (about 10 MB); beyond, it is joined by a shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def draw(*columns: str) -> Column:
    """A random but repeatable number from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size): shares of all words by weight.

    A source stops at MAX_EPOCHS times its size; what it can't use goes to the others by
    weight. With the sources sorted by the level (words per unit of weight) at which they
    stop, the common level of the rest follows from running sums. One row per source, so
    the windows over all rows stay small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("stop", F.col("source").asc_nulls_last())
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    most = F.col("source_size") * MAX_EPOCHS
    position = F.row_number().over(by_name) - 1
    return (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), position % len(weights) + 1))
        .withColumn("stop", most / F.col("weight"))
        .withColumn(
            "level",
            (
                F.sum("source_size").over(everything)
                - F.coalesce(F.sum(most).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
            )
            / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)),
        )
        .withColumn("level", F.first(F.when(F.col("level") <= F.col("stop"), F.col("level")), True).over(everything))
        .withColumn("target", F.least(most.cast("double"), F.coalesce(F.col("level") * F.col("weight"), most)))
        .drop("weight", "stop", "level")
    )


def plan(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per source: its target, whole ``epochs``, and the ``cut`` in its draws.

    ``sized`` has (source, size, draw). A document that draws less than ``cut`` is taken
    once more than ``epochs``; one at the cut gives ``cut_words`` words more.
    """
    sources = targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs")), weights
    )
    # The target in whole words first: what is left after the epochs is then less than one epoch.
    words = F.round("target").cast("bigint")
    sources = (
        sources.withColumn("budget", F.coalesce(F.try_mod(words, "source_size"), F.lit(0)))
        .withColumn("epochs", F.coalesce(F.round(F.try_divide(words - F.col("budget"), "source_size")), F.lit(0)).cast("bigint"))
        .withColumn("n_ranges", F.ceil(F.col("n_docs") / RANGE_ROWS))
        .checkpoint()
    )
    ranged = with_plan(sized, sources.select("source", "budget", "n_ranges")).withColumn(
        "range", F.floor(F.col("draw") / F.lit(2.0**63) * F.col("n_ranges"))
    )
    sums = ranged.groupBy("source", "budget", "range").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    last_ranges = (
        sums.withColumn("before", before)
        .where((F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("before") + F.col("words")))
        .select(F.col("source").alias("s"), F.col("range").alias("r"), "before")
    )
    in_order = Window.partitionBy("source").orderBy("draw")
    cuts = (
        ranged.join(F.broadcast(last_ranges) if are_few(sources) else last_ranges, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
        .groupBy("source", "budget", "before", "draw")
        .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("same"))
        .withColumn("before", F.col("before") + F.sum("words").over(in_order) - F.col("words"))
        .where((F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("before") + F.col("words")))
        .select(
            F.col("source").alias("s"),
            F.col("draw").alias("cut"),
            F.floor((F.col("budget") - F.col("before")) / F.col("same")).alias("cut_words"),
        )
    )
    return (
        sources.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left")
        .select("source", "source_size", "target", "epochs", "cut", "cut_words")
        .checkpoint()
    )


def are_few(sources: DataFrame) -> bool:
    """Whether a table with one row per source is small enough to broadcast."""
    return sources.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES


def with_plan(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join ``rows`` to the plan of their source; a NULL source counts as equal to NULL."""
    other = sources.withColumnRenamed("source", "_source")
    return rows.join(
        F.broadcast(other) if are_few(sources) else other, F.col("source").eqNullSafe(F.col("_source")), "left"
    ).drop("_source")


def taken_words() -> Column:
    """Words that the mix takes of a document with the columns of :func:`plan`."""
    more = F.when(F.col("draw") < F.col("cut"), F.col("size")).when(F.col("draw") == F.col("cut"), F.col("cut_words"))
    return (F.col("epochs") * F.col("size") + F.coalesce(more, F.lit(0))).cast("bigint")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    checkpoint_root(spark)
    sized = (
        read_table(spark, tables_dir, "documents")
        .select("doc_id", "source", word_count(whole_text()).alias("size"), draw("doc_id", "text").alias("draw"))
        .checkpoint()
    )
    return with_plan(sized, plan(sized)).select(
        "doc_id", "size", F.col("source_size").cast("bigint"), "target", taken_words().alias("taken")
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mixed corpus: ``docs`` with every document repeated or left out as the plan says.

    The document at a source's cut appears once with only its first words. ``n_chars``
    follows the text.
    """
    checkpoint_root(docs.sparkSession)
    drawn = draw("doc_id", "text")
    sized = docs.select("source", word_count(whole_text()).alias("size"), drawn.alias("draw")).checkpoint()
    planned = with_plan(whole_row(docs, "source", drawn.alias("draw")), plan(sized, weights))
    text = F.col("_doc.text")
    whole = F.col("epochs") + F.coalesce((F.col("draw") < F.col("cut")).cast("int"), F.lit(0))
    first_words = F.array_join(
        F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), F.lit(1), F.col("cut_words")), ""
    )
    at_cut = F.coalesce((F.col("draw") == F.col("cut")) & (F.col("cut_words") > 0), F.lit(False))
    copies = F.concat(
        F.array_repeat(text, whole.cast("int")),
        F.when(at_cut, F.array(first_words)).otherwise(F.array().cast("array<string>")),
    )
    mixed = planned.where(text.rlike(WORD)).select("_doc", F.explode(copies).alias("copy"))
    return mixed.select(with_text(docs, F.col("copy")).alias("_doc")).select("_doc.*")
