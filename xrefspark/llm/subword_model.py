"""Language-model scores from the lattice of all subword segmentations.

The pieces of an existing subword vocabulary get unigram scores from the training texts.
A word's probability is the sum over all ways to build it from pieces, computed by a
forward recursion in log space over the pieces that an automaton finds in it. Pieces
don't cross words, so a text's marginal probability is the product over its words and
the end mark, and each distinct word is computed once.

Documents meet the word table in two ways. Words that make up at least one in
FREQUENT_SHARE of all tokens are sent to every task: there can't be more than
FREQUENT_SHARE of them, and they cover most tokens. All other words are joined by hash.

Defined results: a NULL or empty text consists of the end mark alone; characters that no
piece holds are spelled by byte pieces, so every text has a score; repeated rows are each
scored; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xrefspark.llm.documents import LOWER, crc32_of_id, read_table
from xrefspark.session import checkpoint_root

VOCABULARY_FILE = "piece_bpe_32k.model"
FREQUENT_SHARE = 500_000
#: Longer words always take the join, which bounds the bytes of the frequent ones.
FREQUENT_BYTES = 64
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 300_000
HASH_SEED = 42
WORD_START = "▁"

COUNTS = "word string, trained bigint, used bigint"
VALUES = "word string, trained bigint, log_count double, log_probability double"
DOCUMENTS = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "log_count double, log_probability double, rare array<bigint>"
)


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every lower-cased word: in training texts, and in all."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained, other = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            words = list(trained.keys() | other.keys())
            a = np.fromiter((trained[w] for w in words), np.int64, len(words))
            b = np.fromiter((other[w] for w in words), np.int64, len(words))
            trained.clear()
            other.clear()
            text = pa.array(words, pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([text, pa.array(a), pa.array(a + b)], ["word", "trained", "used"])

        for batch in batches:
            for text, held_out in zip(batch.column("text"), batch.column("held_out").to_pylist()):
                words = (text.as_py() or "").encode().translate(LOWER).split()
                (other if held_out else trained).update(words)
                if len(trained) + len(other) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    return (
        docs.select("text", "held_out")
        .mapInArrow(rows, COUNTS)
        .groupBy("word")
        .agg(F.sum("trained").alias("trained"), F.sum("used").alias("used"))
    )


@lru_cache(maxsize=1)
def _pieces(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def count_pieces(words: DataFrame, model: bytes) -> np.ndarray:
    """How often each piece of the vocabulary occurs in the training texts.

    One row per piece at most reaches the Spark driver.
    """
    size = _pieces(model).get_piece_size()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                ids = _pieces(model).encode(batch.column("word").to_pylist(), num_threads=1)
                weights = np.repeat(batch.column("trained").to_numpy(), [len(x) for x in ids])
                counts += np.bincount(np.concatenate(ids).astype(np.int64), weights, size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["piece", "n"])

    total = np.zeros(size)
    counted = words.where("trained > 0").select("word", "trained").mapInArrow(rows, "piece bigint, n double")
    for row in counted.groupBy("piece").agg(F.sum("n").alias("n")).collect():
        total[row["piece"]] = row["n"]
    return total


class Lattice:
    """Marginal log10 probabilities of words under unigram scores of subword pieces."""

    def __init__(self, model: bytes, counts: np.ndarray, n_ends: int):
        import ahocorasick

        pieces = _pieces(model)
        total = math.log(counts.sum() + n_ends + 0.5 * (len(counts) + 1))
        self.end = math.log10(n_ends + 0.5) - total / math.log(10)
        self.automaton, self.bytes, self.single = ahocorasick.Automaton(), {}, set()
        for i, count in enumerate(counts):
            score, piece = math.log(count + 0.5) - total, pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.bytes[int(piece[3:-1], 16)] = score
            elif not pieces.is_control(i) and not pieces.is_unknown(i):
                self.automaton.add_word(piece, (len(piece), score))
                if len(piece) == 1:
                    self.single.add(piece)
        self.automaton.make_automaton()

    def log10(self, word: str) -> float:
        """The forward recursion: ``alpha[i]`` sums up all ways to build the first i characters."""
        text = WORD_START + word
        spelled = {i: sum(self.bytes[b] for b in c.encode()) for i, c in enumerate(text) if c not in self.single}
        alpha = [-math.inf] * (len(text) + 1)
        alpha[0], done = 0.0, 0
        for end, (length, score) in self.automaton.iter(text):
            if spelled:
                for i in range(done, end + 1):
                    if i in spelled:
                        alpha[i + 1] = alpha[i] + spelled.pop(i)
                done = end + 1
            a, b = alpha[end + 1], alpha[end + 1 - length] + score
            if b > a:
                a, b = b, a
            alpha[end + 1] = a + math.log1p(math.exp(b - a)) if b > -math.inf else a
        for i in sorted(spelled):
            alpha[i + 1] = alpha[i] + spelled[i]
        return alpha[-1] / math.log(10)


def word_values(words: DataFrame, lattice_of) -> DataFrame:
    """Add to each word what it adds to a text's scores; ``lattice_of`` makes the lattice in a task."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log10 = lattice_of().log10
        for batch in batches:
            trained = batch.column("trained")
            columns = [
                batch.column("word"),
                trained,
                pa.array(np.log10(trained.to_numpy() + 1.0)),
                pa.array(list(map(log10, batch.column("word").to_pylist())), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["word", "trained", "log_count", "log_probability"])

    return words.select("word", "trained").mapInArrow(rows, VALUES)


def _add_frequent(docs: DataFrame, frequent) -> DataFrame:
    """Sums over each document's frequent words, and the hashes of its other words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        places, values = frequent.value
        hashed, last = partial(xxh64_intdigest, seed=HASH_SEED), len(places)
        for batch in batches:
            sums, rare = [], []
            for text in batch.column("text"):
                words = (text.as_py() or "").encode().translate(LOWER).split()
                at = np.fromiter((places.get(w, last) for w in words), np.int64, len(words))
                sums.append((len(words) + 1, *values[at].sum(axis=0)))
                others = np.flatnonzero(at == last)
                rare.append(np.fromiter((hashed(words[i]) for i in others), np.uint64, len(others)).view(np.int64))
            n, known, log_count, log_probability = np.array(sums).reshape(-1, 4).T
            offsets = np.cumsum([0, *map(len, rare)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    pa.array(n.astype(np.int64)),
                    pa.array(known.astype(np.int64)),
                    pa.array(log_count),
                    pa.array(log_probability),
                    pa.ListArray.from_arrays(offsets, np.concatenate([np.array([], np.int64), *rare])),
                ],
                [c.split()[0] for c in DOCUMENTS.split(", ")],
            )

    return docs.select("doc_id", "held_out", "text").mapInArrow(rows, DOCUMENTS)


def score(docs: DataFrame, held_out: Column, vocabulary_file: str) -> DataFrame:
    """Scores of all ``docs`` (doc_id, text) by a model of those that are not ``held_out``.

    ``base_score`` is the log10 probability under word counts with one added to each,
    ``score`` the marginal log10 probability of the lattice.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), held_out.alias("held_out"))
    words = count_words(docs).checkpoint()
    n_trained, n_distinct, n_used = words.agg(
        F.sum("trained"), F.count_if(F.col("trained") > 0), F.sum("used")
    ).first()
    n_ends = docs.where(~F.col("held_out")).count()
    n_trained, n_distinct = (n_trained or 0) + n_ends, n_distinct + (n_ends > 0)
    with open(vocabulary_file, "rb") as file:
        model = file.read()
    counts = count_pieces(words, model)
    shared = spark.sparkContext.broadcast((model, counts, n_ends))

    def lattice_of() -> Lattice:
        return Lattice(*shared.value)

    is_frequent = (F.col("used") * FREQUENT_SHARE >= (n_used or 0)) & (F.octet_length("word") <= FREQUENT_BYTES)
    frequent = word_values(words.where(is_frequent), lattice_of).toArrow()
    places = {w.encode(): i for i, w in enumerate(frequent.column("word").to_pylist())}
    known = frequent.column("trained").to_numpy() > 0
    values = np.column_stack([known, frequent.column("log_count"), frequent.column("log_probability")])
    sent = spark.sparkContext.broadcast((places, np.vstack([values.reshape(-1, 3), np.zeros((1, 3))])))

    summed = _add_frequent(docs, sent).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rest = word_values(words.where(~is_frequent), lattice_of).select(
        F.xxhash64("word").alias("hash"),
        (F.col("trained") > 0).cast("int").alias("known"),
        F.col("log_count").alias("count_"),
        F.col("log_probability").alias("probability_"),
    )
    added = (
        summed.select("row", F.explode("rare").alias("hash"))
        .join(rest, "hash")
        .groupBy("row")
        .agg(*[F.sum(c).alias(c) for c in ("known", "count_", "probability_")])
    )
    end = Lattice(model, counts, n_ends).end

    def total(column: str, more: str) -> Column:
        return F.col(column) + F.coalesce(F.col(more), F.lit(0))

    return summed.join(added, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (total("n_known", "known") + int(n_ends > 0)).cast("bigint").alias("n_known"),
        F.lit(n_trained).cast("bigint").alias("train_tokens"),
        (
            total("log_count", "count_")
            + math.log10(n_ends + 1)
            - F.col("n_tokens") * math.log10(n_trained + n_distinct + 1)
        ).alias("base_score"),
        (total("log_probability", "probability_") + end).alias("score"),
    )


def text_scores(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How probable every document is as a text; a seventh is held out to measure the model."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return score(read_table(spark, tables_dir, "documents"), F.pmod(crc32_of_id(), F.lit(7)) == 2, path)
