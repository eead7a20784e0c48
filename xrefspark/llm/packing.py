"""Best-fit packing of token sequences, planned on the histogram of lengths.

Documents are turned into tokens and cut into pieces of at most CAPACITY tokens. Which
pieces share a sequence depends on their lengths alone, so the planning works on how
many pieces there are of each length: best fit, longest first, for whole groups of
equal sequences at a time. The histogram has at most CAPACITY rows and the plan a few
times as many, however many documents there are. Each piece then takes the slot of its
rank among the pieces of its length. Ranks are counted per stored partition and shifted
by the counts of the partitions before, so a length that most pieces share is not
gathered in one task.

Defined results: a NULL or empty text is one piece that holds only the end mark; repeated
rows are packed each; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xrefspark.llm.documents import LOWER, read_table
from xrefspark.session import checkpoint_root, run_folder

CAPACITY = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
#: Documents that a task turns into pieces and hands on at a time.
DOCS_AT_ONCE = 1000
#: Bytes of the mark that ends every document: ID 0.
END = bytes(4)

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
SLOTS = ("length", "first_rank", "last_rank", "sequence", "per_sequence", "base")


class WordTokens:
    """Token IDs of a text as little-endian 32-bit numbers, from a cache of its words.

    The tokenizer drops white space and never joins across it, so a text's tokens are
    those of its words. New words made of letters are encoded many at a time, with
    trailing punctuation apart; anything else goes to the tokenizer as it is.
    """

    MAX_WORDS = 400_000
    PUNCTUATION = b".,;:!?|#%$&*)"

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.last = {i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")}
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: str) -> bytes:
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        return b"".join(i.to_bytes(4, "little") for i in encoded.ids)

    def _learn_letters(self, words: list[bytes]) -> None:
        ids = self.tokenizer.encode_batch_fast([b"\n".join(words).decode()], add_special_tokens=False)[0].ids
        found, word = [], []
        for i in ids:
            word.append(i.to_bytes(4, "little"))
            if i in self.last:
                found.append(b"".join(word))
                word = []
        if len(found) != len(words):  # lower-casing has made something else of a letter
            found = [self.encode(w.decode()) for w in words]
        self.known.update(zip(words, found))

    def learn(self, words: Iterable[bytes]) -> None:
        new = {w for w in words if w not in self.known}
        if len(self.known) + len(new) > self.MAX_WORDS:
            self.known.clear()
            new = set(words)
        letters, tails = set(), []
        for word in new:
            core = word.rstrip(self.PUNCTUATION)
            if core.decode().isalpha():
                if core not in self.known:
                    letters.add(core)
                if core != word:
                    tails.append((word, core, word[len(core) :]))
            else:
                self.known[word] = self.encode(word.decode())
        if letters:
            self._learn_letters(list(letters))
        for word, core, tail in tails:
            if tail not in self.known:
                self.known[tail] = self.encode(tail.decode())
            self.known[word] = self.known[core] + self.known[tail]

    def texts(self, texts: list[str | None]) -> Iterator[bytes]:
        """IDs of each text, a few texts at a time."""
        for at in range(0, len(texts), 64):
            group = [(t or "") for t in texts[at : at + 64]]
            # A special token's name in a text is matched before lower-casing.
            words = [None if "<|" in t else t.encode().translate(LOWER).split() for t in group]
            self.learn([w for ws in words if ws for w in set(ws)])
            for text, ws in zip(group, words):
                yield self.encode(text) if ws is None else b"".join(map(self.known.__getitem__, ws))


@lru_cache(maxsize=1)
def _tokens(tokenizer_json: str) -> WordTokens:
    """One tokenizer for all tasks that a Python worker runs; each task forgets its words."""
    return WordTokens(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document (doc_id, piece, start, length, ids).

    ``tokenizer_file`` is read on the Spark driver and sent to the tasks (under 2 MB).
    Python workers live on through later jobs, so a task leaves no words behind in them.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(docs: pa.RecordBatch, tokens: WordTokens, size: int) -> pa.RecordBatch:
        doc_ids, rows = docs.column("doc_id").to_pylist(), []
        for doc_id, ids in zip(doc_ids, tokens.texts(docs.column("text").to_pylist())):
            ids += END
            rows += [
                (doc_id, i, at // 4, min(size, len(ids) - at) // 4, ids[at : at + size])
                for i, at in enumerate(range(0, len(ids), size))
            ]
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "piece", "start", "length", "ids"]
        )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens, size = _tokens(content.value), 4 * capacity
        try:
            for batch in batches:
                for first in range(0, batch.num_rows, DOCS_AT_ONCE):
                    yield cut(batch.slice(first, DOCS_AT_ONCE), tokens, size)
        finally:
            tokens.known.clear()

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


def plan_slots(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, over counts of lengths; rows of SLOTS.

    ``open_`` holds, by room left, runs of consecutive sequences (first, how many) that
    are equally full. An item goes to the sequence with the least room that takes it, and
    so do the items of the same length after it while they fit: a sequence with room r
    takes r // length of them. So a whole run is filled in one step.
    """
    slots, open_, opened = [], {}, 0
    for length in sorted(histogram, reverse=True):
        placed, count = 0, histogram[length]
        while placed < count:
            left = count - placed
            room = min((r for r in open_ if r >= length), default=None)
            if room is None:
                room, per = capacity, capacity // length
                first, run = opened, -(-left // per)
                opened += run
            else:
                first, run = open_[room].pop()
                per = room // length
                if not open_[room]:
                    del open_[room]
            full = min(run, left // per)
            for start, n, each in ((first, full, per), (first + full, min(1, run - full), left - full * per)):
                if n and each > 0:
                    slots.append((length, placed, placed + n * each - 1, start, each, capacity - room))
                    placed += n * each
                    if room - each * length:
                        open_.setdefault(room - each * length, []).append((start, n))
                    full = max(full, start + n - first)
            if full < run:
                open_.setdefault(room, []).append((first + full, run - full))
    return slots


def slot_table(spark: SparkSession, slots: list[tuple[int, ...]]) -> DataFrame:
    """The plan as a table. From Arrow columns, as a list of rows would start Python workers on the executors."""
    columns = list(zip(*slots)) or [()] * len(SLOTS)
    return spark.createDataFrame(pa.table([pa.array(c, pa.int64()) for c in columns], SLOTS))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``."""
    spark = pieces.sparkSession
    checkpoint_root(spark)
    # Compressed, as token IDs take several times the room in a checkpoint.
    path = run_folder(spark, "pieces")
    pieces.withColumn("_part", F.spark_partition_id()).write.parquet(path, compression="zstd")
    stored = spark.read.parquet(path)
    counts = stored.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = slot_table(spark, plan_slots(histogram, capacity))
    before = counts.select(
        "length", "_part", (F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")).alias("_before")
    )
    in_part = Window.partitionBy("length", "_part").orderBy(*[c for c in pieces.columns if c in ("doc_id", "piece")] or ["length"])
    ranked = (
        stored.withColumn("_rank", F.row_number().over(in_part) - 1)
        .join(before, ["length", "_part"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    )
    step = F.col("_rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(slots.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("first_rank"), F.col("last_rank")))
        .withColumn("sequence_id", F.col("sequence") + F.floor(step / F.col("per_sequence")))
        .withColumn("offset", F.col("base") + step % F.col("per_sequence") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document stands in training sequences of CAPACITY tokens.

    The IDs are given as their checksum, to compare runs by; ``pack_texts`` returns them.
    """
    packed = pack_texts(read_table(spark, tables_dir, "documents"), tokenizer_dir)
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``: every piece with its token IDs and its place.

    ``ids`` holds little-endian 32-bit numbers. The pieces of one ``sequence_id``, joined
    by ``offset``, are a training sequence.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(token_pieces(docs, path))
