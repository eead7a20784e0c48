"""Quality classifier: ridge regression on random Fourier features, with calibrated scores.

A text is described by a few statistics (lengths, kinds of characters, repetition). A
random cosine projection of them approximates a Gaussian kernel, so a linear fit draws
curved borders. The fit needs only sums over the labelled rows: each partition adds up
its share of the normal equations, a small matrix whatever the number of rows, and the
Spark driver solves their total. Isotonic regression on labelled rows that the fit has
not seen turns the raw values into probabilities.

Defined results: a NULL text counts as empty, and an empty text has statistics of zero
and is scored like any other; a document labelled several times has the mean label;
repeated rows get equal scores; without any label every score is 0.5, which rejects
nothing; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xrefspark.llm.documents import crc32_of_id, read_table, whole_text
from xrefspark.session import checkpoint_root

#: Random features; the normal equations have this many rows and columns.
FEATURES = 128
#: Width of the Gaussian kernel in standard deviations of the statistics.
WIDTH = 4.0
RIDGE = 1e-3
#: Partitions that add up the labelled rows, so as many small matrices reach the driver.
SUM_PARTITIONS = 64
CALIBRATION_BINS = 1000
SEED = 7

_BYTE = np.arange(256)
#: Kinds of bytes that are counted: capitals, other letters, digits, line ends, symbols, full stops and commas, marks.
_KINDS = np.stack(
    [
        (_BYTE >= 65) & (_BYTE <= 90),
        ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128),
        (_BYTE >= 48) & (_BYTE <= 57),
        _BYTE == 10,
        np.isin(_BYTE, list(b"#*$%&|<>{}=+_~^\\")),
        np.isin(_BYTE, list(b".,")),
        np.isin(_BYTE, list(b"!?")),
    ],
    axis=1,
).astype(float)
N_STATISTICS = 5 + _KINDS.shape[1]


def statistics(text: str | None) -> list[float]:
    """What the classifier knows of a text."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * N_STATISTICS
    n = len(words)
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KINDS
    lines = [x for x in data.split(b"\n") if x]
    return [
        math.log1p(n),
        math.log(len(data) / n),
        len(set(words)) / n * math.log1p(n),
        len(set(zip(words, words[1:]))) / n,
        len(set(lines)) / len(lines),
        *np.log1p(kinds / n * 4).tolist(),
    ]


class Model(NamedTuple):
    """A fitted classifier; a few kilobytes that travel with each task."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    score: np.ndarray

    def project(self, stats: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(SEED)
        directions = random.normal(0, 1 / WIDTH, (N_STATISTICS, FEATURES - 1))
        shifts = random.uniform(0, 2 * np.pi, FEATURES - 1)
        waves = np.cos((stats - self.mean) / self.scale @ directions + shifts) * math.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def scores(self, stats: np.ndarray) -> np.ndarray:
        if not len(self.weights) or not len(stats):
            return np.full(len(stats), 0.5)
        return np.interp(self.project(stats) @ self.weights, self.raw, self.score)


def isotonic(value: np.ndarray, mean: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: points (value, never falling mean) for interpolation."""
    blocks: list[list[float]] = []
    for v, m, w in sorted(zip(value, mean, weight)):
        blocks.append([v * w, m * w, w])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    x, y, w = np.array(blocks).T
    return x / w, y / w


def text_statistics() -> Column:
    @F.pandas_udf("array<double>")
    def described(text: pd.Series) -> pd.Series:
        return text.map(statistics)

    return described(whole_text())


def fit(described: DataFrame, labels: DataFrame) -> Model:
    """Fit on the rows of ``described`` (doc_id, stats) that ``labels`` (doc_id, quality) marks."""
    spark = described.sparkSession
    checkpoint_root(spark)
    marked = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    rows = (
        described.join(marked.groupBy("doc_id").agg(F.avg("quality").alias("label")), "doc_id")
        .select("stats", "label", (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("held_back"))
        .checkpoint()
    )
    empty = Model(*[np.array([])] * 5)
    fitted = rows.where(~F.col("held_back"))
    moments = fitted.select(
        *[f(F.get("stats", i)) for i in range(N_STATISTICS) for f in (F.avg, F.stddev_pop)]
    ).first()
    if moments[0] is None:
        return empty
    mean, scale = np.array(moments, float).reshape(-1, 2).T
    model = empty._replace(mean=mean, scale=np.maximum(scale, 1e-6))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, FEATURES + 1))
        for batch in batches:
            if batch.num_rows:
                stats = np.array(batch.column("stats").to_pylist())
                z = model.project(stats)
                total += z.T @ np.column_stack([z, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    parts = fitted.select("stats", "label").coalesce(SUM_PARTITIONS).mapInArrow(sums, "sums binary").collect()
    total = sum(np.frombuffer(p["sums"]).reshape(FEATURES, FEATURES + 1) for p in parts)
    n = total[-1, -2]
    model = model._replace(weights=np.linalg.solve(total[:, :-1] + RIDGE * n * np.eye(FEATURES) / FEATURES, total[:, -1]))

    @F.pandas_udf("double")
    def raw(stats: pd.Series) -> pd.Series:
        return pd.Series(model.project(np.array(stats.tolist())) @ model.weights)

    bins = (
        rows.where("held_back")
        .select(raw("stats").alias("raw"), "label")
        .groupBy(F.round(F.least(F.greatest("raw", F.lit(-1.0)), F.lit(2.0)) * (CALIBRATION_BINS / 3)))
        .agg(F.avg("raw").alias("raw"), F.avg("label").alias("label"), F.count(F.lit(1)).alias("n"))
        .toPandas()
    )
    if bins.empty:
        return model._replace(raw=np.array([0.0, 1.0]), score=np.array([0.0, 1.0]))
    x, y = isotonic(bins["raw"].to_numpy(), bins["label"].to_numpy(), bins["n"].to_numpy())
    return model._replace(raw=x, score=np.clip(y, 0, 1))


def score(model: Model, stats: Column) -> Column:
    @F.pandas_udf("double")
    def scored(values: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array(values.tolist())))

    return scored(stats)


def _held_out() -> Column:
    return F.pmod(crc32_of_id(), F.lit(3)) == 1


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out to measure the scores."""
    checkpoint_root(spark)
    described = read_table(spark, tables_dir, "documents").select("doc_id", text_statistics().alias("stats")).checkpoint()
    model = fit(described, read_table(spark, tables_dir, "labels").where(~_held_out()))
    return described.select(
        "doc_id", _held_out().alias("held_out"), score(model, F.col("stats")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier, fitted on all ``labels``, doesn't reject."""
    model = fit(docs.select("doc_id", text_statistics().alias("stats")), labels)
    return docs.where(score(model, text_statistics()) >= 0.5)
