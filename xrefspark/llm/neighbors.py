"""Approximate nearest neighbours by collision counting on single projections.

Vectors are dealt to blocks, and each block keeps one sorted array per random
projection. A query looks at a window around its own projection in every array. Where
too little is found, the windows grow in steps, which has the effect of hashing again
with wider buckets. A vector that falls into the windows of enough arrays is verified by
its exact distance. The search in a block ends when the windows are as wide as the
distance of its k-th neighbour, for by then a closer vector would have collided.

Every block answers every group of queries, so memory is bounded by the sizes of both;
the nearest of all blocks are merged by a window per query.

Defined results: vectors that are NULL, zero or hold a NULL or non-finite component take
no part, nor do rows without an ID; vectors of different length are never compared; rows
that repeat an ID count once, with the nearest of their vectors (as a query, the
smallest); ties go to the smaller ID; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xrefspark.llm.documents import read_table
from xrefspark.session import checkpoint_root

NEAREST = 10
QUERY_STEP = 100
PROJECTIONS = 24
#: Projections whose windows must hold a vector before it is verified.
COLLISIONS = 12
#: Growth of the windows from one step to the next.
GROWTH = 1.5
BLOCK_VECTORS = 20_000
GROUP_QUERIES = 2_000
SEED = 11


def usable(vector: str = "embedding"):
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Rows (query, vector, distance): the ``k`` nearest that each query finds in a block."""
    n, dim = vectors.shape
    directions = np.random.default_rng(SEED).normal(size=(dim, PROJECTIONS))
    projected, centres = vectors @ directions, queries @ directions
    order = np.argsort(projected, axis=0, kind="stable")
    arrays = np.take_along_axis(projected, order, axis=0)
    # Start where a window holds about k vectors of the middle of the first array.
    spread = np.subtract(*np.quantile(arrays, [0.75, 0.25], axis=0)).mean()
    start = max(spread * k / n, np.abs(projected).max() * 1e-6, 1e-12)
    found = []
    for query_id, query, centre in zip(query_ids, queries, centres):
        half, verified = start, np.zeros(n, bool)
        near_ids, near = np.array([], np.int64), np.array([])
        while True:
            low = [np.searchsorted(arrays[:, p], centre[p] - half, "left") for p in range(PROJECTIONS)]
            high = [np.searchsorted(arrays[:, p], centre[p] + half, "right") for p in range(PROJECTIONS)]
            inside = np.concatenate([order[a:b, p] for p, (a, b) in enumerate(zip(low, high))])
            new = np.flatnonzero((np.bincount(inside, minlength=n) >= COLLISIONS) & ~verified)
            verified[new] = True
            new = new[ids[new] != query_id]
            near_ids = np.concatenate([near_ids, ids[new]])
            near = np.concatenate([near, np.sqrt(((vectors[new] - query) ** 2).sum(axis=1))])
            if len(near):
                best = np.lexsort((near_ids, near))
                best = best[np.sort(np.unique(near_ids[best], return_index=True)[1])][:k]
                near_ids, near = near_ids[best], near[best]
            if len(inside) == n * PROJECTIONS or len(near) == k and half >= near[-1]:
                break
            half *= GROWTH
        found.append((np.full(len(near), query_id), near_ids, near))
    return [np.concatenate(c) for c in zip(*found)]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest ``vectors`` of each of the ``queries``.

    Both have (vec_id, embedding); ``score`` is the Euclidean distance.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.where(usable() & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    queries = queries.where(usable() & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    n_blocks = vectors.count() // BLOCK_VECTORS + 1
    n_groups = queries.count() // GROUP_QUERIES + 1

    def dealt(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def copied(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys = ["dim", "block", "group"]
    left = vectors.withColumn("dim", F.size("embedding")).withColumn("block", dealt(n_blocks))
    right = queries.withColumn("dim", F.size("embedding")).withColumn("group", dealt(n_groups))
    left, right = left.withColumn("group", copied(n_groups)), right.withColumn("block", copied(n_blocks))

    def search(block: pa.Table, group: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not block.num_rows or not group.num_rows:
            return empty

        def matrix(t: pa.Table) -> np.ndarray:
            flat = t.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return flat.astype(np.float64).reshape(t.num_rows, -1)

        found = search_block(
            block.column("vec_id").to_numpy(), matrix(block), group.column("vec_id").to_numpy(), matrix(group), k
        )
        return pa.table(dict(zip(empty.column_names, found)))

    found = (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    by_distance = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(by_distance))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest neighbours of every hundredth vector, to audit how alike the embedded texts are."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").cast("bigint"), "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
