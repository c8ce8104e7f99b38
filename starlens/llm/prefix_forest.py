"""Approximate nearest neighbours with a forest of sorted hash strings.

Every tree gives each vector a long string of bits, one per random hyperplane, and keeps the strings as a
sorted array. A query descends to the vectors that share the longest prefix with it in each tree, then
ascends in all trees at once, one bit at a time, gathering the vectors under ever shorter prefixes. A vector is
met once for each bit that it shares in each tree; those met most often are the candidates, and are ranked by
their exact Euclidean distance.

The index is split into shards of a bounded number of vectors. Each shard is searched for every query, in
blocks of queries, and the shards' best are merged. All vectors are indexed.

Vectors that are null, zero, or hold a null or non-finite component take no part, nor do vectors of another
length than the query's. Ties go to the smaller id. Equal vectors of different ids are neighbours at distance 0.
Repeated rows of an id count once, both as queries and as neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.llm.tables import corpus_table

NEIGHBOURS = 10
TREES = 96
#: Bits of a hash string.
DEPTH = 32
#: Bits of the shortest prefix that a query ascends to.
SHORTEST = 3
#: Share of a shard's vectors that a query is compared with.
CANDIDATE_SHARE = 0.2
LEAST_CANDIDATES = 200
SHARD_ROWS = 16_000
QUERY_BLOCK = 2_000
#: Queries that descend together.
TOGETHER = 100
QUERY_EVERY = 100


class PrefixForest:
    """The sorted hash strings of one shard of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 0) -> None:
        self.vectors = vectors
        random = np.random.default_rng(seed)
        self.centre = vectors.mean(axis=0)
        self.planes = random.normal(size=(trees, vectors.shape[1], DEPTH))
        strings = [self._strings(vectors, t) for t in range(trees)]
        self.orders = [np.argsort(s, kind="stable") for s in strings]
        self.sorted = [s[o] for s, o in zip(strings, self.orders, strict=True)]

    def _strings(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        bits = (vectors - self.centre) @ self.planes[tree] > 0
        return bits @ (1 << np.arange(DEPTH - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """Positions of the ``wanted`` vectors that share the most bits with each query, or of all."""
        n = len(self.vectors)
        if wanted >= n:
            yield from (np.arange(n) for _ in queries)
            return
        for first in range(0, len(queries), TOGETHER):
            strings = np.array([self._strings(queries[first : first + TOGETHER], t) for t in range(len(self.orders))])
            lengths = range(DEPTH, SHORTEST - 1, -1)
            low, high = np.zeros((2, len(lengths), *strings.shape), dtype=np.int64)
            for i, length in enumerate(lengths):
                rest = DEPTH - length
                prefix = strings >> rest
                for t, keys in enumerate(self.sorted):
                    low[i, t] = np.searchsorted(keys, prefix[t] << rest)
                    high[i, t] = np.searchsorted(keys, (prefix[t] + 1) << rest)
            for q in range(strings.shape[1]):
                # Most ranges of one vector hold the query itself, and the other ones add next to nothing.
                i, t = np.nonzero(high[:, :, q] > low[:, :, q] + 1)
                ranges = zip(t.tolist(), low[i, t, q].tolist(), high[i, t, q].tolist(), strict=True)
                met = [self.orders[tree][a:b] for tree, a, b in ranges]
                times = np.bincount(np.concatenate(met), minlength=n) if met else np.zeros(n)
                yield np.argpartition(-times, wanted - 1)[:wanted]

    def nearest(self, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, share: float) -> list[tuple]:
        """(query id, id, distance) of the ``k`` nearest candidates of each query, the query itself left out."""
        found = []
        wanted = min(len(self.vectors), max(LEAST_CANDIDATES, int(share * len(self.vectors))))
        for q, at in enumerate(self.candidates(queries, wanted)):
            at = at[ids[at] != query_ids[q]]
            distance = np.sqrt(((self.vectors[at] - queries[q]) ** 2).sum(axis=1))
            if len(at) > k:
                near = distance <= np.partition(distance, k - 1)[k - 1]
                at, distance = at[near], distance[near]
            best = np.lexsort((ids[at], distance))[:k]
            found += [(query_ids[q], i, d) for i, d in zip(ids[at[best]], distance[best], strict=True)]
        return found


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, share: float = CANDIDATE_SHARE, seed: int = 0
) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's ``k`` nearest vectors found; both tables have (vec_id, embedding)."""

    def usable(table: DataFrame) -> DataFrame:
        doubles = F.transform("embedding", lambda x: x.cast("double"))
        good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (
            table.select("vec_id", doubles.alias("vector"))
            .where("vec_id IS NOT NULL AND vector IS NOT NULL")
            .where(good & F.exists("vector", lambda x: x != 0))
        )

    indexed, asked = usable(vectors), usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    shards = max(1, -(-indexed.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    shard = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(shards))
    block = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    index_rows = indexed.withColumn("shard", shard).withColumn("block", every(blocks))
    query_rows = asked.withColumn("block", block).withColumn("shard", every(shards))

    def search(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        for n, group in asked.groupby(asked["vector"].map(len)):
            same = index[index["vector"].map(len) == n].drop_duplicates("vec_id").sort_values("vec_id")
            if len(same):
                forest = PrefixForest(np.stack(same["vector"].to_numpy()), seed=seed)
                found += forest.nearest(
                    same["vec_id"].to_numpy(), np.stack(group["vector"].to_numpy()), group["vec_id"].to_numpy(), k, share
                )
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        index_rows.groupBy("shard", "block")
        .cogroup(query_rows.groupBy("shard", "block"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = corpus_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
