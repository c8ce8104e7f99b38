"""Recall of the nearest-vector search on the stored embeddings, against brute force."""

import numpy as np

from starlens.llm import prefix_forest
from tests.conftest import tables


def test_recall_on_stored_embeddings(spark):
    table = spark.read.parquet(f"{tables('sf0.1')}/embeddings.parquet")
    rows = table.select("vec_id", "embedding").where("embedding IS NOT NULL").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=float)
    found = {}
    for r in prefix_forest.nearest_neighbours(table, table.where("vec_id % 10 = 0")).collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query, near in found.items():
        distance = ((vectors - vectors[ids == query][0]) ** 2).sum(axis=1)
        distance[ids == query] = np.inf
        hits += len(set(ids[np.argsort(distance)[:10]]) & set(near))
    assert len(found) >= 150
    assert hits / (10 * len(found)) >= 0.93
    assert prefix_forest.CANDIDATE_SHARE <= 0.2
