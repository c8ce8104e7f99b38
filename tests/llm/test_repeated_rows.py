"""Searches over tables that store a row more than once. All rows are made up for the tests."""

import numpy as np

from starlens.llm import prefix_forest


def test_repeated_vectors_take_one_place(spark):
    random = np.random.default_rng(1)
    rows = [(i, [float(x) for x in random.normal(size=8)]) for i in range(60)]
    once = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    more = spark.createDataFrame(rows + rows[:1] * 2 + rows[7:30] * 11, once.schema)
    expected = prefix_forest.nearest_neighbours(once, once.where("vec_id < 3")).collect()
    found = prefix_forest.nearest_neighbours(more, more.where("vec_id < 3")).collect()
    assert len(expected) == 30
    assert {(r.query_id, r["rank"], r.vec_id) for r in found} == {(r.query_id, r["rank"], r.vec_id) for r in expected}
