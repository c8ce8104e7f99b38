"""Dimension lookups: size checks, de-duplication and bounded lookups."""

from pyspark.sql import functions as F

from starlens.operators.lookup import (
    bounded_broadcast,
    broadcast_if_small,
    dimension_rows,
    has_at_most,
    left_lookup,
    lookup_for_few,
)


def _dim(spark):
    # Made-up dimension: key 2 stored twice as identical copies, key 3 with a NULL attribute.
    return spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "b"), (3, None), (None, "z")], "k bigint, name string"
    )


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_has_at_most_counts_rows(spark):
    dim = _dim(spark)
    assert has_at_most(dim, 5)
    assert not has_at_most(dim, 4)


def test_dimension_rows_deduplicate_and_broadcast_when_small(spark):
    rows = dimension_rows(_dim(spark), "k", ["name"])
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(
        [(1, "a"), (2, "b"), (3, None), (None, "z")], key=repr
    )
    facts = spark.createDataFrame([(2, 10.0), (4, 1.0), (None, 2.0)], "k bigint, amount double")
    joined = left_lookup(facts, rows, "k")
    assert "BroadcastHashJoin" in _plan(joined)
    got = sorted(map(tuple, joined.collect()), key=repr)
    assert got == sorted([(2, 10.0, "b"), (4, 1.0, None), (None, 2.0, None)], key=repr)


def test_large_dimensions_are_partitioned_not_broadcast(spark):
    rows = dimension_rows(_dim(spark), "k", ["name"], max_broadcast_rows=2)
    facts = spark.createDataFrame([(2, 10.0)], "k bigint, amount double")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(facts.join(rows, "k", "left"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" not in plan
    assert "SortMergeJoin" in plan


def test_bounded_helpers(spark):
    dim = _dim(spark)
    assert "ResolvedHint" in str(bounded_broadcast(dim, 10)._jdf.queryExecution().analyzed())
    assert "ResolvedHint" not in str(bounded_broadcast(dim, 1)._jdf.queryExecution().analyzed())
    derived = dim.select("k")
    assert "ResolvedHint" in str(broadcast_if_small(derived, dim, 10)._jdf.queryExecution().analyzed())


def test_lookup_for_few_matches_a_plain_left_join(spark):
    dim = _dim(spark)
    rows = spark.createDataFrame([(2, "x"), (3, "y"), (9, "w"), (None, "v")], "k bigint, tag string")
    got = sorted(map(tuple, lookup_for_few(rows, dim, "k", ["name"]).collect()), key=repr)
    want = sorted(map(tuple, rows.join(dim.distinct(), "k", "left").collect()), key=repr)
    assert got == want
    assert len(got) == 4
    assert all(r[0] is not None or r[2] is None for r in got)
    assert rows.where(F.col("k").isNull()).count() == 1
