"""Scans in ranges equal a plain loop, and a key with most of the rows is cut into many ranges."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from starlens.operators import ordered
from starlens.operators.days import best_by_day, block_of, overlapping_pairs
from starlens.plans import active_customers
from starlens.plans.concentration import revenue_concentration
from starlens.plans.costs import fill_missing_costs
from starlens.sources.tables import load_star
from tests.conftest import tables


@pytest.fixture(scope="module")
def rows():
    """(key, at, value) rows, nine in ten of one key, some without a value or a key."""
    rng = random.Random(1)
    keys = ["hot"] * 18 + ["cold", None]
    return [(rng.choice(keys), i, rng.choice([None, None, rng.randint(-9, 9)])) for i in rng.sample(range(9000), 3000)]


def test_last_value_before_each_row(spark, rows):
    df = spark.createDataFrame(rows, "key string, at int, value int").repartition(4)
    found = ordered.with_last_before(df, "key", ["at"], "value", "last", rows_per_range=100)
    last, expected = {}, []
    for key, at, value in sorted(rows, key=lambda r: r[1]):
        expected.append((key, at, value, None if key is None else last.get(key)))
        last[key] = last.get(key) if value is None else value
    # Rows without a key belong to no time line that goes on from one range to the next.
    assert {tuple(r) for r in found.collect() if r.key} == {r for r in expected if r[0]}
    assert found.count() == len(rows)


def test_running_total_and_rank(spark, rows):
    df = spark.createDataFrame(rows, "key string, at int, value int").repartition(4)
    found = ordered.with_running_total(df, [F.desc("at")], "value", "total", "rank", rows_per_range=100)
    total, expected = 0, []
    for rank, (key, at, value) in enumerate(sorted(rows, key=lambda r: -r[1]), 1):
        total += value or 0
        expected.append((key, at, value, rank, total))
    assert [tuple(r) for r in found.select("key", "at", "value", "rank", "total").orderBy("rank").collect()] == expected


def test_a_hot_key_is_cut_into_ranges(spark, rows):
    df = spark.createDataFrame(rows, "key string, at int, value int").repartition(4)
    sizes = [r["count"] for r in ordered.in_ranges(df, ["key", "at"], 100).groupBy(ordered.RANGE).count().collect()]
    assert len(sizes) > 20 and max(sizes) < 400


def test_results_do_not_depend_on_the_ranges(spark):
    star = load_star(spark, tables("odd"))
    for plan in (fill_missing_costs, revenue_concentration):
        whole, cut = plan(star), plan(star, rows_per_range=50)
        assert sorted(map(repr, whole.collect())) == sorted(map(repr, cut.collect()))


def test_spans_of_days_by_brute_force(spark):
    rng = random.Random(2)
    spans = []
    for i in range(300):
        first = rng.randint(-70, 400)
        spans.append((rng.choice("aab"), first, first + rng.choice([-1, 0, 3, 40, 300]), i))
    df = spark.createDataFrame(spans, "key string, first int, last int, id int")
    pairs = overlapping_pairs(df, "key", "first", "last", ["id"]).select("a.id", F.col("b.id").alias("other")).collect()
    valid = [s for s in spans if s[1] <= s[2]]
    expected = [
        (x[3], y[3]) for x in valid for y in valid
        if x[0] == y[0] and (x[1], x[3]) < (y[1], y[3]) and y[1] <= x[2]
    ]
    assert sorted(tuple(p) for p in pairs) == sorted(expected)

    by_block, by_day = best_by_day(df, "key", "first", "last", "id")
    days = spark.range(-80, 720).select(F.col("id").cast("int").alias("day"), F.explode(F.array(F.lit("a"), F.lit("b"))).alias("key"))
    found = (
        days.withColumn("block", block_of(F.col("day")))
        .join(by_block.withColumnRenamed("id", "x"), ["key", "block"], "left")
        .join(by_day.withColumnRenamed("id", "y"), ["key", "day"], "left")
        .select("key", "day", F.greatest("x", "y").alias("best")).collect()
    )
    for key, day, best in found:
        assert best == max((s[3] for s in valid if s[0] == key and s[1] <= day <= s[2]), default=None)


def test_customers_of_any_range_of_days(spark):
    sales = load_star(spark, tables("sf0.01")).sales
    daily = active_customers.daily_customers(sales).cache()
    bought = {}
    for day, customer in sales.select(F.to_date("order_date"), "customer_key").distinct().collect():
        bought.setdefault(day, set()).add(customer)

    def exact(first, last):
        days = [first + timedelta(d) for d in range((last - first).days + 1)]
        return len(set().union(*(bought.get(d, set()) for d in days)) - {None})

    rolling = active_customers.rolling_active_customers(daily).collect()
    first, last = min(bought), max(bought)
    assert sorted(r.last_day for r in rolling) == [first + timedelta(d) for d in range((last - first).days + 1)]
    for day, found in rolling:
        n = exact(max(first, day - timedelta(29)), day)
        assert abs(found - n) <= max(1, 0.05 * n)
    n = exact(date(2022, 2, 3), date(2024, 5, 6))
    assert abs(active_customers.customers_between(daily, date(2022, 2, 3), date(2024, 5, 6)) - n) <= 0.05 * n
    assert active_customers.customers_between(daily, date(1999, 1, 1), date(1999, 1, 2)) == 0


def test_no_sales(spark):
    star = load_star(spark, tables("odd"))
    empty = star.replace(sales=star.sales.limit(0))
    assert active_customers.rolling_active_customers(active_customers.daily_customers(empty.sales)).count() == 0
    assert fill_missing_costs(empty).count() == revenue_concentration(empty).count() == 0
