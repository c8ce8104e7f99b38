"""Predictions about customers, tested against simple rivals on the latest 90 days of sales."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starlens.ml.recommendations import product_recommendations
from starlens.ml.returning import returning_customer_scores
from starlens.sources.tables import StarTables, load_star
from tests.conftest import tables


def order_share(pairs):
    """Share of (returned, stayed away) pairs in which the first has the higher value; ties count half."""
    ranked, below, wins = defaultdict(lambda: [0, 0]), 0, 0.0
    for value, returned in pairs:
        ranked[value][returned] += 1
    for _, (away, back) in sorted(ranked.items()):
        wins += back * (below + away / 2)
        below += away
    return wins / max(below * sum(b for _, b in ranked.values()), 1)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_returning_customers(spark, scale):
    star = load_star(spark, tables(scale))
    rows = star.sales.where("customer_key IS NOT NULL").select("customer_key", "sales_order_number", "order_date").collect()
    last = max(r[0] for r in star.sales.select("order_date").collect()).date()
    cutoff = last - timedelta(days=90)
    orders, back = defaultdict(set), set()
    for key, order, at in rows:
        if at.date() <= cutoff:
            orders[key].add(order)
        else:
            back.add(key)
    found = returning_customer_scores(star).collect()
    test = {r.customer_key: r for r in found if r.run == "test"}
    assert test.keys() == orders.keys() and all(r.returned == (k in back) for k, r in test.items())
    assert sorted(r.customer_key for r in found if r.run == "next") == sorted({r[0] for r in rows})
    assert all(0 <= r.return_probability <= 1 for r in found)
    rival = order_share((len(orders[k]), k in back) for k in test)
    assert order_share((r.return_probability, r.returned) for r in test.values()) >= rival - 0.02
    assert sum(r.return_probability - r.returned for r in test.values()) / len(test) == pytest.approx(0, abs=0.1)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_recommended_products(spark, scale):
    star = load_star(spark, tables(scale))
    product = {r[0]: r[1] for r in star.product.select("product_key", "product_alternate_key").collect()}
    last = max(r[0] for r in star.sales.select("order_date").collect()).date()
    before, during = defaultdict(set), defaultdict(set)
    for key, bought, at in star.sales.select("customer_key", "product_key", "order_date").collect():
        if key is not None and bought in product:
            (before if at.date() <= last - timedelta(days=90) else during)[key].add(product[bought])
    found = defaultdict(dict)
    for r in product_recommendations(star).collect():
        assert r["rank"] not in found[r.run, r.customer_key]
        found[r.run, r.customer_key][r["rank"]] = r.product_alternate_key
    buyers = Counter(p for own in before.values() for p in own)
    popular = sorted(set(product.values()), key=lambda p: (-buyers[p], p))
    hits = rival = 0
    for run, customers in (("test", before.keys()), ("next", before.keys() | during.keys())):
        assert {k for r, k in found if r == run} == customers
        for key in customers:
            own = before[key] if run == "test" else before.get(key, set()) | during.get(key, set())
            chosen = found[run, key]
            assert sorted(chosen) == list(range(1, 11)) and len(set(chosen.values())) == 10
            assert not own & set(chosen.values())
            if run == "test" and key in during:
                hits += len(during[key] & set(chosen.values()))
                rival += len(during[key] & set([p for p in popular if p not in own][:10]))
    print(scale, "hits", hits, "of the popular products", rival)
    assert hits >= 0.8 * rival


def test_returning_customers_after_an_observed_read(spark):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("n")).count()
    day = lambda n: datetime(2020, 1, 1) + timedelta(days=n)
    sales = [(k, f"SO{k}-{n}", day(n)) for k in range(1, 9) for n in range(0, 400, 20 * k)]
    star = StarTables(sales=spark.createDataFrame(sales, "customer_key long, sales_order_number string, order_date timestamp"))
    found = returning_customer_scores(star).collect()
    assert sorted({r.customer_key for r in found if r.run == "next"}) == list(range(1, 9))
    assert all(0 <= r.return_probability <= 1 for r in found)


def test_no_sales_no_predictions(spark):
    star = load_star(spark, tables("sf0.001"))
    star = star.replace(sales=star.sales.limit(0))
    assert returning_customer_scores(star).isEmpty()
    assert product_recommendations(star).isEmpty()
