"""Forecasts have no exact answer: they are tested against simple rivals and for using no later rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starlens.ml.next_purchase import next_purchase_category
from starlens.plans.forecast import monthly_sales_forecast
from starlens.sources.tables import load_star
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_sales_forecast_beats_repeating_last_year(spark, scale):
    star = load_star(spark, tables(scale))
    rows = monthly_sales_forecast(star).collect()
    by_group = Counter(r.sales_territory_group for r in rows)
    assert set(by_group.values()) == {24} and all(r.forecast_sales is not None for r in rows)
    groups = star.territory.select("sales_territory_key", "sales_territory_group")
    sales = {
        (r[0], r[1], r[2]): r[3] or 0.0
        for r in star.sales.join(groups, "sales_territory_key", "left")
        .groupBy("sales_territory_group", F.year("order_date"), F.month("order_date")).agg(F.sum("sales_amount"))
        .collect()
    }
    backtest = [r for r in rows if r.actual_sales is not None]
    assert len(backtest) == 12 * len(by_group)
    error = repeat = 0.0
    for r in backtest:
        group, year, month = r.sales_territory_group, r.month.year, r.month.month
        assert r.actual_sales == pytest.approx(sales.get((group, year, month), 0.0))
        error += abs(r.actual_sales - r.forecast_sales)
        repeat += abs(r.actual_sales - sales.get((group, year - 1, month), 0.0))
    assert error <= repeat


def test_backtest_ignores_the_sales_it_predicts(spark):
    star = load_star(spark, tables("sf0.001"))
    last = star.sales.agg(F.max("order_date")).first()[0]
    late = F.col("order_date") >= F.lit(last.replace(year=last.year - 1, day=1, hour=0, minute=0, second=0)) + F.expr(
        "interval 1 month"
    )
    changed = star.replace(sales=star.sales.withColumn(
        "sales_amount", F.when(late, F.col("sales_amount") * 7 + 1).otherwise(F.col("sales_amount"))
    ))

    def backtest(tables_):
        rows = monthly_sales_forecast(tables_).where("actual_sales IS NOT NULL").collect()
        return [(r.sales_territory_group, r.month, r.forecast_sales) for r in rows]

    assert backtest(star) == backtest(changed)


def test_forecast_of_no_sales_is_empty(spark):
    star = load_star(spark, tables("sf0.001"))
    assert monthly_sales_forecast(star.replace(sales=star.sales.limit(0))).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_next_category_is_near_the_majority_share_or_above(spark, scale):
    rows = next_purchase_category(load_star(spark, tables(scale))).collect()
    assert all(r.predicted_category is not None for r in rows)
    keys = [(r.customer_key, r.sales_order_number) for r in rows]
    assert len(keys) == len(set(keys))
    tested = [r for r in rows if r.sales_order_number is not None]
    right = sum(r.actual_category == r.predicted_category for r in tested) / len(tested)
    majority = Counter(r.actual_category for r in tested).most_common(1)[0][1] / len(tested)
    assert right >= majority - 0.05


def test_next_category_without_earlier_years(spark):
    star = load_star(spark, tables("sf0.001"))
    one_year = star.replace(sales=star.sales.where(F.year("order_date") == 2024))
    rows = next_purchase_category(one_year).collect()
    assert rows and all(r.predicted_category is not None for r in rows)
