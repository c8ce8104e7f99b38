"""Each query with reference SQL against that SQL run by DuckDB over the same tables."""

import pytest

from starlens import jobs
from starlens.sql import reference_sql
from tests.conftest import tables
from tests.oracle import duckdb_rows

# Reports whose row order is part of the result.
ORDERED = {
    "product_sales_profit", "top_products", "category_sales_profit", "subcategory_sales_profit",
    "territory_sales", "income_sales", "occupation_sales", "income_category_sales",
    "territory_yearly_sales", "sales_preview", "measure_summary", "monthly_sales_trend",
    "customer_segment_sales", "product_version_sales", "discount_effect_sales", "ship_delay_report",
    "repeat_customer_sales", "basket_size_report", "labeled_summary", "sales_business_report",
    "customer_lifetime_value", "products_bought_together",
    "revenue_concentration", "customer_retention_cohorts",
}

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, scale):
    folder = tables(scale)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, SQL[name])
    assert df.columns == cols
    actual = [tuple(r) for r in df.collect()]
    # Money is summed exactly and statistics come from exact sums, so results must agree
    # bit for bit, not just within a tolerance.
    if name in ORDERED:
        assert actual == expected
    else:
        assert sorted(map(repr, actual)) == sorted(map(repr, expected))
