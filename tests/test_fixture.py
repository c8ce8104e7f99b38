"""Every report on a small hand-built star with known answers.

The rows are made up for the test: three identical sales, a sale with a NULL cost, one with a
NULL customer key, a product without a subcategory and an unknown product with a NULL amount.
"""

import pytest

from starlens.plans import quality, reports
from starlens.sources.tables import StarTables


@pytest.fixture(scope="module")
def star(spark):
    sales = spark.createDataFrame(
        [
            ("SO1", 1, 1, 1, 1, 20240101, 1, 100.0, 60.0),
            ("SO1", 1, 1, 1, 1, 20240101, 1, 100.0, 60.0),
            ("SO1", 1, 1, 1, 1, 20240101, 1, 100.0, 60.0),
            ("SO2", 1, 1, 2, 2, 20240102, 2, 200.0, None),
            ("SO3", 1, 1, 3, 2, 20240102, 1, 80.0, 50.0),
            ("SO4", 1, 1, 4, None, 20240102, 2, 20.0, 5.0),
            ("SO5", 1, 1, 5, 1, 20240101, 2, 10.0, 4.0),
            ("SO6", 1, 1, 99, 2, 20240102, 1, None, 1.0),
        ],
        "sales_order_number string, sales_order_line_number int, revision_number int, product_key bigint, "
        "customer_key bigint, order_date_key int, sales_territory_key int, sales_amount double, "
        "total_product_cost double",
    )
    product = spark.createDataFrame(
        [(1, "Drill-A Black", 10), (2, "Drill-A Silver", 10), (3, "Saw-B", 11), (4, "Primer-C", 20),
         (5, "Loose Part", None)],
        "product_key bigint, english_product_name string, product_subcategory_key int",
    )
    subcategory = spark.createDataFrame(
        [(10, "Drills", 1), (11, "Saws", 1), (20, "Primer", 2)],
        "product_subcategory_key int, english_product_subcategory_name string, product_category_key int",
    )
    category = spark.createDataFrame(
        [(1, "Tools"), (2, "Paint")], "product_category_key int, english_product_category_name string"
    )
    customer = spark.createDataFrame(
        [(1, 40000.0, "Professional"), (2, 70000.0, "Clerical")],
        "customer_key bigint, yearly_income double, english_occupation string",
    )
    territory = spark.createDataFrame(
        [(1, "North"), (2, "South")], "sales_territory_key int, sales_territory_group string"
    )
    date = spark.createDataFrame([(20240101, 2024), (20240102, 2024)], "date_key int, calendar_year int")
    return StarTables(
        sales=sales, product=product, subcategory=subcategory, category=category,
        customer=customer, territory=territory, date=date,
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_product_sales_profit(star):
    assert rows(reports.product_sales_profit(star)) == [
        ("Drill-A Black", 300.0, 120.0),
        ("Drill-A Silver", 200.0, None),
        ("Saw-B", 80.0, 30.0),
        ("Primer-C", 20.0, 15.0),
        ("Loose Part", 10.0, 6.0),
        (None, None, None),
    ]


def test_revenue_share(star):
    assert rows(reports.revenue_share(star, ["Drill-A Black%", "Drill-A Silver%"])) == [(500.0, 610.0, 81.97)]
    assert rows(reports.revenue_share(star, ["Nothing%"])) == [(0.0, 610.0, 0.0)]


def test_hierarchy_reports(star):
    assert rows(reports.category_sales_profit(star)) == [("Tools", 580.0, 150.0), ("Paint", 20.0, 15.0)]
    assert rows(reports.subcategory_sales_profit(star)) == [
        ("Drills", 500.0, 120.0), ("Saws", 80.0, 30.0), ("Primer", 20.0, 15.0)
    ]


def test_customer_and_territory_reports(star):
    assert rows(reports.territory_sales(star)) == [("North", 380.0), ("South", 230.0)]
    assert rows(reports.income_sales(star)) == [(40000.0, 310.0), (70000.0, 280.0), (None, 20.0)]
    assert rows(reports.occupation_sales(star)) == [("Professional", 310.0), ("Clerical", 280.0), (None, 20.0)]


def test_income_category_counts_each_sale_once(star):
    assert sorted(rows(reports.income_category_sales(star)), key=repr) == sorted(
        [(None, "Paint", 20.0), (40000.0, None, 10.0), (40000.0, "Tools", 300.0),
         (70000.0, None, None), (70000.0, "Tools", 280.0)], key=repr
    )


def test_income_category_as_written_repeats_sales(star):
    assert sorted(rows(reports.income_category_sales_as_written(star)), key=repr) == sorted(
        [(None, "Paint", 20.0), (40000.0, None, 10.0), (40000.0, "Tools", 600.0),
         (70000.0, None, None), (70000.0, "Tools", 480.0)], key=repr
    )


def test_post_join_audit(star):
    got = {(r.check, r.column_name): r.value for r in quality.post_join_audit(star).collect()}
    assert got[("rows_before", None)] == 8
    assert got[("rows_after", None)] == 8
    assert got[("row_delta", None)] == 0
    assert got[("duplicate_groups", None)] == 1
    assert got[("surplus_rows", None)] == 2
    assert got[("null_count", "customer_key")] == 1
    assert got[("null_count", "sales_amount")] == 1
    assert got[("null_count", "product_key")] == 0


def test_post_join_audit_counts_repeated_dimension_rows(star, spark):
    # A made-up second, identical row for customer 2 doubles that customer's three sales.
    doubled = star.customer.unionByName(star.customer.where("customer_key = 2"))
    got = {(r.check, r.column_name): r.value for r in quality.post_join_audit(star.replace(customer=doubled)).collect()}
    assert got[("rows_after", None)] == 11
    assert got[("duplicate_groups", None)] == 4
    assert got[("surplus_rows", None)] == 5
