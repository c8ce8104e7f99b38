"""Queries without exact SQL, checked against exact counterparts and statistical laws."""

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from starlens import jobs
from starlens.operators.copies import number_copies
from starlens.plans import approximate, reports
from starlens.sources import csv_files
from starlens.sources.tables import load_star, table_path
from tests.conftest import tables


def test_distinct_customers_close_to_exact(spark):
    folder = tables("odd")
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_distinct_customers_by_territory(spark, folder).collect()}
    con = duckdb.connect()
    exact = con.execute(
        f"""SELECT t.SalesTerritoryGroup, count(DISTINCT s.CustomerKey), count(*)
            FROM '{table_path(folder, "fact_internet_sales")}' s
            LEFT JOIN (SELECT DISTINCT SalesTerritoryKey, SalesTerritoryGroup
                       FROM '{table_path(folder, "dim_sales_territory")}') t
              ON s.SalesTerritoryKey = t.SalesTerritoryKey GROUP BY 1"""
    ).fetchall()
    assert len(got) == len(exact)
    for group, n, rows in exact:
        approx, count = got[group]
        assert count == rows
        if n < 100:
            assert approx == n
        else:
            assert abs(approx - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark):
    folder = tables("sf0.01")
    got = {r[0]: r for r in jobs.approx_sales_quantiles_by_category(spark, folder).collect()}
    con = duckdb.connect()
    values = con.execute(
        f"""SELECT c.EnglishProductCategoryName, s.SalesAmount
            FROM '{table_path(folder, "fact_internet_sales")}' s
            JOIN '{table_path(folder, "dim_product")}' p ON s.ProductKey = p.ProductKey
            JOIN '{table_path(folder, "dim_product_subcategory")}' sc ON p.ProductSubcategoryKey = sc.ProductSubcategoryKey
            JOIN '{table_path(folder, "dim_product_category")}' c ON sc.ProductCategoryKey = c.ProductCategoryKey
            WHERE s.SalesAmount IS NOT NULL"""
    ).fetchall()
    by_cat: dict[str, list[float]] = {}
    for cat, v in values:
        by_cat.setdefault(cat, []).append(v)
    assert set(by_cat) == set(got)
    for cat, vals in by_cat.items():
        vals.sort()
        n = len(vals)
        _, count, median, p90 = got[cat]
        assert count == n
        assert median <= p90
        for q, v in ((0.5, median), (0.9, p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{v} is not a value of {cat}"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_sample_is_repeatable_and_sized(spark):
    folder = tables("sf0.01")
    star = load_star(spark, folder)
    n = star.sales.count()
    p = 0.05
    a = approximate.sampled_sales_points(star, fraction=p, seed=7)
    shuffled = star.replace(sales=star.sales.repartition(5).orderBy(F.rand(3)))
    b = approximate.sampled_sales_points(shuffled, fraction=p, seed=7)
    rows_a = sorted(map(tuple, a.collect()), key=repr)
    rows_b = sorted(map(tuple, b.collect()), key=repr)
    assert rows_a == rows_b
    assert abs(len(rows_a) - p * n) <= 4 * math.sqrt(p * n * (1 - p))
    other = approximate.sampled_sales_points(star, fraction=p, seed=8).collect()
    assert sorted(map(tuple, other), key=repr) != rows_a
    points = reports.sales_profit_points(star)
    assert a.exceptAll(points).count() == 0


def test_number_copies_splits_hot_groups(spark):
    # Made-up rows: one value repeated 2,500 times, a few singles and NULLs.
    rows = [("hot", 1)] * 2500 + [("a", 2), ("b", None), (None, None), (None, None)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    numbered = number_copies(df, chunk_rows=300)
    assert numbered.count() == len(rows)
    hot = numbered.where(F.col("k") == "hot").select("copy_index")
    assert sorted(r[0] for r in hot.collect()) == list(range(2500))
    nulls = numbered.where(F.col("k").isNull()).select("copy_index").collect()
    assert sorted(r[0] for r in nulls) == [0, 1]


def test_csv_round_trip_keeps_text(spark):
    out = {r.table_name: r for r in jobs.csv_scan_inferred(spark, tables("odd")).collect()}
    assert len(out) == 7
    counts = {r[0]: (r[2], r[1]) for r in jobs.ingest_star_tables(spark, tables("odd")).collect()}
    for name, r in out.items():
        assert r.names_match, name
        assert r.text_intact, name
        assert (r.rows_read, r.columns_read) == counts[name]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_wide_table_keeps_every_sale(spark, scale):
    star = load_star(spark, tables(scale))
    wide = jobs.build_sales_wide(spark, tables(scale))
    totals = wide.agg(F.count(F.lit(1)), F.sum(F.col("sales_amount").cast("decimal(38,4)"))).first()
    expected = star.sales.agg(F.count(F.lit(1)), F.sum(F.col("sales_amount").cast("decimal(38,4)"))).first()
    assert tuple(totals) == tuple(expected)


def test_large_csv_file_without_line_breaks_is_split(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="starlens-csv-"), "numbers")
    numbers = spark.range(200_000).select("id", F.concat(F.lit('a "quoted", '), "id").alias("text"))
    csv_files.write_csv(numbers.coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        assert not csv_files.has_line_breaks(numbers)
        assert csv_files.has_line_breaks(spark.createDataFrame([("a", 1), ("b\nc", 2)], "text string, id int"))
        split = csv_files.read_csv(spark, path, numbers.schema, line_breaks=False)
        assert split.select(F.spark_partition_id()).distinct().count() > 3
        assert split.exceptAll(numbers).isEmpty() and split.count() == numbers.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
