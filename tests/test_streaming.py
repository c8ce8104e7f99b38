"""Streaming jobs: a run stopped and restarted from its checkpoint equals one uninterrupted run."""

import os
import tempfile

from pyspark import TaskContext
from pyspark.sql import functions as F

from starlens.functions.naming import snake_case_names
from starlens.sources.schemas import STAR_SCHEMAS
from starlens.sources.tables import load_star, read_table
from starlens.streaming import ingest, running
from starlens.streaming.source import sales_stream
from tests.conftest import tables

FACT_COLUMNS = snake_case_names(STAR_SCHEMAS["fact_internet_sales"].fieldNames())


def _split_fact(spark, folder, parts):
    """Copy the fact into ``parts`` files in file order, returned as separate folders' files."""
    src = read_table(spark, folder, "fact_internet_sales")
    out = tempfile.mkdtemp(prefix="starlens-stream-src-")
    ordered = src.withColumn("_i", F.monotonically_increasing_id())
    n = ordered.count()
    step = n // parts + 1
    paths = []
    for p in range(parts):
        chunk = ordered.where((F.col("_i") >= p * step) & (F.col("_i") < (p + 1) * step)).drop("_i")
        path = os.path.join(out, f"part{p}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(paths, landing):
    """Link each chunk's files into the landing folder, as if they had just arrived."""
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(landing, f"{os.path.basename(p)}-{name}"))


def test_ingest_resumes_without_loss_or_doubling(spark):
    folder = tables("odd")
    paths = _split_fact(spark, folder, 4)
    landing = tempfile.mkdtemp(prefix="starlens-landing-")
    work = tempfile.mkdtemp(prefix="starlens-ingest-")
    table, cp = os.path.join(work, "table"), os.path.join(work, "cp")

    _feed(paths[:2], landing)
    ingest.run_ingest(sales_stream(spark, landing, max_files_per_trigger=1), table, cp)
    first = ingest.compact(spark, table, FACT_COLUMNS)
    _feed(paths[2:], landing)
    ingest.run_ingest(sales_stream(spark, landing, max_files_per_trigger=1), table, cp)
    merged = ingest.read_table(spark, table, FACT_COLUMNS)
    assert ingest.latest_snapshot(spark, table)[1] == first

    fact = load_star(spark, folder).sales
    expected = ingest.latest_revision(fact.distinct())
    assert merged.count() == expected.count()
    assert merged.exceptAll(expected).count() == 0
    keys = merged.groupBy("sales_order_number", "sales_order_line_number").count()
    assert keys.where("count > 1").count() == 0
    second = ingest.compact(spark, table, FACT_COLUMNS)
    assert second != first
    compacted = ingest.read_table(spark, table, FACT_COLUMNS)
    assert compacted.count() == expected.count()
    assert compacted.exceptAll(expected).count() == 0


def test_running_totals_restart_equals_batch(spark):
    folder = tables("odd")
    star = load_star(spark, folder)
    paths = _split_fact(spark, folder, 3)
    landing = tempfile.mkdtemp(prefix="starlens-landing-")
    work = tempfile.mkdtemp(prefix="starlens-running-")
    result, cp = os.path.join(work, "result"), os.path.join(work, "cp")
    _feed(paths[:1], landing)
    running.run_totals(running.territory_totals(sales_stream(spark, landing), star.territory), result, cp)
    _feed(paths[1:], landing)
    running.run_totals(running.territory_totals(sales_stream(spark, landing), star.territory), result, cp)
    got = sorted((r[0] or "", r[1], r[2]) for r in running.read_totals(spark, result).collect())
    batch = running.as_doubles(running.territory_totals(star.sales, star.territory))
    want = sorted((r[0] or "", r[1], r[2]) for r in batch.collect())
    assert got == want


def test_late_lines_land_on_their_own_day(spark):
    folder = tables("odd")
    star = load_star(spark, folder)
    work = tempfile.mkdtemp(prefix="starlens-daily-")
    result, cp = os.path.join(work, "result"), os.path.join(work, "cp")
    stream = sales_stream(spark, os.path.join(folder, "fact_internet_sales.parquet"))
    running.run_totals(running.daily_totals(stream), result, cp)
    got = running.read_totals(spark, result)
    want = running.as_doubles(running.daily_totals(star.sales))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_storing_totals_keeps_the_state_in_separate_tasks(spark):
    def task(batches):
        for batch in batches:
            yield batch.assign(task=TaskContext.get().taskAttemptId())

    path = os.path.join(tempfile.mkdtemp(prefix="starlens-stream-"), "result")
    totals = spark.range(0, 6, 1, 6).mapInPandas(task, "id long, task long")
    running._write_batch(path)(totals, 0)
    kept = running.read_totals(spark, path)
    assert kept.count() == 6 and kept.select("task").distinct().count() == 6
    assert len([f for f in os.listdir(f"{path}/batch=0") if f.endswith(".parquet")]) == 1


def test_product_key_totals_restart_equal_batch_report(spark):
    from starlens.plans import reports

    folder = tables("odd")
    star = load_star(spark, folder)
    paths = _split_fact(spark, folder, 3)
    landing = tempfile.mkdtemp(prefix="starlens-landing-")
    work = tempfile.mkdtemp(prefix="starlens-product-")
    table, cp = os.path.join(work, "table"), os.path.join(work, "cp")
    _feed(paths[:2], landing)
    running.run_product_key_totals(sales_stream(spark, landing, max_files_per_trigger=1), table, cp)
    _feed(paths[2:], landing)
    running.run_product_key_totals(sales_stream(spark, landing, max_files_per_trigger=1), table, cp)
    got = running.read_product_sales(spark, table, star.product)
    want = reports.product_sales_profit(star)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
