"""Jobs that are called again with their run folder, and tables whose columns changed."""

import os

import pytest
from pyspark.sql import functions as F

from starlens import jobs
from starlens.sources.ingest import ingest_star_tables
from starlens.sources.schemas import STAR_SCHEMAS
from tests.conftest import tables

STREAM_JOBS = [
    jobs.incremental_sales_ingest,
    jobs.streaming_territory_sales,
    jobs.streaming_product_sales_profit,
    jobs.streaming_daily_sales,
]


@pytest.fixture
def growing(spark, tmp_path):
    """A copy of the tables whose fact is a folder with the first part of the sales, and a way to add the rest."""
    source = tables("sf0.001")
    for name in STAR_SCHEMAS:
        if name != "fact_internet_sales":
            os.symlink(os.path.join(source, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    sales = spark.read.parquet(os.path.join(source, "fact_internet_sales.parquet"))
    late = F.pmod(F.xxhash64("SalesOrderNumber"), F.lit(2)) == 1

    def add(rest):
        part = sales.where(late if rest else ~late).coalesce(1)
        part.write.mode("append").parquet(str(tmp_path / "fact_internet_sales.parquet"))

    add(rest=False)
    return str(tmp_path), add


def test_stream_jobs_resume_in_their_run_folder(spark, growing, tmp_path_factory):
    folder, add = growing
    runs = {job: str(tmp_path_factory.mktemp("run")) for job in STREAM_JOBS}
    half = {job: job(spark, folder, runs[job]).count() for job in STREAM_JOBS}
    add(rest=True)
    for job in STREAM_JOBS:
        resumed = sorted(map(str, job(spark, folder, runs[job]).collect()))
        assert len(resumed) >= half[job] > 0
        assert resumed == sorted(map(str, job(spark, folder).collect()))


def test_ingestion_refuses_missing_and_undeclared_columns(spark, tmp_path):
    source = tables("sf0.001")
    for name in STAR_SCHEMAS:
        if name != "dim_product":
            os.symlink(os.path.join(source, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    product = spark.read.parquet(os.path.join(source, "dim_product.parquet"))
    product.withColumnRenamed("Color", "Colour").write.parquet(str(tmp_path / "dim_product.parquet"))
    out = tmp_path / "out"
    with pytest.raises(ValueError, match=r"dim_product: missing \['Color'\], undeclared \['Colour'\]"):
        ingest_star_tables(spark, str(tmp_path), str(out))
    assert not out.exists()
    assert ingest_star_tables(spark, source, str(out)).count() == len(STAR_SCHEMAS)
