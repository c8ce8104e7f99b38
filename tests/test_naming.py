"""Snake-case renaming and ingestion that refuses colliding names."""

import os
import tempfile

import pytest

from starlens.functions.naming import rename_snake_case, snake_case, snake_case_names
from starlens.sources import ingest
from starlens.sources.schemas import STAR_TABLES
from tests.conftest import tables


@pytest.mark.parametrize(
    "name, expected",
    [
        ("ProductKey", "product_key"),
        ("CustomerPONumber", "customer_p_o_number"),
        ("TaxAmt", "tax_amt"),
        ("FactCallCenterID", "fact_call_center_i_d"),
        ("already_snake", "already_snake"),
        ("Élan", "élan"),
        ("A", "a"),
        ("", ""),
    ],
)
def test_snake_case_rule(name, expected):
    assert snake_case(name) == expected


def test_collisions_are_refused():
    with pytest.raises(ValueError, match="product_key"):
        snake_case_names(["ProductKey", "product_key"])


def test_rename_keeps_values_and_order(spark):
    df = spark.createDataFrame([(1, "NA", None)], "ProductKey int, SalesTerritoryGroup string, TaxAmt double")
    out = rename_snake_case(df)
    assert out.columns == ["product_key", "sales_territory_group", "tax_amt"]
    assert tuple(out.first()) == (1, "NA", None)


def test_ingest_writes_every_table_with_its_rows(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="starlens-ingest-"), "tables")
    rows = {r.table_name: r for r in ingest.ingest_star_tables(spark, tables("odd"), out).collect()}
    assert set(rows) == set(STAR_TABLES)
    for name, r in rows.items():
        written = spark.read.parquet(os.path.join(out, name))
        assert written.count() == r.row_count
        assert len(written.columns) == r.column_count
        assert all(c == c.lower() for c in written.columns)


def test_ingest_with_a_collision_writes_nothing(spark, monkeypatch):
    from starlens.sources import schemas

    clashing = dict(schemas.STAR_SCHEMAS)
    fields = list(clashing["dim_date"].fields)
    # A made-up extra column whose snake-case name equals an existing one.
    from pyspark.sql.types import StructField, StructType

    clashing["dim_date"] = StructType(fields + [StructField("date_key", fields[0].dataType, True)])
    monkeypatch.setattr(ingest, "STAR_SCHEMAS", clashing)
    monkeypatch.setattr("starlens.sources.tables.STAR_SCHEMAS", clashing)
    out = os.path.join(tempfile.mkdtemp(prefix="starlens-ingest-"), "tables")
    with pytest.raises(ValueError, match="date_key"):
        ingest.ingest_star_tables(spark, tables("odd"), out)
    assert not os.path.exists(out)
