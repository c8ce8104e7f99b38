"""Normalising the star tables: declared schemas in, snake-case Parquet tables out."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starlens.functions.naming import snake_case_names
from starlens.sources.schemas import STAR_SCHEMAS
from starlens.sources.tables import read_table
from starlens.sources.writers import write_counted


def check_columns(spark: SparkSession, tables_dir: str) -> None:
    """Raise if a stored table lacks declared columns or holds undeclared ones.

    Reading with a declared schema would fill the former with NULL and drop the latter.
    """
    drifted = []
    for name, schema in STAR_SCHEMAS.items():
        stored = set(read_table(spark, tables_dir, name, declared=False).columns)
        declared = set(schema.fieldNames())
        if stored != declared:
            drifted.append(f"{name}: missing {sorted(declared - stored)}, undeclared {sorted(stored - declared)}")
    if drifted:
        raise ValueError("stored columns differ from the declared ones: " + "; ".join(drifted))


def ingest_star_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Read the seven tables with declared schemas, rename to snake case, write each one.

    Stored columns and all renamings are checked before anything is written, so a missing or
    undeclared column or a name collision in any table fails the job with nothing written. Every row is kept. Returns one row per table with its
    column count and the row count written (verified against the rows read).
    """
    check_columns(spark, tables_dir)
    frames = {name: read_table(spark, tables_dir, name) for name in STAR_SCHEMAS}
    renamed = {name: df.toDF(*snake_case_names(df.columns)) for name, df in frames.items()}
    rows = []
    for name, df in renamed.items():
        written = write_counted(df, os.path.join(out_dir, name))
        rows.append((name, len(df.columns), written))
    return spark.createDataFrame(rows, "table_name string, column_count int, row_count bigint")
