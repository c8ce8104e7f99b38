"""Loading the star tables from a folder of Parquet files."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starlens.functions.naming import rename_snake_case
from starlens.sources.schemas import OTHER_SCHEMAS, STAR_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table as stored (CamelCase columns), with its declared schema when known."""
    reader = spark.read
    schema = STAR_SCHEMAS.get(name) or OTHER_SCHEMAS.get(name)
    if declared and schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


_FIELDS = {
    "sales": "fact_internet_sales",
    "product": "dim_product",
    "subcategory": "dim_product_subcategory",
    "category": "dim_product_category",
    "customer": "dim_customer",
    "territory": "dim_sales_territory",
    "date": "dim_date",
}


class StarTables:
    """The seven star tables with snake-case column names, read on first use.

    Built from DataFrames (``StarTables(sales=..., product=..., ...)``) or from a loader that
    reads a table by its stored name, so a job only touches the tables it needs.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        unknown = set(frames) - set(_FIELDS)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._frames = dict(frames)
        self._loader = loader

    def _get(self, field: str) -> DataFrame:
        if field not in self._frames:
            if self._loader is None:
                raise KeyError(f"table {_FIELDS[field]} was not given")
            self._frames[field] = rename_snake_case(self._loader(_FIELDS[field]))
        return self._frames[field]

    sales = property(lambda self: self._get("sales"))
    product = property(lambda self: self._get("product"))
    subcategory = property(lambda self: self._get("subcategory"))
    category = property(lambda self: self._get("category"))
    customer = property(lambda self: self._get("customer"))
    territory = property(lambda self: self._get("territory"))
    date = property(lambda self: self._get("date"))

    def by_name(self) -> dict[str, DataFrame]:
        return {stored: self._get(field) for field, stored in _FIELDS.items()}

    def replace(self, **frames: DataFrame) -> "StarTables":
        """A copy with some tables replaced (snake-case DataFrames)."""
        merged = StarTables(self._loader, **{**self._frames, **frames})
        return merged

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "StarTables":
        """Build from stored-name frames (CamelCase columns), renaming to snake case."""
        by_stored = {stored: field for field, stored in _FIELDS.items()}
        return cls(**{by_stored[k]: rename_snake_case(v) for k, v in frames.items()})


def load_raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The seven tables as stored, each read with its declared schema."""
    return {name: read_table(spark, tables_dir, name) for name in STAR_SCHEMAS}


def load_star(spark: SparkSession, tables_dir: str) -> StarTables:
    """The seven tables of ``tables_dir``, each read (declared schema, snake case) when first used."""
    return StarTables(lambda name: read_table(spark, tables_dir, name))
