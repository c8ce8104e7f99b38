"""Reading corpus tables and storing intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.storage import fresh_dir


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder, read lazily."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, job: str, **options: object) -> DataFrame:
    """``df`` written once as Parquet, with the writer's ``options``, to the shared folder and read back.

    Cuts the lineage: a lost executor costs re-reading files, not recomputing what led to them.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
