"""Headered CSV files: writing them losslessly and reading them back with inferred types."""

from __future__ import annotations

import functools
import operator
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Writer and reader options that keep text exact: no trimming, RFC-style quote doubling,
# NULL as an empty field and empty text as "", values with line breaks quoted.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**CSV_WRITE_OPTIONS).csv(path)


def has_line_breaks(df: DataFrame) -> bool:
    """Whether any text value holds a line break, which keeps CSV files from being split."""
    texts = [F.col(f.name).rlike("[\r\n]") for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return bool(texts) and not df.where(functools.reduce(operator.or_, texts)).isEmpty()


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, line_breaks: bool = True
) -> DataFrame:
    """Read headered CSV, inferring column types unless a schema is declared.

    Fields may hold line breaks; each file is then read by one task. Without any (``line_breaks=False``), large
    files are split among many.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", line_breaks)
    if schema is not None:
        reader = reader.schema(schema).option("inferSchema", "false")
    return reader.csv(path)


def _text_digest(df: DataFrame, columns: list[str]) -> DataFrame:
    """Order-free digest of the non-NULL text values of ``columns`` (counts and hash sums)."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("string")
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.sum(F.xxhash64(v).cast("decimal(38,0)")).alias(f"{c}__h1"),
            F.sum(F.hash(v).cast("decimal(38,0)")).alias(f"{c}__h2"),
            F.sum(F.length(v).cast("bigint")).alias(f"{c}__len"),
        ]
    return df.agg(*aggs)


def csv_round_trip(spark: SparkSession, name: str, df: DataFrame, folder: str) -> tuple:
    """Write ``df`` as headered CSV under ``folder``, read it back, and compare.

    Returns (table_name, rows_read, columns_read, names_match, text_intact). Text is compared
    through per-column digests (count, two hash sums, total length) of the non-NULL values,
    which needs no join or shuffle between the two copies.
    """
    path = os.path.join(folder, name)
    write_csv(df, path)
    back = read_csv(spark, path, line_breaks=has_line_breaks(df))
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    names_match = back.columns == df.columns
    rows_read = back.count()
    if not text_cols:
        return (name, rows_read, len(back.columns), names_match, True)
    if not names_match:
        return (name, rows_read, len(back.columns), names_match, False)
    before = _text_digest(df, text_cols).first().asDict()
    after = _text_digest(back, text_cols).first().asDict()
    return (name, rows_read, len(back.columns), names_match, before == after)
