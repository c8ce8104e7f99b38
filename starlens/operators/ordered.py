"""Scans along an order of all rows that no single task makes.

A running total, a rank or "the last value before this row" depends on every earlier row. A plain window puts
all rows of a key, or the whole table, into one task. Here Spark deals the rows out into ranges of the order;
the ranges are balanced, so a key with many rows is cut into several. Each range is scanned by itself, and what
earlier ranges leave behind (a sum, a count, a last value) is one row per range and key, added afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.storage import stored

#: Rows that one task scans.
ROWS_PER_RANGE = 1_000_000
RANGE = "_range"


def in_ranges(df: DataFrame, order: Sequence[str | Column], rows_per_range: int | None = None) -> DataFrame:
    """``df`` with the number of each row's range in ``order``: no row of a range comes before one of a lower range.

    Ranges depend on a sample that Spark takes, so the result is stored: reading it again gives the same ones.
    """
    ranges = max(1, -(-df.count() // (rows_per_range or ROWS_PER_RANGE)))
    return stored(df.repartitionByRange(ranges, *order).withColumn(RANGE, F.spark_partition_id()), "ranges")


def with_running_total(
    df: DataFrame, order: Sequence[str | Column], value: str, total: str, rank: str, rows_per_range: int | None = None
) -> DataFrame:
    """``df`` with each row's ``rank`` in ``order``, from 1, and the ``total`` of ``value`` up to and with it.

    ``order`` must tell all rows apart. Null values count as nothing.
    """
    rows = in_ranges(df, order, rows_per_range)
    value_or_zero = F.coalesce(F.col(value), F.lit(0))
    here = Window.partitionBy(RANGE).orderBy(*order)
    earlier = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    before = rows.groupBy(RANGE).agg(F.sum(value_or_zero).alias("_sum"), F.count(F.lit(1)).alias("_rows")).select(
        RANGE,
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows"),
    )
    scanned = rows.withColumns({
        rank: F.row_number().over(here).cast("long"),
        total: F.sum(value_or_zero).over(here.rowsBetween(Window.unboundedPreceding, 0)),
    })
    return scanned.join(before, RANGE).withColumns(
        {rank: F.col(rank) + F.col("_rows"), total: F.col(total) + F.col("_sum")}
    ).drop(RANGE, "_sum", "_rows")


def with_last_before(
    df: DataFrame, key: str, order: Sequence[str], value: str, last: str, rows_per_range: int | None = None
) -> DataFrame:
    """``df`` with the ``last`` value that is not null on an earlier row of the same ``key``.

    ``order`` names the columns, all ascending, that put the rows of a key in order; rows equal in all of them
    come in any order.
    """
    rows = in_ranges(df, [key, *order], rows_per_range)
    here = Window.partitionBy(RANGE, key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    # A key has a row here for each range it reaches into, however many rows it has.
    before = (
        rows.groupBy(RANGE, key)
        .agg(F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_last"))
        .withColumn("_before", F.last("_last", ignorenulls=True).over(earlier))
        .where(F.col("_before").isNotNull())
        .select(RANGE, key, "_before")
    )
    return (
        rows.withColumn(last, F.last(value, ignorenulls=True).over(here))
        .join(before, [RANGE, key], "left")
        .withColumn(last, F.coalesce(last, "_before"))
        .drop(RANGE, "_before")
    )
