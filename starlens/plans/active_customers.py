"""Distinct customers of any range of days, from one small summary per day.

A customer who buys on two days must count once, so daily numbers can't be added up. A sketch of each day's
customers can: sketches of several days merge into that of all of them. They are stored once, and ranges are
answered without reading the sales again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sketches have 2 ** 14 registers, at most about 16 KB, and an error of about 0.8% (one standard deviation).
SKETCH_SIZE = 14
RANGE_DAYS = 30


def daily_customers(sales: DataFrame) -> DataFrame:
    """(day, customers): a sketch of the customers with an order line on each day that has any lines."""
    return sales.groupBy(F.to_date("order_date").alias("day")).agg(
        F.hll_sketch_agg("customer_key", F.lit(SKETCH_SIZE)).alias("customers")
    )


def customers_between(daily: DataFrame, first: date, last: date) -> int:
    """Estimated distinct customers from the day ``first`` to ``last``, both included."""
    merged = daily.where(F.col("day").between(first, last)).agg(F.hll_union_agg("customers").alias("customers"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0))).first()[0]


def rolling_active_customers(daily: DataFrame, days: int = RANGE_DAYS) -> DataFrame:
    """For every calendar day, the estimated distinct customers of the ``days`` days that end with it.

    Days are cut into blocks as long as the range. A range is then the end of one block and the start of the
    next, and both kinds are merged day by day inside each block: two merges a day, however long the range.
    """
    calendar = (
        daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
        .where(F.col("first").isNotNull())
        .select("first", F.explode(F.sequence(F.date_sub("first", days - 1), "last")).alias("day"))
    )
    no_rows = daily.sparkSession.range(0).agg(F.hll_sketch_agg("id", F.lit(SKETCH_SIZE))).first()[0]
    block = Window.partitionBy(F.floor(F.unix_date("day") / days))
    merged = calendar.join(daily, "day", "left").withColumn("customers", F.coalesce("customers", F.lit(no_rows))).select(
        "first", "day",
        F.hll_union_agg("customers").over(block.orderBy("day")).alias("block_start"),
        F.hll_union_agg("customers").over(block.orderBy(F.desc("day"))).alias("block_end"),
    )
    ends = merged.select(F.date_add("day", days - 1).alias("day"), F.col("block_end").alias("before"))
    return merged.where(F.col("day") >= F.col("first")).join(ends, "day").select(
        F.col("day").alias("last_day"),
        F.hll_sketch_estimate(F.hll_union("before", "block_start")).alias("active_customers"),
    )
