"""Matching order lines with their orders while both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.streaming import keyed_store

#: A line matches its order if it ships at most this long after the order.
SHIPPED_WITHIN = "90 days"
MATCH = ["l_orderkey", "l_linenumber", "o_custkey", "o_orderdate", "l_shipdate", "l_extendedprice"]


def matched_lines(
    orders: DataFrame, lines: DataFrame, within: str = SHIPPED_WITHIN, late_by: str | None = None
) -> DataFrame:
    """Lines with their orders, whichever arrives first.

    Both sides wait in the checkpointed state. By default they wait for good, so no match is lost. Where delays are
    bounded, pass ``late_by``: rows that can't match any more, by that delay and ``within``, are then dropped.
    """
    orders = orders.select("o_orderkey", "o_custkey", "o_orderdate").where(F.col("o_orderdate").isNotNull())
    lines = lines.select("l_orderkey", "l_linenumber", "l_shipdate", "l_extendedprice").where(F.col("l_shipdate").isNotNull())
    if late_by:  # Spark tracks delays on times with a zone
        orders = orders.withColumn("o_orderdate", F.col("o_orderdate").cast("timestamp")).withWatermark("o_orderdate", late_by)
        lines = lines.withColumn("l_shipdate", F.col("l_shipdate").cast("timestamp")).withWatermark("l_shipdate", late_by)
    in_time = F.expr(f"l_shipdate >= o_orderdate AND l_shipdate <= o_orderdate + INTERVAL {within}")
    return orders.join(lines, (F.col("o_orderkey") == F.col("l_orderkey")) & in_time).select(
        *[F.col(c).cast("timestamp_ntz").alias(c) if c.endswith("date") else c for c in MATCH]
    )


def read_matched_lines(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(keyed_store.updates_path(table)).select(*MATCH)
