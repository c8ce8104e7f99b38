"""Orders of one customer that were open at the same time and could have been shipped together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.days import day_number, overlapping_pairs
from starlens.sources.tables import StarTables


def orders_open_together(star: StarTables) -> DataFrame:
    """Pairs of a customer's orders that share open days, with how many; the order opened first comes first.

    An order is open from the day of its earliest line to that of its latest shipment.
    """
    orders = (
        star.sales.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key", "sales_order_number")
        .agg(F.min(day_number("order_date")).alias("opened"), F.max(day_number("ship_date")).alias("shipped"))
        .where(F.col("opened") <= F.col("shipped"))
    )
    pairs = overlapping_pairs(orders, "customer_key", "opened", "shipped", ["sales_order_number"])
    shared = F.least("a.shipped", "b.shipped") - F.greatest("a.opened", "b.opened") + 1
    return pairs.select(
        "customer_key",
        F.col("a.sales_order_number").alias("first_order"),
        F.col("b.sales_order_number").alias("second_order"),
        shared.alias("shared_days"),
    )
