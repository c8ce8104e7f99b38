"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.lookup import dimension_rows
from starlens.sources.tables import StarTables


def products_bought_together(star: StarTables) -> DataFrame:
    """Pairs of product names that share an order, with their lift: how much more often than by chance.

    A product counts once per order. Pairs come from a join of orders with themselves, whose shuffle is
    partitioned by order, and are counted map-side first. An order yields at most one row per pair of its
    products, each of which is a row of the result.
    """
    names = dimension_rows(star.product, "product_key", ["english_product_name"])
    held = (
        star.sales.select("sales_order_number", "product_key")
        .join(names, "product_key")
        .where(F.col("english_product_name").isNotNull())
        .select("sales_order_number", F.col("english_product_name").alias("product"))
        .distinct()
    )
    orders = held.agg(F.count_distinct("sales_order_number")).scalar().cast("double")
    counts = held.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    first = held.withColumnRenamed("product", "product_a")
    second = held.withColumnRenamed("product", "product_b")
    together = (
        first.join(second, "sales_order_number")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    a = counts.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a"))
    b = counts.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b"))
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b").cast("double")
    return (
        together.join(a, "product_a")
        .join(b, "product_b")
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * orders / by_chance).alias("lift"),
        )
        .orderBy(F.desc("orders_together"), "product_a", "product_b")
    )
