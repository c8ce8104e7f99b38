"""Predict the product category of a customer's next order.

The model is a table of shares: for every kind of customer, how often each category came next. A kind is the
customer's favourite category in earlier years and their occupation. Shares of rare kinds lean on those of all
orders. Everything is counted per customer and year first, so customers with very many orders are combined
map-side and never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import money
from starlens.operators.lookup import broadcast_if_small, dimension_rows
from starlens.plans.cleaning import latest_lines
from starlens.sources.tables import StarTables
from starlens.storage import fresh_dir

#: Orders of the overall shares that are added to every kind's own.
PRIOR_ORDERS = 100.0
KIND = ["favourite", "occupation"]


def customer_orders(star: StarTables) -> DataFrame:
    """One row per customer and order: date, year and the category with the largest sales.

    Lines without a customer or category are left out. Ties go to the first category by name.
    """
    products = dimension_rows(star.product, "product_key", ["product_subcategory_key"], unique=True)
    subcategories = dimension_rows(star.subcategory, "product_subcategory_key", ["product_category_key"])
    categories = dimension_rows(star.category, "product_category_key", ["english_product_category_name"])
    product_category = broadcast_if_small(
        products.join(subcategories, "product_subcategory_key")
        .join(categories, "product_category_key")
        .select("product_key", F.col("english_product_category_name").alias("category")),
        star.product,
    )
    amount = F.coalesce(F.sum(money("sales_amount")), F.lit(0))
    order = ["customer_key", "sales_order_number"]
    return (
        latest_lines(star.sales)
        .where(F.col("customer_key").isNotNull())
        .join(product_category, "product_key")
        .groupBy(*order, "category")
        .agg(amount.alias("amount"), F.min("order_date").alias("ordered"))
        .groupBy(*order)
        .agg(F.min(F.struct(-F.col("amount"), F.col("category"))).alias("top"), F.min("ordered").alias("ordered"))
        .select(*order, "ordered", F.year("ordered").alias("year"), F.col("top.category").alias("category"))
    )


def favourites(orders: DataFrame, years: DataFrame) -> DataFrame:
    """Per customer and year of ``years``: the category of most of the customer's orders in earlier years."""
    per_year = orders.groupBy("customer_key", F.col("year").alias("past"), "category").agg(
        F.count(F.lit(1)).alias("orders")
    )
    return (
        years.join(per_year, "customer_key")
        .where(F.col("past") < F.col("year"))
        .groupBy("customer_key", "year", "category").agg(F.sum("orders").alias("orders"))
        .groupBy("customer_key", "year")
        .agg(F.min(F.struct(-F.col("orders"), F.col("category"))).alias("top"))
        .select("customer_key", "year", F.col("top.category").alias("favourite"))
    )


def next_category_model(examples: DataFrame) -> DataFrame:
    """The likeliest next category (``predicted``) of every kind of customer in ``examples``."""
    counts = examples.groupBy(*KIND, "category").agg(F.count(F.lit(1)).alias("orders"))
    overall = counts.groupBy("category").agg(F.sum("orders").alias("all_orders"))
    prior = F.col("all_orders") * PRIOR_ORDERS / counts.agg(F.sum("orders")).scalar()
    score = F.col("orders") + prior
    # Of the categories that a kind never bought, only the overall favourite can win.
    unseen = overall.agg(F.min(F.struct(-prior, F.col("category")))).scalar()
    return (
        counts.join(overall, "category")
        .groupBy(*KIND)
        .agg(F.min(F.struct(-score, F.col("category"))).alias("seen"))
        .select(*KIND, F.least("seen", unseen)["category"].alias("predicted"))
    )


def next_purchase_category(star: StarTables) -> DataFrame:
    """Predictions for the latest year's orders, and one per customer for the order to come.

    The model learns from orders before the latest year. Orders of that year are predicted when their customer has
    an earlier one. Kinds that the model never met get the overall favourite; without any earlier year, the
    category of the customer's first order.
    """
    spark = star.sales.sparkSession
    path = fresh_dir(spark, "customer_orders")
    customer_orders(star).write.parquet(path)
    orders = spark.read.parquet(path)
    latest = orders.agg(F.max("year")).first()[0] or 0

    first = orders.groupBy("customer_key").agg(F.min(F.struct("ordered", "category")).alias("first"))
    to_come = first.select(
        "customer_key",
        F.lit(None).cast("string").alias("sales_order_number"),
        F.lit(None).cast("timestamp_ntz").alias("ordered"),
        F.lit(latest + 1).alias("year"),
        F.lit(None).cast("string").alias("category"),
    )
    rows = orders.unionByName(to_come)
    occupations = dimension_rows(star.customer, "customer_key", ["english_occupation"])
    described = (
        rows.join(favourites(orders, rows.select("customer_key", "year").distinct()), ["customer_key", "year"], "left")
        .join(occupations, "customer_key", "left")
        .withColumn("occupation", F.coalesce("english_occupation", F.lit("")))
        .withColumn("favourite", F.coalesce("favourite", F.lit("")))
    )
    earlier = described.where(F.col("year") < latest)
    overall = earlier.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    favourite = overall.agg(F.min(F.struct(-F.col("n"), F.col("category")))["category"]).scalar()
    return (
        described.where(F.col("year") >= latest)
        .join(first, "customer_key")
        .where(F.col("ordered").isNull() | (F.col("ordered") > F.col("first.ordered")))
        .join(next_category_model(earlier), KIND, "left")
        .select(
            "customer_key",
            "sales_order_number",
            F.col("category").alias("actual_category"),
            F.coalesce("predicted", favourite, "first.category").alias("predicted_category"),
        )
    )
