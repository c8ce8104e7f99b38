"""Products that customers have not bought yet, ranked by how many customers of like taste bought them.

A customer's taste is the category of most of the products they bought. Every taste has one ranking of all
products; rare tastes lean on the buyers of all. A customer gets the first places of their taste's ranking that
they don't own. So customers are never compared with one another, nor with all products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.days import day_number
from starlens.operators.lookup import broadcast_if_small, dimension_rows
from starlens.sources.tables import StarTables
from starlens.storage import stored

RECOMMENDED = 10
TEST_DAYS = 90
#: Buyers of all tastes that are added to every taste's own.
PRIOR_BUYERS = 1000.0
PRODUCT = "product_alternate_key"


def owned_products(star: StarTables) -> DataFrame:
    """(run, customer_key, product_alternate_key, category): what each customer owns when a run starts.

    Run "test" knows the sales before the latest 90 days, run "next" knows all. Versions are one product.
    """
    products = dimension_rows(star.product, "product_key", [PRODUCT, "product_subcategory_key"], unique=True)
    subcategories = dimension_rows(star.subcategory, "product_subcategory_key", ["product_category_key"])
    described = broadcast_if_small(
        products.join(subcategories, "product_subcategory_key", "left").select(
            "product_key", PRODUCT, F.coalesce("product_category_key", F.lit(0)).alias("category")
        ),
        star.product,
    )
    last = star.sales.agg(F.max(day_number("order_date"))).scalar()
    known_in = F.when(F.col("bought") <= last - TEST_DAYS, F.array(F.lit("test"), F.lit("next")))
    return (
        star.sales.where(F.col("customer_key").isNotNull())
        .join(described, "product_key")
        .groupBy("customer_key", PRODUCT)
        .agg(F.min(day_number("order_date")).alias("bought"), F.min("category").alias("category"))
        .select(F.explode(F.coalesce(known_in, F.array(F.lit("next")))).alias("run"), "customer_key", PRODUCT, "category")
    )


def taste_rankings(star: StarTables, owned: DataFrame, places: int) -> DataFrame:
    """(run, taste, place, product_alternate_key): the first ``places`` products of every taste."""
    buyers = owned.groupBy("run", "taste", PRODUCT).agg(F.count(F.lit(1)).alias("buyers"))
    # One row for each run and category, a fixed dimension.
    tastes = owned.groupBy("run").agg(F.collect_set("taste").alias("tastes"), F.count_distinct("customer_key").alias("customers"))
    catalogue = star.product.select(PRODUCT).distinct().withColumn("run", F.explode(F.array(F.lit("test"), F.lit("next"))))
    everyone = buyers.groupBy("run", PRODUCT).agg(F.sum("buyers").alias("all_buyers"))
    share = F.coalesce("all_buyers", F.lit(0)) / F.col("customers")
    order = Window.partitionBy("run", "taste").orderBy(F.desc("score"), PRODUCT)
    return (
        catalogue.join(everyone, ["run", PRODUCT], "left")
        .join(F.broadcast(tastes), "run")
        .select("run", PRODUCT, share.alias("share"), F.explode("tastes").alias("taste"))
        .join(buyers, ["run", "taste", PRODUCT], "left")
        .withColumn("score", F.coalesce("buyers", F.lit(0)) + PRIOR_BUYERS * F.col("share"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= places)
        .select("run", "taste", "place", PRODUCT)
    )


def product_recommendations(star: StarTables) -> DataFrame:
    """Ten products for every customer in runs "test" and "next", or all that they don't own if fewer."""
    customer = ["run", "customer_key"]
    owned = stored(owned_products(star), "owned_products")
    tastes = (
        owned.groupBy(*customer, "category").agg(F.count(F.lit(1)).alias("products"))
        .groupBy(*customer)
        .agg(F.min(F.struct(-F.col("products"), F.col("category")))["category"].alias("taste"), F.sum("products").alias("owned"))
    )
    owned = stored(owned.join(tastes, customer), "owned_products")
    most = owned.agg(F.max("owned")).first()[0] or 0
    rankings = stored(taste_rankings(star, owned, RECOMMENDED + most), "taste_rankings")
    # Among so many first places at least ten are free.
    first_places = F.sequence(F.lit(1), (F.col("owned") + RECOMMENDED).cast("int"))
    return (
        owned.join(rankings, ["run", "taste", PRODUCT], "left")
        .groupBy(*customer, "taste", "owned").agg(F.collect_list("place").alias("taken"))
        .select(*customer, "taste", F.slice(F.array_except(first_places, "taken"), 1, RECOMMENDED).alias("free"))
        .select(*customer, "taste", F.posexplode("free").alias("before", "place"))
        .join(rankings, ["run", "taste", "place"])
        .select(*customer, (F.col("before") + 1).alias("rank"), PRODUCT)
    )
