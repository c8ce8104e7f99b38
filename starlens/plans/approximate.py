"""Approximate aggregates and repeatable samples for large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import profit, to_double
from starlens.operators.copies import COPY_INDEX, number_copies
from starlens.operators.lookup import broadcast_if_small, dimension_rows
from starlens.operators.sampling import bernoulli
from starlens.plans.hierarchy import product_category
from starlens.sources.schemas import SALE_ID
from starlens.sources.tables import StarTables

# Relative standard error of the distinct-count sketch: 1%, so a 5% error is a 5-sigma event.
DISTINCT_RSD = 0.01
# Groups whose estimate is below this are recounted exactly (they are small by definition).
EXACT_BELOW = 1000
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def _with_territory_group(star: StarTables) -> DataFrame:
    groups = dimension_rows(star.territory, "sales_territory_key", ["sales_territory_group"])
    return star.sales.select("sales_territory_key", "customer_key").join(
        groups, "sales_territory_key", "left"
    )


def approx_distinct_customers_by_territory(star: StarTables) -> DataFrame:
    """Estimated distinct customers and exact line counts per territory group.

    A HyperLogLog++ sketch per group is merged map-side, so no customer list is shuffled.
    Groups estimated below ``EXACT_BELOW`` customers are recounted exactly; only their
    (group, customer) pairs, de-duplicated map-side, are shuffled for that.
    """
    rows = _with_territory_group(star)
    approx = rows.groupBy("sales_territory_group").agg(
        F.approx_count_distinct("customer_key", DISTINCT_RSD).alias("_approx"),
        F.count(F.lit(1)).alias("sale_count"),
    )
    # At most one row per territory group, and territories were proven small above.
    small = approx.where(F.col("_approx") < EXACT_BELOW).select("sales_territory_group")
    exact = (
        rows.join(F.broadcast(small), rows["sales_territory_group"].eqNullSafe(small["sales_territory_group"]), "left_semi")
        .groupBy("sales_territory_group")
        .agg(F.count_distinct("customer_key").alias("_exact"))
    )
    joined = approx.join(
        exact, approx["sales_territory_group"].eqNullSafe(exact["sales_territory_group"]), "left"
    ).select(
        approx["sales_territory_group"],
        F.coalesce(F.col("_exact"), F.col("_approx")).cast("bigint").alias("approx_customers"),
        F.col("sale_count").cast("bigint").alias("sale_count"),
    )
    return joined.orderBy(F.desc("sale_count"), F.asc_nulls_last("sales_territory_group"))


def approx_sales_quantiles_by_category(star: StarTables) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per reached category.

    Quantile sketches (Greenwald-Khanna summaries) are built per task and merged, so a
    category holding most sales never gathers its values in one place.
    """
    products = broadcast_if_small(star.product.select("product_key", "product_subcategory_key"), star.product)
    subcategories = dimension_rows(
        star.subcategory, "product_subcategory_key", ["product_category_key"]
    )
    categories = dimension_rows(
        star.category, "product_category_key", ["english_product_category_name"]
    )
    reached = broadcast_if_small(
        products.join(subcategories, "product_subcategory_key")
        .join(categories, "product_category_key")
        .select("product_key", "english_product_category_name"),
        star.product,
    )
    amounts = star.sales.select("product_key", "sales_amount").where(F.col("sales_amount").isNotNull())
    q = F.percentile_approx("sales_amount", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        amounts.join(reached, "product_key")
        .groupBy("english_product_category_name")
        .agg(F.count(F.lit(1)).alias("amount_count"), q.alias("_q"))
        .select(
            "english_product_category_name",
            F.col("amount_count").cast("bigint").alias("amount_count"),
            F.col("_q")[0].alias("median_amount"),
            F.col("_q")[1].alias("p90_amount"),
        )
        .orderBy("english_product_category_name")
    )


def sampled_sales_points(star: StarTables, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of the per-sale scatter points.

    Each sale, including each copy of a repeated sale, is kept independently with probability
    ``fraction``, decided by a hash of the seed, the sale's identity and its copy number, so
    the sample does not depend on partitioning or file order. Sampling happens before the
    category lookup, so the lookup only touches the kept rows.
    """
    cols = [*SALE_ID, "product_key", "sales_amount", "total_product_cost", "order_quantity"]
    numbered = number_copies(star.sales.select(*cols))
    kept = numbered.where(bernoulli(seed, [*SALE_ID, COPY_INDEX], fraction, salt="points"))
    categories = product_category(star).withColumnRenamed("english_product_category_name", "product_category")
    return kept.join(categories, "product_key", "left").select(
        "sales_amount", to_double(profit()).alias("profit_margin"), "product_category", "order_quantity"
    )
