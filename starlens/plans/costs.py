"""Filling gaps in product costs from earlier sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.lookup import bounded_broadcast
from starlens.operators.ordered import with_last_before
from starlens.sources.schemas import SALE_ID
from starlens.sources.tables import StarTables
from starlens.storage import stored


def earlier_unit_costs(sales: DataFrame, rows_per_range: int | None = None) -> DataFrame:
    """(product_key, order_date, unit_cost) for each moment at which a product's cost is missing.

    The unit cost is that of the product's nearest earlier sale with a cost and a quantity. Of sales at the same
    moment, the one with the highest order number, line and revision counts. Sources and gaps are reduced to one
    row per product and moment, merged into one time line per product, and scanned in ranges.
    """
    known = F.col("total_product_cost").isNotNull()
    quantity = F.when(F.col("order_quantity") != 0, F.col("order_quantity"))
    sources = (
        sales.where(known & F.col("product_key").isNotNull() & quantity.isNotNull())
        .groupBy("product_key", "order_date")
        .agg(F.max_by(F.col("total_product_cost") / quantity, F.struct(*SALE_ID)).alias("unit_cost"))
        .select("product_key", "order_date", F.lit(1).alias("is_source"), "unit_cost")
    )
    gaps = (
        sales.where(~known & F.col("product_key").isNotNull()).select("product_key", "order_date").distinct()
        .select("*", F.lit(0).alias("is_source"), F.lit(None).cast("double").alias("unit_cost"))
    )
    # A gap comes before a source of the same moment, which is not an earlier one.
    scanned = with_last_before(
        gaps.unionByName(sources), "product_key", ["order_date", "is_source"], "unit_cost", "earlier_cost", rows_per_range
    )
    return scanned.where((F.col("is_source") == 0) & F.col("earlier_cost").isNotNull()).select(
        "product_key", "order_date", F.col("earlier_cost").alias("unit_cost")
    )


def fill_missing_costs(star: StarTables, rows_per_range: int | None = None) -> DataFrame:
    """Every sale with its cost, missing ones filled from the product's nearest earlier sale, and its profit.

    Sales that have a cost, nearly all, are only projected.
    """
    sales = star.sales.select(*SALE_ID, "product_key", "order_date", "order_quantity", "total_product_cost", "sales_amount")
    found = bounded_broadcast(stored(earlier_unit_costs(sales, rows_per_range), "unit-costs"))
    known = F.col("total_product_cost").isNotNull()
    filled = (
        sales.where(~known).join(found, ["product_key", "order_date"], "left")
        .withColumn("total_product_cost", F.col("order_quantity") * F.col("unit_cost"))
    )
    complete = sales.where(known).withColumn("unit_cost", F.lit(None).cast("double"))
    return complete.unionByName(filled).select(
        *SALE_ID,
        "total_product_cost",
        (F.col("unit_cost").isNotNull() & known).alias("cost_filled"),
        (F.col("sales_amount") - F.col("total_product_cost")).alias("profit_margin"),
    )
