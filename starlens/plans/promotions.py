"""Discounts against what promotions grant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.lookup import dimension_rows
from starlens.sources.schemas import SALE_ID
from starlens.sources.tables import StarTables

#: Rates that differ by less are the same.
RATE_TOLERANCE = 0.00001


def promotion_discount_audit(star: StarTables, promotion: DataFrame) -> DataFrame:
    """Discounted sales whose promotion is unknown, was not running on the order day or grants a lower rate."""
    terms = ["english_promotion_name", "discount_pct", "start_date", "end_date"]
    known = dimension_rows(promotion.withColumn("found", F.lit(True)), "promotion_key", [*terms, "found"])
    day = F.to_date("order_date")
    stopped = (day < F.to_date("start_date")) | F.coalesce(day > F.to_date("end_date"), F.lit(False))
    fault = (
        F.when(F.col("found").isNull(), "unknown")
        .when(stopped, "not running")
        .when(F.col("unit_price_discount_pct") > F.col("discount_pct") + RATE_TOLERANCE, "excess rate")
    )
    return (
        star.sales.where(F.col("unit_price_discount_pct") > 0)
        .join(known, "promotion_key", "left")
        .select(*SALE_ID, F.col("promotion_key").cast("int"), "english_promotion_name", "discount_amount", fault.alias("fault"))
        .where(F.col("fault").isNotNull())
    )
