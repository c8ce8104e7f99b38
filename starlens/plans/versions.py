"""Which version of a product was in force when it was sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.days import best_by_day, block_of, day_number
from starlens.operators.lookup import bounded_broadcast, dimension_rows
from starlens.sources.schemas import SALE_ID
from starlens.sources.tables import StarTables
from starlens.storage import stored


def sales_version_in_force(star: StarTables) -> DataFrame:
    """Every sale with the product version in force on its order day, and whether another one was booked.

    A product's versions share its alternate key. If several are in force, the one that started last counts,
    then the highest key. Versions are first turned into the best one for each day and block of days, over the
    days with sales, so that a sale finds its version by equality.
    """
    day = day_number("order_date")
    sales = star.sales.select(*SALE_ID, "product_key", day.alias("day"), block_of(day).alias("block"))
    earliest, latest = sales.agg(F.min("day"), F.max("day")).first()
    versions = star.product.select(
        "product_alternate_key",
        F.greatest(day_number("start_date"), F.lit(earliest).cast("int")).alias("first"),
        F.least(day_number("end_date"), F.lit(latest).cast("int")).alias("last"),
        F.struct("start_date", "product_key", "list_price").alias("version"),
    )
    by_block, by_day = best_by_day(versions, "product_alternate_key", "first", "last", "version")
    by_block = bounded_broadcast(stored(by_block.withColumnRenamed("version", "of_block"), "versions"))
    by_day = bounded_broadcast(stored(by_day.withColumnRenamed("version", "of_day"), "versions"))
    products = dimension_rows(star.product, "product_key", ["product_alternate_key"], unique=True)
    version = F.greatest("of_block", "of_day")
    return (
        sales.join(products, "product_key", "left")
        .join(by_block, ["product_alternate_key", "block"], "left")
        .join(by_day, ["product_alternate_key", "day"], "left")
        .withColumn("version", version)
        .select(
            *SALE_ID,
            "product_key",
            F.col("version.product_key").alias("version_key"),
            F.col("version.list_price").alias("version_list_price"),
            (F.col("version.product_key") != F.col("product_key")).alias("other_version"),
        )
    )
