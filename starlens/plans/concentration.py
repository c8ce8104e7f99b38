"""How much of all revenue the best-selling products bring in together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import to_double
from starlens.operators.lookup import dimension_rows
from starlens.operators.ordered import with_running_total
from starlens.plans.reports import totals_by
from starlens.sources.tables import StarTables


def revenue_concentration(star: StarTables, rows_per_range: int | None = None) -> DataFrame:
    """Every product name by sales, best first, with the revenue of all names up to it and its share in percent.

    Sales without a known product or name share one row. Sales are totalled per product before anything else, and
    the running sum is taken over ranges of the ranking, so no task sees all products.
    """
    per_product = totals_by(star.sales, ["product_key"], with_profit=False)
    names = dimension_rows(star.product, "product_key", ["english_product_name"])
    totals = per_product.join(names, "product_key", "left").groupBy("english_product_name").agg(F.sum("_sales").alias("sales"))
    order = [F.desc_nulls_last("sales"), F.asc_nulls_last("english_product_name")]
    ranked = with_running_total(totals, order, "sales", "running", "sales_rank", rows_per_range)
    revenue = to_double(F.lit(per_product.agg(F.sum("_sales")).first()[0]))
    running = to_double(F.col("running"))
    return ranked.select(
        "sales_rank",
        "english_product_name",
        to_double(F.col("sales")).alias("total_sales"),
        running.alias("running_sales"),
        F.try_divide(100 * running, F.nullif(revenue, F.lit(0.0))).alias("running_share_pct"),
    ).orderBy("sales_rank")
