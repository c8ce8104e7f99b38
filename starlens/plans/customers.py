"""What customers are worth: lifetime sales, orders and tenure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import money, to_double
from starlens.operators.lookup import dimension_rows
from starlens.sources.tables import StarTables


def customer_figures(star: StarTables) -> DataFrame:
    """Per customer: income, main territory group, sales, orders, first and last order date, tenure.

    The main group is the one on most of the customer's rows, ties to the first by name. Both aggregates are
    combined map-side and end up partitioned by customer, so the join between them shuffles nothing.
    """
    sales = star.sales.where(F.col("customer_key").isNotNull())
    figures = sales.groupBy("customer_key").agg(
        F.sum(money("sales_amount")).alias("total_sales"),
        F.count_distinct("sales_order_number").alias("order_count"),
        F.to_date(F.min("order_date")).alias("first_order_date"),
        F.to_date(F.max("order_date")).alias("last_order_date"),
    )
    groups = dimension_rows(star.territory, "sales_territory_key", ["sales_territory_group"])
    main_group = (
        sales.groupBy("customer_key", "sales_territory_key").agg(F.count(F.lit(1)).alias("_rows"))
        .join(groups, "sales_territory_key")
        .where(F.col("sales_territory_group").isNotNull())
        .groupBy("customer_key", "sales_territory_group").agg(F.sum("_rows").alias("_rows"))
        .groupBy("customer_key")
        .agg(F.min(F.struct(-F.col("_rows"), F.col("sales_territory_group"))).alias("_main"))
        .select("customer_key", F.col("_main.sales_territory_group").alias("sales_territory_group"))
    )
    incomes = dimension_rows(star.customer, "customer_key", ["yearly_income"])
    return (
        figures.join(main_group, "customer_key", "left")
        .join(incomes, "customer_key", "left")
        .withColumn("tenure_days", F.datediff("last_order_date", "first_order_date"))
    )


def customer_lifetime_value(star: StarTables, path: str) -> DataFrame:
    """Write the figures per customer to ``path``; summarise them by yearly income and territory group."""
    customer_figures(star).write.parquet(path)
    customers = F.count(F.lit(1))
    total = to_double(F.sum("total_sales"))
    return (
        star.sales.sparkSession.read.parquet(path)
        .groupBy("yearly_income", "sales_territory_group")
        .agg(
            customers.alias("customers"),
            total.alias("total_sales"),
            F.sum("order_count").alias("order_count"),
            (total / customers).alias("avg_customer_sales"),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
            F.avg("tenure_days").alias("avg_tenure_days"),
        )
        .orderBy(F.asc_nulls_last("yearly_income"), F.asc_nulls_last("sales_territory_group"))
    )
