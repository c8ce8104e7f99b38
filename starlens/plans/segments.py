"""Further breakdowns of sales: a monthly trend per territory, customer segments and product versions.

Like the reports, each one totals the fact per foreign key first and only then looks up
dimension attributes, so hot keys are combined map-side and dimensions meet small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import money, money_units, profit, to_double, units_to_money
from starlens.operators.lookup import dimension_rows
from starlens.plans.reports import totals_by
from starlens.sources.tables import StarTables

_S, _P = "_sales", "_profit"

# Customer attributes broken down by customer_segment_sales, in output order.
SEGMENTS = ("english_education", "gender", "marital_status", "commute_distance")


def monthly_sales_trend(star: StarTables) -> DataFrame:
    """Sales per (calendar year, month, territory group) with the change from the month before.

    ``prev_month_sales`` is the same group's total in the previous calendar month (NULL when
    that month had no sales), found by joining the monthly table to itself shifted by one
    month, so gaps between months are respected. ``mom_change_pct`` is the percentage change,
    rounded to two decimals, NULL when there is no previous total or it is zero.
    """
    per_key = totals_by(star.sales, ["order_date_key", "sales_territory_key"], with_profit=False)
    months = dimension_rows(star.date, "date_key", ["calendar_year", "month_number_of_year"])
    groups = dimension_rows(star.territory, "sales_territory_key", ["sales_territory_group"])
    joined = per_key.join(months, per_key["order_date_key"] == months["date_key"], "left").join(
        groups, "sales_territory_key", "left"
    )
    monthly = joined.groupBy("calendar_year", "month_number_of_year", "sales_territory_group").agg(
        F.sum(_S).alias(_S), F.sum("_rows").alias("sale_count")
    ).withColumn("_month", F.col("calendar_year") * 12 + F.col("month_number_of_year") - 1)
    previous = monthly.select(
        (F.col("_month") + 1).alias("_month"),
        F.col("sales_territory_group").alias("_group"),
        F.col(_S).alias("_prev"),
    )
    cond = (monthly["_month"] == previous["_month"]) & monthly["sales_territory_group"].eqNullSafe(
        previous["_group"]
    )
    total = to_double(F.col(_S))
    prev = to_double(F.col("_prev"))
    change = F.when(prev != 0, F.round(F.lit(100.0) * (total - prev) / prev, 2))
    return (
        monthly.join(previous, cond, "left")
        .select(
            "calendar_year",
            "month_number_of_year",
            "sales_territory_group",
            total.alias("total_sales"),
            F.col("sale_count").cast("bigint").alias("sale_count"),
            prev.alias("prev_month_sales"),
            change.alias("mom_change_pct"),
        )
        .orderBy(
            F.asc_nulls_last("calendar_year"),
            F.asc_nulls_last("month_number_of_year"),
            F.asc_nulls_last("sales_territory_group"),
        )
    )


def customer_segment_sales(star: StarTables) -> DataFrame:
    """Sales, profit and buying customers per value of four customer attributes.

    One grouping-sets aggregate over per-customer totals covers every attribute. Unknown
    customers and NULL attribute values form a NULL value within each segment.
    Columns: segment, value, total_sales, profit_margin, customers (distinct non-NULL keys).
    """
    per_customer = totals_by(star.sales, ["customer_key"])
    attrs = dimension_rows(star.customer, "customer_key", list(SEGMENTS))
    joined = per_customer.join(attrs, "customer_key", "left")
    sets = [[s] for s in SEGMENTS]
    agg = joined.groupingSets(sets, *SEGMENTS).agg(
        F.sum(_S).alias(_S),
        F.sum(_P).alias(_P),
        F.count_distinct("customer_key").alias("customers"),
        F.grouping_id().alias("_set"),
    )
    n = len(SEGMENTS)
    segment = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    order = F.lit(None).cast("int")
    for i, s in enumerate(SEGMENTS):
        gid = sum(1 << (n - 1 - j) for j in range(n) if j != i)
        segment = F.when(F.col("_set") == gid, F.lit(s)).otherwise(segment)
        value = F.when(F.col("_set") == gid, F.col(s)).otherwise(value)
        order = F.when(F.col("_set") == gid, F.lit(i)).otherwise(order)
    return (
        agg.select(
            order.alias("_order"),
            segment.alias("segment"),
            value.alias("value"),
            to_double(F.col(_S)).alias("total_sales"),
            to_double(F.col(_P)).alias("profit_margin"),
            F.col("customers").cast("bigint").alias("customers"),
        )
        .orderBy("_order", F.desc_nulls_last("total_sales"), F.asc_nulls_last("value"))
        .drop("_order")
    )


def product_version_sales(star: StarTables) -> DataFrame:
    """Sales per product (alternate key) across its price versions.

    For each alternate key: how many versions it has, total sales and profit, and the sales
    of its current version (Status 'Current') against those of older versions, to see revenue
    before and after price changes. Sales without a known product form the NULL row.
    """
    per_product = totals_by(star.sales, ["product_key"])
    versions = dimension_rows(star.product, "product_key", ["product_alternate_key", "status"])
    joined = per_product.join(versions, "product_key", "left")
    current = F.coalesce(F.col("status") == "Current", F.lit(False))
    sales_by_alt = joined.groupBy("product_alternate_key").agg(
        to_double(F.sum(_S)).alias("total_sales"),
        to_double(F.sum(_P)).alias("profit_margin"),
        to_double(F.sum(F.when(current, F.col(_S)))).alias("current_version_sales"),
        to_double(F.sum(F.when(~current, F.col(_S)))).alias("older_version_sales"),
    )
    counts = (
        star.product.select("product_alternate_key", "product_key")
        .distinct()
        .groupBy("product_alternate_key")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    return (
        sales_by_alt.join(counts, sales_by_alt["product_alternate_key"].eqNullSafe(counts["product_alternate_key"]), "left")
        .select(
            sales_by_alt["product_alternate_key"],
            F.coalesce(F.col("versions"), F.lit(0)).cast("bigint").alias("versions"),
            "total_sales",
            "profit_margin",
            "current_version_sales",
            "older_version_sales",
        )
        .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("product_alternate_key"))
    )


def discount_effect_sales(star: StarTables) -> DataFrame:
    """Volume, revenue and profit per (promotion, unit-price discount), to see whether discounts pay.

    Columns: promotion_key, unit_price_discount_pct, sale_count, order_quantity (sum),
    extended_amount (list value before discount), discount_amount, total_sales, profit_margin
    and margin_pct (profit as a percentage of sales, two decimals, NULL when sales are 0 or NULL).
    A single aggregate over the fact, with decimal money sums, which hold one promotion's sales at any size.
    """
    keys = ["promotion_key", "unit_price_discount_pct"]
    agg = star.sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum(F.col("order_quantity").cast("bigint")).alias("order_quantity"),
        F.sum(money("extended_amount")).alias("_ext"),
        F.sum(money("discount_amount")).alias("_disc"),
        F.sum(money("sales_amount")).alias(_S),
        F.sum(profit()).alias(_P),
    )
    sales, prof = to_double(F.col(_S)), to_double(F.col(_P))
    margin = F.when(sales != 0, F.round(F.lit(100.0) * prof / sales, 2))
    return agg.select(
        *keys,
        F.col("sale_count").cast("bigint").alias("sale_count"),
        "order_quantity",
        to_double(F.col("_ext")).alias("extended_amount"),
        to_double(F.col("_disc")).alias("discount_amount"),
        sales.alias("total_sales"),
        prof.alias("profit_margin"),
        margin.alias("margin_pct"),
    ).orderBy(F.asc_nulls_last("promotion_key"), F.asc_nulls_last("unit_price_discount_pct"))


def ship_delay_report(star: StarTables) -> DataFrame:
    """Days from order to shipment per (order year, territory group), with late shipments.

    ``avg_days_to_ship`` and ``max_days_to_ship`` count whole days between the order and ship
    timestamps over lines with both known; ``late_count`` counts lines shipped after their due
    date. The order year comes from the order timestamp, so lines with unknown date keys still
    count. Pre-aggregated per territory key before the (broadcast) territory lookup.
    """
    days = F.datediff(F.to_date("ship_date"), F.to_date("order_date"))
    per_key = star.sales.groupBy(F.year("order_date").alias("order_year"), "sales_territory_key").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.count(days).alias("_shipped"),
        F.sum(days.cast("bigint")).alias("_days"),
        F.max(days).alias("_max"),
        F.count_if(F.col("ship_date") > F.col("due_date")).alias("_late"),
    )
    groups = dimension_rows(star.territory, "sales_territory_key", ["sales_territory_group"])
    out = per_key.join(groups, "sales_territory_key", "left").groupBy("order_year", "sales_territory_group").agg(
        F.sum("sale_count").alias("sale_count"),
        F.sum("_shipped").alias("_shipped"),
        F.sum("_days").alias("_days"),
        F.max("_max").alias("max_days_to_ship"),
        F.sum("_late").alias("late_count"),
    )
    return out.select(
        "order_year",
        "sales_territory_group",
        F.col("sale_count").cast("bigint").alias("sale_count"),
        F.round(F.try_divide(F.col("_days").cast("double"), F.col("_shipped").cast("double")), 4).alias("avg_days_to_ship"),
        F.col("max_days_to_ship").cast("int").alias("max_days_to_ship"),
        F.col("late_count").cast("bigint").alias("late_count"),
    ).orderBy(F.asc_nulls_last("order_year"), F.asc_nulls_last("sales_territory_group"))


def repeat_customer_sales(star: StarTables) -> DataFrame:
    """Share of revenue from repeat customers per (order year, territory group).

    A repeat customer has placed more than one distinct order (sales order number) over the
    whole table. Per customer the distinct orders are counted once (a shuffle of
    (customer, order) pairs, de-duplicated map-side), then joined to sales totals per
    (customer, year, territory key); sales with a NULL customer key count as not repeat.
    Columns: order_year, sales_territory_group, total_sales, repeat_sales, repeat_share_pct
    (two decimals, NULL when the total is 0 or NULL) and customers (distinct non-NULL keys).
    """
    orders = (
        star.sales.where(F.col("customer_key").isNotNull())
        .select("customer_key", "sales_order_number")
        .distinct()
        .groupBy("customer_key")
        .agg(F.count(F.lit(1)).alias("_orders"))
        .where(F.col("_orders") > 1)
        .select("customer_key", F.lit(True).alias("_repeat"))
    )
    per_customer = totals_by(
        star.sales.withColumn("order_year", F.year("order_date")),
        ["customer_key", "order_year", "sales_territory_key"],
        with_profit=False,
    )
    flagged = per_customer.join(orders, "customer_key", "left")
    groups = dimension_rows(star.territory, "sales_territory_key", ["sales_territory_group"])
    out = flagged.join(groups, "sales_territory_key", "left").groupBy("order_year", "sales_territory_group").agg(
        F.sum(_S).alias("_t"),
        F.sum(F.when(F.coalesce(F.col("_repeat"), F.lit(False)), F.col(_S))).alias("_r"),
        F.count_distinct("customer_key").alias("customers"),
    )
    total, repeat = to_double(F.col("_t")), to_double(F.coalesce(F.col("_r"), F.lit(0).cast("decimal(38,4)")))
    share = F.when(total != 0, F.round(F.lit(100.0) * repeat / total, 2))
    return out.select(
        "order_year",
        "sales_territory_group",
        total.alias("total_sales"),
        repeat.alias("repeat_sales"),
        share.alias("repeat_share_pct"),
        F.col("customers").cast("bigint").alias("customers"),
    ).orderBy(F.asc_nulls_last("order_year"), F.asc_nulls_last("sales_territory_group"))


def basket_size_report(star: StarTables) -> DataFrame:
    """Order size per (order year, month, territory group): orders, lines and order value.

    Lines are first totalled per order (with its order month and territory), a shuffle of
    narrow rows combined map-side; the per-order table is then summarised per group. An order
    whose lines carry different months or territories counts once in each. Columns:
    order_year, order_month, sales_territory_group, orders, lines, avg_lines_per_order,
    avg_order_value (total sales / orders) and max_order_value.
    """
    per_order = star.sales.groupBy(
        "sales_order_number",
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        "sales_territory_key",
    ).agg(
        F.count(F.lit(1)).alias("_lines"),
        units_to_money(F.sum(money_units("sales_amount"))).alias("_value"),
    )
    groups = dimension_rows(star.territory, "sales_territory_key", ["sales_territory_group"])
    out = per_order.join(groups, "sales_territory_key", "left").groupBy(
        "order_year", "order_month", "sales_territory_group"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").alias("lines"),
        F.sum("_value").alias("_total"),
        F.max("_value").alias("_max"),
    )
    orders = F.col("orders").cast("double")
    return out.select(
        "order_year",
        "order_month",
        "sales_territory_group",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("lines").cast("bigint").alias("lines"),
        F.round(F.col("lines").cast("double") / orders, 4).alias("avg_lines_per_order"),
        F.round(to_double(F.col("_total")) / orders, 4).alias("avg_order_value"),
        to_double(F.col("_max")).alias("max_order_value"),
    ).orderBy(
        F.asc_nulls_last("order_year"), F.asc_nulls_last("order_month"), F.asc_nulls_last("sales_territory_group")
    )
