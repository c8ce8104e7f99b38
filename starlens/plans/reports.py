"""The sales business questions.

Every report first totals the fact table per foreign key (``groupBy`` with map-side partial
aggregation), and only then joins the much smaller per-key totals to dimensions. A hot key
that holds a large share of all sales is collapsed inside each map task, so no join or
shuffle partition ever carries its raw rows, and the big fact table is scanned once with
only the columns a report needs.

Totals are exact: per-key sums add 64-bit integers of ten-thousandths and later levels add
decimals (see ``starlens.functions.money``); results are returned as doubles.
``profit_margin`` is an amount: the sum of ``sales_amount - total_product_cost`` over rows
where both are known, so it differs from total sales minus total cost when costs are NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import money_units, profit, profit_units, to_double, units_to_money
from starlens.functions.patterns import DEFAULT_FAMILY_PATTERNS, like_any
from starlens.operators.lookup import broadcast_if_small, bounded_broadcast, dimension_rows, lookup_for_few
from starlens.plans.hierarchy import product_category, product_hierarchy
from starlens.sources.tables import StarTables
from starlens.storage import materialize, stored

_S, _P = "_sales", "_profit"


def totals_by(sales: DataFrame, keys: Sequence[str], with_profit: bool = True) -> DataFrame:
    """Exact sales (and profit) totals per key combination, NULL keys forming a group.

    The fact-sized aggregation sums 64-bit integers (ten-thousandths); the per-key totals are
    turned into exact decimals for the small aggregations that follow.
    """
    aggs = [F.sum(money_units("sales_amount")).alias(_S)]
    if with_profit:
        aggs.append(F.sum(profit_units()).alias(_P))
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    out = [units_to_money(F.col(_S)).alias(_S)]
    if with_profit:
        out.append(units_to_money(F.col(_P)).alias(_P))
    return sales.groupBy(*keys).agg(*aggs).select(*keys, *out, "_rows")


def _regroup(df: DataFrame, keys: Sequence[str], with_profit: bool = True) -> DataFrame:
    aggs = [to_double(F.sum(_S)).alias("total_sales")]
    if with_profit:
        aggs.append(to_double(F.sum(_P)).alias("profit_margin"))
    return df.groupBy(*keys).agg(*aggs)


def _by_sales_desc(df: DataFrame, *tie_keys: str) -> DataFrame:
    return df.orderBy(F.desc_nulls_last("total_sales"), *[F.asc_nulls_last(k) for k in tie_keys])


def _customer_attribute(star: StarTables, attribute: str) -> DataFrame:
    return dimension_rows(star.customer, "customer_key", [attribute])


def product_sales_profit(star: StarTables, per_product: DataFrame | None = None) -> DataFrame:
    """Sales and profit per product name as stored, highest sales first.

    Versions and different products sharing a name form one row; NULL or unknown products
    and NULL names share the NULL-name row.
    """
    per_product = per_product if per_product is not None else totals_by(star.sales, ["product_key"])
    names = dimension_rows(star.product, "product_key", ["english_product_name"])
    named = per_product.join(names, "product_key", "left")
    return _by_sales_desc(_regroup(named, ["english_product_name"]), "english_product_name")


def top_products(star: StarTables, k: int = 10) -> DataFrame:
    """The ``k`` product names with the highest sales (ties by name, NULL name last)."""
    return product_sales_profit(star).limit(k)


def revenue_share(star: StarTables, patterns: Sequence[str] = DEFAULT_FAMILY_PATTERNS) -> DataFrame:
    """Share of all revenue from products whose names match any LIKE pattern.

    One row: ``matched_sales`` (0 when nothing matches), ``total_sales`` over every sale
    including those without a product, and ``share_pct`` rounded to two decimals, NULL when
    the total is zero or NULL.
    """
    per_product = totals_by(star.sales, ["product_key"], with_profit=False)
    names = dimension_rows(star.product, "product_key", ["english_product_name"])
    named = per_product.join(names, "product_key", "left")
    matched = like_any("english_product_name", patterns)
    agg = named.agg(
        F.coalesce(F.sum(F.when(matched, F.col(_S))), F.lit(0).cast("decimal(38,4)")).alias("m"),
        F.sum(_S).alias("t"),
    )
    matched_d, total_d = to_double(F.col("m")), to_double(F.col("t"))
    share = F.round(F.try_divide(F.lit(100.0) * matched_d, total_d), 2)
    return agg.select(
        matched_d.alias("matched_sales"),
        total_d.alias("total_sales"),
        F.when(total_d == 0, F.lit(None).cast("double")).otherwise(share).alias("share_pct"),
    )


def category_sales_profit(star: StarTables, per_product: DataFrame | None = None) -> DataFrame:
    """Sales and profit per category, counting only sales whose product reaches a category."""
    per_product = per_product if per_product is not None else totals_by(star.sales, ["product_key"])
    products = broadcast_if_small(star.product.select("product_key", "product_subcategory_key"), star.product)
    subcategories = dimension_rows(
        star.subcategory, "product_subcategory_key", ["product_category_key"]
    )
    categories = dimension_rows(
        star.category, "product_category_key", ["english_product_category_name"]
    )
    reached = (
        per_product.join(products, "product_key")
        .join(subcategories, "product_subcategory_key")
        .join(categories, "product_category_key")
    )
    out = _regroup(reached, ["english_product_category_name"])
    return _by_sales_desc(out, "english_product_category_name")


def subcategory_sales_profit(star: StarTables, per_product: DataFrame | None = None) -> DataFrame:
    """Sales and profit per subcategory name, counting only sales that reach a subcategory."""
    per_product = per_product if per_product is not None else totals_by(star.sales, ["product_key"])
    products = broadcast_if_small(star.product.select("product_key", "product_subcategory_key"), star.product)
    subcategories = dimension_rows(
        star.subcategory, "product_subcategory_key", ["english_product_subcategory_name"]
    )
    reached = per_product.join(products, "product_key").join(subcategories, "product_subcategory_key")
    out = _regroup(reached, ["english_product_subcategory_name"])
    return _by_sales_desc(out, "english_product_subcategory_name")


def territory_sales(star: StarTables, per_key: DataFrame | None = None) -> DataFrame:
    """Sales per territory group; NULL or unknown territories form the NULL group."""
    if per_key is None:
        per_key = totals_by(star.sales, ["sales_territory_key"], with_profit=False)
    groups = dimension_rows(star.territory, "sales_territory_key", ["sales_territory_group"])
    out = _regroup(per_key.join(groups, "sales_territory_key", "left"), ["sales_territory_group"], False)
    return _by_sales_desc(out, "sales_territory_group")


def income_sales(star: StarTables, per_key: DataFrame | None = None) -> DataFrame:
    """Sales per exact yearly income of the buying customer, not binned."""
    if per_key is None:
        per_key = totals_by(star.sales, ["customer_key"], with_profit=False)
    incomes = _customer_attribute(star, "yearly_income")
    out = _regroup(per_key.join(incomes, "customer_key", "left"), ["yearly_income"], False)
    return _by_sales_desc(out, "yearly_income")


def occupation_sales(star: StarTables, per_key: DataFrame | None = None) -> DataFrame:
    """Sales per customer occupation text as stored."""
    if per_key is None:
        per_key = totals_by(star.sales, ["customer_key"], with_profit=False)
    jobs = _customer_attribute(star, "english_occupation")
    out = _regroup(per_key.join(jobs, "customer_key", "left"), ["english_occupation"], False)
    return _by_sales_desc(out, "english_occupation")


def _income_product_totals(star: StarTables, per_pair: DataFrame | None = None) -> DataFrame:
    """Sales totals per (yearly_income, product_key).

    Totals per (customer, product) pass through the one fact-sized join, to customers; the
    result is then tiny (incomes x products) for the product lookups that follow.
    """
    if per_pair is None:
        per_pair = totals_by(star.sales, ["customer_key", "product_key"], with_profit=False)
    incomes = _customer_attribute(star, "yearly_income")
    with_income = per_pair.join(incomes, "customer_key", "left")
    return with_income.groupBy("yearly_income", "product_key").agg(F.sum(_S).alias(_S))


def _income_order(df: DataFrame) -> DataFrame:
    return df.orderBy(
        F.asc_nulls_first("yearly_income"),
        F.desc_nulls_last("total_sales"),
        F.asc_nulls_first("english_product_category_name"),
    )


def income_category_sales(star: StarTables, per_pair: DataFrame | None = None) -> DataFrame:
    """Sales per (yearly income, product category); each sale counts exactly once."""
    per_income = _income_product_totals(star, per_pair)
    categories = product_category(star)
    out = _regroup(
        per_income.join(categories, "product_key", "left"),
        ["yearly_income", "english_product_category_name"],
        False,
    )
    return _income_order(out)


def income_category_sales_as_written(star: StarTables) -> DataFrame:
    """Sales per (income, category) when products are joined on the subcategory key.

    Each sale is repeated once per product sharing its product's subcategory, which inflates
    the totals. Instead of materialising the repeated rows, the product hierarchy is counted
    per (subcategory, category) and each total is multiplied by that count.
    """
    per_income = _income_product_totals(star)
    subcats = broadcast_if_small(
        star.product.select("product_key", "product_subcategory_key").distinct(), star.product
    )
    per_subcat = (
        per_income.join(subcats, "product_key", "left")
        .groupBy("yearly_income", "product_subcategory_key")
        .agg(F.sum(_S).alias(_S))
    )
    fanout = broadcast_if_small(
        product_hierarchy(star)
        .where(F.col("product_subcategory_key").isNotNull())
        .groupBy("product_subcategory_key", "english_product_category_name")
        .agg(F.count(F.lit(1)).alias("_copies")),
        star.product,
    )
    repeated = per_subcat.join(fanout, "product_subcategory_key", "left").select(
        "yearly_income",
        "english_product_category_name",
        (F.col(_S) * F.coalesce(F.col("_copies"), F.lit(1))).alias(_S),
    )
    out = _regroup(repeated, ["yearly_income", "english_product_category_name"], False)
    return _income_order(out)


def sales_profit_points(star: StarTables) -> DataFrame:
    """One point per sale: amount, profit, category and quantity, for a scatter chart."""
    categories = product_category(star).withColumnRenamed(
        "english_product_category_name", "product_category"
    )
    return star.sales.select(
        "product_key", "sales_amount", "total_product_cost", "order_quantity"
    ).join(categories, "product_key", "left").select(
        "sales_amount",
        to_double(profit()).alias("profit_margin"),
        "product_category",
        "order_quantity",
    )


def territory_yearly_sales(star: StarTables) -> DataFrame:
    """Sales and line counts per (calendar year of the order, territory group)."""
    per_key = totals_by(star.sales, ["order_date_key", "sales_territory_key"], with_profit=False)
    years = dimension_rows(star.date, "date_key", ["calendar_year"])
    groups = dimension_rows(star.territory, "sales_territory_key", ["sales_territory_group"])
    joined = per_key.join(years, per_key["order_date_key"] == years["date_key"], "left").join(
        groups, "sales_territory_key", "left"
    )
    return (
        joined.groupBy("calendar_year", "sales_territory_group")
        .agg(to_double(F.sum(_S)).alias("total_sales"), F.sum("_rows").alias("sale_count"))
        .orderBy(F.asc_nulls_last("calendar_year"), F.desc_nulls_last("total_sales"),
                 F.asc_nulls_last("sales_territory_group"))
    )


def product_family_sales(
    star: StarTables, patterns: Sequence[str] = DEFAULT_FAMILY_PATTERNS
) -> DataFrame:
    """The sales of products whose names match any LIKE pattern, one row per sale.

    The matching products are found first; when that set is proven small it is broadcast, so
    the fact table is filtered inside each scan task without being shuffled.
    """
    family = bounded_broadcast(
        star.product.select("product_key", "english_product_name")
        .where(like_any("english_product_name", patterns))
        .distinct()
    )
    return star.sales.select(
        "sales_order_number", "sales_order_line_number", "revision_number", "product_key",
        "sales_amount",
    ).join(family, "product_key").select(
        "sales_order_number", "sales_order_line_number", "revision_number", "product_key",
        "english_product_name", "sales_amount",
    )


def sales_missing_product(star: StarTables) -> DataFrame:
    """Sales whose product key is NULL or matches no product (an anti-join)."""
    keys = dimension_rows(star.product, "product_key", unique=True)
    cols = ["sales_order_number", "sales_order_line_number", "revision_number", "product_key",
            "order_date_key", "sales_amount"]
    return star.sales.select(*cols).join(keys, "product_key", "left_anti").select(*cols)


def sales_preview(star: StarTables, n: int = 10) -> DataFrame:
    """The first ``n`` denormalised sales ordered by order number, line and revision.

    ``orderBy().limit()`` plans as a top-k per task, so only ``n`` rows per task are kept.
    Those rows are stored once, and only the dimension rows for their keys are looked up,
    so a preview never shuffles a large dimension.
    """
    ids = ["sales_order_number", "sales_order_line_number", "revision_number"]
    first = materialize(
        star.sales.select(*ids, "product_key", "customer_key", "sales_amount").orderBy(*ids).limit(n)
    )
    named = lookup_for_few(first, star.product, "product_key", ["english_product_name"])
    described = lookup_for_few(named, star.customer, "customer_key", ["english_occupation"])
    return described.select(
        *ids, "product_key", "customer_key", "sales_amount", "english_product_name", "english_occupation"
    ).orderBy(*ids)


def sales_business_report(star: StarTables) -> DataFrame:
    """The six business questions answered in one run, as one long table.

    The fact table is scanned and shuffled once: a single grouping-sets aggregate totals it
    per product, per customer, per territory and per (customer, product). The totals are stored,
    and every question is answered from them. Columns: ``report``, ``group_1``, ``group_2`` (group values
    as text), ``total_sales`` and ``profit_margin`` (NULL where a question has no profit).
    Rows are ordered by report, then as each question orders them.
    """
    keys = ["product_key", "customer_key", "sales_territory_key"]
    sets = [["product_key"], ["customer_key"], ["sales_territory_key"], ["customer_key", "product_key"]]
    totals = star.sales.groupingSets(sets, *keys).agg(
        units_to_money(F.sum(money_units("sales_amount"))).alias(_S),
        units_to_money(F.sum(profit_units())).alias(_P),
        F.count(F.lit(1)).alias("_rows"),
        F.grouping_id().alias("_set"),
    )
    totals = stored(totals, "sales_totals")

    def only(*grouped: str) -> DataFrame:
        gid = sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in grouped)
        return totals.where(F.col("_set") == gid).select(*grouped, _S, _P, "_rows")

    per_product, per_customer = only("product_key"), only("customer_key")
    parts = [
        ("product", product_sales_profit(star, per_product), ["english_product_name"]),
        ("category", category_sales_profit(star, per_product), ["english_product_category_name"]),
        ("subcategory", subcategory_sales_profit(star, per_product), ["english_product_subcategory_name"]),
        ("territory", territory_sales(star, only("sales_territory_key")), ["sales_territory_group"]),
        ("income", income_sales(star, per_customer), ["yearly_income"]),
        ("occupation", occupation_sales(star, per_customer), ["english_occupation"]),
        ("income_category", income_category_sales(star, only("customer_key", "product_key")),
         ["yearly_income", "english_product_category_name"]),
    ]
    frames = []
    for i, (report, df, groups) in enumerate(parts):
        second = F.col(groups[1]).cast("string") if len(groups) > 1 else F.lit(None).cast("string")
        margin = F.col("profit_margin") if "profit_margin" in df.columns else F.lit(None).cast("double")
        income = F.col("yearly_income") if groups[0] == "yearly_income" else F.lit(None).cast("double")
        frames.append(df.select(
            F.lit(i).alias("_report_order"),
            F.lit(report).alias("report"),
            F.col(groups[0]).cast("string").alias("group_1"),
            second.alias("group_2"),
            "total_sales",
            margin.alias("profit_margin"),
            income.alias("_income"),
        ))
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    ordered = union.orderBy(
        "_report_order",
        F.when(F.col("report") == "income_category", F.col("_income")).asc_nulls_first(),
        F.desc_nulls_last("total_sales"),
        F.asc_nulls_last("group_1"),
        F.asc_nulls_last("group_2"),
    )
    return ordered.select("report", "group_1", "group_2", "total_sales", "profit_margin")
