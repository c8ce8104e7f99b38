"""The denormalised sales table: every sale with its product, hierarchy, customer, date and territory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.lookup import broadcast_if_small, dimension_rows
from starlens.sources.tables import StarTables

WIDE_ATTRIBUTES = (
    "english_product_name",
    "product_subcategory_key",
    "english_product_subcategory_name",
    "product_category_key",
    "english_product_category_name",
    "yearly_income",
    "english_occupation",
    "calendar_year",
    "month_number_of_year",
    "sales_territory_region",
    "sales_territory_country",
    "sales_territory_group",
)


def sales_wide(star: StarTables) -> DataFrame:
    """One row per sale, all fact columns kept, attributes looked up by left joins.

    Each dimension contributes its distinct rows over the looked-up columns. The product
    hierarchy is resolved on the (small) product side first, so the fact meets only two
    large lookups (product, customer), each a single shuffled join; the fixed dimensions
    (date, territory) are broadcast after a size check.
    """
    products = dimension_rows(
        star.product, "product_key", ["english_product_name", "product_subcategory_key"]
    )
    subcategories = dimension_rows(
        star.subcategory,
        "product_subcategory_key",
        ["english_product_subcategory_name", "product_category_key"],
    )
    categories = dimension_rows(
        star.category, "product_category_key", ["english_product_category_name"]
    )
    product_side = broadcast_if_small(
        products.join(subcategories, "product_subcategory_key", "left").join(
            categories, "product_category_key", "left"
        ),
        star.product,
    )
    customers = dimension_rows(star.customer, "customer_key", ["yearly_income", "english_occupation"])
    dates = dimension_rows(
        star.date, "date_key", ["calendar_year", "month_number_of_year"]
    )
    territories = dimension_rows(
        star.territory,
        "sales_territory_key",
        ["sales_territory_region", "sales_territory_country", "sales_territory_group"],
    )
    fact = star.sales
    wide = (
        fact.join(product_side, "product_key", "left")
        .join(customers, "customer_key", "left")
        .join(dates, fact["order_date_key"] == dates["date_key"], "left")
        .join(territories, "sales_territory_key", "left")
    )
    return wide.select(*[fact[c] for c in fact.columns], *[F.col(c) for c in WIDE_ATTRIBUTES])
