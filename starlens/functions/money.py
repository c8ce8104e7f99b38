"""Exact money arithmetic.

Amounts arrive as doubles carrying at most four decimals. Summing doubles depends on the
order rows are added in, which changes with partitioning, so totals are summed as decimals
and turned back into doubles only at the end. Decimal sums are also exact over very many rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Scale used for every money amount: four decimal places, up to 10^14 per value.
MONEY = DecimalType(18, 4)


def money(name: str | Column) -> Column:
    """A money column as an exact decimal."""
    col = F.col(name) if isinstance(name, str) else name
    return col.cast(MONEY)


def profit(sales: str = "sales_amount", cost: str = "total_product_cost") -> Column:
    """Per-row profit amount: sales minus cost, NULL when either is NULL."""
    return money(sales) - money(cost)


def to_double(expr: Column) -> Column:
    return expr.cast("double")


# Money as a whole number of ten-thousandths: 64-bit integer sums are exact and run on the
# fast fixed-width aggregation path. One group may total up to 9.2e14 currency units; beyond
# that the sum overflows and, with ANSI mode on, the job fails instead of returning a wrong total.
UNITS_PER_MONEY = 10_000


def money_units(name: str | Column) -> Column:
    """A money column as a bigint count of ten-thousandths (exact for four-decimal amounts)."""
    col = F.col(name) if isinstance(name, str) else name
    return F.round(col * F.lit(UNITS_PER_MONEY)).cast("bigint")


def profit_units(sales: str = "sales_amount", cost: str = "total_product_cost") -> Column:
    """Per-row profit in ten-thousandths, NULL when either amount is NULL."""
    return money_units(sales) - money_units(cost)


def units_to_money(units: Column) -> Column:
    """Ten-thousandths back to an exact decimal amount."""
    return units.cast("decimal(38,0)") * F.lit("0.0001").cast("decimal(5,4)")
