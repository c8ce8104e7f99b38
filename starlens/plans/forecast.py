"""Monthly sales per territory group, forecast a year ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import money
from starlens.operators.lookup import dimension_rows
from starlens.sources.tables import StarTables
from starlens.storage import materialize

YEAR = 12
#: Weights that the average month of the last year may have against the same month of that year.
LEVEL_SHARES = (0.0, 0.25, 0.5, 0.75)


def monthly_history(star: StarTables) -> DataFrame:
    """One row per territory group with a map from month (counted from year 0) to sales."""
    month = F.year("order_date") * YEAR + F.month("order_date") - 1
    groups = dimension_rows(star.territory, "sales_territory_key", ["sales_territory_group"])
    return (
        star.sales.groupBy(month.alias("month"), "sales_territory_key")
        .agg(F.sum(money("sales_amount")).alias("sales"))
        .join(groups, "sales_territory_key", "left")
        .groupBy("sales_territory_group", "month")
        .agg(F.coalesce(F.sum("sales"), F.lit(0)).cast("double").alias("sales"))
        .groupBy("sales_territory_group")
        .agg(F.map_from_entries(F.collect_list(F.struct("month", "sales"))).alias("history"))
    )


def sales_in(month: Column) -> Column:
    """Sales of a month, 0 without any."""
    return F.coalesce(F.try_element_at("history", month), F.lit(0.0))


def months(first: int, last: int) -> Column:
    return F.sequence(F.lit(first), F.lit(last))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda so_far, value: so_far + value)


def expected_sales(month: Column, last_known: int, level_share: float) -> Column:
    """Forecast of one of the twelve months after ``last_known``, from the twelve months up to it."""
    level = total(F.transform(months(last_known - YEAR + 1, last_known), sales_in)) / YEAR
    return level * level_share + sales_in(month - YEAR) * (1 - level_share)


def best_level_share(history: DataFrame, last_known: int) -> float:
    """The share with the smallest absolute error over all groups when forecasting the year up to ``last_known``."""
    before = last_known - YEAR

    def error(share: float) -> Column:
        return total(F.transform(
            months(before + 1, last_known), lambda m: F.abs(sales_in(m) - expected_sales(m, before, share))
        ))

    errors = history.agg(*[F.sum(error(share)) for share in LEVEL_SHARES]).first()
    return min(zip(errors, LEVEL_SHARES))[1]


def monthly_sales_forecast(star: StarTables) -> DataFrame:
    """Twelve months of backtest and twelve of forecast per territory group.

    A forecast mixes the same month of the year before with that year's average month, which evens out chance.
    The mix is the one that did best on the year before, so backtest forecasts never see the backtest's sales.
    Only the months' totals are kept per group, a few hundred numbers at most.
    """
    history = materialize(monthly_history(star))
    last = history.agg(F.max(F.array_max(F.map_keys("history")))).first()[0]
    if last is None:  # no sales: no groups either
        last, shares = 2 * YEAR, (0.0, 0.0)
    else:
        shares = best_level_share(history, last - YEAR), best_level_share(history, last)

    def forecasts(last_known: int, share: float) -> Column:
        return F.transform(months(last_known + 1, last_known + YEAR), lambda m: F.struct(
            F.make_date((m / YEAR).cast("int"), m % YEAR + 1, F.lit(1)).alias("month"),
            F.when(m <= last, sales_in(m)).alias("actual_sales"),
            expected_sales(m, last_known, share).alias("forecast_sales"),
        ))

    return (
        history.select(
            "sales_territory_group",
            F.inline(F.concat(forecasts(last - YEAR, shares[0]), forecasts(last, shares[1]))),
        )
        .orderBy(F.asc_nulls_last("sales_territory_group"), "month")
    )
