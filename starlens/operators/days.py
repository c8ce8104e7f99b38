"""Matching rows with spans of days by equality, so that no key's rows are compared with all of its spans.

Days are numbered from 1970-01-01 and grouped into blocks of ``BLOCK_DAYS``. Rows and spans meet in the blocks
that both touch. Even a key with most of the rows is spread over as many groups as there are blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_DAYS = 32


def day_number(at: str | Column) -> Column:
    """The calendar day of a date or timestamp, as a number."""
    return F.unix_date(F.to_date(at))


def block_of(day: Column) -> Column:
    return F.floor(day / BLOCK_DAYS).cast("int")


def _each(first: Column, last: Column) -> Column:
    """All numbers from first to last; none if last is smaller."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def overlapping_pairs(spans: DataFrame, key: str, first: str, last: str, columns: Sequence[str]) -> DataFrame:
    """Pairs of spans (day numbers ``first`` to ``last``) of one key that share a day, each pair once.

    Returns the key, and both spans as structs ``a`` and ``b`` of ``first``, ``columns`` and ``last``. ``a`` is the
    smaller one, so it starts first. Spans meet in every block that they touch; a pair counts in the block of its
    first shared day.
    """
    row = F.struct(first, *columns, last)
    a = spans.select(key, F.explode(_each(block_of(F.col(first)), block_of(F.col(last)))).alias("_block"), row.alias("a"))
    b = a.withColumnRenamed("a", "b")
    shared_from = F.greatest(F.col(f"a.{first}"), F.col(f"b.{first}"))
    shared_to = F.least(F.col(f"a.{last}"), F.col(f"b.{last}"))
    return (
        a.join(b, [key, "_block"])
        .where((F.col("a") < F.col("b")) & (shared_from <= shared_to) & (block_of(shared_from) == F.col("_block")))
        .drop("_block")
    )


def best_by_day(spans: DataFrame, key: str, first: str, last: str, best: str) -> tuple[DataFrame, DataFrame]:
    """The largest ``best`` among the spans of a key on any day, as two tables.

    A span's whole blocks are in the first one (key, block, best), its other days, at its ends, in the second one
    (key, day, best). The answer for a day is the larger of its block's and its own. Both hold the best value
    only, so spans that lie over one another add nothing.
    """
    start, end = F.col(first), F.col(last)
    whole_from = F.ceil(start / BLOCK_DAYS).cast("int")
    whole_to = F.floor((end + 1) / BLOCK_DAYS).cast("int") - 1
    has_whole = whole_from <= whole_to
    ends = F.when(
        has_whole, F.concat(_each(start, whole_from * BLOCK_DAYS - 1), _each((whole_to + 1) * BLOCK_DAYS, end))
    ).otherwise(_each(start, end))
    found = []
    for name, places in (("block", _each(whole_from, whole_to)), ("day", ends)):
        rows = spans.select(key, F.explode(places).alias(name), best)
        found.append(rows.groupBy(key, name).agg(F.max(best).alias(best)))
    return found[0], found[1]
