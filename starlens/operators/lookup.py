"""Dimension lookups.

Fact tables are joined to dimensions by key. Two rules keep this cheap at scale:

* Only the columns a query needs are taken from a dimension, and its rows are de-duplicated
  on exactly those columns, so repeated dimension rows never repeat a sale.
* A dimension is broadcast only after a row count of the stored table proves it small. The
  count needs no column values (Parquet row counts suffice). Larger dimensions are joined by
  sort-merge. Their rows are de-duplicated before the join shuffles them, never between that
  shuffle and the join, so that adaptive query execution can split a skewed key's partition.
"""

from __future__ import annotations

import weakref
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a dimension may hold to be broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


# Answers already proven for a DataFrame object, dropped when the object is.
_PROVEN: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; each task sends one number.

    The answer is remembered for this DataFrame object, so a plan that looks up the same
    dimension several times checks it once.
    """
    known = _PROVEN.setdefault(df, {})
    if max_rows not in known:
        known[max_rows] = df.count() <= max_rows
    return known[max_rows]


def _limit(max_rows: int | None) -> int:
    return BROADCAST_MAX_ROWS if max_rows is None else max_rows


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven at most ``max_rows``."""
    return F.broadcast(df) if has_at_most(df, _limit(max_rows)) else df


def dimension_rows(
    dim: DataFrame,
    key: str | Sequence[str],
    attributes: Sequence[str] = (),
    rename: dict[str, str] | None = None,
    max_broadcast_rows: int | None = None,
    unique: bool = False,
) -> DataFrame:
    """Distinct ``(key, *attributes)`` rows of a dimension, ready to join on ``key``.

    Broadcast when the stored dimension is proven to hold at most ``max_broadcast_rows``
    rows. Pass ``unique`` when the key identifies a row, or repeats do no harm (semi- and
    anti-joins): a large dimension is then not de-duplicated at all.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [F.col(c).alias((rename or {}).get(c, c)) for c in [*keys, *attributes]]
    projected = dim.select(*cols)
    if has_at_most(dim, _limit(max_broadcast_rows)):
        return F.broadcast(projected.distinct())
    return projected if unique else projected.distinct()


def broadcast_if_small(derived: DataFrame, source: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast ``derived`` when the stored table it was built from is proven small.

    For tables derived from one dimension by lookups into smaller ones (at most one row per
    source row), the source's row count bounds the result.
    """
    return F.broadcast(derived) if has_at_most(source, _limit(max_rows)) else derived


def lookup_for_few(
    rows: DataFrame,
    dim: DataFrame,
    key: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Left-join dimension attributes onto ``rows``, a result already bounded in size.

    Only the dimension rows whose key occurs in ``rows`` are kept (a broadcast semi-join on
    the dimension scan), so a handful of rows never makes a large dimension shuffle.
    """
    wanted = F.broadcast(rows.select(key).where(F.col(key).isNotNull()).distinct())
    found = dim.select(key, *attributes).join(wanted, key, "left_semi").distinct()
    return rows.join(found, key, "left")


def left_lookup(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str | None = None,
) -> DataFrame:
    """Left-join ``dim`` rows onto ``facts``; unmatched or NULL keys get NULL attributes.

    When the keys are named differently the dimension's key column is dropped.
    """
    if dim_key is None or dim_key == fact_key:
        return facts.join(dim, on=fact_key, how="left")
    joined = facts.join(dim, facts[fact_key] == dim[dim_key], "left")
    return joined.drop(dim[dim_key])
