"""Case-sensitive SQL LIKE matching against several patterns at once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product families whose share of revenue the sales report tracks by default.
DEFAULT_FAMILY_PATTERNS = ("Ridge-200 Black%", "Ridge-200 Silver%")


def like_any(col: str | Column, patterns: Sequence[str]) -> Column:
    """True when ``col`` matches at least one LIKE pattern; NULL input never matches."""
    if not patterns:
        raise ValueError("at least one pattern is required")
    c = F.col(col) if isinstance(col, str) else col
    matched = reduce(lambda a, b: a | b, [c.like(p) for p in patterns])
    return F.coalesce(matched, F.lit(False))
