"""Seeded, partition-independent Bernoulli decisions from a row hash."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_BUCKETS = 1 << 40


def uniform_hash(seed: int, columns: Sequence[str | Column], salt: str = "") -> Column:
    """A number in [0, 1) determined by ``seed``, ``salt`` and the row's ``columns``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    return F.pmod(h, F.lit(_BUCKETS)).cast("double") / F.lit(float(_BUCKETS))


def bernoulli(seed: int, columns: Sequence[str | Column], p: float, salt: str = "") -> Column:
    """True with probability ``p``, independently per distinct value of ``columns``."""
    if not 0.0 <= p <= 1.0:
        raise ValueError("p must lie in [0, 1]")
    return uniform_hash(seed, columns, salt) < F.lit(float(p))


def hash_fold(seed: int, columns: Sequence[str | Column], folds: int, salt: str = "fold") -> Column:
    """An integer fold 0..folds-1, uniformly and repeatably assigned per row."""
    return F.floor(uniform_hash(seed, columns, salt) * folds).cast("int")
