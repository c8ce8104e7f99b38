"""Numbering identical rows without gathering them in one task.

Sampling and train/test splits must decide each row independently and give the same answer
however the data is partitioned. Identical rows have nothing to tell them apart, so each
group of copies is numbered 0..c-1 and the number joins the row's hash.

A group of copies may be huge (a third of a table), so rows are first counted per group
(map-side partial aggregation collapses the copies), then groups larger than ``chunk_rows``
are cut into chunks that are spread over tasks before the copies are generated again.
Groups of one row, the common case, never leave their task after the count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPY_INDEX = "copy_index"

# Largest number of copies one task regenerates for a single group.
DEFAULT_CHUNK_ROWS = 100_000


def number_copies(
    df: DataFrame, columns: Sequence[str] | None = None, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Return ``df`` (restricted to ``columns``) with ``copy_index`` numbering identical rows.

    The output is the same multiset of rows as the input; within each group of identical
    rows the copies carry the distinct indexes 0..c-1.
    """
    cols = list(columns or df.columns)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))

    small = counted.where(F.col("_copies") <= chunk_rows).select(
        *cols, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias(COPY_INDEX)
    )

    chunk = F.col("_chunk")
    large = (
        counted.where(F.col("_copies") > chunk_rows)
        .select(
            *cols,
            "_copies",
            F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / chunk_rows))).alias(
                "_chunk"
            ),
        )
        .repartition(*[F.col(c) for c in cols], chunk)
        .select(
            *cols,
            F.explode(
                F.sequence(
                    chunk * chunk_rows,
                    F.least(chunk * chunk_rows + chunk_rows, F.col("_copies")) - 1,
                )
            ).alias(COPY_INDEX),
        )
    )
    return small.unionByName(large)
