"""Large training sets for tree models: examples that no tree can tell apart share rows.

Spark's trees split a feature at 31 values at most, which they choose among its quantiles. So a tree needs to know only
how many examples of each label fall into each combination of fine bins. Counting these takes one pass, and a fit then
works on a table whose size does not grow with the sales. Every example counts in full, as part of a row's weight.

Forests draw rows, not examples, for each tree. A combination with many examples is therefore spread over many rows:
drawing then varies as it does for a training set with that many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.ml.dataset import FEATURES
from starlens.operators.copies import COPY_INDEX
from starlens.operators.sampling import bernoulli
from starlens.sources.schemas import SALE_ID

#: Bins of a feature. Trees choose their splits among the borders.
BINS = 256
#: The borders of the bins are quantiles of about so many examples (Spark itself takes 10,000 for them).
BORDER_ROWS = 50_000
#: How many examples a row stands for; only grouped training sets have this column.
WEIGHT = "weight"
TASKS = 8


def borders(values: np.ndarray) -> list[float]:
    """Where bins begin: at every value if there are few, else at evenly spaced quantiles."""
    found = np.unique(values)
    if len(found) >= BINS:
        found = np.unique(np.quantile(values, np.arange(1, BINS) / BINS, method="lower"))
    return [-np.inf, *found.tolist(), np.inf]


def feature_bins(train: DataFrame, total: int, seed: int) -> Bucketizer:
    """The bins of all features of about ``total`` examples."""
    taken = bernoulli(seed, [*SALE_ID, COPY_INDEX], min(1.0, BORDER_ROWS / total), salt="bins")
    values = train.where(taken).select(*FEATURES).toPandas()
    return Bucketizer(
        splitsArray=[borders(values[c].to_numpy()) for c in FEATURES],
        inputCols=list(FEATURES), outputCols=[f"{c}_bin" for c in FEATURES],
    )


def grouped(train: DataFrame, bins: Bucketizer, size: int, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, label, bins, weight): all examples of ``train``, up to ``size`` of them in a row. It is persisted."""
    columns = [*keys, "label", *bins.getOutputCols()]
    # As plain numbers: Spark marks bins as categories, which trees would split without regard to their order.
    binned = bins.transform(train).withColumns({c: F.col(c).cast("int") for c in bins.getOutputCols()})
    counts = binned.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(size).cast("long")))
    rows = counts.select("*", first.alias("first")).repartition(TASKS, *columns, "first")
    # Rows are drawn in their order, so it has to be the same in every run.
    rows = rows.sortWithinPartitions(*columns, "first")
    weight = F.least(F.lit(size), F.col("n") - F.col("first")).cast("double")
    return rows.select(*columns, weight.alias(WEIGHT)).persist(StorageLevel.MEMORY_AND_DISK)
