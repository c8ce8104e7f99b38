"""Writing tables and checking what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_counted(df: DataFrame, path: str, mode: str = "errorifexists") -> int:
    """Write ``df`` as Parquet and return the rows written, checked against a re-read.

    The rows leaving the plan are counted by an observation during the write itself (no
    second pass over the input); the written files are then counted from their metadata.
    """
    seen = Observation("written")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    produced = seen.get["rows"]
    stored = df.sparkSession.read.parquet(path).count()
    if produced != stored:
        raise RuntimeError(f"{path}: wrote {produced} rows but {stored} are stored")
    return stored
