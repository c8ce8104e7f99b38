"""Where jobs write their tables, models and stream checkpoints.

Everything goes under the shared folder the cluster names in ``spark.checkpoint.dir``, so a
lost executor or a restarted driver finds it again. Only a local-mode session without that
setting gets a fresh temporary folder (as in tests); a cluster session without it is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, read from the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_CONF, None
    )
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="starlens-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "starlens", job, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for small intermediate results that are both size-checked and reused, so the work
    behind them is not repeated; a lost executor reads the checkpoint instead of recomputing.
    """
    spark = df.sparkSession
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder of ``job`` and read back, for results that several steps read."""
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def dir_for_inputs(spark: SparkSession, job: str, paths: list[str]) -> str:
    """A folder of ``job`` that is the same as long as the files at ``paths`` stay as they are."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    code = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    n, total = files.agg(F.count("path"), F.sum(code)).first()
    return os.path.join(shared_root(spark), "starlens", job, f"inputs-{n}-{total}")
