"""A table kept as micro-batch updates plus logged snapshots: the newest version per key wins.

Each micro-batch writes its rows under ``updates/batch=<id>``; a replayed batch overwrites
exactly its own folder, so restarts neither lose nor repeat rows. ``compact`` merges the
latest snapshot with newer updates into a new snapshot folder, then appends one row to the
``compactions`` log; readers take the newest logged snapshot plus the updates after it, so a
compaction that dies half-way is never seen. Nothing is ever deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlens.storage import written

BATCH = "batch"


def updates_path(table: str) -> str:
    return os.path.join(table, "updates")


def write_batch(table: str, rows: DataFrame, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(os.path.join(updates_path(table), f"{BATCH}={batch_id}"))


def run(rows: DataFrame, table: str, checkpoint: str, mode: str = "update", once: bool = True) -> StreamingQuery:
    """Store what each micro-batch of the streamed ``rows`` puts out; with ``once``, take what is there and stop."""
    writer = (
        rows.writeStream.outputMode(mode)
        .foreachBatch(lambda batch, batch_id: write_batch(table, batch, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query


def newest(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """One row per key: the one with the largest ``order`` (ties must be identical rows)."""
    row = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_row")
    return df.groupBy(*keys).agg(row).select(*[F.col(f"_row.{c}").alias(c) for c in columns])


def latest_snapshot(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """(last batch folded in, folder) of the newest completed snapshot, if any."""
    log = written(spark, os.path.join(table, "compactions"))
    if log is None:
        return None
    row = log.orderBy(F.desc("upto")).limit(1).first()
    return (row["upto"], row["path"]) if row else None


def stored_rows(spark: SparkSession, table: str, columns: Sequence[str], upto: int | None = None) -> DataFrame | None:
    """Snapshot rows plus newer update rows (``columns`` and ``batch``), or None if empty."""
    snapshot = latest_snapshot(spark, table)
    updates = written(spark, updates_path(table))
    parts = []
    if snapshot is not None:
        snap = spark.read.parquet(snapshot[1])
        parts.append(snap.select(*columns, F.lit(snapshot[0]).cast("bigint").alias(BATCH)))
    if updates is not None:
        if snapshot is not None:
            updates = updates.where(F.col(BATCH) > snapshot[0])
        if upto is not None:
            updates = updates.where(F.col(BATCH) <= upto)
        parts.append(updates.select(*columns, F.col(BATCH).cast("bigint").alias(BATCH)))
    if not parts:
        return None
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return merged


def compact(
    spark: SparkSession, table: str, keys: Sequence[str], order: str, columns: Sequence[str]
) -> str | None:
    """Fold every stored update into a new logged snapshot; returns its folder."""
    updates = written(spark, updates_path(table))
    if updates is None:
        return None
    upto = updates.agg(F.max(BATCH)).first()[0]
    current = latest_snapshot(spark, table)
    if current is not None and current[0] >= upto:
        return current[1]
    folder = os.path.join(table, "snapshots", f"upto={upto}-{uuid.uuid4().hex}")
    rows = stored_rows(spark, table, columns, upto)
    newest(rows, keys, order, columns).write.parquet(folder)
    spark.createDataFrame([(upto, folder)], "upto bigint, path string").write.mode("append").parquet(
        os.path.join(table, "compactions")
    )
    return folder


def read_newest(
    spark: SparkSession, table: str, keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame | None:
    """The newest row per key; a snapshot with no later updates is returned as stored."""
    snapshot = latest_snapshot(spark, table)
    if snapshot is not None:
        updates = written(spark, updates_path(table))
        newer = None if updates is None else updates.where(F.col(BATCH) > snapshot[0]).limit(1)
        if newer is None or newer.count() == 0:
            return spark.read.parquet(snapshot[1]).select(*columns)
    rows = stored_rows(spark, table, columns)
    return None if rows is None else newest(rows, keys, order, columns)
