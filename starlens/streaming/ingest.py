"""Merging streamed order lines into a sales table keyed by order number and line.

Every micro-batch is reduced to the highest revision per (order, line) and stored under its
batch id (see ``keyed_store``). Per key, the row with the highest revision wins, whatever the
arrival order, so a late lower revision never replaces a higher one, and repeated lines
(exact copies) change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.streaming import keyed_store

KEY = ("sales_order_number", "sales_order_line_number")
REVISION = "revision_number"


def latest_revision(df: DataFrame) -> DataFrame:
    """One row per (order, line): the one with the highest revision (copies are identical)."""
    return keyed_store.newest(df, KEY, REVISION, df.columns)


def updates_path(table: str) -> str:
    return keyed_store.updates_path(table)


def _write_batch(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        keyed_store.write_batch(table, latest_revision(batch), batch_id)

    return write


def run_ingest(stream: DataFrame, table: str, checkpoint: str, once: bool = True):
    """Start merging ``stream`` into ``table``; with ``once`` process what is available and stop."""
    writer = stream.writeStream.foreachBatch(_write_batch(table)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def latest_snapshot(spark: SparkSession, table: str) -> tuple[int, str] | None:
    return keyed_store.latest_snapshot(spark, table)


def read_table(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """The merged table: the highest revision per (order, line), snapshot plus newer updates."""
    merged = keyed_store.read_newest(spark, table, KEY, REVISION, columns)
    if merged is None:
        raise FileNotFoundError(f"{table} holds no merged rows yet")
    return merged


def compact(spark: SparkSession, table: str, columns: list[str]) -> str | None:
    """Fold every stored update into a new logged snapshot; returns its folder."""
    return keyed_store.compact(spark, table, KEY, REVISION, columns)
