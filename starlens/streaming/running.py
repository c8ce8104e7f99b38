"""Running totals maintained while order lines stream in.

Each query keeps its totals in Spark's checkpointed state store and, after every micro-batch,
overwrites a small result table with the complete current totals. A replayed batch rewrites
the same result, so a restart from the checkpoint gives the same table as an uninterrupted
run, with no line lost or counted twice. Late lines need no watermark: totals are kept per
group for good, and a late line simply updates its own group (day, territory, product).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.money import money, money_units, profit, profit_units, to_double, units_to_money
from starlens.operators.lookup import dimension_rows
from starlens.streaming import keyed_store


def territory_totals(stream: DataFrame, territory: DataFrame) -> DataFrame:
    """Running sales and line count per territory group (NULL for missing territories)."""
    groups = dimension_rows(territory, "sales_territory_key", ["sales_territory_group"])
    return (
        stream.select("sales_territory_key", "sales_amount")
        .join(groups, "sales_territory_key", "left")
        .groupBy("sales_territory_group")
        .agg(F.sum(money("sales_amount")).alias("total_sales"), F.count(F.lit(1)).alias("sale_count"))
    )


def product_totals(stream: DataFrame, product: DataFrame) -> DataFrame:
    """Running sales and profit per product name, joining each micro-batch to the products.

    Simple, but every micro-batch reads the product dimension; ``run_product_key_totals``
    keeps per-key state instead and looks names up only when the result is read.
    """
    names = dimension_rows(product, "product_key", ["english_product_name"])
    return (
        stream.select("product_key", "sales_amount", "total_product_cost")
        .join(names, "product_key", "left")
        .groupBy("english_product_name")
        .agg(F.sum(money("sales_amount")).alias("total_sales"), F.sum(profit()).alias("profit_margin"))
    )


def daily_totals(stream: DataFrame) -> DataFrame:
    """Running sales and line count per calendar day of the order timestamp."""
    return (
        stream.select(F.to_date("order_date").alias("order_day"), "sales_amount")
        .groupBy("order_day")
        .agg(F.sum(money("sales_amount")).alias("total_sales"), F.count(F.lit(1)).alias("sale_count"))
    )


def as_doubles(df: DataFrame) -> DataFrame:
    """Exact decimal totals as doubles for publishing."""
    return df.select(
        *[to_double(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "decimal" else F.col(f.name)
          for f in df.schema.fields]
    )


def _write_batch(path: str) -> Callable[[DataFrame, int], None]:
    """Store each micro-batch's totals under its id, so that readers always find the ones before it.

    The totals are a few rows per batch and go to one file, which appears at once. They are shuffled to it, since
    merging partitions without a shuffle would update the whole state in one task. A replayed batch replaces its
    own folder only.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        as_doubles(batch).repartition(1).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def run_totals(totals: DataFrame, result_path: str, checkpoint: str, once: bool = True):
    """Start the running-totals query; with ``once`` it processes what is available and stops.

    Returns the ``StreamingQuery`` (already finished when ``once``).
    """
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_write_batch(result_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def read_totals(spark: SparkSession, result_path: str) -> DataFrame:
    """The totals after the newest micro-batch."""
    batches = spark.read.parquet(result_path)
    newest = batches.agg(F.max("batch")).first()[0]
    return batches.where(F.col("batch") == F.lit(newest)).drop("batch")


# --- running totals per product key, names looked up on read --------------------------------

PRODUCT_KEY_COLUMNS = ["product_key", "sales_units", "profit_units"]


def product_key_totals(stream: DataFrame) -> DataFrame:
    """Running exact totals per product key (ten-thousandths), kept in the state store."""
    return stream.groupBy("product_key").agg(
        F.sum(money_units("sales_amount")).alias("sales_units"),
        F.sum(profit_units()).alias("profit_units"),
    )


def run_product_key_totals(stream: DataFrame, table: str, checkpoint: str, once: bool = True):
    """Maintain per-key totals; each micro-batch stores only the keys whose totals changed.

    Update mode hands every micro-batch the new running totals of the keys it touched; they are
    written under the batch id, so the newest row per key is its current total.
    """
    writer = (
        product_key_totals(stream).writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: keyed_store.write_batch(table, batch, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
        keyed_store.compact(stream.sparkSession, table, ["product_key"], keyed_store.BATCH, PRODUCT_KEY_COLUMNS)
    return query


def read_product_sales(spark: SparkSession, table: str, product: DataFrame) -> DataFrame:
    """Current sales and profit per product name from the stored per-key totals."""
    per_key = keyed_store.read_newest(spark, table, ["product_key"], keyed_store.BATCH, PRODUCT_KEY_COLUMNS)
    if per_key is None:
        raise FileNotFoundError(f"{table} holds no totals yet")
    names = dimension_rows(product, "product_key", ["english_product_name"])
    return (
        per_key.join(names, "product_key", "left")
        .groupBy("english_product_name")
        .agg(
            to_double(F.sum(units_to_money(F.col("sales_units")))).alias("total_sales"),
            to_double(F.sum(units_to_money(F.col("profit_units")))).alias("profit_margin"),
        )
    )
