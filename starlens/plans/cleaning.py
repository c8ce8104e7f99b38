"""Clean order lines: the latest revision of each line, checked, with faulty ones set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.lookup import dimension_rows
from starlens.sources.schemas import SALE_ID
from starlens.sources.tables import StarTables
from starlens.sources.writers import write_counted

LINE = ["sales_order_number", "sales_order_line_number"]


def latest_lines(sales: DataFrame) -> DataFrame:
    """The row of the highest revision of every order line, once.

    Rows equal in order, line and revision are copies, so any of them will do. Spark drops all but one row
    per line before the shuffle too, so a line with very many copies does not fill one task.
    """
    newest = Window.partitionBy(*LINE).orderBy(F.desc("revision_number"))
    return sales.withColumn("_newest", F.row_number().over(newest)).where("_newest = 1").drop("_newest")


def checked_lines(star: StarTables) -> DataFrame:
    """Latest lines with ``faults``: the faulty columns, comma-joined, NULL if there are none.

    A key is faulty when it is NULL or missing from its dimension, the amount when it is NULL.
    """
    lines = latest_lines(star.sales)
    checks = {
        "product_key": (star.product, "product_key"),
        "customer_key": (star.customer, "customer_key"),
        "order_date_key": (star.date, "date_key"),
        "sales_territory_key": (star.territory, "sales_territory_key"),
    }
    checked = lines
    for column, (dimension, key) in checks.items():
        known = dimension_rows(dimension, key, rename={key: f"_{column}"})
        checked = checked.join(known, F.col(column) == F.col(f"_{column}"), "left")
    faults = [F.when(F.col(f"_{column}").isNull(), F.lit(column)) for column in checks]
    faults.append(F.when(F.col("sales_amount").isNull(), F.lit("sales_amount")))
    return checked.select(*lines.columns, F.nullif(F.concat_ws(",", *faults), F.lit("")).alias("faults"))


def clean_sales_table(star: StarTables, folder: str) -> DataFrame:
    """Write the faultless lines to ``folder``/clean and the others to ``folder``/quarantine.

    Returns one row per order line saying where it went and why. Raises when the two tables together do not
    hold every order line.
    """
    spark = star.sales.sparkSession
    checked_lines(star).write.parquet(f"{folder}/checked")
    checked = spark.read.parquet(f"{folder}/checked")
    accepted = F.col("faults").isNull()
    clean = write_counted(checked.where(accepted).drop("faults"), f"{folder}/clean")
    quarantined = write_counted(checked.where(~accepted), f"{folder}/quarantine")
    lines = star.sales.select(*LINE).distinct().count()
    if clean + quarantined != lines:
        raise RuntimeError(f"{clean} clean and {quarantined} quarantined lines, but {lines} order lines")
    return checked.select(*SALE_ID, accepted.alias("accepted"), "faults")
