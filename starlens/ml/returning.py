"""How likely customers are to buy again soon.

A customer is described by three numbers up to a cut-off day: orders so far, weeks since the latest one and months
since the first. Logistic regression learns from an earlier cut-off day, whose following days are known. Equal
customers are counted together first, so the model is fitted on a small weighted table at any size.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.days import day_number
from starlens.sources.tables import StarTables
from starlens.storage import stored

PERIOD_DAYS = 90
KIND = ["orders", "weeks_since_last", "months_since_first"]
#: What customers are expected to do if there are no earlier days to learn from.
UNKNOWN = 0.5


def customers_at(star: StarTables, cutoffs: list[int]) -> DataFrame:
    """Per cut-off day and customer with a sale until then: the numbers of ``KIND``, and whether they came back."""
    day, cutoff = F.col("day"), F.col("cutoff")
    until = day <= cutoff
    orders = (
        star.sales.where(F.col("customer_key").isNotNull())
        # An order counts from its first day on; its lines may have several.
        .groupBy("customer_key", "sales_order_number")
        .agg(F.sort_array(F.collect_set(day_number("order_date"))).alias("days"))
        .select("customer_key", F.posexplode("days").alias("place", "day"))
    )
    return (
        orders.withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .where(day <= cutoff + PERIOD_DAYS)
        .groupBy("cutoff", "customer_key")
        .agg(
            F.count_if(until & (F.col("place") == 0)).alias("orders"),
            F.max(F.when(until, day)).alias("last"),
            F.min("day").alias("first"),
            F.max(~until).alias("returned"),
        )
        .where("last IS NOT NULL")
        .select(
            "cutoff", "customer_key", "orders", "returned",
            F.floor((cutoff - F.col("last")) / 7).alias("weeks_since_last"),
            F.floor((cutoff - F.col("first")) / 30).alias("months_since_first"),
        )
    )


def return_chances(known: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` with ``return_probability``, learnt from the customers of ``known``."""
    counted = known.groupBy(*KIND, F.col("returned").cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("customers")
    )
    if counted.isEmpty():
        return asked.withColumn("return_probability", F.lit(UNKNOWN))
    logs = {f"log_{name}": F.log1p(F.col(name).cast("double")) for name in KIND}
    pack = VectorAssembler(inputCols=list(logs), outputCol="features")
    model = LogisticRegression(weightCol="customers", family="binomial").fit(pack.transform(counted.withColumns(logs)))
    # A binary model's own transform sends its training summary along, and with that the session, which cannot be
    # sent once a write has been observed in it.
    odds = sum((weight * log for weight, log in zip(model.coefficients.tolist(), logs.values())), F.lit(model.intercept))
    return asked.withColumn("return_probability", 1 / (1 + F.exp(-odds)))


def returning_customer_scores(star: StarTables) -> DataFrame:
    """Chance of every customer to buy within 90 days, for the latest 90 days ("test") and the next ones ("next").

    Each run's model learns from the 90 days before its own cut-off day and from nothing later. Without any
    sales the result is empty.
    """
    latest = star.sales.agg(F.max(day_number("order_date"))).first()[0] or 0
    learn, test = latest - 2 * PERIOD_DAYS, latest - PERIOD_DAYS
    customers = stored(customers_at(star, [learn, test, latest]), "returning_customers")
    at = lambda day: customers.where(F.col("cutoff") == day)
    runs = []
    for run, known, asked, returned in (
        ("test", learn, test, F.col("returned")),
        ("next", test, latest, F.lit(None).cast("boolean")),
    ):
        scored = return_chances(at(known), at(asked))
        runs.append(
            scored.select(F.lit(run).alias("run"), "customer_key", "return_probability", returned.alias("returned"))
        )
    return runs[0].unionByName(runs[1])
