"""Customer segments by how recently, how often and for how much customers buy."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.money import money, to_double
from starlens.ml.models import SEED
from starlens.operators.lookup import bounded_broadcast
from starlens.sources.tables import StarTables
from starlens.storage import stored

FIGURES = ["recency_days", "order_count", "total_sales"]
SEGMENTS = 5
#: Searches from different starting points; the tightest segments win.
STARTS = 10
#: Points that one task works on; every search passes over all points many times.
POINTS_PER_TASK = 50_000


def customer_figures(sales: DataFrame) -> DataFrame:
    """(customer_key, recency_days, order_count, total_sales) of every customer."""
    known = sales.where(F.col("customer_key").isNotNull())
    latest = known.agg(F.max("order_date")).first()[0]
    return known.groupBy("customer_key").agg(
        F.datediff(F.lit(latest).cast("timestamp_ntz"), F.max("order_date")).alias("recency_days"),
        F.count_distinct("sales_order_number").alias("order_count"),
        F.coalesce(to_double(F.sum(money("sales_amount"))), F.lit(0.0)).alias("total_sales"),
    )


def _scaled(figure: str, mean: float, deviation: float) -> Column:
    if not deviation:
        return F.lit(0.0)
    return (_log(figure) - mean) / deviation


def _log(figure: str) -> Column:
    return F.log1p(F.greatest(F.col(figure).cast("double"), F.lit(0.0)))


def customer_segments(star: StarTables, segments: int = SEGMENTS, starts: int = STARTS) -> DataFrame:
    """Every customer with their figures and segment; segment 1 has the highest mean sales.

    Figures are compared on a logarithmic scale, each with mean 0 and deviation 1. Customers with equal figures
    are one weighted point, so they share a segment and cost nothing extra.
    """
    figures = stored(customer_figures(star.sales), "customer_figures")
    stats = figures.agg(*[f(_log(c)).alias(f"{c}_{n}") for c in FIGURES for n, f in (("mean", F.mean), ("dev", F.stddev_pop))]).first()
    if stats[0] is None:
        return figures.withColumn("segment", F.lit(1))
    points = stored(figures.groupBy(*FIGURES).agg(F.count(F.lit(1)).cast("double").alias("weight")), "customer_figures")
    points = points.repartition(-(-points.count() // POINTS_PER_TASK))
    scaled = points.select(*FIGURES, "weight", *[_scaled(c, stats[f"{c}_mean"], stats[f"{c}_dev"]).alias(f"x_{c}") for c in FIGURES])
    vectors = VectorAssembler(inputCols=[f"x_{c}" for c in FIGURES], outputCol="features").transform(scaled).cache()

    def search(start: int) -> KMeansModel:
        return KMeans(k=segments, seed=SEED + start, maxIter=50, weightCol="weight").fit(vectors)

    with ThreadPool(starts) as pool:
        models = pool.map(search, range(starts))
    best = min(models, key=lambda m: m.summary.trainingCost)
    found = stored(best.transform(vectors).select(*FIGURES, "weight", "prediction"), "customer_segments")
    vectors.unpersist()
    mean = F.sum(F.col("total_sales") * F.col("weight")) / F.sum("weight")
    ranked = found.groupBy("prediction").agg(mean.alias("mean")).select(  # one row per segment
        "prediction", F.row_number().over(Window.orderBy(F.desc("mean"), "prediction")).alias("segment")
    )
    segment_of = found.join(F.broadcast(ranked), "prediction").select(*FIGURES, "segment")
    return figures.join(bounded_broadcast(segment_of), FIGURES).select("customer_key", *FIGURES, "segment")
