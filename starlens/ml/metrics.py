"""Classification metrics computed from (label, prediction) pairs with DataFrame aggregates.

The test set is reduced to its label-by-prediction counts (at most classes squared rows)
in one shuffle; every metric is then derived from those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: How many equal examples a prediction is for; without this column, each row is one example.
EXAMPLES = "examples"


def pair_counts(predictions: DataFrame) -> DataFrame:
    n = F.sum(EXAMPLES) if EXAMPLES in predictions.columns else F.count(F.lit(1))
    return predictions.groupBy("label", "prediction").agg(n.alias("count"))


def weighted_metrics(predictions: DataFrame) -> DataFrame:
    """Accuracy and class-weighted F1, precision and recall, in one row.

    Per class c: precision = correct c / predicted c (0 if never predicted), recall = correct c
    / labelled c, F1 = 2PR / (P + R) (0 when P + R = 0). Weights are the label counts.
    """
    pairs = pair_counts(predictions)
    actual = pairs.groupBy(F.col("label").alias("c")).agg(F.sum("count").alias("n_true"))
    predicted = pairs.groupBy(F.col("prediction").alias("c")).agg(F.sum("count").alias("n_pred"))
    correct = pairs.where(F.col("label") == F.col("prediction")).select(
        F.col("label").alias("c"), F.col("count").alias("tp")
    )
    per_class = (
        actual.join(predicted, "c", "left").join(correct, "c", "left")
        .select(
            "n_true",
            F.coalesce(F.col("tp"), F.lit(0)).alias("tp"),
            F.coalesce(F.col("n_pred"), F.lit(0)).alias("n_pred"),
        )
        .withColumn("p", F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(F.lit(0.0)))
        .withColumn("r", F.col("tp") / F.col("n_true"))
        .withColumn(
            "f1",
            F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r")))
            .otherwise(F.lit(0.0)),
        )
    )
    n = F.sum("n_true")
    return per_class.agg(
        (F.sum("tp") / n).alias("accuracy"),
        (F.sum(F.col("f1") * F.col("n_true")) / n).alias("weighted_f1"),
        (F.sum(F.col("p") * F.col("n_true")) / n).alias("weighted_precision"),
        (F.sum(F.col("r") * F.col("n_true")) / n).alias("weighted_recall"),
    )


def accuracy(predictions: DataFrame) -> float:
    """Share of rows whose prediction equals the label (one small aggregate)."""
    row = predictions.agg(
        F.count_if(F.col("label") == F.col("prediction")).alias("ok"), F.count(F.lit(1)).alias("n")
    ).first()
    return row["ok"] / row["n"] if row["n"] else float("nan")


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Counts per (actual label, predicted label), zero-filled over every class seen.

    The classes (labels or predictions) are gathered into one small array, and the k x k
    grid is generated from it, so no join of the test rows with themselves is needed.
    """
    pairs = pair_counts(predictions)
    classes = pairs.select(F.array_union(F.collect_set("label"), F.collect_set("prediction")).alias("cs"))
    grid = classes.select(F.explode("cs").alias("label"), "cs").select(
        "label", F.explode("cs").alias("prediction")
    )
    return (
        grid.join(pairs, ["label", "prediction"], "left")
        .select("label", "prediction", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
        .orderBy("label", "prediction")
    )
