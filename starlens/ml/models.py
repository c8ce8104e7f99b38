"""Category classifiers over the three sale measures."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.ml.dataset import FEATURES
from starlens.ml.grouping import WEIGHT
from starlens.ml.metrics import EXAMPLES

SEED = 42


def assembler(columns: Sequence[str] = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol="features", handleInvalid="error")


def random_forest(num_trees: int = 100, max_depth: int = 5, min_instances_per_node: int = 1,
                  seed: int = SEED) -> RandomForestClassifier:
    """A Gini random forest; depth 5 and 100 trees by default.

    Node ids are cached between levels and histograms may use more memory, so deep trees
    need fewer passes over the data; neither changes the fitted trees.
    """
    return RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=max_depth,
        minInstancesPerNode=min_instances_per_node, impurity="gini", seed=seed,
        cacheNodeIds=True, maxMemoryInMB=1024,
    )


def logistic_regression(max_iter: int = 100) -> LogisticRegression:
    """Multinomial logistic regression with an intercept and no regularisation."""
    return LogisticRegression(
        featuresCol="features", labelCol="label", family="multinomial", maxIter=max_iter,
        regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
    )


def boosted_trees(max_iter: int = 20, max_depth: int = 5, seed: int = SEED, parallelism: int = 4) -> OneVsRest:
    """Gradient-boosted trees for many classes: one boosted binary model per class.

    Spark's boosted trees are binary, so classes are handled one-vs-rest and a sale goes to
    the class whose model scores it highest.
    """
    gbt = GBTClassifier(maxIter=max_iter, maxDepth=max_depth, seed=seed, featuresCol="features",
                        labelCol="label")
    return OneVsRest(classifier=gbt, featuresCol="features", labelCol="label", parallelism=parallelism)


def fit(estimator, train: DataFrame, bins: Bucketizer | None = None) -> PipelineModel:
    """Fit ``estimator`` behind the feature assembler on the training examples.

    With ``bins``, ``train`` holds grouped examples. The model takes single ones all the same.
    """
    if bins is None:
        return Pipeline(stages=[assembler(), estimator]).fit(train)
    weighted = estimator.copy().setWeightCol(WEIGHT)
    model = Pipeline(stages=[assembler(bins.getOutputCols()), weighted]).fit(train)
    return PipelineModel(stages=[bins, *model.stages])


def predictions(model: PipelineModel, test: DataFrame, keep: list[str]) -> DataFrame:
    return model.transform(test).select(*keep, "label", "prediction")


def counted_predictions(model: PipelineModel, test: DataFrame) -> DataFrame:
    """(label, prediction, examples): examples that the model cannot tell apart are counted first and predicted once."""
    columns, stages = FEATURES, model.stages
    if isinstance(stages[0], Bucketizer):
        columns, test, stages = stages[0].getOutputCols(), stages[0].transform(test), stages[1:]
    counted = test.groupBy("label", *columns).agg(F.count(F.lit(1)).alias(EXAMPLES))
    return PipelineModel(stages=stages).transform(counted).select("label", "prediction", EXAMPLES)


def train_and_evaluate(estimator, train: DataFrame, test: DataFrame) -> tuple[PipelineModel, DataFrame, float]:
    """Fit any Spark classifier on the training examples, predict the test examples, score them.

    Returns the fitted pipeline, the test predictions (all input columns plus ``prediction``)
    and the accuracy, the share of test rows whose prediction equals the label.
    """
    model = fit(estimator, train)
    predicted = model.transform(test)
    row = predicted.agg(
        F.count_if(F.col("label") == F.col("prediction")).alias("ok"), F.count(F.lit(1)).alias("n")
    ).first()
    return model, predicted, (row["ok"] / row["n"] if row["n"] else float("nan"))


@dataclass(frozen=True)
class NaiveBayesModel:
    """Multinomial naive Bayes: log prior and log feature probabilities per class."""

    classes: tuple[float, ...]
    log_prior: tuple[float, ...]
    log_theta: tuple[tuple[float, ...], ...]

    def prediction(self) -> Column:
        """The class maximising log P(c) + sum_j x_j log theta(c, j); ties to the smaller class."""
        scored = []
        for c, prior, theta in zip(self.classes, self.log_prior, self.log_theta):
            score = F.lit(prior)
            for name, t in zip(FEATURES, theta):
                score = score + F.col(name) * F.lit(t)
            scored.append(F.struct(score.alias("s"), F.lit(-c).alias("neg")))
        best = F.array_max(F.array(*scored))
        return (-best["neg"]).cast("double")


def non_negative(df: DataFrame) -> DataFrame:
    """Examples whose features are all non-negative (counts cannot be negative)."""
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & (F.col(c) >= 0)
    return df.where(cond)


def fit_naive_bayes(train: DataFrame, smoothing: float = 1.0) -> NaiveBayesModel:
    """Closed-form multinomial naive Bayes from one aggregate over the training examples.

    Prior P(c) is the class's share of training rows; theta(c, j) = (sum of feature j over c
    + smoothing) / (sum of all features over c + smoothing * features). Only one row per
    class reaches the driver.
    """
    sums = (
        train.groupBy("label")
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in FEATURES])
        .orderBy("label")
        .collect()
    )
    total = sum(r["n"] for r in sums)
    k = len(FEATURES)
    classes, priors, thetas = [], [], []
    for r in sums:
        feats = [float(r[c]) for c in FEATURES]
        denom = sum(feats) + smoothing * k
        classes.append(float(r["label"]))
        priors.append(math.log(r["n"] / total))
        thetas.append(tuple(math.log((f + smoothing) / denom) for f in feats))
    return NaiveBayesModel(tuple(classes), tuple(priors), tuple(thetas))
