"""Storing a category classifier and scoring sales with it in a later run."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.ml.dataset import FEATURES, LabelIndex
from starlens.sources.schemas import SALE_ID


def scoring_model(trained: PipelineModel, index: LabelIndex) -> PipelineModel:
    """The trained pipeline plus a stage turning label indexes back into category names."""
    to_name = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=list(index.labels)
    )
    return PipelineModel(stages=[*trained.stages, to_name])


def save(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def scorable(sales: DataFrame) -> DataFrame:
    """Fact rows that can be scored: all three features present."""
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return sales.where(cond).select(*SALE_ID, *[F.col(c).cast("double").alias(c) for c in FEATURES])


def score(model: PipelineModel, sales: DataFrame) -> DataFrame:
    """A predicted category name for every scorable sale (a map-only pass, no shuffle)."""
    return model.transform(scorable(sales)).select(*SALE_ID, "predicted_category")
