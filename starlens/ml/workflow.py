"""The category-prediction workflow: shared preparation and the published results."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.ml import dataset, metrics, models, scoring, tuning
from starlens.ml.dataset import CATEGORY, FEATURES, LabelIndex
from starlens.ml.grouping import feature_bins, grouped
from starlens.operators.copies import COPY_INDEX
from starlens.sources.schemas import SALE_ID
from starlens.sources.tables import StarTables
from starlens.sources.writers import write_counted
from starlens.storage import stored, written

ID = list(SALE_ID)
#: Examples that one task works on when a model is fitted.
ROWS_PER_TASK = 50_000
#: Most tasks that fit a model. Each of them answers the driver in every pass, and there are thousands of passes.
FIT_TASKS = 40
#: Where more tasks than that would be needed, examples are kept in this many times fewer. Every task that reads them
#: reports to the driver, so small ones add up on large tables.
LARGE_TASK = 5
#: About the most rows that forests and boosted trees are fitted on. More training examples than that are grouped,
#: so that all of them count. The other models always take single examples.
MAX_FIT_ROWS = 50_000


@dataclass(frozen=True)
class Prepared:
    """Label index, all examples and the seeded split shared by every model.

    ``dealt`` holds the training examples in few tasks, for models that pass over them many times.
    """

    index: LabelIndex
    examples: DataFrame
    train: DataFrame
    test: DataFrame
    dealt: DataFrame
    seed: int

    @cached_property
    def bins(self) -> Bucketizer | None:
        """The bins by which training examples are grouped for tree models, if there are many."""
        total = sum(self.index.counts)
        return feature_bins(self.train, total, self.seed) if total > MAX_FIT_ROWS else None

    @cached_property
    def fitted(self) -> DataFrame:
        """The training examples for tree models."""
        if self.bins is None:
            return self.dealt
        return grouped(self.train, self.bins, -(-sum(self.index.counts) // MAX_FIT_ROWS))

    def release(self) -> None:
        self.examples.unpersist()
        if self.__dict__.get("bins"):
            self.fitted.unpersist()


def prepare(star: StarTables, seed: int = 42, persist: bool = True) -> Prepared:
    """Fit the label index on all labelled rows, build examples and split them.

    Examples are persisted (memory, then disk) because every model reads them many times;
    a lost block is recomputed from the tables.
    """
    labeled = dataset.labeled_dataset(star)
    index = dataset.fit_label_index(labeled)
    ex = dataset.examples(labeled, index)
    total = sum(index.counts)
    if persist:
        # Tree models pass over the examples once per level, so every needless task costs a lot.
        tasks = max(1, -(-total // ROWS_PER_TASK))
        if tasks > FIT_TASKS:
            tasks = max(FIT_TASKS, -(-tasks // LARGE_TASK))
        ex = ex.repartition(tasks, *ID).sortWithinPartitions(*ID, COPY_INDEX)
        ex = ex.persist(StorageLevel.MEMORY_AND_DISK)
    train, test = dataset.train_test(ex, seed)
    dealt = train
    if persist and tasks > FIT_TASKS:
        dealt = train.repartition(FIT_TASKS, *ID).sortWithinPartitions(*ID, COPY_INDEX)
    return Prepared(index, ex, train, test, dealt, seed)


def category_label_index(spark: SparkSession, star: StarTables) -> DataFrame:
    return dataset.fit_label_index(dataset.labeled_dataset(star)).to_frame(spark)


def labeled_summary(star: StarTables) -> DataFrame:
    """Count, mean, sample deviation and extremes of every labelled column, text included.

    Numeric statistics come from exact decimal sums of values and squares (mean = S1 / n,
    stddev = sqrt((S2 - S1 * S1 / n) / (n - 1))), so they do not depend on partitioning.
    """
    labeled = dataset.labeled_dataset(star)
    index = dataset.fit_label_index(labeled)
    rows = labeled.where(F.col(CATEGORY).isNotNull()).withColumn("label", index.label_of(CATEGORY))
    exact_types = {
        "customer_key": "decimal(20,0)",
        "order_quantity": "decimal(18,0)",
        "sales_amount": "decimal(18,4)",
        "freight": "decimal(18,4)",
        "label": "decimal(18,0)",
    }
    order = ["customer_key", "sales_territory_group", "order_quantity", "sales_amount", "freight",
             CATEGORY, "label"]
    aggs = []
    for c in order:
        aggs.append(F.count(c).alias(f"{c}__n"))
        if c in exact_types:
            x = F.col(c).cast(exact_types[c])
            aggs += [F.sum(x).cast("double").alias(f"{c}__s1"), F.sum(x * x).cast("double").alias(f"{c}__s2"),
                     F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max")]
        else:
            aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    agg = rows.agg(*aggs)
    none_d, none_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    entries = []
    for c in order:
        is_num = c in exact_types
        if is_num:
            n = F.col(f"{c}__n").cast("double")
            s1, s2 = F.col(f"{c}__s1"), F.col(f"{c}__s2")
            mean = F.try_divide(s1, n)
            sd = F.when(F.col(f"{c}__n") >= 2, F.sqrt(F.greatest((s2 - s1 * s1 / n) / (n - F.lit(1.0)), F.lit(0.0))))
        entries.append(F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").cast("bigint").alias("non_null_count"),
            (mean if is_num else none_d).alias("mean"),
            (sd if is_num else none_d).alias("stddev"),
            (F.col(f"{c}__min") if is_num else none_d).alias("min_number"),
            (F.col(f"{c}__max") if is_num else none_d).alias("max_number"),
            (none_s if is_num else F.col(f"{c}__min")).alias("min_text"),
            (none_s if is_num else F.col(f"{c}__max")).alias("max_text"),
        ))
    return agg.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def feature_vectors(star: StarTables) -> DataFrame:
    """Label and feature vector of every complete sale: a projection after the lookups, without a shuffle."""
    labeled = dataset.labeled_dataset(star)
    label = dataset.fit_label_index(labeled).label_of(CATEGORY)
    return dataset.complete_rows(labeled).select(*ID, label.alias("label"), dataset.feature_array().alias("features"))


def train_test_split(star: StarTables, seed: int = 42) -> DataFrame:
    p = prepare(star, seed, persist=False)
    return dataset.with_split(p.examples, seed).select(*ID, "split")


def _predict(p: Prepared, model: PipelineModel) -> DataFrame:
    return models.predictions(model, p.test, [*ID, COPY_INDEX]).drop(COPY_INDEX)


def random_forest_model(p: Prepared) -> PipelineModel:
    return models.fit(models.random_forest(), p.fitted, p.bins)


def logistic_regression_model(p: Prepared) -> PipelineModel:
    return models.fit(models.logistic_regression(), p.dealt)


def boosted_tree_model(p: Prepared) -> PipelineModel:
    return models.fit(models.boosted_trees(), p.fitted, p.bins)


def _stored_predictions(star: StarTables, fit: Callable[[Prepared], PipelineModel]) -> DataFrame:
    """Test predictions of a fitted model, stored so that the cached examples can be released."""
    p = prepare(star)
    predicted = stored(_predict(p, fit(p)), "predictions")
    p.release()
    return predicted


def random_forest_predictions(star: StarTables) -> DataFrame:
    return _stored_predictions(star, random_forest_model)


def logistic_regression_predictions(star: StarTables) -> DataFrame:
    return _stored_predictions(star, logistic_regression_model)


def boosted_tree_predictions(star: StarTables) -> DataFrame:
    return _stored_predictions(star, boosted_tree_model)


def naive_bayes_predictions(star: StarTables) -> DataFrame:
    """Predictions of the test examples without negative features, from a fit on all such training examples."""
    p = prepare(star, persist=False)
    nb = models.fit_naive_bayes(models.non_negative(p.train))
    return models.non_negative(p.test).select(*ID, "label", nb.prediction().alias("prediction"))


def forest_weighted_metrics(star: StarTables) -> DataFrame:
    return metrics.weighted_metrics(random_forest_predictions(star))


def forest_confusion_matrix(star: StarTables) -> DataFrame:
    return metrics.confusion_matrix(random_forest_predictions(star))


def forest_feature_importance(spark: SparkSession, star: StarTables) -> DataFrame:
    """The forest's normalised impurity importance per feature, ranked."""
    p = prepare(star)
    forest = random_forest_model(p).stages[-1]
    values = forest.featureImportances.toArray().tolist()
    p.release()
    ranked = sorted(zip(FEATURES, values), key=lambda t: (-t[1], t[0]))
    rows = [(name, float(v), i + 1) for i, (name, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def classifier_benchmark(spark: SparkSession, star: StarTables) -> DataFrame:
    """Accuracy of forest, logistic regression and naive Bayes on the same test examples.

    Naive Bayes is fitted without the few examples that have negative features, but scored on all.
    """
    p = prepare(star)
    scores = {
        "random_forest": metrics.accuracy(_predict(p, random_forest_model(p))),
        "logistic_regression": metrics.accuracy(_predict(p, logistic_regression_model(p))),
    }
    nb = models.fit_naive_bayes(models.non_negative(p.train))
    scores["naive_bayes"] = metrics.accuracy(p.test.select("label", nb.prediction().alias("prediction")))
    p.release()
    best = min(scores, key=lambda m: (-scores[m], m))
    rows = [(m, s, m == best) for m, s in scores.items()]
    return spark.createDataFrame(rows, "model string, accuracy double, is_best boolean")


def tuned_forest_results(star: StarTables, folder: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The candidates of the tuned forest's search, and the refitted best one's test metrics.

    Both tables are kept in ``folder``. A search that is already there is read, not run again.
    """
    spark = star.sales.sparkSession
    grid = "-".join(map(str, ["trees", *tuning.TREES, "depths", *tuning.DEPTHS, "seed", seed]))
    candidates, test_metrics = f"{folder}/{grid}/candidates", f"{folder}/{grid}/test_metrics"
    if written(spark, candidates) is None:
        p = prepare(star, seed)
        cands = [tuning.Candidate(t, d) for t in tuning.TREES for d in tuning.DEPTHS]
        result = tuning.grid_search(p.train, cands, folds=3, seed=seed, max_rows=MAX_FIT_ROWS)
        best_test_metrics(spark, p, result).write.mode("overwrite").parquet(test_metrics)
        p.release()
        rows = [
            (c.num_trees, c.max_depth, m, c == result.best)
            for c, m in zip(result.candidates, result.mean_accuracy)
        ]
        schema = "num_trees int, max_depth int, mean_cv_accuracy double, is_best boolean"
        # One file, written last: it appears when all is there.
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(candidates)
    return spark.read.parquet(candidates), spark.read.parquet(test_metrics)


def best_test_metrics(spark: SparkSession, p: Prepared, result: tuning.SearchResult) -> DataFrame:
    """The refitted best forest's parameters and its metrics on the test examples, in one row."""
    forest = result.model.stages[-1]
    scored = metrics.weighted_metrics(models.counted_predictions(result.model, p.test)).first()
    row = (forest.getNumTrees, forest.getMaxDepth(), *[float(x) for x in scored])
    return spark.createDataFrame(
        [row],
        "num_trees int, max_depth int, accuracy double, weighted_f1 double, "
        "weighted_precision double, weighted_recall double",
    )


def forest_grid_search(spark: SparkSession, star: StarTables, seed: int = 42) -> DataFrame:
    p = prepare(star, seed)
    cands = [
        tuning.Candidate(t, d, s)
        for t in tuning.TREES for d in tuning.DEPTHS for s in tuning.MIN_SPLIT_SIZES
    ]
    result = tuning.grid_search(p.train, cands, folds=5, seed=seed, max_rows=MAX_FIT_ROWS)
    p.release()
    rows = [
        (c.num_trees, c.max_depth, c.min_split_size, m, c == result.best)
        for c, m in zip(result.candidates, result.mean_accuracy)
    ]
    return spark.createDataFrame(
        rows, "num_trees int, max_depth int, min_split_size int, mean_cv_accuracy double, is_best boolean"
    )


def predicted_differently(one: PipelineModel, other: PipelineModel, rows: DataFrame) -> DataFrame:
    """The rows for which two scoring models name different categories, found in one pass."""
    first = one.transform(rows).select(*FEATURES, F.col("predicted_category").alias("first"))
    return other.transform(first).where(~F.col("first").eqNullSafe(F.col("predicted_category")))


def store_category_model(star: StarTables, path: str) -> None:
    """Train the forest, store it with its label index, and check a reload predicts the same."""
    p = prepare(star)
    model = scoring.scoring_model(random_forest_model(p), p.index)
    scoring.save(model, path)
    reloaded = scoring.load(path)
    differ = predicted_differently(model, reloaded, p.test).limit(1).count()
    p.release()
    if differ:
        raise RuntimeError("the stored model predicts differently from the trained one")


def write_scores(star: StarTables, model_path: str, path: str) -> DataFrame:
    """Load the stored model, write a category name for every scorable sale to ``path``, and read it back."""
    written_rows = write_counted(scoring.score(scoring.load(model_path), star.sales), path)
    expected = scoring.scorable(star.sales).count()
    if written_rows != expected:
        raise RuntimeError(f"{written_rows} sales were scored, {expected} can be")
    return star.sales.sparkSession.read.parquet(path)
