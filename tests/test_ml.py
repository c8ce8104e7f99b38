"""Category prediction: learning, metrics, naive Bayes, split laws, tuning and stored models."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from starlens.ml import dataset, grouping, metrics, models, scoring, workflow
from starlens.sources.tables import load_star
from tests.conftest import tables


def separable(spark):
    """Made-up examples: three classes told apart by amount and freight; quantity is constant."""
    rows = []
    for i in range(600):
        c = 0 if i < 300 else (1 if i < 500 else 2)
        amount = (10, 100, 1000)[c] + i % 7
        freight = (30, 20, 5)[c] + i % 3
        rows.append((f"SO{i}", 1, 1, 0, float(c), 1.0, float(amount), float(freight)))
    schema = ("sales_order_number string, sales_order_line_number int, revision_number int, "
              "copy_index int, label double, order_quantity double, sales_amount double, freight double")
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def split(spark):
    ex = separable(spark)
    return dataset.train_test(ex, seed=42)


@pytest.mark.parametrize("name", ["forest", "logistic", "boosted"])
def test_models_learn_separable_classes(spark, split, name):
    train, test = split
    est = {"forest": models.random_forest(), "logistic": models.logistic_regression(),
           "boosted": models.boosted_trees(max_iter=5)}[name]
    model = models.fit(est, train)
    assert metrics.accuracy(model.transform(test)) >= 0.95


def test_naive_bayes_learns_and_matches_brute_force(spark, split):
    train, test = split
    nb = models.fit_naive_bayes(train)
    pred = test.select("label", "order_quantity", "sales_amount", "freight", nb.prediction().alias("prediction"))
    assert metrics.accuracy(pred) >= 0.95
    tr = np.array([(r.label, r.order_quantity, r.sales_amount, r.freight) for r in train.collect()])
    classes = sorted(set(tr[:, 0]))
    logp, logt = [], []
    for c in classes:
        x = tr[tr[:, 0] == c, 1:]
        logp.append(math.log(len(x) / len(tr)))
        s = x.sum(axis=0)
        logt.append(np.log((s + 1) / (s.sum() + 3)))
    for r in pred.collect():
        scores = [lp + np.dot([r.order_quantity, r.sales_amount, r.freight], lt) for lp, lt in zip(logp, logt)]
        assert r.prediction == classes[int(np.argmax(scores))]


def test_weighted_metrics_and_confusion_on_known_pairs(spark):
    pairs = [(0.0, 0.0)] * 3 + [(0.0, 1.0), (1.0, 0.0)] + [(1.0, 1.0)] * 2 + [(2.0, 0.0)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    m = metrics.weighted_metrics(df).first()
    assert m.accuracy == pytest.approx(0.625)
    assert m.weighted_precision == pytest.approx(0.55)
    assert m.weighted_recall == pytest.approx(0.625)
    assert m.weighted_f1 == pytest.approx(0.583333, abs=1e-6)
    for name, value in [("f1", m.weighted_f1), ("weightedPrecision", m.weighted_precision),
                        ("weightedRecall", m.weighted_recall), ("accuracy", m.accuracy)]:
        assert MulticlassClassificationEvaluator(metricName=name).evaluate(df) == pytest.approx(value)
    grid = {(r.label, r.prediction): r["count"] for r in metrics.confusion_matrix(df).collect()}
    assert len(grid) == 9
    assert [[grid[(a, p)] for p in (0.0, 1.0, 2.0)] for a in (0.0, 1.0, 2.0)] == [[3, 1, 0], [1, 2, 0], [1, 0, 0]]


def test_label_index_ties_are_alphabetical(spark):
    # Made-up labelled rows: B and A tie, C is most frequent.
    rows = [("C",)] * 3 + [("B",)] * 2 + [("A",)] * 2 + [(None,)]
    df = spark.createDataFrame(rows, "english_product_category_name string")
    index = dataset.fit_label_index(df)
    assert index.labels == ("C", "A", "B")
    assert index.counts == (3, 2, 2)


def test_split_is_complete_disjoint_sized_and_repeatable(spark):
    star = load_star(spark, tables("sf0.01"))
    p = workflow.prepare(star, persist=False)
    n = p.examples.count()
    train_n, test_n = p.train.count(), p.test.count()
    assert train_n + test_n == n
    assert abs(test_n - 0.2 * n) <= 4 * math.sqrt(0.16 * n)
    key = ["sales_order_number", "sales_order_line_number", "revision_number", "copy_index"]
    assert p.train.join(p.test, key).count() == 0
    shuffled = star.replace(sales=star.sales.repartition(3).orderBy(F.rand(1)))
    q = workflow.prepare(shuffled, persist=False)
    assert q.test.select(key).exceptAll(p.test.select(key)).count() == 0
    assert q.test.count() == test_n
    _, other = dataset.train_test(p.examples, seed=43)
    assert other.select(key).exceptAll(p.test.select(key)).count() > 0


@pytest.mark.parametrize("binned", [False, True])
def test_equal_examples_are_predicted_once_and_all_counted(spark, split, binned):
    train, test = split
    bins = grouping.feature_bins(train, train.count(), seed=1) if binned else None
    rows = grouping.grouped(train, bins, 7) if binned else train
    model = models.fit(models.random_forest(5, 2), rows, bins)
    counted = models.counted_predictions(model, test)
    assert counted.count() < test.count()
    pairs = [sorted(map(tuple, metrics.pair_counts(p).collect())) for p in (counted, model.transform(test))]
    assert pairs[0] == pairs[1]


@pytest.mark.parametrize("name", ["forest", "boosted"])
def test_tree_models_learn_from_grouped_examples(spark, split, name):
    train, test = split
    est = {"forest": models.random_forest(10), "boosted": models.boosted_trees(max_iter=2)}[name]
    bins = grouping.feature_bins(train, train.count(), seed=1)
    rows = grouping.grouped(train, bins, 7)
    assert rows.agg(F.sum("weight"), F.max("weight")).first()[:] == (train.count(), 7)
    assert metrics.accuracy(models.fit(est, rows, bins).transform(test)) >= 0.95


def test_stored_model_scores_every_sale_with_names(spark):
    star = load_star(spark, tables("sf0.001"))
    path = os.path.join(tempfile.mkdtemp(prefix="starlens-model-"), "model")
    workflow.store_category_model(star, path)
    target = os.path.join(tempfile.mkdtemp(prefix="starlens-scores-"), "scores")
    workflow.write_scores(load_star(spark, tables("sf0.001")), path, target)
    scored = spark.read.parquet(target)
    expected = scoring.scorable(star.sales).count()
    assert scored.count() == expected
    p = workflow.prepare(star, persist=False)
    names = set(p.index.labels)
    got = {r[0] for r in scored.select("predicted_category").distinct().collect()}
    assert got and got <= names


def test_fits_use_few_tasks_and_all_training_examples(spark, monkeypatch):
    monkeypatch.setattr(workflow, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(workflow, "FIT_TASKS", 3)
    p = workflow.prepare(load_star(spark, tables("sf0.001")))
    assert p.examples.rdd.getNumPartitions() > 3 == p.fitted.rdd.getNumPartitions()
    assert p.fitted.exceptAll(p.train).isEmpty() and p.train.exceptAll(p.fitted).isEmpty()
    p.release()


def test_many_examples_are_kept_in_few_large_tasks(spark, monkeypatch):
    monkeypatch.setattr(workflow, "ROWS_PER_TASK", 100)
    for most, expected in ((3, lambda n: -(-n // 500)), (10, lambda n: 10), (100, lambda n: -(-n // 100))):
        monkeypatch.setattr(workflow, "FIT_TASKS", most)
        p = workflow.prepare(load_star(spark, tables("sf0.001")))
        assert p.examples.rdd.getNumPartitions() == expected(sum(p.index.counts))
        assert p.dealt.count() == p.train.count() and p.dealt.rdd.getNumPartitions() <= most
        p.release()


def test_models_are_compared_in_one_pass(spark, split):
    train, test = split
    index = dataset.LabelIndex(("a", "b", "c"), (300, 200, 100))
    good = scoring.scoring_model(models.fit(models.random_forest(3, 2), train), index)
    poor = scoring.scoring_model(models.fit(models.random_forest(3, 0), train), index)
    assert workflow.predicted_differently(good, good, test).isEmpty()
    differ = workflow.predicted_differently(good, poor, test)
    assert not differ.isEmpty() and "Join" not in differ._jdf.queryExecution().toString()


def test_forest_predictions_repeat_exactly(spark):
    star = load_star(spark, tables("sf0.001"))
    first = workflow.random_forest_predictions(star).collect()
    second = workflow.random_forest_predictions(load_star(spark, tables("sf0.001"))).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


def test_train_and_evaluate_accepts_any_classifier(spark, split):
    from pyspark.ml.classification import DecisionTreeClassifier

    train, test = split
    model, predicted, acc = models.train_and_evaluate(
        DecisionTreeClassifier(featuresCol="features", labelCol="label", seed=1), train, test
    )
    assert acc >= 0.95
    assert predicted.count() == test.count()
    assert acc == pytest.approx(metrics.accuracy(predicted))
