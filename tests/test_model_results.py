"""Model results on the sales tables: they have no exact answer, so laws and the majority share test them."""

import math

import pytest
from pyspark.sql import functions as F
from starlens.ml import workflow
from starlens.sources.tables import load_star
from tests.conftest import tables


def test_feature_importance_is_ranked_and_sums_to_one(spark):
    rows = workflow.forest_feature_importance(spark, load_star(spark, tables("sf0.001"))).collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
    values = [r.importance for r in rows]
    assert values == sorted(values, reverse=True)
    assert sum(values) == pytest.approx(1.0)


def test_benchmark_names_the_most_accurate_model(spark):
    rows = workflow.classifier_benchmark(spark, load_star(spark, tables("sf0.001"))).collect()
    assert {r.model for r in rows} == {"random_forest", "logistic_regression", "naive_bayes"}
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].accuracy == max(r.accuracy for r in rows)


@pytest.mark.parametrize("model", ["random_forest", "boosted_tree"])
def test_trees_beat_the_majority_share(spark, model):
    predict = getattr(workflow, f"{model}_predictions")
    predicted = predict(load_star(spark, tables("sf0.01"))).select("label", "prediction").collect()
    labels = [r.label for r in predicted]
    majority = max(labels.count(label) for label in set(labels)) / len(labels)
    assert sum(r.label == r.prediction for r in predicted) / len(labels) > majority


def test_naive_bayes_takes_all_rows_without_negative_features(spark, monkeypatch):
    star = load_star(spark, tables("sf0.001"))
    # Some made-up returns, so that negative amounts occur among training and test sales.
    returned = F.when(F.col("sales_order_line_number") == 2, -F.col("sales_amount")).otherwise(F.col("sales_amount"))
    star = star.replace(sales=star.sales.withColumn("sales_amount", returned))
    found = sorted(map(tuple, workflow.naive_bayes_predictions(star).collect()))
    monkeypatch.setattr(workflow, "MAX_FIT_ROWS", 50)
    assert sorted(map(tuple, workflow.naive_bayes_predictions(star).collect())) == found

    p = workflow.prepare(star, persist=False)
    assert p.fitted.count() < p.train.count() / 2
    kept = [r for r in p.test.collect() if min(r.order_quantity, r.sales_amount, r.freight) >= 0]
    assert 0 < len(kept) < p.test.count() and len(found) == len(kept)
    shares, sums = {}, {}
    for r in p.train.collect():
        x = (r.order_quantity, r.sales_amount, r.freight)
        if min(x) >= 0:
            shares[r.label] = shares.get(r.label, 0) + 1
            sums[r.label] = [a + b for a, b in zip(sums.get(r.label, (0, 0, 0)), x)]
    scores = {}
    for label, n in shares.items():
        total = sum(sums[label]) + 3
        scores[label] = math.log(n / sum(shares.values())), [math.log((s + 1) / total) for s in sums[label]]

    def best(r):
        x = (r.order_quantity, r.sales_amount, r.freight)
        return max(sorted(scores), key=lambda c: scores[c][0] + sum(a * t for a, t in zip(x, scores[c][1])))

    key = [(r.sales_order_number, r.sales_order_line_number, r.revision_number, r.label, best(r)) for r in kept]
    assert sum(a == b for a, b in zip(sorted(key), found)) >= len(found) - 1  # a tie may round either way


def test_models_of_many_examples_count_them_all(spark, monkeypatch):
    monkeypatch.setattr(workflow, "MAX_FIT_ROWS", 50)
    p = workflow.prepare(load_star(spark, tables("sf0.001")))
    assert p.fitted.agg(F.sum("weight")).first()[0] == p.dealt.count() == p.train.count()
    for model in (workflow.random_forest_model(p), workflow.boosted_tree_model(p)):
        assert set(workflow.ID) < set(model.transform(p.test).columns)
    p.release()
