"""Scoring with saved models, names of feature slots, supplied classifiers, and Shapley values of any model."""

import os
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators.explain import kernel_shap, signed_summary
from feedlens.plans import churn, identify
from feedlens.session import fresh_dir


def test_saved_churn_model_gives_the_same_scores(spark, small_dir):
    model_dir = fresh_dir(spark, "churn")
    scores = {r.impression_id: r.probability for r in churn.train_churn_model(spark, small_dir, "logistic", model_dir).collect()}
    every = churn.churn_model_rescore(spark, small_dir, model_dir)
    again = {r.impression_id: r.probability for r in every.collect()}
    assert len(again) > len(scores) and {i: again[i] for i in scores} == pytest.approx(scores)

    _, _, encoders = churn.load_churn_model(spark, model_dir)
    slots = encoders.slot_names()
    assert [s[0] for s in slots] == list(range(len(slots)))
    rows = spark.read.parquet(os.path.join(model_dir, "rows")).limit(200)
    texts = F.array(*(encoders.text(c) for c in churn.CATEGORICAL))
    for row in rows.select(encoders.one_hot_features().alias("x"), texts.alias("texts")).collect():
        assert len(row.x) == len(slots)
        lit = {(c, v) for (_, c, v), x in zip(slots, row.x) if v is not None and x}
        assert lit <= set(zip(churn.CATEGORICAL, row.texts)) and lit


def test_only_scores_are_shuffled_and_copies_scored_once(spark, small_dir, capsys):
    model_dir = fresh_dir(spark, "churn")
    churn.train_churn_model(spark, small_dir, "logistic", model_dir)
    every = churn.churn_model_rescore(spark, small_dir, model_dir)
    labels = {r.impression_id: r.is_churn for r in churn.labelled_impressions(spark, small_dir).collect()}
    assert sorted((r.impression_id, r.is_churn) for r in every.collect()) == sorted(labels.items())
    capsys.readouterr()
    every.explain("formatted")
    widths = re.findall(r"\) Exchange *\nInput \[(\d+)\]", capsys.readouterr().out)
    assert widths and max(map(int, widths)) < 10


def test_training_rows_carry_the_features_of_their_impression(spark, small_dir):
    columns = ["user_age", "platform", "counter_create_like"]
    rows = churn.training_rows(spark, small_dir, fresh_dir(spark, "rows"), *columns)
    chosen = churn.churn_training_split(spark, small_dir)
    features = churn.impressions(spark, small_dir).select("impression_id", *columns).distinct()
    order = ["impression_id", "user_id", "is_churn", "split", *columns]
    found, expected = (sorted(map(repr, x.select(order).collect())) for x in (rows, chosen.join(features, "impression_id")))
    assert found == expected and found


def test_saved_user_network_is_not_trained_again(spark, small_dir):
    model_dir = fresh_dir(spark, "users")
    identify.train_mode(spark, small_dir, model_dir, steps=3)
    files = lambda: sorted(spark.read.parquet(f"{model_dir}/history").inputFiles())
    before = files()
    scored = identify.top_user_saved_model_scoring(spark, small_dir, model_dir)
    rows, top = identify.top_user_rows(spark, small_dir)
    assert files() == before and scored.count() == rows.count() > 0
    assert {r[0] for r in scored.select("predicted_user_id").distinct().collect()} <= {r.user_id for r in top.collect()}
    assert scored.filter("probability < 1 / 1000 OR probability > 1 OR probability IS NULL").isEmpty()


def test_kernel_values_of_a_linear_model(spark):
    rng = np.random.default_rng(2)
    weights, rows, background = np.array([2.0, -1.0, 0.5, 0.0]), rng.normal(size=(3, 4)), rng.normal(size=(6, 4))
    frame = lambda x: spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "id long, x array<double>")
    terms = F.zip_with("x", F.lit(weights.tolist()), lambda a, b: a * b)
    score = lambda df: df.withColumn("p", F.aggregate(terms, F.lit(0.0), lambda total, t: total + t))
    found = kernel_shap(spark, score, frame(rows), frame(background), "id", "x", 4, samples=60)
    expected = weights * (rows - background.mean(axis=0))
    for row in found.collect():
        assert np.allclose(row.contributions, expected[row.id])
        assert row.base + sum(row.contributions) == pytest.approx(row.fx)

    means, names = expected.mean(axis=0), ["a", "b", "c", "d"]
    order = np.argsort(means)
    sides = {(r.side, r["rank"]): (r.feature, r.mean_contribution) for r in signed_summary(found, names, 2).collect()}
    assert {k: v[0] for k, v in sides.items()} == {("lowest", 1): names[order[0]], ("lowest", 2): names[order[1]],
                                                   ("highest", 1): names[order[-1]], ("highest", 2): names[order[-2]]}
    assert sides["highest", 1][1] == pytest.approx(means.max())
