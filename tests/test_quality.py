"""Held-out quality of the fitted models, and the churn encoding recomputed with pandas from its
definition."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from feedlens.plans import churn, identify


@pytest.fixture(scope="module")
def mid():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_churn_models_beat_the_bar(spark, mid):
    boosted = churn.churn_boosted_metrics(spark, mid).first()
    assert boosted.auc >= 0.60
    logistic = churn.churn_logistic_metrics(spark, mid).first()
    assert logistic.auc >= 0.60
    assert logistic.gradient_norm < 1e-3


def test_top_user_network_not_below_majority(spark, small):
    row = identify.top_user_accuracy(spark, small).first()
    assert row.accuracy >= row.baseline_accuracy - 1e-12


def _vocab(values: pd.Series) -> list[str]:
    counts = values.dropna().value_counts()
    return [v for v, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))]


def _text(series: pd.Series, dtype: str) -> pd.Series:
    if dtype == "double":
        return series.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else repr(float(v)))
    return series.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(int(v)) if dtype in ("int", "bigint") else v)


def test_churn_encoding_matches_pandas(spark, small):
    rows = churn.split_with_features(spark, small)
    enc = churn.ChurnEncoders.fit(rows.filter("split = 'train'"))
    encoded = {r.impression_id: r.features
               for r in rows.select("impression_id", enc.one_hot_features().alias("features")).collect()}
    dtypes = dict(rows.dtypes)
    pdf = rows.toPandas()
    train = pdf[pdf.split == "train"]
    blocks = []
    for c in churn.CATEGORICAL:
        text = _text(pdf[c], dtypes[c])
        vocab = _vocab(_text(train[c], dtypes[c]))
        pos = {v: i for i, v in enumerate(vocab)}
        onehot = np.zeros((len(pdf), len(vocab)))
        for r, v in enumerate(text):
            if v in pos:
                onehot[r, pos[v]] = 1.0
        blocks.append(onehot)
    for c in churn.QUANTITATIVE:
        col = pdf[c].astype(float)
        mean = train[c].astype(float).dropna().mean()
        filled_train = train[c].astype(float).fillna(mean)
        std = filled_train.std(ddof=1)
        filled = col.fillna(mean)
        blocks.append(((filled / std) if std and std > 0 else filled).to_numpy()[:, None])
    expected = np.hstack(blocks)
    for i, key in enumerate(pdf.impression_id):
        assert np.allclose(encoded[key], expected[i], rtol=1e-9, atol=1e-12)


def test_age_quartiles_rank_error(spark, mid):
    from feedlens.plans import feed
    got = {r.user_gender: r for r in feed.age_quartiles_by_gender(spark, mid).collect()}
    rows = feed.distinct_impressions(feed.impressions(spark, mid), "user_gender", "user_age").toPandas()
    rows = rows[rows.user_gender.notna()]
    for gender, part in rows.groupby("user_gender"):
        ages = np.sort(part.user_age.dropna().to_numpy())
        ages = ages[~np.isnan(ages)]
        r = got[int(gender)]
        assert r.n_ages == len(ages)
        for p, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert value in set(ages)
            target = math.ceil(p * len(ages))
            ranks = np.nonzero(ages == value)[0] + 1
            assert min(abs(ranks - target)) <= 0.01 * len(ages)


def test_churn_feature_chi_square_matches_pandas(spark, small):
    from feedlens.operators.features import category_text
    got = {r.feature: r for r in churn.churn_feature_chi_square(spark, small).collect()}
    rows = churn.labelled_impressions(spark, small, *churn.CATEGORICAL)
    dtypes = dict(rows.dtypes)
    pdf = rows.select("is_churn", *[category_text(c, dtypes[c]).alias(c) for c in churn.CATEGORICAL]).toPandas()
    for c in churn.CATEGORICAL:
        table = pd.crosstab(pdf[c].fillna("<null>"), pdf["is_churn"])
        observed = table.to_numpy(dtype=float)
        expected = observed.sum(axis=1, keepdims=True) * observed.sum(axis=0, keepdims=True) / observed.sum()
        dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
        stat = float(((observed - expected) ** 2 / expected).sum()) if dof > 0 else 0.0
        assert got[c].dof == dof
        assert got[c].statistic == pytest.approx(stat, rel=1e-9, abs=1e-9)
        assert 0.0 <= got[c].p_value <= 1.0


def test_tree_shap_reproduces_spark_margins(spark, small):
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.sql import functions as F
    from feedlens.operators.explain import load_ensemble, tree_shap_rows
    from feedlens.session import fresh_dir
    model_dir = fresh_dir(spark, "shap-check")
    churn.train_churn_model(spark, small, "boosted", model_dir)
    _, model, enc = churn.load_churn_model(spark, model_dir)
    rows = spark.read.parquet(os.path.join(model_dir, "rows")).limit(60)
    feats = rows.select("impression_id", enc.index_features().alias("features"))
    raw = {r.impression_id: r.m for r in model.transform(feats.withColumn("features", array_to_vector("features")))
           .select("impression_id", vector_to_array("rawPrediction")[1].alias("m")).collect()}
    trees = load_ensemble(spark, os.path.join(model_dir, "model"))
    out = tree_shap_rows(spark, trees, feats, "impression_id", "features", len(churn.FEATURE_NAMES)).collect()
    assert len(out) == 60
    for r in out:
        assert r.margin == pytest.approx(raw[r.impression_id], abs=1e-9)
        assert r.base + sum(r.contributions) == pytest.approx(r.margin, abs=1e-9)
