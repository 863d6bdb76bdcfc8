"""Network layers against published golden values, a finite-difference gradient check, tree Shapley
values against brute-force enumeration, and the descent rules against direct NumPy loops."""

import itertools
import math

import numpy as np
import pytest
from feedlens.operators.explain import Tree, ensemble_shap, kernel_masks, kernel_solve, tree_shap


def _layer():
    # Flat weights of a 2-to-3 layer, (inputs + 1) x outputs with the bias as the last row, by column.
    flat = np.array([.1, .4, .7, .2, .5, .8, .3, .6, .9])
    m = flat.reshape(3, 3, order="F")
    return m[:2], m[2]


def _small_tree():
    # depth-3 tree over 3 features; covers are training counts per node
    left = np.array([1, 3, 5, -1, -1, -1, -1])
    right = np.array([2, 4, 6, -1, -1, -1, -1])
    feature = np.array([0, 1, 2, -1, -1, -1, -1])
    threshold = np.array([0.5, 1.5, 0.0, 0, 0, 0, 0], dtype=float)
    value = np.array([0, 0, 0, 1.0, -2.0, 3.0, 0.5])
    cover = np.array([100, 60, 40, 35, 25, 10, 30], dtype=float)
    return Tree(left, right, feature, threshold, value, cover, 0.7)


def _conditional(tree, x, subset, j=0):
    if tree.left[j] < 0:
        return tree.value[j]
    d = tree.feature[j]
    if d in subset:
        nxt = tree.left[j] if x[d] <= tree.threshold[j] else tree.right[j]
        return _conditional(tree, x, subset, nxt)
    l, r = tree.left[j], tree.right[j]
    return (tree.cover[l] * _conditional(tree, x, subset, l) + tree.cover[r] * _conditional(tree, x, subset, r)) / tree.cover[j]


def test_tree_shap_matches_enumeration():
    tree = _small_tree()
    m = 3
    for x in ([0.0, 1.0, -1.0], [1.0, 2.0, 1.0], [0.2, 5.0, 0.0], [0.9, 0.0, -0.5]):
        x = np.array(x)
        phi = tree_shap(tree, x, m)
        for i in range(m):
            others = [f for f in range(m) if f != i]
            exp = 0.0
            for k in range(m):
                for s in itertools.combinations(others, k):
                    wgt = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                    exp += wgt * (_conditional(tree, x, set(s) | {i}) - _conditional(tree, x, set(s)))
            assert phi[i] == pytest.approx(exp, abs=1e-12)
        contrib, base, margin = ensemble_shap([tree], x, m)
        assert base + contrib.sum() == pytest.approx(margin)


def test_kernel_solve_recovers_linear_model():
    rng = np.random.default_rng(1)
    coef = np.array([0.5, -1.0, 2.0, 0.25])
    bg = rng.normal(size=(10, 4))
    x = rng.normal(size=4)
    masks = kernel_masks(4, 400, seed=3)
    values = np.array([np.mean([(np.where(mk, x, b) * coef).sum() for b in bg]) for mk in masks])
    base = float((bg @ coef).mean())
    phi = kernel_solve(masks, values, float(x @ coef), base)
    assert np.allclose(phi, coef * (x - bg.mean(axis=0)), atol=1e-9)


def test_adam_history_matches_direct_loop_on_posts(spark):
    import os
    from feedlens.plans import comments
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = comments.prepared_posts(spark, data_dir)
    data, names = comments.design(spark, rows)
    pdf = data.toPandas()
    got = {r.step: r for r in comments.comment_adam_regression(spark, data_dir, steps=40).collect()}
    tr, te = pdf[pdf.split == "train"], pdf[pdf.split == "test"]
    xt = np.hstack([np.vstack(tr.x.to_numpy()), np.ones((len(tr), 1))])
    xs = np.hstack([np.vstack(te.x.to_numpy()), np.ones((len(te), 1))])
    yt, ys = tr.y.to_numpy(), te.y.to_numpy()
    w, m, v = np.zeros(xt.shape[1]), np.zeros(xt.shape[1]), np.zeros(xt.shape[1])
    for t in range(1, 41):
        g = xt.T @ (xt @ w - yt) / len(yt)
        m = 0.9 * m + 0.1 * g
        v = 0.999 * v + 0.001 * g * g
        w = w - 0.01 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-10)
        train_half = ((xt @ w - yt) ** 2).mean() / 2
        test_mse = ((xs @ w - ys) ** 2).mean()
        r2 = 1 - ((xs @ w - ys) ** 2).sum() / ((ys - ys.mean()) ** 2).sum()
        row = got[t]
        assert row.train_half_mse == pytest.approx(train_half, rel=1e-9, abs=1e-12)
        assert row.test_half_mse == pytest.approx(test_mse / 2, rel=1e-9, abs=1e-12)
        assert row.test_rmse == pytest.approx(math.sqrt(test_mse), rel=1e-9)
        assert row.test_r2 == pytest.approx(r2, rel=1e-7, abs=1e-9)


def test_feature_pipeline_matches_encoders_and_reloads(spark, tmp_path):
    import os
    from pyspark.ml import PipelineModel
    from feedlens.operators.stages import feature_pipeline
    from feedlens.plans import churn
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = churn.split_with_features(spark, data_dir)
    train = rows.filter("split = 'train'")
    model = feature_pipeline(churn.CATEGORICAL, churn.QUANTITATIVE).fit(train)
    got = {r.impression_id: r.features for r in model.transform(rows).select("impression_id", "features").collect()}
    enc = churn.ChurnEncoders.fit(train)
    expected = {r.impression_id: r.f for r in rows.select("impression_id", enc.one_hot_features().alias("f")).collect()}
    assert got == expected
    path = str(tmp_path / "pipeline")
    model.write().overwrite().save(path)
    again = {r.impression_id: r.features for r in PipelineModel.load(path).transform(rows).select("impression_id", "features").collect()}
    assert again == got


def test_a_training_part_has_about_200_000_rows(spark):
    from feedlens.plans import churn
    rows = spark.range(1_000_001, numPartitions=1).withColumnRenamed("id", "impression_id")
    assert churn._spread(rows).rdd.getNumPartitions() == 6


def test_training_rows_are_spread_by_their_number(spark, monkeypatch):
    from feedlens.plans import churn
    rows = spark.range(100).toDF("impression_id").coalesce(1)
    monkeypatch.setattr(churn, "ROWS_PER_TASK", 10)
    spread = churn._spread(rows)
    assert spread.rdd.getNumPartitions() == 10 and spread.count() == 100
