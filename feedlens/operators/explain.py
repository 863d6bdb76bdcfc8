"""Shapley-value explanations of fitted models.

Tree SHAP follows the polynomial-time, path-dependent algorithm of Lundberg, Erion and Lee (2018,
Algorithm 2) over the node arrays of a saved tree ensemble; contributions are in margin space and add
up with the expected value to the model's margin. Kernel SHAP (Lundberg and Lee, 2017) is model-
agnostic: coalitions of features are filled in from background rows, the model scores every hybrid row
inside Spark, and a constrained weighted least-squares fit per explained row recovers the values.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass
class Tree:
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    weight: float

    def predict(self, x: np.ndarray) -> float:
        j = 0
        while self.left[j] >= 0:
            j = self.left[j] if x[self.feature[j]] <= self.threshold[j] else self.right[j]
        return float(self.value[j])

    def expected_value(self) -> float:
        leaves = self.left < 0
        return float((self.value[leaves] * self.cover[leaves]).sum() / self.cover[0])


def load_ensemble(spark: SparkSession, model_path: str) -> list[Tree]:
    """Node arrays and weights of a saved Spark tree ensemble (continuous splits). Model-sized."""
    weights = {r[0]: r[2] for r in spark.read.parquet(os.path.join(model_path, "treesMetadata")).collect()}
    nodes = spark.read.parquet(os.path.join(model_path, "data")).select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold",
        "nodeData.split.numCategories").collect()
    by_tree: dict[int, list] = {}
    for r in nodes:
        by_tree.setdefault(r["treeID"], []).append(r)
    trees = []
    for tid in sorted(by_tree):
        rows = sorted(by_tree[tid], key=lambda r: r["id"])
        n = len(rows)
        left, right = np.full(n, -1), np.full(n, -1)
        feat, thr = np.full(n, -1), np.zeros(n)
        val, cov = np.zeros(n), np.zeros(n)
        for r in rows:
            i = r["id"]
            if r["numCategories"] not in (None, -1):
                raise ValueError("categorical splits are not supported; index features as numbers")
            left[i], right[i] = r["leftChild"], r["rightChild"]
            feat[i] = r["featureIndex"]
            thr[i] = r["leftCategoriesOrThreshold"][0] if r["leftCategoriesOrThreshold"] else 0.0
            val[i], cov[i] = r["prediction"], r["impurityStats"][0]
        trees.append(Tree(left, right, feat, thr, val, cov, float(weights[tid])))
    return trees


def _extend(m: list, pz: float, po: float, pi: int) -> list:
    l = len(m)
    m = [e.copy() for e in m]
    m.append([pi, pz, po, 1.0 if l == 0 else 0.0])
    for i in range(l, 0, -1):
        m[i][3] += po * m[i - 1][3] * i / (l + 1)
        m[i - 1][3] = pz * m[i - 1][3] * (l + 1 - i) / (l + 1)
    return m


def _unwind(m: list, idx: int) -> list:
    l = len(m)
    n = m[l - 1][3]
    o, z = m[idx][2], m[idx][1]
    out = [e.copy() for e in m[:l - 1]]
    for j in range(l - 1, 0, -1):
        if o != 0:
            t = out[j - 1][3]
            out[j - 1][3] = n * l / (j * o)
            n = t - out[j - 1][3] * z * (l - j) / l
        else:
            out[j - 1][3] = out[j - 1][3] * l / (z * (l - j))
    for j in range(idx, l - 1):
        out[j][0:3] = m[j + 1][0:3]
    return out


def tree_shap(tree: Tree, x: np.ndarray, n_features: int) -> np.ndarray:
    """Exact path-dependent Shapley values of one tree's output at x."""
    phi = np.zeros(n_features)

    def recurse(j: int, m: list, pz: float, po: float, pi: int) -> None:
        m = _extend(m, pz, po, pi)
        if tree.left[j] < 0:
            for i in range(1, len(m)):
                w = sum(e[3] for e in _unwind(m, i))
                phi[m[i][0]] += w * (m[i][2] - m[i][1]) * tree.value[j]
            return
        d = tree.feature[j]
        hot, cold = (tree.left[j], tree.right[j]) if x[d] <= tree.threshold[j] else (tree.right[j], tree.left[j])
        iz = io = 1.0
        k = next((i for i in range(1, len(m)) if m[i][0] == d), None)
        if k is not None:
            iz, io = m[k][1], m[k][2]
            m = _unwind(m, k)
        recurse(hot, m, iz * tree.cover[hot] / tree.cover[j], io, d)
        recurse(cold, m, iz * tree.cover[cold] / tree.cover[j], 0.0, d)

    recurse(0, [], 1.0, 1.0, -1)
    return phi


def ensemble_shap(trees: Sequence[Tree], x: np.ndarray, n_features: int) -> tuple[np.ndarray, float, float]:
    """(contributions, expected margin, margin) of a weighted tree ensemble at x."""
    phi = np.zeros(n_features)
    base = margin = 0.0
    for t in trees:
        phi += t.weight * tree_shap(t, x, n_features)
        base += t.weight * t.expected_value()
        margin += t.weight * t.predict(x)
    return phi, base, margin


def tree_shap_rows(spark: SparkSession, trees: Sequence[Tree], df: DataFrame, key: str, features_col: str,
                   n_features: int) -> DataFrame:
    """Per row: key, contributions array, base value and margin, computed in Arrow batches with the
    tree arrays broadcast once."""
    shared = spark.sparkContext.broadcast(list(trees))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for pdf in batches:
            out = {"key": [], "contributions": [], "base": [], "margin": []}
            for k, feats in zip(pdf[key], pdf[features_col]):
                phi, base, margin = ensemble_shap(model, np.asarray(feats, dtype=float), n_features)
                out["key"].append(k)
                out["contributions"].append(phi)
                out["base"].append(base)
                out["margin"].append(margin)
            yield pd.DataFrame(out)

    key_type = dict(df.dtypes)[key]
    return df.select(key, features_col).mapInPandas(
        explain, f"key {key_type}, contributions array<double>, base double, margin double").withColumnRenamed("key", key)


def kernel_masks(n_features: int, samples: int, seed: int) -> np.ndarray:
    """Coalitions (boolean rows) drawn from the Shapley kernel: a size k in 1..M-1 with probability
    proportional to (M - 1) / (k (M - k)), then k features uniformly."""
    rng = np.random.default_rng(seed)
    sizes = np.arange(1, n_features)
    p = (n_features - 1) / (sizes * (n_features - sizes))
    p = p / p.sum()
    masks = np.zeros((samples, n_features), dtype=bool)
    for s, k in enumerate(rng.choice(sizes, size=samples, p=p)):
        masks[s, rng.choice(n_features, size=k, replace=False)] = True
    return masks


def kernel_solve(masks: np.ndarray, values: np.ndarray, fx: float, base: float) -> np.ndarray:
    """Least-squares Shapley values with sum(phi) = fx - base (the last feature eliminated)."""
    m = masks.shape[1]
    z = masks.astype(float)
    y = values - base
    target = fx - base
    a = z[:, :-1] - z[:, -1:]
    b = y - z[:, -1] * target
    coef, *_ = np.linalg.lstsq(a, b, rcond=None)
    return np.append(coef, target - coef.sum()) if m > 1 else np.array([target])


def kernel_shap(spark: SparkSession, score: callable, rows: DataFrame, background: DataFrame, key: str,
                features_col: str, n_features: int, samples: int = 1000, seed: int = 42) -> DataFrame:
    """Kernel SHAP of `score` (a function from a DataFrame with `features_col` array<double> to one with
    an added `p` column) for each row against the background rows.

    Rows x coalitions x background rows are generated inside Spark from the bounded explained set
    (the top-risk rows), a bounded coalition table and a small background sample, scored by the model
    in the JVM, and averaged per (row, coalition); the per-row fit runs in `applyInPandas` over at
    most `samples` rows."""
    masks = kernel_masks(n_features, samples, seed)
    mask_df = spark.createDataFrame([(i, [bool(v) for v in row]) for i, row in enumerate(masks)],
                                    "coalition int, mask array<boolean>")
    bg = background.select(F.col(features_col).alias("bg")).limit(10)
    bg_arr = bg.agg(F.collect_list("bg").alias("bgs"))
    base_scores = score(bg.withColumnRenamed("bg", features_col)).agg(F.avg("p").alias("base"))
    explained = rows.select(key, F.col(features_col).alias("x"))
    own = score(explained.withColumnRenamed("x", features_col)).select(key, F.col("p").alias("fx"))
    hybrid = (explained.crossJoin(F.broadcast(mask_df)).crossJoin(F.broadcast(bg_arr))
              .select(key, "coalition", "x", "mask", F.explode("bgs").alias("bg")))
    mixed = hybrid.select(key, "coalition", F.zip_with("x", "bg", lambda a, b: F.struct(a.alias("a"), b.alias("b")))
                          .alias("pairs"), "mask")
    mixed = mixed.select(key, "coalition", F.transform(
        F.arrays_zip("pairs", "mask"),
        lambda e: F.when(e["mask"], e["pairs"]["a"]).otherwise(e["pairs"]["b"])).alias(features_col))
    values = score(mixed).groupBy(key, "coalition").agg(F.avg("p").alias("v"))
    joined = values.join(own, on=key).crossJoin(F.broadcast(base_scores))
    mask_list = masks

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("coalition")
        phi = kernel_solve(mask_list[pdf["coalition"].to_numpy()], pdf["v"].to_numpy(),
                           float(pdf["fx"].iloc[0]), float(pdf["base"].iloc[0]))
        return pd.DataFrame({key: [pdf[key].iloc[0]], "contributions": [phi], "base": [pdf["base"].iloc[0]],
                             "fx": [pdf["fx"].iloc[0]]})

    key_type = dict(rows.dtypes)[key]
    return joined.groupBy(key).applyInPandas(
        fit, f"{key} {key_type}, contributions array<double>, base double, fx double")


def signed_summary(contribs: DataFrame, names: Sequence[str], k: int = 6) -> DataFrame:
    """Mean signed contribution per feature over the explained rows; the k lowest and k highest."""
    spark = contribs.sparkSession
    name_df = spark.createDataFrame(list(enumerate(names)), "slot int, feature string")
    long_df = contribs.select(F.posexplode("contributions").alias("slot", "c"))
    means = long_df.groupBy("slot").agg(F.avg("c").alias("mean_contribution")).join(F.broadcast(name_df), on="slot")
    low = means.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mean_contribution").asc(), "slot")))
    high = means.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mean_contribution").desc(), "slot")))
    return (low.filter(F.col("rank") <= k).withColumn("side", F.lit("lowest"))
            .unionByName(high.filter(F.col("rank") <= k).withColumn("side", F.lit("highest")))
            .select("side", F.col("rank").cast("int"), "feature", "mean_contribution"))

