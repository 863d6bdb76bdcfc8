"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text has a lookup table of points over its bins, and so have the few pairs of features that
explain most of what single ones leave over. The tables are learned by boosting: in turn, a tree of two cuts is
fitted to each feature's residuals and its small steps are added to the table. A score adds up table entries."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from feedlens.llm.labelled import MAX_LABELS, held_out, training_texts
from feedlens.llm.tables import read

SYMBOL = re.compile(r"[^\w\s.,;:!?'\"()-]")
BINS, PAIR_BINS, PAIRS = 64, 16, 8


def text_features(text: str) -> list[float]:
    """Shape, punctuation and repetition of a text; shares and rates, so that long and short texts compare."""
    words, chars = text.split(), max(1, len(text))
    lines = [line for line in text.split("\n") if line.strip()]
    n, counts = max(1, len(words)), Counter(words)
    line_counts, letters = Counter(lines), sum(map(str.isalpha, text))
    upper = sum(map(str.isupper, text))
    shouted = [len(w) > 1 and w.isupper() for w in words]
    marked = [bool(SYMBOL.search(w)) for w in words]
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    return [
        np.log1p(len(words)), letters / chars, upper / max(1, letters), sum(shouted) / n, text.count("!") / n,
        text.count("|") / n, sum(marked) / n, len(SYMBOL.findall(text)) / chars, sum(map(str.isdigit, text)) / chars,
        sum(map(len, words)) / n, len(counts) / n, max(counts.values(), default=0) / n, repeated / n,
        text.count(".") / n, text.count(",") / n, len(line_counts) / max(1, len(lines)),
        sum(len(x) * c for x, c in line_counts.items() if c > 1) / chars, np.log1p(chars / max(1, len(lines))),
        sum(len(w) > 20 for w in words) / n,
    ]


def best_cut(grad: np.ndarray, hess: np.ndarray) -> int:
    """Where to cut a row of bins so that the two sides' mean steps explain most; 0 for nowhere."""
    g, h = np.cumsum(grad), np.cumsum(hess)
    gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1)
    return int(np.argmax(gain)) + 1 if len(gain) and gain.max() > g[-1] ** 2 / (h[-1] + 1) else 0


def tree_steps(grad: np.ndarray, hess: np.ndarray, depth: int = 2) -> np.ndarray:
    """The steps of a tree over one feature's bins."""
    cut = best_cut(grad, hess) if depth else 0
    if not cut:
        return np.full(len(grad), grad.sum() / (hess.sum() + 1))
    return np.concatenate([tree_steps(grad[:cut], hess[:cut], depth - 1), tree_steps(grad[cut:], hess[cut:], depth - 1)])


def pair_steps(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """The steps of a tree over a pair's grid of bins that cuts the first feature and then, in each part, the second."""
    cut, steps = best_cut(grad.sum(1), hess.sum(1)) or len(grad) // 2, np.empty_like(grad)
    for rows in (slice(0, cut), slice(cut, None)):
        steps[rows] = tree_steps(grad[rows].sum(0), hess[rows].sum(0), 1)
    return steps


@dataclass
class AdditiveModel:
    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 per row of features."""
        bins = self.bins(x)
        points = self.start + sum(t[bins[:, j]] for j, t in enumerate(self.tables))
        for (a, b), table in zip(self.pairs, self.pair_tables):
            points = points + table[coarse(bins[:, a]), coarse(bins[:, b])]
        return 1 / (1 + np.exp(-points))


def coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15) -> AdditiveModel:
    """Boosts the single features' tables in turn, then those of the pairs that gain most on what is left."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else np.empty(0) for c in x.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(BINS) for _ in edges], [], [])
    bins, points = model.bins(x), np.full(len(y), model.start)

    def boost(cells: list[np.ndarray], tables: list[np.ndarray], steps) -> None:
        nonlocal points
        for _ in range(rounds):
            for cell, table in zip(cells, tables):
                p = 1 / (1 + np.exp(-points))
                sums = [np.bincount(cell, w, table.size).reshape(table.shape) for w in (y - p, p * (1 - p))]
                step = rate * steps(*sums)
                table += step
                points = points + step.reshape(-1)[cell]

    boost(list(bins.T), model.tables, tree_steps)
    p = 1 / (1 + np.exp(-points))
    grids = {}
    for a, b in combinations(range(len(edges)), 2):
        cell = coarse(bins[:, a]) * PAIR_BINS + coarse(bins[:, b])
        g, h = (np.bincount(cell, w, PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS) for w in (y - p, p * (1 - p)))
        grids[a, b] = (float((g * pair_steps(g, h)).sum()), cell)
    model.pairs = sorted(grids, key=lambda k: -grids[k][0])[:PAIRS]
    model.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    boost([grids[k][1] for k in model.pairs], model.pair_tables, pair_steps)
    return model


@F.pandas_udf(ArrayType(DoubleType()))
def features(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: text_features(t or ""))


def train(docs: DataFrame, labels: DataFrame, target: str = "quality", most: int = MAX_LABELS, **columns: str) -> AdditiveModel:
    """The model of `target` (0 or 1) fitted on at most `most` labelled documents that are not held out.

    Their features, not their texts, come to the driver. Without labels every score is 0.5."""
    rows = training_texts(docs, labels, target, most, **columns).select(features("text").alias("x"), "label").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(text_features("")))
    return fit(x, rows["label"].to_numpy(float))


def quality_score(model: AdditiveModel, text: str) -> Column:
    """The probability that the text in column `text` is of good quality; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_features(t or "") for t in texts]).reshape(len(texts), -1)))
    return score(F.col(text))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality score of every document and whether it passes."""
    docs = read(spark, data_dir)
    model = train(docs, read(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
