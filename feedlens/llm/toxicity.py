"""Toxicity by gradient-boosted trees over a few dense features of a text, with calibrated scores.

The features are how dense a lexicon of abusive words is, how near those words stand to the second person, and
the rates of capitals, punctuation and disguised words. The lexicon is learned: word beginnings that labelled
toxic texts hold far more often than others. Isotonic regression on labelled rows that the trees have not seen
turns the trees' output into probabilities."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.labelled import MAX_LABELS, held_out, training_texts
from feedlens.llm.tables import free_name, read, stored

STEM_LENGTHS = (4, 5, 6, 8)
LEXICON_SIZE = 500
REMEMBERED = 100_000  # distinct words whose facts are remembered at once
NEAR = 5  # words between an abusive word and a second-person one
# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u du dich dir dein deine ihr euch tu te toi ton ta vous votre vos tú ti tus usted ustedes vosotros".split())
WORD = re.compile(r"[^\s.,;:?\"()]+")
# Characters that stand in for letters in disguised words.
PLAIN = str.maketrans("013457@$!", "oieastasi", "*_-'")
DISGUISED = re.compile(r"[^\W\d_][\d@$!*_]+[^\W\d_]")


def stems(word: str) -> set[str]:
    """The beginnings under which the lexicon may list a word, and the whole word, closed by a space."""
    plain = word.lower().translate(PLAIN)
    return {plain[:n] for n in STEM_LENGTHS if len(plain) >= n} | {plain + " "}


def stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per stem, how many toxic and other texts of a batch hold it."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            counts[label].update(set().union(*map(stems, set(WORD.findall(text)))))
        found = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(found, pa.string()), *(pa.array([c[s] for s in found], pa.int64()) for c in counts)]
        yield pa.RecordBatch.from_arrays(columns, ["stem", "clean", "toxic"])


def learn_lexicon(texts: DataFrame, size: int = LEXICON_SIZE) -> frozenset[str]:
    """The stems most typical of toxic texts: in at least 5 of them and, by rate, 20 times as often as in others."""
    totals = texts.agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")).first()
    counts = texts.select("text", F.col("label").cast("int")).mapInArrow(stem_counts, "stem string, clean long, toxic long")
    times = (F.sum("toxic") / max(1, totals.toxic)) / ((F.sum("clean") + 0.5) / max(1, totals.clean))
    typical = counts.groupBy("stem").agg(F.sum("toxic").alias("n"), times.alias("times")).filter("n >= 5 AND times >= 20")
    return frozenset(r.stem for r in typical.orderBy(F.desc("n"), "stem").limit(size).collect())


ABUSIVE, SPOKEN_TO, DISGUISE, SHOUTED = 1, 2, 4, 8


class WordFacts(dict):
    """What the features need of a word, worked out once for each distinct word: four marks in the lowest bits,
    then the number of letters and that of capitals, in 28 bits each."""

    def __init__(self, lexicon: frozenset[str]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        marks = ((ABUSIVE if not self.lexicon.isdisjoint(stems(word)) else 0) | (SPOKEN_TO if word.lower() in SECOND_PERSON else 0)
                 | (DISGUISE if DISGUISED.search(word) else 0) | (SHOUTED if len(word) > 2 and word.isupper() else 0))
        self[word] = facts = marks | sum(map(str.isalpha, word)) << 4 | sum(map(str.isupper, word)) << 32
        return facts


def text_features(text: str, known: WordFacts) -> list[float]:
    words = WORD.findall(text)
    facts = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    n, chars = max(1, len(words)), max(1, len(text))
    letters, capitals = int((facts >> 4 & (1 << 28) - 1).sum()), int((facts >> 32).sum())  # all of them are in words
    marked = {mark: np.flatnonzero(facts & mark) for mark in (ABUSIVE, SPOKEN_TO, DISGUISE, SHOUTED)}
    abusive, spoken_to = marked[ABUSIVE], marked[SPOKEN_TO]
    near = np.searchsorted(spoken_to, abusive + NEAR, side="right") > np.searchsorted(spoken_to, abusive - NEAR)
    return [
        len(abusive) / n, np.log1p(len(abusive)), len({words[i].lower() for i in abusive}), int(near.sum()) / n, len(spoken_to) / n,
        capitals / max(1, letters), len(marked[SHOUTED]) / n,
        text.count("!") / chars, sum(map(text.count, ".,;:?")) / chars, len(marked[DISGUISE]) / n, np.log1p(len(words)),
    ]


@dataclass
class ToxicityModel:
    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None

    def score(self, docs: DataFrame, name: str = "score", text_col: str = "text") -> DataFrame:
        """`docs` with the column `name`: the probability that the text is toxic; null counts as empty."""
        if self.trees is None:
            return docs.withColumn(name, F.lit(0.0))
        x, margin, raw = (free_name(docs, c) for c in ("text_features", "tree_margin", "tree_output"))
        rows = self.trees.setFeaturesCol(x).setRawPredictionCol(raw).setPredictionCol("").setProbabilityCol("").transform(
            docs.withColumn(x, array_to_vector(feature_column(self.lexicon)(F.col(text_col)))))
        rows = rows.withColumn(margin, F.get(vector_to_array(raw), 1))
        return self.calibration.setFeaturesCol(margin).setPredictionCol(name).transform(rows).drop(x, raw, margin)


def feature_column(lexicon: frozenset[str]):
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        known = WordFacts(lexicon)
        return texts.map(lambda t: text_features(t or "", known))
    return features


def train(docs: DataFrame, labels: DataFrame, target: str = "toxic", most: int = MAX_LABELS, trees: int = 20, **columns: str) -> ToxicityModel:
    """The model of `target` (0 or 1) fitted on at most `most` labelled documents that are not held out.

    One of the four remaining folds calibrates the trees that the others grow. Without labels of both kinds in
    each part there is nothing to tell apart, and every score is 0."""
    texts = stored(training_texts(docs, labels, target, most, **columns), "toxicity-texts")
    lexicon = learn_lexicon(texts.filter("fold <> 1"))
    rows = stored(texts.select(array_to_vector(feature_column(lexicon)("text")).alias("x"), F.col("label").cast("double"), (F.col("fold") == 1).alias("calibrates")), "toxicity-rows")
    if rows.select("label", "calibrates").distinct().count() < 4:
        return ToxicityModel(lexicon, None, None)
    grown = GBTClassifier(featuresCol="x", maxIter=trees, maxDepth=4, stepSize=0.2, seed=1).fit(rows.filter("NOT calibrates").coalesce(8))
    margin = F.get(vector_to_array("rawPrediction"), 1).alias("margin")
    seen = grown.transform(rows.filter("calibrates")).select(margin, "label")
    return ToxicityModel(lexicon, grown, IsotonicRegression(featuresCol="margin").fit(seen))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """The toxicity score of every document and whether it is rejected."""
    docs = read(spark, data_dir)
    model = train(docs, read(spark, data_dir, "labels"))
    scored = model.score(docs.select("doc_id", "text")).select("doc_id", held_out("doc_id").alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_civil(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose toxicity score is below `threshold`, with their columns unchanged."""
    name = free_name(docs, "toxicity")
    return train(docs, labels).score(docs, name).filter(F.col(name) < threshold).drop(name)
