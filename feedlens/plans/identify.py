"""Which of the most active users made an impression? A ReLU network over object type, gender and age,
in a train mode that fits and saves the network with its encoders, and a predict mode that loads them
and scores without refitting."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import seeded_uniform
from feedlens.operators import mlp
from feedlens.operators.features import (CategoryIndex, MeanScale, category_text, fit_category_index,
                                         fit_mean_scale, load_json, save_json)
from feedlens.operators.relational import distinct_by, keep_keys
from feedlens.plans.feed import impressions, top_active_users
from feedlens.sources.files import exists
from feedlens.session import fresh_dir, written

HIDDEN = (50, 200, 50)
LEARNING_RATE = 0.005
CATEGORIES = ("object_type", "user_gender")
NUMBERS = ("user_age",)


def top_user_rows(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 1234,
                  train_weight: float = 0.7) -> tuple[DataFrame, DataFrame]:
    """Distinct impressions of the n most active users with a seeded split, and the ranked user list."""
    imps = impressions(spark, data_dir)
    top = top_active_users(imps, n)
    rows = distinct_by(keep_keys(imps, top, "user_id"), "impression_id", ["user_id", *CATEGORIES, *NUMBERS])
    split = F.when(seeded_uniform(seed, "impression_id") < F.lit(train_weight), "train").otherwise("test")
    return rows.withColumn("split", split), top


class Encoders:
    def __init__(self, categories: CategoryIndex, numbers: MeanScale, users: list[int]):
        self.categories, self.numbers, self.users = categories, numbers, users

    def features(self, dtypes: dict[str, str]) -> F.Column:
        parts = [self.categories.one_hot(c, category_text(c, dtypes[c])) for c in CATEGORIES]
        parts.append(F.array(*[self.numbers.scale(c) for c in NUMBERS]))
        return F.concat(*parts)

    def label(self) -> F.Column:
        lookup = F.create_map(*[x for i, u in enumerate(self.users) for x in (F.lit(u), F.lit(i))])
        return F.element_at(lookup, F.col("user_id"))

    def width(self) -> int:
        return sum(len(self.categories.vocabularies[c]) for c in CATEGORIES) + len(NUMBERS)

    def save(self, spark: SparkSession, path: str) -> None:
        save_json(spark, path, "categories", self.categories.to_json())
        save_json(spark, path, "numbers", self.numbers.to_json())
        save_json(spark, path, "users", json.dumps(self.users))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoders":
        return cls(CategoryIndex.from_json(load_json(spark, path, "categories")),
                   MeanScale.from_json(load_json(spark, path, "numbers")),
                   json.loads(load_json(spark, path, "users")))


def train_mode(spark: SparkSession, data_dir: str, model_dir: str, steps: int = 2000, seed: int = 42) -> None:
    """Fit encoders on train rows, train the network, save network, encoders and history."""
    rows, top = top_user_rows(spark, data_dir)
    train = rows.filter(F.col("split") == "train")
    users = [r["user_id"] for r in top.collect()]
    enc = Encoders(fit_category_index(train, CATEGORIES), fit_mean_scale(train, NUMBERS), users)
    dtypes = dict(rows.dtypes)
    table = os.path.join(model_dir, "train_rows")
    train.select(enc.features(dtypes).alias("features"), enc.label().alias("label")).write.mode(
        "overwrite").parquet(table)
    data = spark.read.parquet(table)
    net, history = mlp.train(spark, data, [enc.width(), *HIDDEN, len(users)], steps, LEARNING_RATE, seed)
    mlp.save(spark, net, os.path.join(model_dir, "network"), {"steps": steps, "learning_rate": LEARNING_RATE})
    enc.save(spark, os.path.join(model_dir, "encoders"))
    spark.createDataFrame(history, "step int, loss double, accuracy double").coalesce(1).write.mode(
        "overwrite").parquet(os.path.join(model_dir, "history"))


def predict_mode(spark: SparkSession, model_dir: str, rows: DataFrame) -> DataFrame:
    """Score rows (impression_id, user_id and the feature columns) with the saved network and encoders."""
    net, _ = mlp.load(spark, os.path.join(model_dir, "network"))
    enc = Encoders.load(spark, os.path.join(model_dir, "encoders"))
    feats = rows.select("impression_id", "user_id", enc.features(dict(rows.dtypes)).alias("features"))
    scored = mlp.predict(spark, net, feats, ["impression_id", "user_id"])
    users = F.array(*[F.lit(u) for u in enc.users])
    return scored.select("impression_id", "user_id", F.element_at(users, F.col("predicted") + 1).alias("predicted_user_id"),
                         "probability")


def accuracy(scored: DataFrame) -> DataFrame:
    return scored.agg(F.avg((F.col("user_id") == F.col("predicted_user_id")).cast("double")).alias("accuracy"),
                      F.count(F.lit(1)).alias("rows"))


def top_user_identification(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train mode, then score the test impressions: true user, predicted user and its probability.

    Network, encoders, history, scores and test accuracy are written to `model_dir`."""
    model_dir = model_dir or fresh_dir(spark, "top-user-network")
    train_mode(spark, data_dir, model_dir)
    rows, _ = top_user_rows(spark, data_dir)
    scores = written(predict_mode(spark, model_dir, rows.filter(F.col("split") == "test")), f"{model_dir}/scores")
    accuracy(scores).write.mode("overwrite").parquet(f"{model_dir}/metrics")
    return scores


def top_user_saved_model_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predict mode: score every impression of the chosen users with the saved network; trains one only
    when `model_dir` holds none."""
    model_dir = model_dir or fresh_dir(spark, "top-user-network")
    if not exists(spark, f"{model_dir}/network/weights"):
        train_mode(spark, data_dir, model_dir)
    rows, _ = top_user_rows(spark, data_dir)
    return predict_mode(spark, model_dir, rows)


def top_user_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of the network next to always predicting the commonest train user."""
    model_dir = fresh_dir(spark, "top-user-network")
    top_user_identification(spark, data_dir, model_dir)
    rows, _ = top_user_rows(spark, data_dir)
    common = (rows.filter(F.col("split") == "train").groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.col("n").desc(), F.col("user_id").asc()).limit(1).select(F.col("user_id").alias("_top")))
    baseline = (rows.filter(F.col("split") == "test").crossJoin(F.broadcast(common))
                .agg(F.avg((F.col("user_id") == F.col("_top")).cast("double")).alias("baseline_accuracy")))
    return spark.read.parquet(f"{model_dir}/metrics").crossJoin(baseline)
