"""The training-corpus pipeline: each stage takes the documents that the stage before it kept.

Stages are written as Parquet and read again, so that a failed stage restarts from its predecessor's table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.llm import exact, mixing, packing, simhash, toxicity
from feedlens.llm.tables import read, stored


def toxicity_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the stored labels, does not reject."""
    return toxicity.keep_civil(docs, read(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact.keep_first(docs, exact.new_index(spark))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with near-equal fingerprints."""
    return simhash.keep_one(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return mixing.mixed_documents(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, none of which crosses documents, stored in one bucket per length."""
    return packing.bucketed(packing.pack(docs, packing.tokenizer_text()))


STAGES = [
    ("toxicity", toxicity_filter),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mixing),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage in turn over the stored documents; the packed sequences, which the last stage stores itself."""
    docs = read(spark, sf_dir)
    *stages, (_, last) = STAGES
    for name, stage in stages:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return last(spark, docs, sf_dir)
