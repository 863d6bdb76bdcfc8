"""Removal of word sequences that an earlier document already holds, by sorted keys of fixed-length sequences.

Every sequence as long as the shortest repeat gets a key. A longer repeat is covered by the sequences inside it, so
neither the order of suffixes nor a suffix tree is needed. The sequences of all texts are split by prefix into groups
that fit in memory. A prefix reaches to the first word that is not frequent, so those that begin with frequent words
are longer and no group is crowded by one of them. Each group sorts its keys; a repeat is a run of equal keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedlens.llm.repeats import GROUP, STEP, Search, per_text, read_spans, repeat_spans, texts_of, with_spans
from feedlens.llm.tables import read, stored


BLOCK = 1 << 20  # words keyed together; each takes about 100 bytes while it is


def word_values(text: str) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, text.encode().split()), np.uint64)


def word_counts(batches: Iterator[pa.RecordBatch], share: float) -> Iterator[pa.RecordBatch]:
    """Per slice of text, its number of words and the counts of those that make up at least half of `share` of it."""
    held: list[np.ndarray] = []

    def counts() -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(held), return_counts=True)
        total = counts.sum()
        often = counts >= max(2, share * total / 2)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(np.append(words[often].view(np.int64), 0)), pa.array(np.append(counts[often], 0)), pa.array(np.append(counts[often] * 0, total))],
                                          ["word", "count", "total"])

    size = 0
    for batch in batches:
        for text in batch["text"]:
            held.append(word_values(text.as_py()))
            size += len(held[-1])
            if size >= STEP:
                yield counts()
                size = 0
    if held:
        yield counts()


def frequent_words(texts: DataFrame, share: float) -> np.ndarray:
    """Sorted hashes of the words that make up at least `share` of all words, so at most 1 / share of them."""
    counts = texts.select("text").mapInArrow(lambda it: word_counts(it, share), "word long, count long, total long")
    counts = stored(counts, "word-counts")
    total = counts.agg(F.sum("total")).first()[0] or 0
    often = counts.groupBy("word").agg(F.sum("count").alias("count")).filter(F.col("count") >= max(2, share * total))
    return np.sort(np.array([r.word for r in often.collect()], np.int64).view(np.uint64))


def prefix_lengths(words: np.ndarray, at: np.ndarray, most: int, frequent: np.ndarray) -> np.ndarray:
    """How many words from each start to the first that is not frequent, at most `most`."""
    rare = np.flatnonzero(~np.isin(words, frequent))
    following = np.append(rare, len(words))[np.searchsorted(rare, at)]
    return np.minimum(following - at + 1, most)


def every_start(n: int, base: int, near: np.ndarray | None) -> np.ndarray:
    return np.arange(n)


def kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, removed, kept = [], [], []
        for text, blobs in zip(batch["text"], batch["spans"]):
            found, rest, end = text.as_py().encode().split(), [], 0
            for begin, stop in read_spans(blobs.as_py()).tolist():
                rest += found[end:begin]
                end = stop
            rest += found[end:]
            words.append(len(found))
            removed.append(len(found) - len(rest))
            kept.append(b" ".join(rest).decode())
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                         ["id", "n_words", "n_removed", "kept_text"])


def drop_repeats(docs: DataFrame, words: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, n_words, n_removed and kept_text, the words that stay joined by one space.

    Words are separated by ASCII white space. A word goes if it lies in a sequence of `words` words that also
    starts in a document with a smaller id. Sequences are judged on the input, so overlapping ones all count.
    Null texts have no words, a null id sorts first, and rows that share an id never remove each other's words."""
    texts = texts_of(docs, id_col, text_col)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    expected = size // 6
    frequent = frequent_words(texts, share=GROUP / 8 / max(expected, GROUP))
    search = Search(words, word_values, every_start, before=0, after=words, later_only=True, block=BLOCK,
                    prefixes=lambda values, at: prefix_lengths(values, at, words, frequent))
    spans = stored(repeat_spans(texts, search, expected), "repeated-words")
    kept = with_spans(texts, per_text(spans), "left").mapInArrow(kept_words, "id long, n_words long, n_removed long, kept_text string")
    return kept.withColumnRenamed("id", id_col)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of what stays."""
    kept = drop_repeats(read(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
