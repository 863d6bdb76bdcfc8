"""Removal of long byte strings that occur more than once, by blockwise suffix sorting with a difference cover.

A difference cover is a set of positions modulo a period such that any two positions reach the cover by one common
step. First only suffixes at cover positions are sorted, by a short prefix. If a long string occurs twice, some
step into it leads to cover positions in both places, whose prefixes tie. So only suffixes that reach a tied cover
position can repeat. Those are then dealt into buckets and sorted one bucket at a time. Ties need no further
comparison: suffixes are compared to the length that counts as a repeat and no deeper."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.repeats import BLOCK, Search, per_text, read_spans, repeat_spans, texts_of, with_spans
from feedlens.llm.tables import read, stored

# Perfect difference sets: each number modulo the period is the difference of two members.
COVERS = {
    1: (0,),
    7: (0, 1, 3),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    307: (0, 1, 9, 14, 33, 67, 77, 84, 123, 127, 148, 175, 205, 220, 267, 279, 285, 305),
}
SHORTEST = 32  # cover positions are compared by prefixes of at least so many bytes, where the length allows

WHOLE = np.array([0, 1 << 62], "<i8").tobytes()  # a span that covers any text


def byte_values(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def cover_search(length: int) -> Search:
    """Looks for cover positions with equal prefixes; marks the starts that reach such a position in time.

    The cover runs on through a text that is keyed in several pieces, so repeats across their borders meet it too."""
    period = max(p for p in COVERS if p == 1 or length - p + 1 >= SHORTEST)
    cover = np.flatnonzero(np.isin(np.arange(BLOCK + period) % period, COVERS[period]))

    def starts(n: int, base: int, near: np.ndarray | None) -> np.ndarray:
        phase = base % period
        first, last = np.searchsorted(cover, (phase, phase + n))
        return cover[first:last] - phase

    return Search(length - period + 1, byte_values, starts, before=period - 1, after=1, key_type="<u4")


def near_starts(n: int, base: int, near: np.ndarray) -> np.ndarray:
    spans = np.clip(near - base, 0, n)
    return np.concatenate([np.arange(a, b) for a, b in spans]) if len(spans) else np.empty(0, np.int64)


def kept_bytes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, runs, kept = [], [], [], []
        for text, blobs in zip(batch["text"], batch["spans"]):
            whole, rest, end = text.as_py().encode(), [], 0
            spans = read_spans(blobs.as_py()).tolist() if len(whole) >= length else []
            for begin, stop in spans:
                rest.append(whole[end:begin])
                end = stop
            rest.append(whole[end:])
            kept.append(b"".join(rest))
            sizes.append(len(whole))
            removed.append(len(whole) - len(kept[-1]))
            runs.append(len(spans))
        yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(c, pa.int64()) for c in (sizes, removed, runs)), pa.array(kept, pa.binary())],
                                         ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept, what stays.

    A byte of a text's UTF-8 form goes if a string of `length` bytes that covers it also starts anywhere else,
    in the same text or another. Strings never cross texts and are judged on the input, so every copy goes.
    Null texts count as empty; texts shorter than `length` stay whole, and so may bytes that are no longer UTF-8."""
    texts = texts_of(docs, id_col, text_col)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    near = stored(repeat_spans(texts, cover_search(length), size // 10), "tied-cover-positions")
    # Equal texts have equal spans. One of them is searched for all; whole texts that occur twice go altogether.
    alike = near.groupBy("digest", "spans").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    one = stored(alike.groupBy("digest").agg(F.min("id").alias("id"), F.collect_list("spans").alias("spans"), F.max("copies").alias("copies")), "tied-texts")
    copies = near.select("id", "digest").join(one.filter("copies > 1"), "digest", "left_semi").select("id", "digest", F.lit(WHOLE).alias("spans"))
    exact = Search(length, byte_values, near_starts, before=0, after=length)
    # Written first, so that the texts' shuffle is gone from disk before that of the keys, the largest, begins.
    tied = stored(with_spans(texts, one, "inner"), "texts-to-search")
    spans = stored(repeat_spans(tied, exact, size // 5), "repeated-strings")
    kept = with_spans(texts, per_text(spans.union(copies)), "left").mapInArrow(
        lambda it: kept_bytes(it, length), "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumnRenamed("id", id_col)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in strings that occur more than once, and a digest of what stays."""
    kept = drop_repeats(read(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
