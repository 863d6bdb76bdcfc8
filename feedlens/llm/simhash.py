"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Up to 4 differing bits over 3 segments leave one segment with at most one. So each fingerprint is indexed under
its whole segments and under each segment with one bit replaced by a wildcard, and fingerprints that share an
entry are compared in full. Where a segment differs in one bit, one of the two has it set: only entries of a
clear bit meet those of a set bit, so a pair is found at most once per segment."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedlens.llm.components import component_roots
from feedlens.llm.tables import free_name, read, stored

BITS, SEED = 64, 42


def fingerprint(text: str | None, words: int = 4) -> int:
    """Bit i is set if it is set in over half of the hashes of the text's shingles, repeats included.

    A-Z are lower-cased, words are separated by ASCII white space, shorter texts are one shingle, and a text
    without words has fingerprint 0."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined, size = b" ".join(found), min(words, len(found))
    starts = [0, *accumulate(len(w) + 1 for w in found)]
    set_bits, shingles = np.zeros(BITS, np.int64), len(found) - size + 1
    for at in range(0, shingles, 1 << 16):
        spans = zip(starts[at:at + (1 << 16)], starts[at + size:at + size + (1 << 16)])
        hashes = np.array([xxh64_intdigest(joined[a:b - 1], SEED) for a, b in spans], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > shingles, bitorder="little").view("<u8")[0])


def fingerprint_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints)], ["id", "print"])


def close_pairs(prints: DataFrame, bits: int = 4) -> DataFrame:
    """(a, b): every two fingerprints of the distinct column `print` that differ in at most `bits` bits."""
    segments = bits // 2 + 1  # the fewest of which one has at most a single differing bit
    bounds = [BITS * s // segments for s in range(segments + 1)]
    whole = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    masks = [next(m for m in whole if m >> bit & 1) & ~(1 << bit) for bit in range(BITS)] + whole
    masks = F.lit(np.array(masks, np.uint64).view(np.int64).tolist())
    rows = prints.withColumn("entry", F.explode(F.sequence(F.lit(0), F.lit(BITS + segments - 1))))
    rows = rows.select("print", "entry", F.get(masks, F.col("entry")).bitwiseAND(F.col("print")).alias("value"))
    is_set = F.expr(f"entry < {BITS} AND shiftrightunsigned(print, entry) & 1 = 1")
    marked = rows.filter(is_set | (F.col("entry") >= BITS)).withColumnRenamed("print", "b")
    clear = rows.filter(~is_set).withColumnRenamed("print", "a")
    # Merged, as Spark takes the exploded entries for as small as their fingerprints and would broadcast them.
    pairs = clear.join(marked.hint("merge"), ["entry", "value"])
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits
    return pairs.filter(close & ((F.col("entry") < BITS) | (F.col("a") < F.col("b")))).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 4, bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, print (the fingerprint as a long) and component_id.

    Documents whose fingerprints differ in at most `bits` bits are linked; component_id is the smallest id
    reachable over links, its own included. Documents with equal fingerprints are compared as one. Texts that
    are null or without words share fingerprint 0, which links like any other."""
    prints = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                    .mapInArrow(lambda it: fingerprint_batches(it, words), "id long, print long"), "fingerprints")
    classes = stored(prints.groupBy("print").agg(F.min("id").alias("first")), "fingerprint-classes")
    roots = component_roots(close_pairs(classes.select("print"), bits))
    linked = classes.join(roots, classes["print"] == roots["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    # Written, so that the join below can split the fingerprints of a very large component.
    smallest = stored(linked.groupBy("root").agg(F.min("first").alias("component_id")), "component-ids")
    component = linked.join(smallest, "root").select("print", "component_id")
    return prints.join(component, "print").select(F.col("id").alias(id_col), "print", "component_id")


def keep_one(docs: DataFrame, words: int = 4, bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each group of near duplicates, with all its columns.

    Documents with a null id take no part and stay."""
    key = free_name(docs, "kept_id")
    gone = (near_duplicates(docs, words, bits, id_col, text_col).filter(F.col(id_col) != F.col("component_id"))
            .select(F.col(id_col).alias(key)))
    return docs.join(gone, docs[id_col] == gone[key], "left_anti")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
