"""Finding sequences of fixed length that occur more than once in a corpus.

Tasks turn the sequences that start in their texts into 64-bit keys and deal them into groups that fit in memory.
Each group is sorted on its own and shows which keys repeat. A sequence that many texts hold is sent once per
block of texts, so a very common passage stays small. Keys travel packed in arrays, block by block, and only the
places of repeats come back."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 21  # units of text (bytes or words) keyed together
GROUP = 1 << 21  # keys sorted together
STEP = 1 << 19  # keys computed together
ODD = 0x9E3779B97F4A7C15
NO_ID = np.iinfo(np.int64).min  # stands for a null id, which sorts first
PIECE = np.dtype([("id", "<i8"), ("digest", "<i8"), ("base", "<i8"), ("start", "<i8")])


@lru_cache(2)
def powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base % 2 ** 64, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def window_keys(values: np.ndarray, at: np.ndarray, length: int, lengths: np.ndarray | None = None) -> np.ndarray:
    """Keys of the sequences of `length` values that start at the ascending positions `at`.

    `lengths` may give each sequence a length of its own, at most `length`. A key is a polynomial of its values
    modulo 2**64, from running sums, and then scrambled."""
    out = np.empty(len(at), np.uint64)
    up, down = powers(ODD, STEP + length), powers(pow(ODD, -1, 2 ** 64), STEP + length)
    for low in range(0, len(values), STEP):
        first, last = np.searchsorted(at, (low, low + STEP))
        if first < last:
            part, here = values[low:low + STEP + length], at[first:last] - low
            sums = np.concatenate(([np.uint64(0)], np.cumsum(part * down[:len(part)])))
            out[first:last] = (sums[here + (length if lengths is None else lengths[first:last])] - sums[here]) * up[here]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def repeated(keys: np.ndarray, ids: np.ndarray, later_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which entries repeat, and which must still be compared with other blocks'.

    With `later_only` an entry repeats if a smaller id has its key, else if any other entry has it."""
    order = np.argsort(keys, kind="stable")
    begins = np.flatnonzero(np.concatenate(([True], keys[order][1:] != keys[order][:-1])))
    sizes = np.diff(np.append(begins, len(keys)))
    hit, stays = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    if later_only:
        smallest = np.repeat(np.minimum.reduceat(ids[order], begins), sizes)
        hit[order] = ids[order] > smallest
        return hit, ~hit
    hit[order] = np.repeat(sizes > 1, sizes)
    stays[order[begins]] = True
    return hit, stays


@dataclass
class Search:
    """What to look for: sequences of `length` values.

    `values` turns a text into numbers; `starts` gives the positions of a piece of n possible starts to look at,
    from its first position in the text and the text's spans, if any. Each repeat marks the units from `before`
    ahead of its start up to `after` behind it. `key_type` may be shorter than a key where false repeats do no harm.
    Sequences are grouped by `prefixes`, their leading lengths from an array of values and starts, else as a whole.
    `block` units of text are keyed together."""

    length: int
    values: Callable[[str], np.ndarray]
    starts: Callable[[int, int, np.ndarray | None], np.ndarray]
    before: int
    after: int
    later_only: bool = False
    key_type: str = "<u8"
    prefixes: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
    block: int = BLOCK


def read_spans(blobs: list[bytes] | None) -> np.ndarray:
    """Spans as merged, ascending rows (begin, end)."""
    spans = np.frombuffer(b"".join(blobs or ()), "<i8").reshape(-1, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    if not len(spans):
        return spans
    ends = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate(([True], spans[1:, 0] > ends[:-1]))
    return np.stack((spans[new, 0], ends[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]), axis=1)


def pack_places(places: np.ndarray) -> bytes:
    """Ascending places as steps, stored byte by byte of equal weight, which compresses well."""
    return np.diff(places, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_places(blob: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1), dtype=np.int64)


KEYED = "part int, block long, keys binary, places binary, ids binary, pieces binary"


def key_batches(batches: Iterator[pa.RecordBatch], search: Search, parts: int) -> Iterator[pa.RecordBatch]:
    """Per block of texts: a row for each group with the block's keys, one with its own repeats, one with its pieces."""
    block, held, number = [], 0, TaskContext.get().partitionId() << 32

    def rows() -> pa.RecordBatch:
        starts = np.cumsum([0] + [len(v) for _, _, v, _ in block])[:-1]
        pieces = np.array([(i, d, b, s) for (i, d, _, (b, _)), s in zip(block, starts)], PIECE)
        places = np.concatenate([at + s for (_, _, _, (_, at)), s in zip(block, starts)])
        ids = np.repeat(pieces["id"], [len(at) for _, _, _, (_, at) in block])
        values = np.concatenate([v for _, _, v, _ in block])
        keys = window_keys(values, places, search.length)
        hit, stays = repeated(keys, ids, search.later_only)
        own = np.flatnonzero(hit)
        out = [(number % parts, None, pack_places(places[own]), None, pieces.tobytes())]
        keys, places, ids = keys[stays], places[stays], ids[stays]
        group = keys if search.prefixes is None else window_keys(values, places, search.length, search.prefixes(values, places))
        part = ((group >> np.uint64(32)) % np.uint64(parts)).astype(np.uint32)
        order = np.argsort(part, kind="stable")
        edges = np.flatnonzero(np.diff(part[order])) + 1
        for some in np.split(order, edges) if len(order) else ():
            out.append((int(part[some[0]]), keys[some].astype(search.key_type).tobytes(), pack_places(places[some]),
                        ids[some].tobytes() if search.later_only else None, None))
        part, *blobs = zip(*out)
        return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array([number] * len(out), pa.int64()), *(pa.array(b, pa.binary()) for b in blobs)],
                                          ["part", "block", "keys", "places", "ids", "pieces"])

    for batch in batches:
        spans = batch["spans"] if "spans" in batch.schema.names else None
        for row, (key, digest, text) in enumerate(zip(batch["id"].to_pylist(), batch["digest"].to_pylist(), batch["text"])):
            values = search.values(text.as_py())
            near = None if spans is None else read_spans(spans[row].as_py())
            for base in range(0, len(values) - search.length + 1, search.block):
                piece = values[base:base + search.block + search.length - 1]
                at = search.starts(len(piece) - search.length + 1, base, near)
                if len(at):
                    block.append((NO_ID if key is None else key, digest, piece, (base, at)))
                    held += len(piece)
                if held >= search.block:
                    yield rows()
                    block, held, number = [], 0, number + 1
    if block:
        yield rows()


def sort_groups(batches: Iterator[pa.RecordBatch], search: Search) -> Iterator[pa.RecordBatch]:
    """Sorts one group of keys at a time; per block, the places of repeats. Other rows pass through."""
    held: list[dict] = []

    def rows() -> pa.RecordBatch:
        given = [r for r in held if r["keys"] is not None]
        out = [(r["block"], r["places"], r["pieces"]) for r in held if r["keys"] is None]
        if given:
            keys = np.frombuffer(b"".join(r["keys"] for r in given), search.key_type)
            ids = np.frombuffer(b"".join(r["ids"] for r in given), "<i8") if search.later_only else keys
            hit, _ = repeated(keys, ids, search.later_only)
            edges = np.cumsum([len(r["places"]) // 4 for r in given])[:-1]
            for r, own in zip(given, np.split(hit, edges)):
                if own.any():
                    out.append((r["block"], pack_places(unpack_places(r["places"])[own]), None))
        block, places, pieces = zip(*out) if out else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(block, pa.int64()), pa.array(places, pa.binary()), pa.array(pieces, pa.binary())], ["block", "places", "pieces"])

    for batch in batches:
        for row in batch.to_pylist():
            if held and held[0]["part"] != row["part"]:
                yield rows()
                held = []
            held.append(row)
    if held:
        yield rows()


def span_batches(batches: Iterator[pa.RecordBatch], search: Search) -> Iterator[pa.RecordBatch]:
    """Per text with repeats: the merged spans that they mark, from the places of one block at a time."""
    held: list[dict] = []

    def rows() -> pa.RecordBatch:
        pieces = np.frombuffer(b"".join(r["pieces"] or b"" for r in held), PIECE)
        places = np.sort(np.concatenate([unpack_places(r["places"]) for r in held]))
        piece = np.searchsorted(pieces["start"], places, side="right") - 1
        new = np.flatnonzero(np.concatenate(([True], (np.diff(piece) > 0) | (np.diff(places) > search.before + search.after)))[:len(places)])
        last, piece = np.append(new[1:] - 1, len(places) - 1)[:len(new)], piece[new]
        shift = (pieces["base"] - pieces["start"])[piece]
        spans = np.stack((np.maximum(places[new] + shift - search.before, 0), places[last] + shift + search.after), axis=1).astype("<i8")
        texts = np.flatnonzero(np.concatenate(([True], np.diff(piece) > 0))[:len(piece)])
        blobs = [s.tobytes() for s in np.split(spans, texts[1:])] if len(texts) else []
        ids = pieces["id"][piece[texts]]
        return pa.RecordBatch.from_arrays([pa.array(ids, mask=ids == NO_ID), pa.array(pieces["digest"][piece[texts]]), pa.array(blobs, pa.binary())], ["id", "digest", "spans"])

    for batch in batches:
        for row in batch.to_pylist():
            if held and held[0]["block"] != row["block"]:
                yield rows()
                held = []
            held.append(row)
    if held:
        yield rows()


def texts_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, digest, text): the digest tells apart texts that share an id. Null texts become empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("digest"), text.alias("text"))


def with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """`texts` with the list of their spans from `spans`, which has one row per id and digest."""
    found = spans.withColumnsRenamed({"id": "_id", "digest": "_digest"})
    return texts.join(found, (F.col("digest") == F.col("_digest")) & F.col("id").eqNullSafe(F.col("_id")), how).select(*texts.columns, "spans")


def per_text(spans: DataFrame) -> DataFrame:
    """All spans of a text in one row. Repeated rows have equal spans, which count once."""
    return spans.groupBy("id", "digest").agg(F.collect_set("spans").alias("spans"))


def repeat_spans(texts: DataFrame, search: Search, expected: int) -> DataFrame:
    """(id, digest, spans) of the texts with repeats. `expected` is about how many keys there will be."""
    parts = max(1, -(-expected // GROUP))
    keyed = texts.mapInArrow(lambda it: key_batches(it, search, parts), KEYED)
    grouped = keyed.repartition("part").sortWithinPartitions("part")
    places = grouped.mapInArrow(lambda it: sort_groups(it, search), "block long, places binary, pieces binary")
    return places.repartition("block").sortWithinPartitions("block").mapInArrow(lambda it: span_batches(it, search), "id long, digest long, spans binary")
