"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by sign flips and fast Hadamard transforms; its hash is the axis it then lies nearest to.
Two such hashes make a bucket, and each of several tables uses rotations of its own. A vector also probes the
buckets it nearly fell into. Vectors that meet in a bucket are compared by exact cosine inside the tasks, which
report each vector's number of links and one link per vector that joins the bucket's linked vectors, so a dense
group never becomes a list of all its pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.components import component_roots
from feedlens.llm.tables import read, stored

TABLES, PROBES, SEED = 6, 4, 11
MAX_CELL = 2000  # vectors compared at once


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, scaled to keep lengths."""
    n, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(n, -1, 2, half)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(n, width)
        half *= 2
    return x / np.sqrt(width)


def nearest_axes(x: np.ndarray, rng: np.random.Generator, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The `most` signed axes nearest to each rotated row, and how much farther each is than the first."""
    for _ in range(3):
        x = hadamard(x * rng.choice((-1.0, 1.0), x.shape[1]))
    size = np.abs(x)
    axes = np.argsort(-size, axis=1, kind="stable")[:, :most]
    at = np.arange(len(x))[:, None]
    return 2 * axes + (x[at, axes] < 0), size[at, axes[:, :1]] - size[at, axes]


def buckets(x: np.ndarray, tables: int, probes: int, seed: int = SEED) -> np.ndarray:
    """Bucket numbers of unit vectors, (rows, tables, probes): the own bucket, then the next nearest ones."""
    rows, dims = x.shape
    width = 1 << max(1, (dims - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - dims)))
    most = min(4, width)
    out = np.empty((rows, tables, probes), np.int64)
    rng = np.random.default_rng((seed, dims))
    for t in range(tables):
        (one, far_one), (two, far_two) = nearest_axes(x, rng, most), nearest_axes(x, rng, most)
        both = (one[:, :, None] * 2 * width + two[:, None, :]).reshape(rows, -1)
        far = (far_one[:, :, None] ** 2 + far_two[:, None, :] ** 2).reshape(rows, -1)
        order = np.argsort(far, axis=1, kind="stable")[:, :probes]
        found = np.take_along_axis(both, order, axis=1)
        out[:, t] = ((dims * tables + t) * 4 * width * width + found)[:, np.minimum(np.arange(probes), found.shape[1] - 1)]
    return out


def unit_vectors(column: pa.Array, dtype: str) -> np.ndarray:
    raw = np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1).astype(np.float64)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def hash_batches(batches: Iterator[pa.RecordBatch], dtype: str, tables: int, probes: int) -> Iterator[pa.RecordBatch]:
    """Each vector once per bucket that it owns or probes, with the bytes of all its bucket numbers."""
    for batch in batches:
        sizes = np.array([len(v) for v in batch["vector"].to_pylist()], np.int64)
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            for at in range(0, len(part), 1000):
                some = part.slice(at, 1000)
                found = buckets(unit_vectors(some["vector"], dtype), tables, probes)
                rows = np.repeat(np.arange(len(some)), tables * probes)
                codes = pa.array([f.tobytes() for f in found], pa.binary())
                columns = [pa.array(found.reshape(-1)), *(some[c].take(pa.array(rows)) for c in ("id", "copies", "vector")), codes.take(pa.array(rows))]
                yield pa.RecordBatch.from_arrays(columns, ["cell", "id", "copies", "vector", "codes"])


def split_cells(rows: DataFrame, most: int = MAX_CELL) -> DataFrame:
    """Adds lo, hi and part, so that any two rows of a cell meet in one (cell, lo, hi) of about 2 * `most` rows.

    A larger cell is dealt into parts by a hash of the id, and each pair of parts is compared on its own."""
    crowded = rows.groupBy("cell").count().filter(F.col("count") > most).select("cell", F.ceil(F.col("count") / most).cast("int").alias("parts"))
    dealt = (rows.join(crowded, "cell", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    return dealt.withColumn("lo", F.least("part", "other")).withColumn("hi", F.greatest("part", "other")).drop("parts", "other")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches as tables of whole cells, with the row numbers where cells begin and the last one ends."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = np.stack([table[c].to_numpy() for c in ("cell", "lo", "hi")])
        edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        if len(edges):
            yield table.slice(0, edges[-1]), np.concatenate(([0], edges))
            table = table.slice(edges[-1])
        rest = table
    if rest is not None and len(rest):
        yield rest, np.array([0, len(rest)])


def group_labels(n: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The smallest row number reachable from each of n rows over the links one[i] - two[i]."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[one], label[two])
        new = label.copy()
        np.minimum.at(new, one, low)
        np.minimum.at(new, two, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link_batches(batches: Iterator[pa.RecordBatch], dtype: str, tables: int, cosine: float) -> Iterator[pa.RecordBatch]:
    """Per cell and linked vector: id, links (copies of the vectors it links to, each pair counted in the first
    cell where the two meet) and other, an id that all linked vectors of its group in this cell share."""
    for table, edges in whole_cells(batches):
        cell, lo, hi, part, ids, copies = (table[c].to_numpy() for c in ("cell", "lo", "hi", "part", "id", "copies"))
        vectors, codes, out = table["vector"], table["codes"], []
        for begin, end in zip(edges, edges[1:]):
            if end - begin < 2:
                continue
            x = unit_vectors(vectors.slice(begin, end - begin), dtype)
            left = np.flatnonzero(part[begin:end] == lo[begin])
            right = np.flatnonzero(part[begin:end] == hi[begin])
            one, two = np.nonzero(x[left] @ x[right].T >= cosine)
            one, two = left[one], right[two]
            once = one < two if lo[begin] == hi[begin] else slice(None)
            one, two = one[once], two[once]
            if not len(one):
                continue
            found = np.frombuffer(b"".join(codes.slice(begin, end - begin).to_pylist()), np.int64).reshape(len(x), tables, -1)
            first = np.empty(len(one), np.int64)
            for at in range(0, len(one), 50_000):
                a, b = found[one[at:at + 50_000]], found[two[at:at + 50_000]]
                shared = np.stack([(a[:, :, p:p + 1] == b).any(2) for p in range(a.shape[2])], axis=2)
                first[at:at + 50_000] = np.where(shared, a, np.iinfo(np.int64).max).min((1, 2))
            here, links = first == cell[begin], np.zeros(len(x), np.int64)
            np.add.at(links, one[here], copies[begin:end][two[here]])
            np.add.at(links, two[here], copies[begin:end][one[here]])
            linked = np.unique(np.concatenate((one, two)))
            out.append((ids[begin:end][linked], links[linked], ids[begin:end][group_labels(len(x), one, two)[linked]]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["id", "links", "other"])


def near_duplicates(vectors: DataFrame, cosine: float = 0.95, tables: int = TABLES, probes: int = PROBES,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per row of `vectors`: id, n_links, component_id and kept.

    n_links counts the other vectors found at `cosine` or more; component_id is the smallest id reachable over
    such links, and the row with that id is kept. Every link reported is exact. A link can be missed when two
    vectors share no bucket in any table: at the default settings and just at the threshold under 1 in 100.
    Null, empty and zero vectors and those with null or non-finite components link with nothing, as do vectors
    of different lengths. Equal vectors are compared once and count as often as they occur."""
    kind = dict(vectors.dtypes)[vector_col].removeprefix("array<").removesuffix(">")
    dtype = "<f4" if kind == "float" else "<f8"
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>" if kind == "float" else "array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False))
    classes = stored(rows.filter(usable).groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vector-classes")

    def as_bytes(batches):
        for b in batches:
            values = [np.asarray(v, dtype).tobytes() for v in b["v"].to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([b["id"], b["copies"], pa.array(values, pa.binary())], ["id", "copies", "vector"])

    hashed = classes.mapInArrow(lambda it: hash_batches(as_bytes(it), dtype, tables, probes), "cell long, id long, copies long, vector binary, codes binary")
    cells = split_cells(stored(hashed, "vector-cells")).repartition("cell", "lo", "hi").sortWithinPartitions("cell", "lo", "hi")
    links = stored(cells.mapInArrow(lambda it: link_batches(it, dtype, tables, cosine), "id long, links long, other long"), "vector-links")

    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    roots = component_roots(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    component = roots.join(smallest, "root").select(F.col("node").alias("id"), "component")
    known = classes.join(counts, "id", "left").join(component, "id", "left").select(
        "v", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    found = rows.withColumn("usable", usable).withColumn("v", F.when(F.col("usable"), F.col("v"))).join(known, "v", "left")
    component_id = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component_id.alias("component_id"), component_id.eqNullSafe(F.col("id")).alias("kept"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near copies each embedding has and which vector stands for its group."""
    return near_duplicates(read(spark, data_dir, "embeddings"))
