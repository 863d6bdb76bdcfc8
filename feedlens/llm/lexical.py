"""Ranked lexical search that finds exactly the best documents, by ball trees over sparse term vectors.

A document is the vector of its terms' saturated frequencies, a query that of its terms' weights, and the score is
their inner product. Tasks build trees over their documents. Each node knows, term by term, the centre of its
vectors and their largest distance from it, which bounds every score below the node. A query visits the most
promising node first and stops when no bound reaches its k-th best score. All sums are of whole numbers, so ties
are exact."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.repeats import NO_ID
from feedlens.llm.tables import read, stored

TREE_DOCS = 8192  # documents of one tree
LEAF_DOCS = 32
BLOCK_TERMS = 8192  # distinct terms of the queries that are searched together
# ASCII letters and digits and every byte of other characters belong to terms; the rest separates them.
TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters; only A-Z are lower-cased."""
    return (text or "").encode().translate(TERM_BYTES).split()


@dataclass
class Queries:
    """Queries that are searched together: the numbers of their distinct terms and the terms of each item."""

    numbers: dict[bytes, int]
    items: list[tuple[int | None, np.ndarray]]


def query_blocks(queries: DataFrame, item_col: str, text_col: str) -> Iterator[Queries]:
    """The queries in blocks of bounded size. An item listed with several texts has the terms of all."""
    rows = queries.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text")).distinct().orderBy("item")
    numbers: dict[bytes, int] = {}
    items: dict[int | None, set[int]] = {}
    for item, text in rows.toLocalIterator():
        if len(numbers) >= BLOCK_TERMS and item not in items:
            yield Queries(numbers, [(i, np.array(sorted(t))) for i, t in items.items() if t])
            numbers, items = {}, {}
        items.setdefault(item, set()).update(numbers.setdefault(t, len(numbers)) for t in terms(text))
    if numbers:
        yield Queries(numbers, [(i, np.array(sorted(t))) for i, t in items.items() if t])


def count_terms(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Per document, its number of terms and how often it holds each term of the queries."""
    for batch in batches:
        sizes, found, counts, ends = [], [], [], [0]
        for text in batch["text"]:
            words = terms(text.as_py())
            held = Counter(words)
            common = held.keys() & numbers.keys()
            sizes.append(len(words))
            found += map(numbers.__getitem__, common)
            counts += map(held.__getitem__, common)
            ends.append(len(found))
        ends = pa.array(ends, pa.int32())
        lists = (pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for values in (found, counts))
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), *lists], ["id", "size", "terms", "counts"])


@dataclass
class Vectors:
    """Sparse rows: row i has the terms and values between `begins[i]` and the next begin."""

    ids: np.ndarray
    begins: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def times(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * dense[self.terms], self.begins)

    def only(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.begins, append=len(self.terms))
        inside = np.repeat(rows, sizes)
        return Vectors(self.ids[rows], np.cumsum(sizes[rows]) - sizes[rows], self.terms[inside], self.values[inside])


@dataclass
class Tree:
    """Nodes in an order that puts parents first. `reach` is the centre plus the radius of a node's values per term."""

    reach: np.ndarray
    children: list[tuple[int, ...]]
    leaves: list[Vectors | None]


def halves(rows: Vectors, size: int) -> np.ndarray:
    """Marks the half of `rows` nearer to one of two rows that point in very different directions."""
    lengths = np.sqrt(np.add.reduceat(rows.values.astype(float) ** 2, rows.begins))

    def least_like(point: np.ndarray) -> np.ndarray:
        row = int((rows.times(point) / lengths).argmin())
        part = slice(rows.begins[row], rows.begins[row + 1] if row + 1 < len(rows.ids) else None)
        return np.bincount(rows.terms[part], rows.values[part] / lengths[row], size)

    one = least_like(np.bincount(rows.terms, rows.values, size))
    near = np.zeros(len(rows.ids), bool)
    near[np.argsort(rows.times(least_like(one) - one) / lengths, kind="stable")[:len(near) // 2]] = True
    return near


def ball_tree(rows: Vectors, size: int) -> Tree:
    """The tree of `rows`, halved down to leaves; `size` is the number of terms.

    A node encloses its rows in the smallest ball of each term, from the least to the largest value. Its centre
    plus its radius is the largest, a whole number, so that bounds are exact and no rounding can lose a document."""
    tree = Tree(np.zeros((0, size), np.int64), [], [])
    waiting, parents = [(rows, -1)], []
    while waiting:
        rows, parent = waiting.pop()
        node, leaf = len(parents), len(rows.ids) <= LEAF_DOCS
        parents.append(parent)
        tree.leaves.append(rows if leaf else None)
        if not leaf:
            near = halves(rows, size)
            waiting += [(rows.only(near), node), (rows.only(~near), node)]
    tree.reach = np.zeros((len(parents), size), np.int64)
    tree.children = [()] * len(parents)
    for node in range(len(parents) - 1, -1, -1):
        if (rows := tree.leaves[node]) is not None:
            order = np.argsort(rows.terms, kind="stable")
            held, begins = np.unique(rows.terms[order], return_index=True)
            tree.reach[node, held] = np.maximum.reduceat(rows.values[order], begins)
        if node:
            np.maximum(tree.reach[parents[node]], tree.reach[node], out=tree.reach[parents[node]])
            tree.children[parents[node]] += (node,)
    return tree


class Best:
    """The k best documents of a query so far; equal scores by ascending id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids, self.least = k, np.empty(0, np.int64), np.empty(0, np.int64), 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.concatenate((self.scores, scores[good])), np.concatenate((self.ids, ids[good]))
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[order], ids[order]
            self.least = int(self.scores[-1]) if len(order) == self.k else 1


def search(tree: Tree, query: np.ndarray, weights: np.ndarray, dense: np.ndarray, best: Best) -> None:
    """Offers `best` every document of `tree` that can enter it. `dense` holds zeros and gets them back."""
    dense[query] = weights[query]
    bounds = (tree.reach[:, query] @ weights[query]).tolist()
    heap = [(-bounds[0], 0)]
    while heap and -heap[0][0] >= best.least:
        _, node = heapq.heappop(heap)
        if (rows := tree.leaves[node]) is not None:
            best.add(rows.times(dense), rows.ids)
        for child in tree.children[node]:
            heapq.heappush(heap, (-bounds[child], child))
    dense[query] = 0


def search_batches(batches: Iterator[pa.RecordBatch], queries: list[tuple[int | None, np.ndarray]], weights: np.ndarray,
                   documents: int, words: int, k: int) -> Iterator[pa.RecordBatch]:
    """The task's k best documents of every query."""
    best = [Best(k) for _ in queries]
    dense = np.zeros(len(weights), np.int64)
    for batch in batches:
        for at in range(0, len(batch), TREE_DOCS):
            part = batch.slice(at, TREE_DOCS)
            ids = part["id"].fill_null(NO_ID).to_numpy(zero_copy_only=False)
            lengths = np.array(part["terms"].value_lengths())
            counts = part["counts"].flatten().to_numpy().astype(np.int64)
            norms = np.repeat(50 + 50 * part["size"].to_numpy() * documents // words, lengths)
            rows = Vectors(ids, np.cumsum(lengths) - lengths, part["terms"].flatten().to_numpy(), 1_000_000_000 * counts // (1000 * counts + 20 * norms))
            tree = ball_tree(rows, len(weights))
            for (_, query), found in zip(queries, best):
                search(tree, query, weights, dense, found)
    items = [item for (item, _), found in zip(queries, best) for _ in found.ids]
    ids = np.concatenate([b.ids for b in best])
    yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(ids, mask=ids == NO_ID), pa.array(np.concatenate([b.scores for b in best]))],
                                     ["item_id", "doc_id", "score"])


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", query_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the `k` best documents of each query with a score above 0, or all, if fewer.

    With N documents that have terms, L terms in all, n in the document, df documents with a term and tf its
    occurrences in the document, a term weighs floor(1000 ln((2N + 2) / (2df + 1))) and adds
    weight * (10**9 tf div (1000 tf + 20m)), m = 50 + 50nN div L. Equal scores are ranked by ascending doc_id.

    Null texts have no terms, queries without terms no result. Ids are whole numbers and a null id sorts first.
    Repeated documents are ranked each on their own, repeated queries once."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spark, hits = docs.sparkSession, []
    for block in query_blocks(queries, item_col, query_col):
        numbers = spark.sparkContext.broadcast(block.numbers)
        vectors = stored(texts.mapInArrow(lambda it: count_terms(it, numbers.value), "id long, size long, terms array<int>, counts array<int>"), "term-vectors")
        total = vectors.agg(F.count_if(F.col("size") > 0).alias("documents"), F.sum("size").alias("words")).first()
        holders = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # at most the terms of the block
        weights = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(block.numbers))])
        search_for = spark.sparkContext.broadcast((block.items, weights, total.documents, total.words, k))
        found = vectors.filter("size(terms) > 0").mapInArrow(lambda it: search_batches(it, *search_for.value), "item_id long, doc_id long, score long")
        hits.append(stored(found, "search-hits"))
    if not hits:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = hits[0]
    for more in hits[1:]:
        found = found.union(more)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that resemble each benchmark item most, to judge what a test would measure."""
    return top_documents(read(spark, data_dir), read(spark, data_dir, "benchmark"))
