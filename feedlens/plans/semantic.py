"""Text vectors for the catalog and nearest-item search for logged queries.

The encoder is latent semantic analysis. Title and content are each turned into token counts weighted by rarity
in the catalog and scaled to unit length, so a short title counts as much as a long description. The main
directions of the items' sums of both then span a small space in which items and queries are compared: a query of
two words lies near the items whose texts use them and words like them. Search keeps items with certainty
(1 + cosine) / 2 of at least 0.7 (cosine 0.4) and returns the five best per query.

The search multiplies blocks of queries with blocks of items and keeps the best few per query of each block. Its
approximate form clusters the items and compares a query only with the clusters nearest to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.batches import pieces
from feedlens.plans.catalog import extract_catalog_items, pages_table, upsert
from feedlens.session import fresh_dir
from feedlens.sources.tables import read_table

DIMENSIONS, DIRECTIONS = 2048, 100  # token hashes, and main directions kept of them
MIN_CERTAINTY = 0.7
TOP_K = 5
BLOCK = 15_000  # vectors per block of a search
QUERIES = 250  # queries that are compared with a block of items at a time
PROBES = 0.3  # share of the clusters that a query looks into, in the approximate search


def tokens(text: str | Column) -> Column:
    """Lower-cased runs of letters and digits (any script)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(t), r"[^\p{L}\p{N}]+"), lambda x: x != "")


def token_counts(df: DataFrame, key: str, fields: list[str], dims: int = DIMENSIONS) -> DataFrame:
    """(key, field, dim, n): how often each text field holds the tokens hashed to a dimension.

    A token counts in two dimensions, so that sharing one with a common token does not hide it."""
    texts = df.select(F.col(key).alias("key"), F.posexplode(F.array(*fields)).alias("field", "text"))
    words = texts.select("key", "field", F.explode(tokens("text")).alias("word"))
    hashed = F.explode(F.array(*(F.pmod(F.hash("word", F.lit(i)), F.lit(dims)) for i in range(2))))
    return (words.select("key", "field", hashed.alias("dim")).groupBy("key", "field", "dim")
            .agg(F.count(F.lit(1)).alias("n")))


def rarity(counts: DataFrame) -> DataFrame:
    """(dim, rarity): the logarithm of 1 + items / items that use the dimension. At most one row per dimension."""
    items = counts.agg(F.count_distinct("key").alias("items"))
    used = counts.groupBy("dim").agg(F.count_distinct("key").alias("used"))
    return used.crossJoin(F.broadcast(items)).select("dim", F.log1p(F.col("items") / F.col("used")).alias("rarity"))


def unit_vectors(counts: DataFrame, rarities: DataFrame) -> DataFrame:
    """(key, dim, weight): unit vectors in which every text field of a key weighs the same.

    Dimensions that no catalog item uses are left out. The rarities have at most DIMENSIONS rows, so they are
    broadcast."""
    length = lambda w, *by: F.sqrt(F.sum(F.col(w) * F.col(w)).over(Window.partitionBy(*by)))
    weighted = counts.join(F.broadcast(rarities), "dim").withColumn("w", F.col("n") * F.col("rarity"))
    fields = weighted.withColumn("w", F.col("w") / length("w", "key", "field"))
    summed = fields.groupBy("key", "dim").agg(F.sum("w").alias("w"))
    return summed.select("key", "dim", (F.col("w") / length("w", "key")).alias("weight"))


def dense_rows(pdf: pd.DataFrame) -> np.ndarray:
    """Rows with `dims` and `weights` lists as a matrix."""
    out = np.zeros((len(pdf), DIMENSIONS))
    for row, dims, weights in zip(out, pdf["dims"], pdf["weights"]):
        row[dims] = weights
    return out


def packed(vectors: DataFrame) -> DataFrame:
    """(key, dims, weights) of a long (key, dim, weight) table."""
    entries = vectors.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("dim", "weight"))).alias("e"))
    return entries.select("key", F.col("e.dim").alias("dims"), F.col("e.weight").alias("weights"))


def summed_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For mapInPandas: (dim, sums), the products of each dimension with every other summed over the packed rows,
    a few dimensions at a time so that no second copy of the sums is held."""
    total = np.zeros((DIMENSIONS, DIMENSIONS))
    for pdf in pieces(batches):
        x = dense_rows(pdf)
        for at in range(0, DIMENSIONS, 256):
            total[at:at + 256] += x[:, at:at + 256].T @ x
    used = np.flatnonzero(total.any(axis=1))
    for at in range(0, len(used), 256):
        part = used[at:at + 256]
        yield pd.DataFrame({"dim": part, "sums": pd.Series(list(total[part]), dtype=object)})


def main_directions(items: DataFrame, most: int = DIRECTIONS) -> np.ndarray:
    """The `most` directions (as columns) that hold most of the packed items' length, fewer if the items span
    fewer. Tasks sum products of dimensions; only their total, of a fixed size, reaches the driver."""
    sums = items.select("dims", "weights").mapInPandas(summed_products, "dim int, sums array<double>")
    rows = sums.groupBy("dim").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).collect()
    total = np.zeros((DIMENSIONS, DIMENSIONS))
    for row in rows:
        total[row["dim"]] = row["sums"].toArray()
    sizes, directions = np.linalg.eigh(total)
    return directions[:, sizes > 1e-9 * max(sizes[-1], 1e-9)][:, ::-1][:, :most]


def projected(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    """(key, v): packed vectors as unit vectors in the space of the directions; those outside it are left out."""
    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pieces(batches):
            x = dense_rows(pdf) @ directions
            length = np.linalg.norm(x, axis=1)
            inside = length > 1e-9
            unit = pd.Series(list(x[inside] / length[inside, None]), dtype=object)
            yield pd.DataFrame({"key": pdf["key"].to_numpy()[inside], "v": unit})

    return vectors.mapInPandas(project, "key string, v array<double>")


def blocks(vectors: DataFrame, name: str, size: int = BLOCK) -> tuple[DataFrame, int]:
    """The vectors with the number of their block of about `size`, as `name`, and how many blocks there are."""
    count = max(1, ceil(vectors.count() / size))
    return vectors.withColumn(name, F.pmod(F.xxhash64("key"), F.lit(count)).cast("int")), count


def matrix(vectors: pa.Table) -> np.ndarray:
    return vectors["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def cosines(q: np.ndarray, i: np.ndarray, q_cells: np.ndarray | None, i_cells: np.ndarray | None) -> np.ndarray:
    """The cosine of each query with each item; -2 where the item's cell is none of the query's cells, if any are given."""
    if q_cells is None:
        return q @ i.T
    out, order = np.full((len(q), len(i)), -2.0), np.argsort(i_cells, kind="stable")
    asked = np.zeros((len(q), max(q_cells.max(), i_cells.max()) + 1), bool)
    np.put_along_axis(asked, q_cells, True, axis=1)
    for items in np.split(order, np.flatnonzero(np.diff(i_cells[order])) + 1):
        rows = np.flatnonzero(asked[:, i_cells[items[0]]])
        out[np.ix_(rows, items)] = q[rows] @ i[items].T
    return out


def nearest_in_block(queries: pa.Table, items: pa.Table, min_cos: float, k: int | None) -> pa.Table:
    """(qkey, ikey, cos): per query the k nearest of the items at `min_cos` or more, ties by item key; all without `k`."""
    rows, places, found = [np.empty(0, int)], [np.empty(0, int)], [np.empty(0)]
    if len(queries) and len(items):
        items = items.sort_by("key")
        q, i, most = matrix(queries), matrix(items), min(k or len(items), len(items))
        q_cells, i_cells = (np.stack(t["cells"].to_numpy()) if "cells" in t.column_names else None for t in (queries, items))
        for at in range(0, len(q), QUERIES):
            part = slice(at, at + QUERIES)
            cos = cosines(q[part], i, *((None, None) if q_cells is None else (q_cells[part], i_cells[:, 0])))
            # Rounding decides ties, so a little less than the k-th best is looked at too.
            row, place = np.nonzero(cos >= np.maximum(np.partition(cos, -most, axis=1)[:, [-most]], min_cos) - 1e-8)
            near = np.round(cos[row, place], 9)
            order = np.lexsort((place, -near, row))
            row, place, near = row[order], place[order], near[order]
            kept = (near >= min_cos) & (np.arange(len(row)) - np.searchsorted(row, row) < most)
            rows.append(row[kept] + at)
            places.append(place[kept])
            found.append(near[kept])
    return pa.table({"qkey": queries["key"].take(pa.array(np.concatenate(rows))), "ikey": items["key"].take(pa.array(np.concatenate(places))),
                     "cos": np.concatenate(found)})


def matches_by_block(queries: DataFrame, items: DataFrame, min_cos: float, k: int | None) -> DataFrame:
    """(qkey, ikey, cos): per query and block of items the k nearest at `min_cos` or more, ties by item key.

    Every block of queries meets every block of items in a group of its own, so a task holds one of each."""
    (queries, q_count), (items, i_count) = blocks(queries, "q_block"), blocks(items, "i_block")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    pairs = (queries.withColumn("i_block", every(i_count)).groupBy("q_block", "i_block")
             .cogroup(items.withColumn("q_block", every(q_count)).groupBy("q_block", "i_block")))
    return pairs.applyInArrow(lambda q, i: nearest_in_block(q, i, min_cos, k), "qkey string, ikey string, cos double")


def cell_finder(centres: np.ndarray, most: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For mapInPandas: each (key, v) with its `most` nearest centres, as `cells`."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pieces(batches):
            yield pdf.assign(cells=list(np.argsort(-np.stack(pdf["v"]) @ centres.T, axis=1, kind="stable")[:, :most]))
    return find


def matches_by_cluster(queries: DataFrame, items: DataFrame, min_cos: float, probes: float = PROBES, k: int | None = None) -> DataFrame:
    """(qkey, ikey, cos) at `min_cos` or more between a query and the items of the clusters nearest to it; with `k`,
    the k nearest of each block of items.

    There are about as many clusters as the square root of the number of items, 1,000 at most. Items in other
    clusters are missed; a higher share of `probes` misses fewer and compares more."""
    clusters = min(1000, round(items.count() ** 0.5))
    if clusters < 2:
        return matches_by_block(queries, items, min_cos, k)
    model = KMeans(k=clusters, seed=1, featuresCol="f", distanceMeasure="cosine").fit(items.select(array_to_vector("v").alias("f")))
    centres, schema = np.stack(model.clusterCenters()), "key string, v array<double>, cells array<int>"
    return matches_by_block(queries.mapInPandas(cell_finder(centres, ceil(probes * len(centres))), schema),
                            items.mapInPandas(cell_finder(centres, 1), schema), min_cos, k)


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the shared checkpoint folder and read back, for steps that use it several times."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's items, written once so that the searches do not parse the pages again."""
    return saved(upsert(None, extract_catalog_items(pages_table(spark, data_dir))), "catalog-items")


class TextEncoder:
    """Turns texts into unit vectors of the space that the catalog's items span."""

    def __init__(self, items: DataFrame):
        counts = saved(token_counts(items, "id", ["title", "content"]), "item-tokens")
        self.rarities = saved(rarity(counts), "token-rarities")
        vectors = saved(packed(unit_vectors(counts, self.rarities)), "item-tokens")
        self.directions = main_directions(vectors)
        self.items = saved(projected(vectors, self.directions), "item-vectors")

    def encode(self, df: DataFrame, key: str, text: str) -> DataFrame:
        """(key, v) of each text that shares a token with the catalog."""
        return projected(packed(unit_vectors(token_counts(df, key, [text]), self.rarities)), self.directions)


def catalog_text_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unit vector per catalog item from its title and content; null for an item without any word."""
    items = catalog(spark, data_dir)
    vectors = TextEncoder(items).items.select(F.col("key").alias("id"), F.col("v").alias("vector"))
    return items.select("id", "title").join(vectors, "id", "left")


def nearest_items(texts: DataFrame, items: DataFrame, approximate: bool = False,
                  min_certainty: float = MIN_CERTAINTY, k: int = TOP_K) -> DataFrame:
    """(query, rank, title, uri, certainty): for each distinct `query` of `texts` its k nearest `items` (id,
    title, uri, content) at the certainty or more, from rank 1, ties by id. Queries without a hit have no row."""
    min_cos = round(2 * min_certainty - 1, 9)
    encoder = TextEncoder(items)
    queries = texts.select("query").distinct().withColumn("qkey", F.sha2("query", 256))
    asked = saved(encoder.encode(queries, "qkey", "query"), "query-vectors")
    found = (matches_by_cluster(asked, encoder.items, min_cos, k=k) if approximate
             else matches_by_block(asked, encoder.items, min_cos, k))
    order = Window.partitionBy("qkey").orderBy(F.col("cos").desc(), "ikey")
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return (best.join(items.select(F.col("id").alias("ikey"), "title", "uri"), "ikey").join(queries, "qkey")
            .select("query", "rank", "title", "uri", ((1 + F.col("cos")) / 2).alias("certainty")))


def search_hits(spark: SparkSession, data_dir: str, approximate: bool = False) -> DataFrame:
    """Per logged search its nearest catalog items, best first, as hits array<struct<title, uri, certainty>>
    (possibly empty). Each distinct query text is searched once and joined back to its searches."""
    searches = read_table(spark, data_dir, "search_requests").select("search_id", "received_at", "query")
    best = nearest_items(searches, catalog(spark, data_dir), approximate)
    per_query = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("rank", "title", "uri", "certainty"))).alias("_h"))
    hits = F.transform(F.coalesce("_h", F.array().cast(per_query.schema["_h"].dataType)),
                       lambda h: F.struct(h["title"].alias("title"), h["uri"].alias("uri"), h["certainty"].alias("certainty")))
    return searches.join(per_query, on="query", how="left").select("search_id", "received_at", "query", hits.alias("hits"))


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact top-5 catalog items at certainty 0.7 or more for every logged search query."""
    return search_hits(spark, data_dir).select("search_id", "query", "hits")


def semantic_search_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form of semantic_search for large catalogs and query batches that looks only into clusters near a query."""
    return search_hits(spark, data_dir, approximate=True).select("search_id", "query", "hits")


def opened_page_recall(searches: DataFrame, hits: DataFrame, k: int = TOP_K) -> DataFrame:
    """One row on how well `hits` (query, rank, uri) find the page opened after each of `searches` (query_id,
    query, opened_uri): searches, answered (with any hit), found_at (share whose page is among the first i hits,
    for i up to k) and mrr (mean of 1 / rank of the page, 0 where it is no hit). Zeros without searches."""
    per_query = hits.groupBy("query").agg(F.collect_list(F.struct("uri", "rank")).alias("_hits"))
    opened = F.filter("_hits", lambda h: h["uri"] == F.col("opened_uri"))
    place = F.array_min(F.transform(opened, lambda h: h["rank"]))
    ranked = searches.join(per_query, "query", "left").select("_hits", place.alias("place"))
    total = F.greatest(F.count(F.lit(1)), F.lit(1))
    return ranked.agg(F.count(F.lit(1)).alias("searches"), F.count("_hits").alias("answered"),
                      F.array(*[F.count_if(F.col("place") <= i) / total for i in range(1, k + 1)]).alias("found_at"),
                      F.coalesce(F.sum(1 / F.col("place")) / total, F.lit(0.0)).alias("mrr"))


def semantic_search_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often semantic search returns the catalog item that the visitor went on to open."""
    items = catalog(spark, data_dir)
    searches = (read_table(spark, data_dir, "site_searches").filter(F.col("query").isNotNull())
                .join(items.select(F.col("uri").alias("opened_uri")).distinct(), "opened_uri", "left_semi"))
    return opened_page_recall(searches, nearest_items(searches, items))


def build_search_log(hits: DataFrame) -> DataFrame:
    """One log record per search: ordered (title, uri) results and link_pos 0; searches without hits get
    an empty list."""
    results = F.transform("hits", lambda h: F.struct(h["title"].alias("title"), h["uri"].alias("uri")))
    return hits.select("search_id", "received_at", "query", results.alias("results"),
                       F.lit(0).cast("int").alias("link_pos"))


def search_log_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search log built from the logged queries and their semantic-search hits."""
    return build_search_log(search_hits(spark, data_dir))
