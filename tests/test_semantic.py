"""Semantic search over planted items, its approximate form, and reports on search and catalog history."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from feedlens.plans import catalog, search, semantic

# Made-up catalog items and queries.
WORDS = ["lamp", "river", "cheese", "violin", "rocket", "garden", "anchor", "pepper", "glacier", "saddle", "mirror", "falcon"]


@pytest.fixture(scope="module")
def items(spark):
    rows = [(f"id{i:02}", f"{w} {WORDS[(i + 1) % 12]} deal", f"http://a/{i}", f"{w} and more {w} for everyone who likes {w}s")
            for i, w in enumerate(WORDS)]
    rows.append(("id98", "", "http://a/98", None))
    return spark.createDataFrame(rows, "id string, title string, uri string, content string")


def test_search_finds_planted_titles(spark, items):
    asked = [(f"  {w.upper()}, {WORDS[(i + 1) % 12]}!",) for i, w in enumerate(WORDS)] + [("",), (None,), ("zzz",), ("?",)] * 2
    hits = semantic.nearest_items(spark.createDataFrame(asked, "query string"), items).toPandas()
    first = hits[hits["rank"] == 1].set_index("query").uri.to_dict()
    assert first == {q: f"http://a/{i}" for i, (q,) in enumerate(asked[:12])}
    assert (hits.certainty >= 0.7).all() and (hits["rank"] <= 5).all()


def test_blocks_and_clusters_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(15, 20))
    draw = lambda n: (lambda x: x / np.linalg.norm(x, axis=1, keepdims=True))(centres[rng.integers(15, size=n)] + 0.5 * rng.normal(size=(n, 20)))
    held, asked = draw(400), draw(60)
    frame = lambda x: spark.createDataFrame([(f"{i:03}", row.tolist()) for i, row in enumerate(x)], "key string, v array<double>")
    cos = np.round(asked @ held.T, 9)
    wanted = {(f"{q:03}", f"{i:03}") for q in range(60) for i in np.argsort(-cos[q], kind="stable")[:5] if cos[q, i] >= 0.4}
    monkeypatch.setattr(semantic.blocks, "__defaults__", (90,))
    best = lambda found: {(q, i) for q, rows in found.toPandas().groupby("qkey") for i in rows.sort_values(["cos", "ikey"], ascending=[False, True]).ikey[:5]}
    assert best(semantic.matches_by_block(frame(asked), frame(held), 0.4, 5)) == wanted
    near = semantic.matches_by_cluster(frame(asked), frame(held), -1.0)
    assert len(best(near.filter("cos >= 0.4")) & wanted) >= 0.9 * len(wanted)
    assert near.count() <= 0.5 * 60 * 400


def test_block_search_holds_one_block_of_each_side(spark, monkeypatch):
    vectors = spark.createDataFrame([(f"{i:03}", [1.0, i / 100]) for i in range(90)], "key string, v array<double>")
    monkeypatch.setattr(semantic.blocks, "__defaults__", (30,))
    found = semantic.matches_by_cluster(vectors, vectors, 0.4, k=2).toPandas()
    assert found.groupby("qkey").size().max() <= 2 * 3  # two of each of three blocks
    assert set(found.qkey) == {f"{i:03}" for i in range(90)}


def test_sums_of_products_are_handed_on_in_parts():
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"dims": [np.sort(rng.choice(semantic.DIMENSIONS, 60, replace=False)) for _ in range(700)], "weights": list(rng.random((700, 60)))})
    found = list(semantic.summed_products(iter([rows])))
    x = semantic.dense_rows(rows)
    assert max(map(len, found)) <= 256 and len(found) > 1
    assert np.allclose(np.stack(pd.concat(found).sums), (x.T @ x)[pd.concat(found).dim])


def test_search_without_items_or_queries(spark, items):
    texts = spark.createDataFrame([("lamp",)], "query string")
    for approximate in (False, True):
        assert semantic.nearest_items(texts, items.limit(0), approximate).count() == 0
        assert semantic.nearest_items(texts.limit(0), items, approximate).count() == 0


def test_search_log_and_recall_on_stored_tables(spark, small_dir):
    log = semantic.search_log_build(spark, small_dir)
    assert log.count() == spark.read.parquet(os.path.join(small_dir, "search_requests.parquet")).count()
    assert log.filter("size(results) > 5 OR results IS NULL OR link_pos <> 0").isEmpty()
    found = semantic.semantic_search_recall(spark, small_dir).first()
    assert found.found_at == sorted(found.found_at) and found.found_at[4] > 0.5 and found.answered <= found.searches


def test_recall_by_rank(spark):
    searches = spark.createDataFrame([("a", "u1"), ("a", "u2"), ("b", "u1")], "query string, opened_uri string")
    hits = spark.createDataFrame([("a", 1, "u2"), ("a", 2, "u1")], "query string, rank int, uri string")
    row = semantic.opened_page_recall(searches, hits).first()
    assert (row.searches, row.answered, row.mrr) == (3, 2, 0.5)
    assert row.found_at == pytest.approx([1 / 3, 2 / 3, 2 / 3, 2 / 3, 2 / 3])
    assert tuple(semantic.opened_page_recall(searches.limit(0), hits).first()) == (0, 0, [0.0] * 5, 0.0)


def test_section_quality(spark):
    items = spark.createDataFrame([("a", 4, 1), ("b", 2, 0), ("c", 1, 1)], "uri string, shown long, clicks long")
    cards = spark.createDataFrame([("a", "offers"), ("a", "offers"), ("a", "coupons"), ("b", "offers")], "uri string, section string")
    found = {tuple(r) for r in search.section_quality(items, cards).collect()}
    assert found == {("offers", 2, 1, 6, 1, 1 / 6), ("coupons", 1, 0, 4, 1, 0.25), ("unknown", 1, 0, 1, 1, 1.0)}


def test_description_versions(spark):
    at = lambda day: dt.datetime(2026, 2, day)
    texts = [None, None, "x", "x", None, "x"]
    fetches = spark.createDataFrame([("u", i, at(1 + i), t) for i, t in enumerate(texts)], "url string, page_id long, fetched_at timestamp, description string")
    found = [tuple(r)[1:] for r in catalog.description_versions(fetches).orderBy("version").collect()]
    assert found == [(1, None, at(1), at(3), 2), (2, "x", at(3), at(5), 2), (3, None, at(5), at(6), 1), (4, "x", at(6), None, 1)]
