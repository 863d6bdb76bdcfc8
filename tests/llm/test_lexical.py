"""Ranked search against a plain scoring of every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from feedlens.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def plain_ranking(docs, queries, k):
    held = [(i, Counter(plain_terms(t))) for i, t in docs]
    count, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(plain_terms(text))
    out = []
    for item, query in wanted.items():
        scores = []
        for i, c in held:
            m = 50 + 50 * c.total() * count // max(total, 1)
            weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * holders[t] + 1))) for t in query & c.keys()}
            score = sum(w * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items())
            if score > 0:
                scores.append((-score, i is not None, i or 0))
        out += [(item, rank + 1, i if known else None, -s) for rank, (s, known, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    common, rare = [f"w{i}" for i in range(30)], [f"Rare{i}é" for i in range(500)]
    docs = [(i, " ".join(rng.choices(common, k=rng.randint(1, 60)) + rng.choices(rare, k=5))) for i in range(600)]
    docs += [(700 + i, docs[3][1]) for i in range(40)] + [(800, None), (801, ""), (802, "!?"), (None, docs[5][1]), (803, docs[7][1] + "\x00W1-w2 " * 40_000)]
    queries = [(i, docs[i * 7][1] + ", W1") for i in range(40)] + [(50, None), (51, "absent"), (0, "w2 w3"), (3, docs[21][1] + ", W1"), (None, "w5 Rare1é")]
    return docs, queries


@pytest.mark.parametrize(("k", "block_terms"), [(50, 8192), (3, 100)])
def test_ranking_equals_plain_scoring(spark, corpus, monkeypatch, k, block_terms):
    monkeypatch.setattr(lexical, "BLOCK_TERMS", block_terms)  # few terms: several blocks of queries
    docs, queries = corpus
    table = spark.createDataFrame([(i, t, 1, "own") for i, t in docs], "doc_id long, text string, size long, terms string")
    found = lexical.top_documents(table, spark.createDataFrame(queries, "item_id long, text string"), k)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_ranking(docs, queries, k)


def test_no_document_or_no_query_gives_no_match(spark, corpus):
    docs, queries = (spark.createDataFrame(rows, f"{key} long, text string") for rows, key in zip(corpus, ("doc_id", "item_id")))
    assert lexical.top_documents(docs.limit(0), queries).isEmpty()
    assert lexical.top_documents(docs, queries.limit(0)).isEmpty()
    assert lexical.top_documents(docs.filter("text = '!?'"), queries).isEmpty()


def test_bounds_cut_subtrees_and_lose_nothing():
    rng = np.random.default_rng(2)
    topic = np.repeat(np.arange(8), 250)
    held = [np.unique(rng.integers(0, 40, 12)) + 40 * t for t in topic]
    sizes = np.array([len(h) for h in held])
    rows = lexical.Vectors(np.arange(2000), np.cumsum(sizes) - sizes, np.concatenate(held), rng.integers(1, 1000, sizes.sum()))
    tree, weights, dense = lexical.ball_tree(rows, 320), rng.integers(1, 99, 320), np.zeros(320, np.int64)
    best, query, offered = lexical.Best(10), np.arange(5, 30), []
    best.add = lambda scores, ids: (offered.extend(ids), lexical.Best.add(best, scores, ids))
    lexical.search(tree, query, weights, dense, best)
    assert len(offered) <= 500 and not dense.any()
    dense[query] = weights[query]
    scores = rows.times(dense)
    assert best.ids.tolist() == np.lexsort((rows.ids, -scores))[:10].tolist()
