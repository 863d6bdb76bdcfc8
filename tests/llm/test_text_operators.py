"""Each text operator against a brute-force version, a DuckDB statement, a round trip or held-out accuracy.

All texts below are made up for the tests."""

import os
import random
import re
import time
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedlens.llm import embeddings, exact, mixing, packing, quality, simhash, substrings, suffixes, toxicity, urls
from feedlens.llm.components import component_roots
from feedlens.llm.labelled import held_out
from feedlens.llm.repeats import BLOCK
from feedlens.llm.tables import read

DOCS = "doc_id long, text string, lang string, source string, n_chars long, digest string, spans int"


def table(spark, texts, source="s"):
    """Documents with columns whose names the operators use inside, to show that they do not clash."""
    return spark.createDataFrame([(i, t, "en", source, None, "own", 1) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def prose():
    """Random words, then near copies, copies, odd spacing, an empty and a null text, and one very long text."""
    rng = random.Random(5)
    words = ["w" + str(i) for i in range(400)] + ["Ärger", "été"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 160))) for _ in range(40)]
    texts += [texts[3], texts[3] + " tail", texts[5].replace(" ", "\n", 1), "x " * 500, "x " * 500, "", None, "  ", None]
    return texts + [" ".join(texts[7:12]) + " " + " ".join(rng.choices(words, k=30_000))]


def groups(ids, linked):
    """The smallest id reachable from each id, by repeated passes over a matrix of links."""
    label = np.array(ids)
    while True:
        new = np.array([min([label[i], *label[row]]) for i, row in enumerate(linked)])
        if (new == label).all():
            return dict(zip(ids, new.tolist()))
        label = new


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 120)]
    links = spark.createDataFrame(chain + star + [(7, 7), (101, 100), (200, 201)], "a long, b long")
    roots = {r.node: r.root for r in component_roots(links).collect()}
    assert len(set(roots.values())) == 3 and len(roots) == 62
    assert len({roots[i] for i in range(1, 41)}) == 1 and len({roots[i] for i in range(100, 120)}) == 1
    assert component_roots(links.limit(0)).count() == 0


def test_stored_tables_leave_no_shuffles_on_disk(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before = shuffles()
    suffixes.stored(spark.range(1000).repartition(3, "id"), "numbers")
    until = time.monotonic() + 20  # files are removed in the background
    while shuffles() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffles() - before


def test_fingerprint_entries_are_never_broadcast(spark):
    prints = simhash.stored(spark.createDataFrame([(i,) for i in range(50)], "print long"), "prints")
    plan = simhash.close_pairs(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_simhash_groups_equal_all_pairs(spark, prose):
    found = simhash.near_duplicates(table(spark, prose)).collect()
    prints = [simhash.fingerprint(t) for t in prose]
    assert {r.doc_id: r.print % 2 ** 64 for r in found} == dict(enumerate(prints))
    near = [[j for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4] for p in prints]
    assert {r.doc_id: r.component_id for r in found} == groups(range(len(prose)), near)
    kept = simhash.keep_one(table(spark, prose))
    assert kept.columns == table(spark, prose).columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in found if r.doc_id == r.component_id}


def test_close_pairs_finds_every_distance(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(60)]
    values = {v ^ sum(1 << b for b in rng.sample(range(64), d)) for v in base for d in range(7)} | {0, 2 ** 64 - 1}
    signed = [v - 2 ** 64 if v >= 2 ** 63 else v for v in values]
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "print long")).collect()
    expected = {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) % 2 ** 64).bit_count() <= 4}
    assert {frozenset(p) for p in pairs} == expected


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 20))
    vectors = np.repeat(centres, 8, axis=0) + rng.normal(size=(240, 20)) * 0.12
    vectors[5] = vectors[4]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 20), (902, [float("nan")] * 20), (903, [None] * 20), (904, [1.0]), (905, [])]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = [[j for j in np.flatnonzero(unit @ u >= 0.95).tolist() if j != i] for i, u in enumerate(unit)]
    links = {r.vec_id: r.n_links for r in found}
    assert sum(links.values()) >= 0.99 * sum(map(len, near)) and all(links[i] <= len(n) for i, n in enumerate(near))
    assert {r.vec_id: r.component_id for r in found if r.vec_id < 900} == groups(range(240), near)
    assert all(r.n_links == 0 and r.kept for r in found if r.vec_id >= 900) and len(found) == 246


def test_vectors_that_share_only_probed_buckets_are_linked(spark):
    rng = np.random.default_rng(8)
    vectors = np.repeat(rng.normal(size=(40, 64)), 6, axis=0) + rng.normal(size=(240, 64)) * 0.2
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cells = embeddings.buckets(unit, 1, 4)[:, 0]
    met = (cells[:, None, :, None] == cells[None, :, None, :]).any((2, 3))
    owned = (cells[:, None, :1] == cells[None]).any(2)
    near = (unit @ unit.T >= 0.95) & ~np.eye(240, dtype=bool)
    assert (near & met & ~owned & ~owned.T).any()
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in embeddings.near_duplicates(rows, tables=1).collect()}
    assert found == dict(enumerate((near & met).sum(1).tolist()))


def test_crowded_cells_compare_every_pair_once(spark):
    rows = spark.range(50).selectExpr("id", "id % 2 AS cell")
    dealt = embeddings.split_cells(rows, most=7)
    a, b = (dealt.selectExpr("cell", "lo", "hi", f"id AS {x}", f"part AS p{x}") for x in "ab")
    met = a.join(b, ["cell", "lo", "hi"]).filter("a < b AND (lo = hi OR pa <> pb)").groupBy("a", "b").count().collect()
    assert len(met) == 2 * 25 * 24 // 2 and all(r["count"] == 1 for r in met)


def test_url_verdicts_equal_the_statement(spark):
    odd = ["HTTP://Www.Example.COM/en/a?x#y", "https://example.com/en/", "http://a.example.com/en", "http://com/", "http://com", "x.com/en/",
           "http://net/es/1", "a://b.net/es/?q", "://net/fr/", "", None, "http://notexample.com/en/x", "http://example.com/en/\nnext", "http:///en/"]
    pages = spark.createDataFrame(list(enumerate(odd)), "page_id long, url string")
    rules = spark.createDataFrame(urls.CRAWL_RULES, "host string, path string, verdict string")
    found = urls.judge(pages, rules).drop("url").toPandas().sort_values("page_id")
    con = duckdb.connect()
    con.register("pages", pages.toPandas())
    expected = con.sql(urls.PAGE_VERDICTS_SQL).df().sort_values("page_id")
    assert found.fillna("-").values.tolist() == expected[found.columns].fillna("-").values.tolist()
    assert {r.verdict for r in urls.judge(pages, rules.limit(0)).collect()} == {"allow"}


def expected_verdict(url):
    """Host, path, rule and verdict by trying every crawl rule on one address."""
    after = url.split("://", 1)[1] if "://" in (url or "") else ""
    host = re.match("[^/?#]*", after)[0]
    path, host = re.match("[^?#]*", after[len(host):])[0], host.translate({i: i + 32 for i in range(65, 91)})
    fits = [(len(h + p), h + p, v) for h, p, v in urls.CRAWL_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_verdicts_equal_trying_every_rule(spark, small_dir):
    pages = read(spark, small_dir, "pages").select("page_id", "url", F.lit("own").alias("_head"), F.lit("own").alias("head"))
    pages = pages.unionByName(pages.limit(5).withColumn("url", F.concat(F.lit("http://Example.com/en/"), "page_id")))
    rules = spark.createDataFrame(urls.CRAWL_RULES, "host string, path string, verdict string")
    found = urls.judge(pages, rules).collect()
    assert len(found) == pages.count() and {r.verdict for r in found} == {"allow", "block"}
    assert all((r.host, r.path, r.rule, r.verdict, r._head, r.head) == (*expected_verdict(r.url), "own", "own") for r in found)


def test_exact_duplicates_equal_the_statement(spark, prose):
    docs = table(spark, prose)
    index = exact.new_index(spark)
    found = exact.deduplicate(docs, index).selectExpr("doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256").toPandas().sort_values("doc_id")
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text").toPandas())
    expected = con.sql(exact.EXACT_DUPLICATES_SQL).df().sort_values("doc_id")
    assert found.values.tolist() == expected[found.columns].values.tolist()
    again = exact.deduplicate(docs, index)
    assert sorted(map(tuple, again.select("doc_id", "kept").collect())) == found[["doc_id", "kept"]].apply(tuple, axis=1).tolist()
    later = exact.deduplicate(docs.selectExpr("doc_id + 1000 AS doc_id", "text"), index)
    assert later.filter("kept").count() == 0 and later.filter("keep_id < 1000").count() == len(prose)


def test_exact_dedup_keeps_one_of_repeated_rows(spark):
    docs = table(spark, ["a b", "a  b", "c"])
    twice = docs.union(docs)
    kept = exact.keep_first(twice, exact.new_index(spark))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_exact_dedup_of_texts_that_share_ids(spark, prose):
    rows = [(i % 20 or None, t) for i, t in enumerate(prose[:-1] * 2)]
    kept = exact.keep_first(spark.createDataFrame(rows, "doc_id long, text string"), exact.new_index(spark)).collect()
    normal = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    first = {}
    for i, t in rows:
        first[normal(t)] = min(first.get(normal(t), i or 0), i or 0)
    assert sorted((normal(r.text), r.doc_id or 0) for r in kept) == sorted(first.items())


def test_pipeline_over_stored_documents(spark, small_dir):
    docs = {r.doc_id: r.text for r in read(spark, small_dir).collect()}
    toxic = {r.doc_id for r in read(spark, small_dir, "labels").filter("toxic = 1").collect()}
    used = {r.doc_id for r in corpus_pipeline.run(spark, small_dir).select("doc_id").distinct().collect()}
    assert used <= docs.keys() and len({docs[i] for i in used}) == len(used) > len(docs) / 3
    assert len(used & toxic) <= 0.2 * len(toxic)


def piece_rows(spark, texts, longest=64):
    return packing.pack(table(spark, texts), packing.tokenizer_text(), longest).collect()


def test_packed_pieces_give_the_tokens_back(spark, prose):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = prose + ["it's  two\n\n spaces ", "日本 語 text", "a\u00a0b"]
    rows = piece_rows(spark, texts)
    assert len({r.sequence_id for r in rows}) == len(rows) and all(r.length & (r.length - 1) == 0 and r.length <= 64 for r in rows)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.tokens for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist() and own[0].doc_tokens == len(ids)


def test_pipeline_stores_sequences_in_buckets_of_one_length(spark, prose):
    docs = table(spark, prose)
    stored = corpus_pipeline.sequence_packing(spark, docs, "")
    assert all(f"/length={r.length}/" in r.file and len(r.tokens) == 4 * r.length for r in stored.withColumn("file", F.input_file_name()).collect())
    packed = packing.pack(docs, packing.tokenizer_text())
    assert stored.dtypes == packed.dtypes and sorted(map(tuple, stored.drop("sequence_id").collect())) == sorted(map(tuple, packed.drop("sequence_id").collect()))


def test_long_white_space_and_special_names_are_encoded_like_other_text():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    encode, wide = packing.encoder(packing.tokenizer_text()), " \n\t\u00a0\u2003" * 21_000
    texts = [" " * 1_001_000, "a" + "\n" * 1_001_000 + "b", f"it's{wide} two{wide}\x1c{wide}", f"{wide}\x85x\x1f{wide}!", "one<|endoftext|> two"]
    for text in texts:
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_mix_reaches_targets(spark):
    rng = random.Random(2)
    sizes = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "b", "c", "d", None, "é"])) for i in range(400)] + [(1000, "w " * 5, "tiny"), (1001, None, "empty")]
    docs = spark.createDataFrame(sizes, "doc_id long, text string, source string")
    rows = mixing.mix(docs, block_words=16).collect()
    total, by = sum(r.size for r in rows), {}
    for i, t, s in sizes:
        by[s] = by.get(s, 0) + len((t or "").split())
    names = sorted(by, key=lambda s: (s is None, (s or "").encode()))
    weight, free, target = {s: i % 3 + 1 for i, s in enumerate(names)}, set(names), {}
    while free:  # share what is left by weight; settle the sources that this puts above their limit; again
        left, w = total - sum(target.values()), sum(weight[s] for s in free)
        above = {s for s in free if left * weight[s] / w > 3 * by[s]}
        target |= {s: 3 * by[s] if above else left * weight[s] / w for s in above or free}
        free -= above or free
    source = {i: s for i, _, s in sizes}
    taken = {s: sum(r.taken for r in rows if source[r.doc_id] == s) for s in names}
    assert len(rows) == len(sizes) and all(r.taken <= 3 * r.size for r in rows)
    for r in rows:
        assert r.target == pytest.approx(target[source[r.doc_id]]) and r.source_size == by[source[r.doc_id]]
    assert all(abs(taken[s] - target[s]) <= 1 for s in names)
    copies = mixing.mixed_documents(docs, block_words=16)
    assert copies.columns == docs.columns and 0.8 * total < sum(len(r.text.split()) for r in copies.collect()) < 1.2 * total


def test_schedule_spreads_every_source(spark):
    sources = spark.createDataFrame([(0, 1000, 1000.0), (1, 3000, 3000.0)], "source_no long, source_size long, target double")
    slots = [r.source_no for r in mixing.schedule(sources, 10).orderBy("slot").collect()]
    assert len(slots) == 400 and all(abs(sum(slots[:n]) - 0.75 * n) < 3 for n in range(400))


def removed_bytes(texts, length):
    data, seen = [(t or "").encode() for t in texts], {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i:i + length]] = seen.get(d[i:i + length], 0) + 1
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        yield bytes(b for b, g in zip(d, gone) if not g), sum(gone), sum(g and not p for p, g in zip(b"\0" + gone, gone))


@pytest.mark.parametrize("length", [5, 60, 400])
def test_repeated_strings_equal_brute_force(spark, prose, length):
    texts = [t and t[:6000] for t in prose]
    found = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in suffixes.drop_repeats(table(spark, texts), length).collect()}
    assert found == dict(enumerate(removed_bytes(texts, length)))


def test_repeated_strings_are_found_across_pieces_of_a_long_text(spark):
    """Every string that crosses the border between two pieces shares a cover position with a copy at any other place."""
    rng, length = random.Random(4), 400
    long = rng.randbytes(BLOCK // 2 + 1000).hex()
    starts = suffixes.cover_search(length).starts
    cover = {int(p) + base for base in (0, BLOCK) for p in starts(min(BLOCK, len(long) - base), base, None)}
    period = max(suffixes.COVERS)
    assert all(any(begin + d in cover and (at + d) % period in suffixes.COVERS[period] for d in range(period))
               for begin in range(BLOCK - period, BLOCK) for at in range(period))
    begin, at = BLOCK - 152, 19
    texts = [long, rng.randbytes(at).hex()[:at] + long[begin:begin + length]]
    found = {r.doc_id: (r.n_removed, bytes(r.kept).decode()) for r in suffixes.drop_repeats(table(spark, texts), length).collect()}
    assert found == {0: (length, long[:begin] + long[begin + length:]), 1: (length, texts[1][:at])}


def test_covers_reach_every_difference():
    for period, cover in suffixes.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("size", [1, 4, 13])
def test_repeated_passages_equal_brute_force(spark, prose, size):
    words = [(t or "").encode().split() for t in prose]
    first = {}
    for i, w in enumerate(words):
        for p in range(len(w) - size + 1):
            first.setdefault(tuple(w[p:p + size]), i)
    found = {r.doc_id: r.kept_text for r in substrings.drop_repeats(table(spark, prose), size).collect()}
    for i, w in enumerate(words):
        gone = {q for p in range(len(w) - size + 1) if first[tuple(w[p:p + size])] < i for q in range(p, p + size)}
        assert found[i] == b" ".join(x for q, x in enumerate(w) if q not in gone).decode()


@pytest.mark.parametrize("module, query, label", [(quality, "document_quality", "quality"), (toxicity, "document_toxicity", "toxic")])
def test_classifiers_hold_on_unseen_documents(spark, mid_dir, module, query, label):
    rows = getattr(module, query)(spark, mid_dir).join(read(spark, mid_dir, "labels"), "doc_id").filter("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and 0 <= r.score <= 1 for r in rows)
    assert np.mean([r.predicted == r[label] for r in rows]) > 0.9


def test_classifiers_without_labels_or_documents(spark, prose):
    docs, none = table(spark, prose), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.keep_civil(docs, none).count() == len(prose)
    model = quality.train(docs, none)
    assert {r.s for r in docs.select(quality.quality_score(model, "text").alias("s")).collect()} == {0.5}


def test_empty_tables(spark):
    docs = table(spark, ["x"]).limit(0)
    assert simhash.near_duplicates(docs).count() == exact.deduplicate(docs, exact.new_index(spark)).count() == 0
    assert mixing.mix(docs).count() == suffixes.drop_repeats(docs).count() == substrings.drop_repeats(docs).count() == 0
    assert packing.pack(docs, packing.tokenizer_text()).count() == docs.select(held_out("doc_id")).count() == 0
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    rules = spark.createDataFrame(urls.CRAWL_RULES, "host string, path string, verdict string")
    assert urls.judge(spark.createDataFrame([], "url string"), rules).count() == exact.keep_first(docs, exact.new_index(spark)).count() == 0
