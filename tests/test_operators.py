"""Hand-computed cases for the column functions and operators, on rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from feedlens.operators import features
from feedlens.functions import columns as C
from feedlens.operators.metrics import regression_metrics, roc_auc
from feedlens.operators.profile import exact_quantiles, histogram
from feedlens.operators.sampling import exact_split, seeded_sample
from feedlens.operators.stats import chi2_upper_tail, chi_square_from_cells, contingency_cells
from feedlens.plans.churn import label_users
from feedlens.plans.comments import clip_and_scale, impute_by_role
from feedlens.plans.search import click_counts, quality
from feedlens.sources.tables import COMMENT_MEASURES


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_seeded_uniform_known_value(spark):
    row = one(spark.range(1).select(C.seeded_bits(1234, F.lit(7)).alias("b"), C.seeded_uniform(1234, F.lit(7)).alias("u")))
    assert row.b == 1772634599
    assert row.u == pytest.approx(1772634599 / 2 ** 32)


def test_hour_of_day_is_utc_milliseconds(spark):
    row = one(spark.createDataFrame([(1517490000123,)], "ms long").select(C.hour_of_day("ms").alias("h")))
    assert row.h == 13


def test_ratio_half_up_from_counts(spark):
    df = spark.createDataFrame([(1, 3), (1, 8), (2, 3), (0, 0), (5, 10)], "n long, d long")
    got = [r.r for r in df.select(C.ratio_half_up("n", "d").alias("r")).collect()]
    assert got == [0.3333, 0.125, 0.6667, 0.0, 0.5]
    got2 = [r.r for r in df.select(C.ratio_half_up("n", "d", 2).alias("r")).collect()]
    assert got2[1] == 0.13


def test_normalize_query_and_uri_check(spark):
    df = spark.createDataFrame([("  Hello\t  WORLD ", "HTTPS://example.com/a b"), ("", "ftp://x"),
                                ("Ünïcode  Ä", "https:// bad"), ("x", "http://"), ("y", None)], "q string, u string")
    rows = df.select(C.normalize_query("q").alias("n"), C.is_http_uri("u").alias("ok")).collect()
    assert [r.n for r in rows] == ["hello world", "", "ünïcode ä", "x", "y"]
    assert [r.ok for r in rows] == [True, False, False, False, False]


def test_fixed_encoders(spark):
    df = spark.createDataFrame([("TV", None), (None, "34"), ("MOB", " 8.5 "), ("MOB", "n/a")], "c string, x string")
    rows = df.select(C.one_hot_fixed("c", ["WEB", "MOB", "API"]).alias("h"), C.minmax_fixed("x", 0, 17).alias("m")).collect()
    assert rows[0].h == [1.0, 0.0, 0.0, 0.0] and rows[0].m == 0.5
    assert rows[1].h == [1.0, 0.0, 0.0, 0.0] and rows[1].m == 2.0
    assert rows[2].h == [0.0, 0.0, 1.0, 0.0] and rows[2].m == 0.5
    assert rows[3].m == 0.5


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([("a", v) for v in (1.0, 2.0, 4.0, 10.0)] + [("a", None), ("b", 5.0)], "g string, v double")
    rows = {r.g: r for r in exact_quantiles(df, ["g"], "v", (0.25, 0.5, 0.75)).collect()}
    assert (rows["a"].q25, rows["a"].q50, rows["a"].q75) == (1.75, 3.0, 5.5)
    assert rows["b"].q50 == 5.0


def test_histogram_lists_empty_buckets(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 1.0), ("a", 4.0), ("c", 2.0), ("c", 2.0), ("d", None)], "g string, v double")
    rows = histogram(df, ["g"], "v", bins=4).orderBy("g", "bucket").collect()
    assert [r["count"] for r in rows if r.g == "a"] == [1, 1, 0, 0, 1]
    assert [r.left_edge for r in rows if r.g == "a"] == [0.0, 1.0, 2.0, 3.0, 4.0]
    assert [r["count"] for r in rows if r.g == "c"] == [2, 0, 0, 0, 0]
    assert not [r for r in rows if r.g == "d"]


def _posts(spark, column_values):
    rows = []
    for i, vals in enumerate(zip(*column_values.values())):
        row = {c: 0.0 for c in COMMENT_MEASURES}
        row.update(dict(zip(column_values.keys(), vals)))
        rows.append((i, *[row[c] for c in COMMENT_MEASURES]))
    schema = "post_id long, " + ", ".join(f"{c} double" for c in COMMENT_MEASURES)
    return spark.createDataFrame(rows, schema)


def test_impute_by_role_uses_exact_median(spark):
    df = _posts(spark, {"likes": [1.0, 2.0, 4.0, 10.0, None], "category": [1.0, None, 2.0, 2.0, 3.0],
                        "sun_pub": [None, 1.0, 0.0, 1.0, 0.0]})
    rows = impute_by_role(df).orderBy("post_id").collect()
    assert rows[4].likes == 3.0
    assert rows[1].category == 0.0
    assert rows[0].sun_pub == 0.5


def test_clip_and_scale_fences(spark):
    df = _posts(spark, {"likes": [1.0, 2.0, 3.0, 4.0, 100.0]})
    rows = clip_and_scale(df).orderBy("post_id").collect()
    assert [r.likes for r in rows] == pytest.approx([0, 1 / 9, 2 / 9, 3 / 9, 1])
    assert [r.checkins for r in rows] == [0.0] * 5


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "y double, p double")
    row = one(regression_metrics(df, "y", "p"))
    assert row.r2 == pytest.approx(0.5)
    assert row.r2_pred_var == pytest.approx(6 / 7)
    assert row.rmse == pytest.approx(math.sqrt(1 / 3))
    assert row.root_half_mse == pytest.approx(math.sqrt(1 / 6))


def test_roc_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0.0, 0.1), (0.0, 0.5), (1.0, 0.5), (1.0, 0.9)], "y double, s double")
    assert one(roc_auc(df, "y", "s")).auc == pytest.approx(0.875)
    assert one(roc_auc(df.filter("y = 1"), "y", "s")).auc is None


def test_roc_auc_matches_pairs(spark):
    import random
    rnd = random.Random(3)
    data = [(float(rnd.random() < 0.4), round(rnd.random(), 2)) for _ in range(400)]
    pos = [s for y, s in data if y == 1.0]
    neg = [s for y, s in data if y == 0.0]
    expected = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame(data, "y double, s double")
    assert one(roc_auc(df, "y", "s")).auc == pytest.approx(expected)


def test_chi_square_two_by_two(spark):
    counts = spark.createDataFrame([("a", "x", 10), ("b", "y", 10)], "r string, c string, observed long")
    cells = contingency_cells(counts, "r", "c")
    assert cells.count() == 4
    row = one(chi_square_from_cells(cells, "r", "c"))
    assert row.statistic == pytest.approx(20.0)
    assert row.dof == 1
    assert row.p_value == pytest.approx(7.744e-06, rel=1e-3)


def test_chi2_upper_tail_known_values():
    assert chi2_upper_tail(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert chi2_upper_tail(18.307038053275146, 10) == pytest.approx(0.05, abs=1e-9)
    assert chi2_upper_tail(0.0, 3) == 1.0
    assert chi2_upper_tail(5.0, 0) == 1.0
    for dof in (10 ** 6, 10 ** 10):  # close to a normal distribution
        assert chi2_upper_tail(dof * 0.999999, dof) > chi2_upper_tail(float(dof), dof) == pytest.approx(0.5, abs=1e-3)
        assert chi2_upper_tail(dof + 1.6448536 * (2 * dof) ** 0.5, dof) == pytest.approx(0.05, abs=1e-3)
    assert chi2_upper_tail(232.9118, 198) == pytest.approx(0.045, abs=0.01)


def test_exact_split_ignores_partitioning(spark):
    df = spark.range(0, 1003).select(F.col("id").alias("k"), (F.col("id") % 3).alias("g"))
    a = {r.k: r.split for r in exact_split(df.repartition(1), "k", 0.7, 42, by=["g"]).collect()}
    b = {r.k: r.split for r in exact_split(df.repartition(7), "k", 0.7, 42, by=["g"]).collect()}
    assert a == b
    for g in range(3):
        n = sum(1 for k in a if k % 3 == g)
        assert sum(1 for k, s in a.items() if k % 3 == g and s == "train") == math.floor(0.7 * n + 1e-9)


def test_seeded_sample_is_top_n_by_hash(spark):
    df = spark.range(0, 300).select(F.col("id").alias("k"))
    got = [r.k for r in seeded_sample(df.repartition(5), "k", 10, 7).orderBy("sample_rank").collect()]
    allu = sorted((r.u, r.k) for r in df.select("k", C.seeded_uniform(7, "k").alias("u")).collect())
    assert got == [k for _, k in allu[:10]]


def test_churn_label_boundary(spark):
    day = 86_400_000
    t = 1_700_000_000_000
    df = spark.createDataFrame([(1, t - 14 * day), (2, t - 14 * day - 1), (3, t)], "user_id long, last_ms long")
    rows = {r.user_id: r for r in label_users(df).collect()}
    assert rows[1].is_churn == 0.0 and rows[1].days_absent == 14.0
    assert rows[2].is_churn == 1.0
    assert rows[3].days_absent == 0.0


def test_search_quality_examples(spark):
    log = spark.createDataFrame([(p,) for p in (0, 0, 1, 1, 2, 5)], "link_pos int")
    row = one(quality(log))
    assert row.searches_count == 6
    assert row.ctr_at == [0.3333, 0.5, 0.5, 0.5, 0.6667]
    assert row.ahc == 2.25
    empty = one(quality(log.filter("link_pos > 9")))
    assert (empty.searches_count, empty.ctr_at, empty.ahc) == (0, [0.0] * 5, 0.0)
    counts = {r.link_pos: r.searches for r in click_counts(log).collect()}
    assert counts == {0: 2, 1: 2, 2: 1, 3: 0, 4: 0, 5: 1}


def test_softmax_argmax_and_vector_helpers(spark):
    from feedlens.operators.profile import value_counts, vector_mean
    df = spark.createDataFrame([([1.0, 3.0, 3.0], "a"), ([0.0, 0.0, 2.0], "a"), ([5.0, 1.0, 1.0], None)],
                               "l array<double>, k string")
    rows = df.select(C.softmax_argmax("l").alias("s"), C.vector_element("l", 2).alias("e")).collect()
    assert rows[0].s.class_index == 1 and rows[0].s.probability == pytest.approx(math.exp(0) / (math.exp(-2) + 2))
    assert rows[2].s.class_index == 0 and rows[1].e == 2.0
    means = {r.k: r.mean for r in vector_mean(df, "l", ["k"]).collect()}
    assert means["a"] == [0.5, 1.5, 2.5] and means[None] == [5.0, 1.0, 1.0]
    counts = {r.k: r["count"] for r in value_counts(df, ["k"]).collect()}
    assert counts == {"a": 2, None: 1}
    assert {r.k for r in value_counts(df, ["k"], drop_missing=True).collect()} == {"a"}


def test_csv_reader_is_strict(spark, tmp_path):
    from feedlens.sources.tables import read_csv_table
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("b", T.DoubleType())])
    good = tmp_path / "good"
    good.mkdir()
    (good / "part.csv").write_text("a,b\n 1.5 , 2\n,3\n")
    rows = read_csv_table(spark, str(good), schema).collect()
    assert [(r.a, r.b) for r in rows] == [(1.5, 2.0), (None, 3.0)]
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "part.csv").write_text("a,b\n1,x\n")
    with pytest.raises(Exception):
        read_csv_table(spark, str(bad), schema).collect()


def test_role_projection_and_transforms(spark):
    from feedlens.operators.features import select_by_role, transform_columns
    df = spark.createDataFrame([(1, 2.0, 3.0, 0.0, 9.0)], "id long, q double, c double, b double, y double")
    out = select_by_role(df, {"c": "categorical", "y": "label", "q": "quantitative", "b": "binary"}, keep=["id"])
    assert out.columns == ["id", "q", "c", "b", "y"]
    doubled = transform_columns(out, ["q", "y"], lambda x: x * 2).first()
    assert (doubled.q, doubled.c, doubled.y) == (4.0, 3.0, 18.0)


def test_exact_quantiles_across_many_ranges(spark):
    import random
    rnd = random.Random(11)
    values = [round(rnd.gauss(0, 10), 1) for _ in range(3000)] + [5.0] * 400
    df = spark.createDataFrame([("g", x) for x in values] + [("h", 1.0)], "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", (0.1, 0.5, 0.9), ranges=32).collect()}
    srt = sorted(values)
    for p, name in ((0.1, "q10"), (0.5, "q50"), (0.9, "q90")):
        pos = p * (len(srt) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        assert getattr(got["g"], name) == pytest.approx(srt[lo] + (srt[hi] - srt[lo]) * (pos - lo))
    assert got["h"].q50 == 1.0


def test_one_hot_slots_are_cut_from_one_row(spark):
    index = features.CategoryIndex({"c": ["b", "a", "x"]})
    slots = index.one_hot("c", F.col("c"))
    rows = spark.createDataFrame([(v,) for v in ("b", "a", "x", "new", None)], "c string").select(slots.alias("v")).collect()
    assert [r.v for r in rows] == [[1, 0, 0], [0, 1, 0], [0, 0, 1], [0, 0, 0], [0, 0, 0]]
    assert "lambda" not in slots._jc.toString()  # worked out slot by slot, wide rows take most of a model's time
