"""Catalog extraction rules on small hand-written pages, the keyed upsert, and the search-log edit merge."""

import datetime as dt

from pyspark.sql import functions as F

from feedlens.plans import catalog
from feedlens.plans.search import merge_edits
from feedlens.sources.tables import CATALOG_PAGES, SEARCH_EDITS, SEARCH_REQUESTS

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


# Made-up catalog pages for the test: entities, newline runs, a "</p>" inside a script, a card
# without a link, an unclosed tag, and a partner whose detail page only links to its own site.
PAGES = [
    (1, "partners", "listing", "https://c.example/partners", _t(0), 200,
     '<html><body><main><a class="partner-link" href="https://c.example/p/1"><span class="partner-title">Tom &amp; Co</span></a>'
     '<a class="partner-link"><span class="partner-title">No link</span></a>'
     '<a class="partner-link" href="https://c.example/p/2"><span class="partner-title">Site Only</span></a>'
     '<a class="partner-link" href="https://c.example/p/3"><span class="partner-title">Gone</span></a></main></body></html>'),
    (2, "partners", "detail", "https://c.example/p/1", _t(5), 200,
     '<html><head><script>var s="</p>";</script></head><body><div class="partner-description"><p>First\n\n\nline.</p>'
     '<p>Second &lt;b&gt;</p></div></body></html>'),
    (3, "partners", "detail", "https://c.example/p/2", _t(6), 200,
     '<html><body><a class="partner-site" href="https://site.example/">site</a></body></html>'),
    (4, "partners", "external", "https://site.example/", _t(7), 200, "<html><body><h1>Own</h1>\n<p>site text</p></body></html>"),
    (5, "partners", "detail", "https://c.example/p/3", _t(8), 503, None),
    (6, "offers", "listing", "https://c.example/offers", _t(0), 200,
     '<div class="offer-item"><div class="offer-frame" title="Big &quot;deal&quot;" subtitle="today"></div>'
     '<a class="offer-card" href="https://c.example/o/1"><img src="x.png"></a></div>'),
    (7, "offers", "detail", "https://c.example/o/1", _t(3), 200, '<div class="offer-description">Half\nprice<br>now'),
    (8, "impressions", "listing", "https://c.example/i", _t(0), 200,
     '<a class="gift-card" href="https://c.example/i/1">\n  <b>Show</b>\n\n  <i>Friday night</i>\n</a>'),
    (9, "coupons", "listing", "https://c.example/c", _t(1), 200,
     '<a class="coupon-card" href="https://c.example/c/1">\n<b>Cafe</b>\n<span>300</span>\n</a>'),
    (10, "coupons", "detail", "https://c.example/c/1", _t(2), 200,
     '<div class="coupon-info"><div class="rich-text"><p>Use\nonce</p></div><div class="rich-text">extra</div></div>'),
    (11, "coupons", "detail", "https://c.example/c/1", _t(1), 200,
     '<div class="coupon-info"><div class="rich-text">older</div></div>'),
]


def pages(spark):
    return spark.createDataFrame(PAGES, CATALOG_PAGES)


def test_link_rules(spark):
    rows = catalog.listing_cards(pages(spark)).orderBy("page_id", "position").collect()
    got = [(r.section, r.position, r.title, r.uri) for r in rows]
    assert got == [
        ("partners", 0, "Tom & Co", "https://c.example/p/1"),
        ("partners", 2, "Site Only", "https://c.example/p/2"),
        ("partners", 3, "Gone", "https://c.example/p/3"),
        ("offers", 0, 'Big "deal" - today', "https://c.example/o/1"),
        ("impressions", 0, "Show - Friday night", "https://c.example/i/1"),
        ("coupons", 0, "Cafe - 300 бонусов", "https://c.example/c/1"),
    ]


def test_content_fallbacks(spark):
    rows = {r.title: r for r in catalog.extract_catalog_items(pages(spark)).collect()}
    assert rows["Tom & Co"].content == "First line.Second <b>"
    assert rows["Tom & Co"].loaded_at == _t(5).replace(tzinfo=None)
    assert rows["Site Only"].content == "Own site text"
    assert rows["Gone"].content == "Gone"
    assert rows["Gone"].loaded_at == _t(0).replace(tzinfo=None)
    assert rows['Big "deal" - today'].content == 'Big "deal" - today Half pricenow'
    assert rows["Show - Friday night"].content == "Show - Friday night"
    assert rows["Cafe - 300 бонусов"].content == "Use once"


def test_upsert_is_idempotent_and_order_free(spark):
    items = catalog.extract_catalog_items(pages(spark))
    once = catalog.upsert(None, items)
    twice = catalog.upsert(once, items)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    first, second = items.filter(F.col("section") == "partners"), items.filter(F.col("section") != "partners")
    ab = catalog.upsert(catalog.upsert(None, first), second)
    ba = catalog.upsert(catalog.upsert(None, second), first)
    assert sorted(map(tuple, ab.collect())) == sorted(map(tuple, ba.collect())) == sorted(map(tuple, once.collect()))


def test_upsert_rejects_other_schema(spark):
    items = catalog.extract_catalog_items(pages(spark))
    wrong = spark.createDataFrame([("x", "y")], "id string, title string")
    try:
        catalog.upsert(wrong, items)
    except ValueError:
        return
    raise AssertionError("a catalog with another schema must be refused")


def _log(spark):
    res = [("A", "https://a.example/1"), ("B", "https://a.example/2")]
    rows = [("s1", _t(0), "cats", res, 0), ("s2", _t(1), "dogs", res, 0), ("s3", _t(2), "fish", [], 0)]
    return spark.createDataFrame(rows, SEARCH_REQUESTS)


def test_merge_edits_order_and_fields(spark):
    edits = [
        (1, "s1", "update", _t(10), None, None, " 2 "),
        (2, "s1", "update", _t(5), "kittens", None, "1"),
        (3, "s1", "update", _t(10), None, None, "3.0"),
        (4, "s2", "delete", _t(3), None, None, None),
        (5, "s2", "update", _t(4), "late", None, "1"),
        (6, "zz", "update", _t(1), "unknown", None, "1"),
        (7, "s3", "update", _t(1), None, [("bad", "ftp://x")], "7"),
        (8, "s3", "frobnicate", _t(1), "nope", None, "1"),
        (9, "s1", "update", _t(9), None, [(None, "https://a.example/3")], None),
    ]
    merged = {r.search_id: r for r in merge_edits(_log(spark), spark.createDataFrame(edits, SEARCH_EDITS)).collect()}
    assert set(merged) == {"s1", "s3"}
    s1 = merged["s1"]
    assert (s1.query, s1.link_pos, s1.updated_at) == ("kittens", 2, _t(10).replace(tzinfo=None))
    assert len(s1.results) == 2
    s3 = merged["s3"]
    assert (s3.query, s3.link_pos, s3.updated_at, s3.results) == ("fish", 0, None, [])


def test_catalog_stream_restart_equals_batch(spark):
    import tempfile
    from feedlens.streaming import catalog as catalog_stream
    src = tempfile.mkdtemp(prefix="pages-")
    # Pages arrive in fetch order; the detail of the first partner and the outside site come later.
    order = sorted(PAGES, key=lambda p: (p[4], p[0]))
    for part in (order[:4], order[4:8], order[8:]):
        spark.createDataFrame(part, CATALOG_PAGES).coalesce(1).write.mode("append").parquet(src)
    state, root, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("cstate-", "croot-", "cckpt-"))
    catalog_stream.run_catalog_stream(spark, src, state, root, ckpt, stop_after_batches=1)
    catalog_stream.run_catalog_stream(spark, src, state, root, ckpt)
    got = catalog_stream.current_catalog(spark, root)
    expected = catalog.upsert(None, catalog.extract_catalog_items(pages(spark))).select(*catalog.CATALOG_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_catalog_content_matches_python_on_stored_pages(spark):
    import os
    import re
    import pyarrow.parquet as pq
    from feedlens.functions import html as H
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pdf = pq.read_table(os.path.join(data_dir, "catalog_pages.parquet")).to_pandas()
    good = pdf[(pdf.http_status == 200) & pdf.html.notna()]

    def flat(text):
        return re.sub(r"\n+", " ", text).strip()

    items = {}
    for r in good[good.kind == "listing"].itertuples():
        for title, href in catalog._cards(r.section, H.parse(r.html)):
            if href is not None:
                key = (r.section, title, href)
                items[key] = max(items.get(key, r.fetched_at), r.fetched_at)

    def latest(kind):
        out = {}
        for r in good[good.kind == kind].itertuples():
            if r.url not in out or (r.fetched_at, r.page_id) > (out[r.url].fetched_at, out[r.url].page_id):
                out[r.url] = r
        return out

    details, externals = latest("detail"), latest("external")
    cls = {"partners": "partner-description", "offers": "offer-description", "impressions": "event-description"}
    expected = {}
    for (section, title, uri), listed in items.items():
        d = details.get(uri)
        desc, site = None, None
        if d is not None:
            root = H.parse(d.html)
            if section == "coupons":
                info = root.find("div", "coupon-info")
                rich = info.find("div", "rich-text") if info is not None else None
                desc = rich.text() if rich is not None else None
            else:
                div = root.find("div", cls[section])
                desc = div.text() if div is not None else None
            link = root.find("a", "partner-site")
            site = link.attrs.get("href") if link is not None else None
        if desc is not None:
            content = f"{title} {flat(desc)}" if section in ("offers", "impressions") else flat(desc)
        elif section == "partners" and site is not None:
            ext = externals.get(site)
            body = H.parse(ext.html).find("body") if ext is not None else None
            content = flat((body or H.parse(ext.html)).text()) if ext is not None else ""
        else:
            content = title
        loaded = d.fetched_at if d is not None else listed
        expected[(section, title, uri)] = (content, loaded.tz_convert("UTC").tz_localize(None).to_pydatetime())
    got = {(r.section, r.title, r.uri): (r.content, r.loaded_at)
           for r in catalog.catalog_content_extraction(spark, data_dir).collect()}
    assert got == expected


def test_card_links_match_markup_counts(spark):
    import html as htmllib
    import os
    import re
    import pyarrow.parquet as pq
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    pdf = pq.read_table(os.path.join(data_dir, "catalog_pages.parquet")).to_pandas()
    listings = pdf[(pdf.kind == "listing") & (pdf.http_status == 200) & pdf.html.notna()]
    anchor = {"partners": "partner-link", "offers": "offer-card", "impressions": "gift-card", "coupons": "coupon-card"}
    expected = set()
    for r in listings.itertuples():
        hrefs = re.findall(rf'<a class="{anchor[r.section]}" href="([^"]*)"', r.html)
        expected |= {(r.page_id, htmllib.unescape(h)) for h in hrefs}
    got = {(r.page_id, r.uri) for r in catalog.catalog_link_extraction(spark, data_dir).collect()}
    assert got == expected and got


def test_card_titles_match_markup(spark):
    import html as htmllib
    import os
    import re
    import pyarrow.parquet as pq
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    pdf = pq.read_table(os.path.join(data_dir, "catalog_pages.parquet")).to_pandas()
    listings = pdf[(pdf.kind == "listing") & (pdf.http_status == 200) & pdf.html.notna()]

    def text(fragment):
        return htmllib.unescape(re.sub(r"<[^>]*>", "", fragment))

    def lines(fragment):
        return " - ".join(x.strip() for x in text(fragment).split("\n") if x.strip())

    expected = set()
    for r in listings.itertuples():
        h = r.html
        if r.section == "partners":
            cards = [(text(t), u) for u, t in re.findall(
                r'<a class="partner-link" href="([^"]*)"><span class="partner-title">(.*?)</span>', h, re.S)]
        elif r.section == "offers":
            cards = [(f"{htmllib.unescape(t)} - {htmllib.unescape(s)}", u) for t, s, u in re.findall(
                r'<div class="offer-frame" title="([^"]*)" subtitle="([^"]*)"></div><a class="offer-card" href="([^"]*)"', h)]
        else:
            cls = "gift-card" if r.section == "impressions" else "coupon-card"
            suffix = " бонусов" if r.section == "coupons" else ""
            cards = [(lines(body) + suffix, u) for u, body in re.findall(rf'<a class="{cls}" href="([^"]*)">(.*?)</a>', h, re.S)]
        expected |= {(r.page_id, pos, title, htmllib.unescape(u)) for pos, (title, u) in enumerate(cards)}
    got = {(r.page_id, r.position, r.title, r.uri) for r in catalog.catalog_link_extraction(spark, data_dir).collect()}
    assert got == expected


def test_key_collisions(spark):
    import hashlib
    # Made-up catalog items for the test: one title under two uris and two sections, one title
    # differing only in case, and a title listed twice under the same uri.
    items = spark.createDataFrame(
        [("partners", "Cafe", "https://c.example/p/2", "x", _t(1)), ("offers", "Cafe", "https://c.example/o/1", "y", _t(2)),
         ("partners", "cafe", "https://c.example/p/3", "z", _t(3)), ("coupons", "Tea", "https://c.example/c/1", "t", _t(4)),
         ("coupons", "Tea", "https://c.example/c/1", "t", _t(5))],
        "section string, title string, uri string, content string, loaded_at timestamp")
    rows = catalog.key_collisions(items).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.id == hashlib.md5("Cafe".encode()).hexdigest()
    assert (r.title, r.uris, r.n_uris, r.sections) == ("Cafe", ["https://c.example/o/1", "https://c.example/p/2"], 2,
                                                      ["offers", "partners"])
