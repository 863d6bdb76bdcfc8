"""Bonus-catalog crawl to a keyed catalog: cards from listing pages, content from detail pages with each
section's fallback chain, and an upsert keyed by the MD5 of the title.

Pages are parsed inside the tasks that scan them (`mapInPandas` over Arrow batches with a small
html.parser helper), and only the extracted titles, links and texts leave the scan: no HTML is
shuffled. "Latest page per url" is then a `max_by` aggregation over those small rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions import html as H
from feedlens.functions.columns import content_key, flatten_newlines
from feedlens.session import fresh_dir
from feedlens.sources.tables import check_schema, read_table

COUPON_SUFFIX = " бонусов"
CATALOG_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("uri", T.StringType()), T.StructField("content", T.StringType()),
    T.StructField("datetime", T.TimestampType()), T.StructField("section", T.StringType()),
])
CATALOG_COLUMNS = ("id", "title", "uri", "content", "datetime")


def _cards(section: str, root: H.Node) -> list[tuple[str | None, str | None]]:
    """(title, href) of each card of a listing page, in page order, by the section's title rule."""
    if section == "partners":
        out = []
        for span in root.find_all("span", "partner-title"):
            link = span.parent if isinstance(span.parent, H.Node) else None
            href = link.attrs.get("href") if link is not None and link.tag == "a" and "partner-link" in link.classes else None
            out.append((span.text(), href))
        return out
    if section == "offers":
        out = []
        for item in root.find_all("div", "offer-item"):
            frame = item.find("div", "offer-frame")
            card = item.find("a", "offer-card")
            title = None
            if frame is not None:
                title = f"{frame.attrs.get('title') or ''} - {frame.attrs.get('subtitle') or ''}"
            out.append((title, card.attrs.get("href") if card is not None else None))
        return out
    if section in ("impressions", "coupons"):
        cls = "gift-card" if section == "impressions" else "coupon-card"
        suffix = COUPON_SUFFIX if section == "coupons" else ""
        return [(" - ".join(H.text_lines(a.text())) + suffix, a.attrs.get("href")) for a in root.find_all("a", cls)]
    return []


def _extract_cards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for page_id, section, fetched_at, html in zip(pdf.page_id, pdf.section, pdf.fetched_at, pdf.html):
            for pos, (title, href) in enumerate(_cards(section, H.parse(html))):
                if href is not None:
                    rows.append((page_id, section, fetched_at, pos, title, href))
        yield pd.DataFrame(rows, columns=["page_id", "section", "fetched_at", "position", "title", "uri"])


_CARD_SCHEMA = "page_id long, section string, fetched_at timestamp, position int, title string, uri string"


def listing_cards(pages: DataFrame) -> DataFrame:
    """One row per card with an href on every stored listing page (status 200, html present)."""
    listings = pages.filter((F.col("kind") == "listing") & (F.col("http_status") == 200) & F.col("html").isNotNull())
    return listings.select("page_id", "section", "fetched_at", "html").mapInPandas(_extract_cards, _CARD_SCHEMA)


def _detail_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for page_id, url, fetched_at, html in zip(pdf.page_id, pdf.url, pdf.fetched_at, pdf.html):
            root = H.parse(html)
            found = {}
            for key, cls in (("partners", "partner-description"), ("offers", "offer-description"),
                             ("impressions", "event-description")):
                div = root.find("div", cls)
                found[key] = div.text() if div is not None else None
            info = root.find("div", "coupon-info")
            rich = info.find("div", "rich-text") if info is not None else None
            found["coupons"] = rich.text() if rich is not None else None
            site = root.find("a", "partner-site")
            rows.append((page_id, url, fetched_at, found["partners"], found["offers"], found["impressions"],
                         found["coupons"], site.attrs.get("href") if site is not None else None))
        yield pd.DataFrame(rows, columns=["page_id", "url", "fetched_at", "partners", "offers", "impressions",
                                          "coupons", "site"])


DETAIL_SCHEMA = ("page_id long, url string, fetched_at timestamp, partners string, offers string, "
                  "impressions string, coupons string, site string")


def _body_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for page_id, url, fetched_at, html in zip(pdf.page_id, pdf.url, pdf.fetched_at, pdf.html):
            root = H.parse(html)
            body = root.find("body")
            rows.append((page_id, url, fetched_at, (body or root).text()))
        yield pd.DataFrame(rows, columns=["page_id", "url", "fetched_at", "body"])


def ok_pages(pages: DataFrame, kind: str) -> DataFrame:
    return pages.filter((F.col("kind") == kind) & (F.col("http_status") == 200) & F.col("html").isNotNull())


def latest_per_url(df: DataFrame, value_cols: list[str]) -> DataFrame:
    """The row of each url with the largest (fetched_at, page_id)."""
    packed = F.struct(*[F.col(c) for c in ["fetched_at", *value_cols]])
    latest = df.groupBy("url").agg(F.max_by(packed, F.struct("fetched_at", "page_id")).alias("_l"))
    return latest.select("url", *[F.col(f"_l.{c}").alias(c) for c in ["fetched_at", *value_cols]])


EXTERNAL_SCHEMA = "page_id long, url string, fetched_at timestamp, body string"


def detail_rows(pages: DataFrame) -> DataFrame:
    """Every good detail fetch with its four section descriptions (raw text) and partner-site link."""
    return ok_pages(pages, "detail").select("page_id", "url", "fetched_at", "html").mapInPandas(
        _detail_texts, DETAIL_SCHEMA)


def body_texts(pages: DataFrame) -> DataFrame:
    """Every good outside-site fetch with its flattened body text."""
    rows = ok_pages(pages, "external").select("page_id", "url", "fetched_at", "html").mapInPandas(
        _body_texts, EXTERNAL_SCHEMA)
    return rows.withColumn("body", flatten_newlines("body"))


def detail_texts(pages: DataFrame) -> DataFrame:
    """Per detail url, its latest good fetch."""
    return latest_per_url(detail_rows(pages), ["partners", "offers", "impressions", "coupons", "site"])


def external_texts(pages: DataFrame) -> DataFrame:
    """Per outside url, the flattened body text of its latest good fetch."""
    return latest_per_url(body_texts(pages), ["body"])


def items_from_cards(cards: DataFrame) -> DataFrame:
    """Distinct (section, title, uri) items with listed_at, the latest fetch of a listing showing them."""
    return cards.groupBy("section", "title", "uri").agg(F.max("fetched_at").alias("listed_at"))


def assemble_content(items: DataFrame, details: DataFrame, externals: DataFrame) -> DataFrame:
    """Content and load time of each item, with each section's fallback chain."""
    d = details.select(F.col("url").alias("uri"), F.col("fetched_at").alias("detail_at"), "partners", "offers",
                       "impressions", "coupons", "site")
    e = externals.select(F.col("url").alias("site"), F.col("body").alias("site_body"))
    joined = items.join(d, on="uri", how="left").join(e, on="site", how="left")
    section = F.col("section")
    raw = (F.when(section == "partners", F.col("partners"))
           .when(section == "offers", F.col("offers"))
           .when(section == "impressions", F.col("impressions"))
           .when(section == "coupons", F.col("coupons")))
    desc = flatten_newlines(raw)
    with_title = F.concat(F.col("title"), F.lit(" "), desc)
    primary = F.when(section.isin("offers", "impressions"), with_title).otherwise(desc)
    fallback = (F.when((section == "partners") & F.col("site").isNotNull(), F.coalesce(F.col("site_body"), F.lit("")))
                .otherwise(F.col("title")))
    content = F.when(raw.isNotNull(), primary).otherwise(fallback)
    loaded_at = F.coalesce(F.col("detail_at"), F.col("listed_at"))
    return joined.select("section", "title", "uri", content.alias("content"), loaded_at.alias("loaded_at"))


def extract_catalog_items(pages: DataFrame) -> DataFrame:
    """(section, title, uri, content, loaded_at) for every item listed in the stored pages."""
    return assemble_content(items_from_cards(listing_cards(pages)), detail_texts(pages), external_texts(pages))


def upsert(catalog: DataFrame | None, items: DataFrame) -> DataFrame:
    """Insert or overwrite by id = md5(title): per id the item with the latest load time wins, ties by
    larger uri, then larger section, then larger content. Nothing is deleted. The winner is a `max_by`
    over a total order, so repeated or reordered batches give the same catalog."""
    batch = items.select(content_key("title").alias("id"), "title", "uri", "content",
                         F.col("loaded_at").alias("datetime"), "section")
    if catalog is not None:
        check_schema(catalog.schema, CATALOG_SCHEMA, "catalog")
        batch = catalog.select(*CATALOG_SCHEMA.fieldNames()).unionByName(batch)
    order = F.struct("datetime", "uri", "section", "content")
    best = batch.groupBy("id").agg(F.max_by(F.struct(*CATALOG_SCHEMA.fieldNames()), order).alias("_b"))
    return best.select("_b.*")


def write_snapshot(spark: SparkSession, catalog: DataFrame, root: str, version: str) -> DataFrame:
    """Write the catalog as snapshot `version` under `root`; earlier snapshots are left intact."""
    path = os.path.join(root, f"v={version}")
    catalog.write.mode("overwrite").parquet(path)
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


# ---------------------------------------------------------------------------------------------
# Queries


def pages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_pages")


def catalog_link_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (title, uri) row per card of every stored listing page."""
    return listing_cards(pages_table(spark, data_dir)).select("page_id", "section", "position", "title", "uri")


def catalog_content_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed item with its content from the latest detail page, or its section's fallback."""
    return extract_catalog_items(pages_table(spark, data_dir))


def catalog_refresh_upsert(spark: SparkSession, data_dir: str, catalog_root: str | None = None,
                           previous: str | None = None) -> DataFrame:
    """Extract items from the stored pages and upsert them into the catalog snapshot `previous` (if any),
    writing the result as a new snapshot."""
    catalog_root = catalog_root or fresh_dir(spark, "catalog")
    old = spark.read.parquet(previous) if previous else None
    merged = upsert(old, extract_catalog_items(pages_table(spark, data_dir)))
    version = pd.Timestamp.now(tz="UTC").strftime("%Y%m%dT%H%M%S%f")
    return write_snapshot(spark, merged, catalog_root, version).select(*CATALOG_COLUMNS)


def description_versions(fetches: DataFrame) -> DataFrame:
    """Runs of equal descriptions among the fetches (url, page_id, fetched_at, description) of each url, in time
    order: version, description, valid_from, valid_to (null for the last) and number of fetches."""
    in_time = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    same = F.col("description").eqNullSafe(F.lag("description").over(in_time)) & (F.row_number().over(in_time) > 1)
    numbered = (fetches.withColumn("new", F.when(same, 0).otherwise(1))
                .withColumn("version", F.sum("new").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).cast("int")))
    runs = numbered.groupBy("url", "version").agg(F.first("description").alias("description"),
                                                  F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("fetches"))
    following = F.lead("valid_from").over(Window.partitionBy("url").orderBy("version"))
    return runs.select("url", "version", "description", "valid_from", following.alias("valid_to"), "fetches")


def catalog_content_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each catalog item's description over the stored crawls, with the time it was valid."""
    pages = pages_table(spark, data_dir)
    text = F.coalesce(*(F.when(F.col("section") == s, F.col(s)) for s in ("partners", "offers", "impressions", "coupons")))
    fetches = detail_rows(pages).join(pages.select("page_id", "section"), "page_id")
    return description_versions(fetches.select("url", "page_id", "fetched_at", flatten_newlines(text).alias("description")))


def key_collisions(items: DataFrame) -> DataFrame:
    """Keys (md5 of the title) carried by two or more distinct uris, with the sorted uris and sections."""
    grouped = items.groupBy(content_key("title").alias("id")).agg(
        F.first("title").alias("title"),
        F.array_sort(F.collect_set("uri")).alias("uris"),
        F.array_sort(F.collect_set("section")).alias("sections"),
    )
    return (grouped.withColumn("n_uris", F.size("uris").cast("int")).filter(F.col("n_uris") >= 2)
            .select("id", "title", "uris", "n_uris", "sections"))


def catalog_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys (md5 of the title) carried by two or more distinct uris."""
    return key_collisions(extract_catalog_items(pages_table(spark, data_dir)))
