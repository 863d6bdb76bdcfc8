"""Keep the catalog current while stored pages arrive as a stream.

Each micro-batch parses only its own pages (listing cards, detail descriptions, outside-site texts) and
appends the small extracted rows to state tables under its batch id; no HTML is kept. It then finds
the catalog keys its pages can change: titles listed in the batch, items whose detail page arrived, and
partners whose outside site arrived. Only those keys are recomputed, from all extracted rows stored for
them, with the same functions as the batch refresh, and they replace their rows of the catalog. After the
last page the catalog therefore equals the batch catalog exactly: a detail page arriving after its listing
updates the item then, and failed fetches never enter the state. State and catalog are split by a hash of
the key they are looked up by, and a batch reads and writes only the parts that hold its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import content_key
from feedlens.plans.catalog import (CATALOG_COLUMNS, CATALOG_SCHEMA, assemble_content, body_texts, detail_rows,
                                    items_from_cards, latest_per_url, listing_cards, upsert)
from feedlens.sources.tables import CATALOG_PAGES
from feedlens.streaming.keyed import PARTS, BatchState, read_keyed, replace_keys
from feedlens.streaming.runner import file_stream, run_batches


def refresh_batch(spark: SparkSession, pages: DataFrame, batch_id: int, state_dir: str, catalog_root: str,
                  parts: int = PARTS) -> None:
    pages = pages.persist()
    state = BatchState(spark, state_dir, batch_id, parts)
    cards = state.append("cards", listing_cards(pages).withColumn("id", content_key("title")), "id")
    details = state.append("details", detail_rows(pages), "url")
    externals = state.append("externals", body_texts(pages), "url")
    pages.unpersist()
    # Which titles list an address, and which detail pages link to an outside site.
    state.append("titles", cards.select("uri", "id").distinct(), "uri")
    state.append("sites", details.select("site", "url").filter(F.col("site").isNotNull()), "site")

    # Uris whose content can change: listed or detailed in this batch, or linking to an outside site
    # fetched in this batch.
    sites = state.keys(externals.select(F.col("url").alias("site")))
    uris = state.keys(cards.select("uri").unionByName(details.select(F.col("url").alias("uri")))
                      .unionByName(state.find("sites", sites).select(F.col("url").alias("uri"))))
    ids = state.keys(state.find("titles", uris).select("id"))
    cards = state.find("cards", ids).drop("id")
    urls = state.keys(cards.select(F.col("uri").alias("url")))
    details = latest_per_url(state.find("details", urls), ["partners", "offers", "impressions", "coupons", "site"])
    linked = state.keys(details.select(F.col("site").alias("url")).where(F.col("url").isNotNull()))
    externals = latest_per_url(state.find("externals", linked), ["body"])
    fresh = upsert(None, assemble_content(items_from_cards(cards), details, externals))
    replace_keys(fresh.select(*CATALOG_SCHEMA.fieldNames()), ids, catalog_root, batch_id)


def run_catalog_stream(spark: SparkSession, source_dir: str | DataFrame, state_dir: str, catalog_root: str,
                       checkpoint_dir: str, max_files_per_trigger: int = 1,
                       stop_after_batches: int | None = None, parts: int = PARTS) -> None:
    """Stream the page folder (in fetch order) into the catalog until all files are processed.

    `parts` is how many parts state and catalog are split into; it must stay the same when the stream is resumed."""
    stream = file_stream(spark, source_dir, CATALOG_PAGES, max_files_per_trigger)
    run_batches(stream, lambda b, i: refresh_batch(spark, b, i, state_dir, catalog_root, parts), checkpoint_dir,
                stop_after_batches)


def current_catalog(spark: SparkSession, catalog_root: str) -> DataFrame:
    return read_keyed(spark, catalog_root, CATALOG_SCHEMA).select(*CATALOG_COLUMNS)

