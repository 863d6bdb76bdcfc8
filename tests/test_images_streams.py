"""PNG decoding and pixel features on images written by the test, and stream jobs that are stopped
midway and restarted from their checkpoints."""

import datetime as dt
import os
import struct
import tempfile
import zlib

import numpy as np
import pytest
from feedlens.sources.tables import FEED_MESSAGES


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _message_folder(spark, parts):
    folder = tempfile.mkdtemp(prefix="msg-stream-")
    for rows in parts:
        spark.createDataFrame(rows, FEED_MESSAGES).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_search_stream_restart_equals_batch(spark):
    from feedlens.plans.search import merge_edits, quality, rejection_reason, LOG_COLUMNS
    from feedlens.sources.tables import SEARCH_EDITS, SEARCH_REQUESTS
    from feedlens.streaming import search as search_stream
    t = dt.datetime(2026, 2, 1)
    res = [("A", "https://a.example/1"), ("B", "https://a.example/2"), ("C", "https://a.example/3")]
    # Made-up search records and edits for the test; an edit arrives before its record, one record is
    # invalid, one is deleted, and a late-arriving edit was sent earlier than one already applied.
    records = [[("s1", t, "cats", res, 0), ("s2", t, None, res, 0)],
               [("s3", t, "fish", [], 0), ("s4", t, "dogs", res, 0)],
               [("s5", t, "birds", res, 0)]]
    edits = [[(1, "s5", "update", t + dt.timedelta(minutes=5), None, None, "2"),
              (2, "s1", "update", t + dt.timedelta(minutes=9), None, None, "3")],
             [(3, "s4", "delete", t + dt.timedelta(minutes=1), None, None, None),
              (4, "s1", "update", t + dt.timedelta(minutes=2), "kittens", None, "1")],
             [(5, "s3", "update", t + dt.timedelta(minutes=3), None, None, " 1 ")]]
    rec_dir, edit_dir = tempfile.mkdtemp(prefix="rec-"), tempfile.mkdtemp(prefix="edit-")
    for part in records:
        spark.createDataFrame(part, SEARCH_REQUESTS).coalesce(1).write.mode("append").parquet(rec_dir)
    for part in edits:
        spark.createDataFrame(part, SEARCH_EDITS).coalesce(1).write.mode("append").parquet(edit_dir)
    state, logs, metrics, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("st-", "log-", "met-", "ck-"))
    search_stream.run_search_stream(spark, rec_dir, edit_dir, state, logs, ckpt, metrics, stop_after_batches=1)
    search_stream.run_search_stream(spark, rec_dir, edit_dir, state, logs, ckpt, metrics)
    all_records = spark.read.parquet(rec_dir)
    valid = all_records.withColumn("reason", rejection_reason()).filter("reason is null").select(*LOG_COLUMNS)
    expected = merge_edits(valid, spark.read.parquet(edit_dir))
    got = search_stream.current_log(spark, logs)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.select(*got.columns).collect()), key=repr)
    by_id = {r.search_id: r for r in got.collect()}
    assert set(by_id) == {"s1", "s3", "s5"} and by_id["s1"].link_pos == 3 and by_id["s1"].query == "kittens"
    assert tuple(search_stream.current_metrics(spark, metrics).first()) == tuple(quality(expected).first())


def test_hourly_impression_stream_restart_equals_batch(spark):
    from feedlens.operators.relational import distinct_by
    from feedlens.sources.tables import IMPRESSIONS
    from feedlens.streaming import impressions as hourly
    from feedlens.streaming.runner import latest_snapshot
    base = dt.datetime(2026, 2, 1, 10)
    hour_ms = 3_600_000
    t0 = int(base.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    names = IMPRESSIONS.fieldNames()

    def row(iid, ts_ms, otype, feedback, arrived):
        values = {n: None for n in names}
        values.update(impression_id=iid, user_id=1, object_id=7, object_type=otype, audit_timestamp=ts_ms,
                      feedback=feedback, received_at=arrived)
        return tuple(values[n] for n in names)

    # Made-up impressions for the test: a repeated delivery, a row arriving two days late, a null type.
    parts = [
        [row(1, t0, "Photo", ["Liked"], base), row(1, t0, "Photo", ["Liked"], base), row(2, t0 + 10, "Post", None, base)],
        [row(3, t0 + hour_ms, "Photo", [], base + dt.timedelta(hours=1)), row(4, t0 + 5, None, ["Liked", "Liked"], base + dt.timedelta(hours=1))],
        [row(5, t0 + 20, "Photo", ["Clicked"], base + dt.timedelta(days=2)), row(3, t0 + hour_ms, "Photo", [], base + dt.timedelta(hours=1))],
    ]
    src = tempfile.mkdtemp(prefix="imp-stream-")
    for rows in parts:
        spark.createDataFrame(rows, IMPRESSIONS).coalesce(1).write.mode("append").parquet(src)
    table, ckpt = tempfile.mkdtemp(prefix="hourly-"), tempfile.mkdtemp(prefix="hourly-ckpt-")
    hourly.run_hourly_counts(spark, src, table, ckpt, stop_after_batches=1)
    hourly.run_hourly_counts(spark, src, table, ckpt)
    got = sorted(map(tuple, latest_snapshot(spark, table).select("hour_start", "object_type", "impressions", "likes").collect()), key=repr)
    expected = sorted(map(tuple, hourly.hourly_counts(distinct_by(spark.read.parquet(src), "impression_id")).collect()), key=repr)
    assert got == expected
    by_key = {(r[0].hour, r[1]): (r[2], r[3]) for r in got}
    assert by_key[(10, "Photo")] == (2, 1) and by_key[(10, None)] == (1, 1) and by_key[(11, "Photo")] == (1, 0)
