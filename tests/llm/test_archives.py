"""Web archives against a plain reading of the pages that went into them. All pages are made up for the tests."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedlens.llm import warc
from feedlens.session import fresh_dir

PAGES = [(1, "http://a/", "<p>same</p>"), (2, "http://b/\r\nX-Other: 1", "<p>same</p>"), (3, None, "WARC/1.1\r\n\r\nContent-Length: 7\r\n\r\n"),
         (4, "http://ä/", None), (5, "http://c/", ""), (6, "http://d/", "ß" * 300_000), (7, "http://e/", "<p>same</p>"), (7, "http://e/", "<p>same</p>"),
         (None, "http://f/", "<p>same</p>"), (None, "http://g/", "no id"), (8, "http://h/", "short"), (9, "http://i/", "short")]
COLUMNS = "page_id long, url string, html string, digest string, refers_to string, payload long"


def table(spark, pages=PAGES):
    """Pages with further columns named like those the operator uses inside."""
    return spark.createDataFrame([(*p, "own", "own", 1) for p in pages], COLUMNS)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("min_bytes", [0, 8])
def test_archives_give_back_every_page(spark, min_bytes):
    index = warc.write_archives(table(spark), fresh_dir(spark, "archives"), min_bytes=min_bytes, file_bytes=400)
    found = warc.read_archives(index).collect()
    expected = []
    for key, url, html in PAGES:
        content = (html or "").encode()
        largest = max((k for k, _, h in PAGES if (h or "") == (html or "") and k is not None), default=None)
        revisit = len(content) >= min_bytes and largest != key and largest is not None
        expected.append((str(key), url or "", "revisit" if revisit else "response", str(largest) if revisit else None, len(content), digest(html),
                         None if revisit else content))
    got = [(str(r.id), r.url or "", r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload)) for r in found]
    assert sorted(got, key=repr) == sorted(((*e[:6], e[6] or (None if e[6] is None else b"")) for e in expected), key=repr)


def test_selected_records_are_read_alone(spark):
    index = warc.write_archives(table(spark), fresh_dir(spark, "archives"))
    found = warc.read_archives(index.filter(F.col("id").isin("3", "6"))).collect()
    assert {r.id: bytes(r.payload).decode() for r in found} == {"3": PAGES[2][2], "6": PAGES[5][2]}
    assert warc.read_archives(index, payloads=False).filter("payload IS NOT NULL").isEmpty()


def test_an_archive_is_a_plain_sequence_of_records(spark):
    index = warc.write_archives(table(spark).coalesce(1), fresh_dir(spark, "archives"))
    for (name,) in index.select("file").distinct().collect():
        data = gzip.decompress(Path(name.removeprefix("file:")).read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\n") and b"X-Other" not in head.replace(b"%0D%0AX-Other", b"")
            size = int(head.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0])
            assert rest[size:size + 4] == b"\r\n\r\n"
            data = rest[size + 4:]


def test_changed_archives_are_refused_and_empty_tables_are_empty(spark):
    index = warc.write_archives(table(spark, [(1, "http://a/", "text")]), fresh_dir(spark, "archives"))
    path = Path(index.first()["file"].removeprefix("file:"))
    path.write_bytes(gzip.compress(gzip.decompress(path.read_bytes()).replace(b"text\r\n", b"tixt\r\n"), 1, mtime=0))
    index = index.withColumn("length", F.lit(path.stat().st_size))
    with pytest.raises(Exception, match="does not match its digest"):
        warc.read_archives(index).collect()
    empty = warc.write_archives(table(spark).limit(0), fresh_dir(spark, "archives"))
    assert warc.read_archives(empty).isEmpty()
