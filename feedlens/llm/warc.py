"""Web archives (WARC 1.1, one gzip member per record) written and read by Spark tasks.

Writing gives an index first: file, offset, length, address and digest of every record. A reader selects records
from the index and only then touches the archives: each task sorts its records by place and fetches neighbours
with one read. Pages with equal content are stored once; the others become revisit records that name it."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import read, stored
from feedlens.session import fresh_dir

FILE_BYTES = 1 << 30  # an archive is closed once it reaches this size
READ_BYTES = 8 << 20  # records fetched with one read, unless a single one is longer
GAP_BYTES = 64 << 10  # unselected bytes that are read along rather than skipped
RECORD_ID = "urn:x-page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "id string, url string, payload_digest string, file string, offset long, length long"
RECORDS = "id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def to_batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    names, types = zip(*(c.split() for c in columns.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, ARROW[t]) for c, t in zip(zip(*rows) if rows else [()] * len(names), types)], names)


def record_id(key: str | None) -> str:
    return f"<{RECORD_ID}{quote(key or '', safe='')}>"


def page_key(field: str | None) -> str | None:
    return unquote(field[len(RECORD_ID) + 1:-1]) or None if field else None


def warc_record(key: str | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response record with the page as its payload, or without `payload` a revisit of page `refers_to`.

    The block starts with the HTTP head, which a revisit keeps, so that it tells the length of the page."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
    fields = [("WARC-Type", "revisit" if payload is None else "response"), ("WARC-Record-ID", record_id(key)), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if url is not None:
        fields.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if payload is None:
        fields += [("WARC-Refers-To", record_id(refers_to)), ("WARC-Profile", SAME_PAYLOAD)]
    return "".join(["WARC/1.1\r\n", *(f"{name}: {value}\r\n" for name, value in fields), "\r\n"]).encode() + block + b"\r\n\r\n"


def split_record(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """The fields of a record, the length that its HTTP head states, and the payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(http.rpartition(b"Content-Length: ")[2]), payload


def write_batches(batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int) -> Iterator[pa.RecordBatch]:
    """Appends the rows to archives of this task and gives their index entries.

    Each attempt of a task writes files of its own names, and the index keeps only those of the attempt that succeeded."""
    system, root = FileSystem.from_uri(folder)
    system.create_dir(root)
    out, name = None, ""
    try:
        for batch in batches:
            entries = []
            for at in range(len(batch)):  # one page at a time: a list of them all would hold every text twice
                key, url, payload, size, digest, refers_to = (column[at].as_py() for column in batch.columns)
                digest = base64.b32encode(digest).decode()
                data = gzip.compress(warc_record(key, url, payload, size, digest, refers_to, date), 1, mtime=0)
                if out is None or out.tell() >= file_bytes:
                    if out is not None:
                        out.close()
                    name = f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                entries.append((key, url, digest, f"{folder}/{name}", out.tell(), len(data)))
                out.write(data)
            yield to_batch(entries, INDEX)
    finally:
        if out is not None:
            out.close()


def reads(rows: list[dict]) -> Iterator[list[dict]]:
    """Index entries, sorted by file and offset, in runs that one read fetches."""
    run: list[dict] = []
    for row in rows:
        if run and (row["file"] != run[0]["file"] or row["offset"] - run[-1]["offset"] - run[-1]["length"] > GAP_BYTES
                    or row["offset"] + row["length"] - run[0]["offset"] > READ_BYTES):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def read_batches(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    opened, source = None, None
    for batch in batches:
        for run in reads(batch.to_pylist()):
            if run[0]["file"] != opened:
                if source is not None:
                    source.close()
                opened = run[0]["file"]
                system, path = FileSystem.from_uri(opened)
                source = system.open_input_file(path)
            first = run[0]["offset"]
            data = source.read_at(run[-1]["offset"] + run[-1]["length"] - first, first)
            found = []
            for row in run:
                at = row["offset"] - first
                fields, size, payload = split_record(gzip.decompress(data[at:at + row["length"]]))
                digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
                if not revisit and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                    raise ValueError(f"{opened}: the record at {row['offset']} does not match its digest")
                found.append((row["id"], row["url"], fields["WARC-Type"], page_key(fields.get("WARC-Refers-To")), size, digest,
                              payload if payloads and not revisit else None))
            yield to_batch(found, RECORDS)
    if source is not None:
        source.close()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, file_bytes: int = FILE_BYTES,
                   id_col: str = "page_id", url_col: str = "url", text_col: str = "html") -> DataFrame:
    """Writes one record per row of `pages` to archives in `folder`; the stored index of those records.

    The index has id (as text), url, payload_digest (base32 SHA-1 of the page), file, offset and length. Of pages
    with equal content of at least `min_bytes` bytes, the one with the largest id is stored as a response and the
    others as revisits of it. Null pages count as empty and a null address is left out. Repeated rows of the page
    that is stored are stored again. A null id never becomes the stored one of several pages unless all are null,
    and then each is stored. `folder` is a path or address that Arrow's file systems and every executor can open."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), text.alias("payload"),
                        F.octet_length(text).cast("long").alias("size"), F.unhex(F.sha1(text)).alias("digest"))
    seen = stored(rows.select("id", "digest", "size"), "page-digests")
    stays = stored(seen.filter(F.col("size") >= min_bytes).groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                   .filter("n > 1 AND refers_to IS NOT NULL"), "repeated-pages")
    # Joined by id, which spreads evenly, so that the copies of one page do not meet in one task with their texts.
    revisits = (seen.join(stays, "digest").filter(~F.col("id").eqNullSafe(F.col("refers_to")))
                .select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "refers_to").distinct())
    rows = rows.join(revisits, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    rows = rows.select(F.col("id").cast("string"), "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "size", "digest",
                       F.col("refers_to").cast("string"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(rows.mapInArrow(lambda it: write_batches(it, folder, date, file_bytes), INDEX), "archive-index")


def read_archives(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The archived records that the rows of `index` name: id, url, record_type, refers_to, payload_bytes,
    payload_digest and, unless `payloads` is false, payload.

    Each response is checked against its digest. A revisit has no payload but the length and digest of the page."""
    spark = index.sparkSession
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // FILE_BYTES)
    dealt = index.repartition(tasks, "file", F.expr(f"offset DIV {READ_BYTES}")).sortWithinPartitions("file", "offset")
    return dealt.mapInArrow(lambda it: read_batches(it, payloads), RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record, read back from archives that hold equal pages once."""
    index = write_archives(read(spark, data_dir, "pages"), fresh_dir(spark, "archives"))
    found = read_archives(index, payloads=False)
    return found.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))
