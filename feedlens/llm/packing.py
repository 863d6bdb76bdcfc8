"""Packing documents into training sequences without padding and without mixing documents.

A document's tokens are cut into pieces whose lengths are powers of two: as many of the longest as fit, then the
binary parts of the rest. Each piece is a sequence of its own. Sequences of one length form a bucket, from which
training draws its batches, so nothing is padded and attention never crosses documents."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import read
from feedlens.session import fresh_dir

END_ID = 0  # follows each document
# How byte-level vocabularies of this family split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as SPLIT has it: Python's \s also takes four control characters. Its look-ahead fails on runs of a million.
LONG_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}")


def tokenizer_text(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """The vocabulary file as text, so that tasks need no copy of the file. `folder` defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="ascii")


def encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """Turns a text into its token ids. Names of special tokens in a text are ordinary text to it."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, vocabulary.splitlines())}
    words, space = (tiktoken.Encoding("byte_bpe", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (SPLIT, r"\s+"))

    def encode(text: str) -> np.ndarray:
        ids, done = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last one belongs to what follows
            ids += [words.encode_to_numpy(text[done:run.start()], disallowed_special=()), space.encode_to_numpy(text[run.start():end], disallowed_special=())]
            done = end
        return np.concatenate([*ids, words.encode_to_numpy(text[done:], disallowed_special=())])

    return encode


def piece_lengths(tokens: int, longest: int) -> list[int]:
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_batches(batches: Iterator[pa.RecordBatch], vocabulary: str, longest: int) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(vocabulary), np.array([END_ID], "<u4").tobytes()
    for batch in batches:
        for at in range(0, len(batch), 256):
            some = batch.slice(at, 256)
            rows, starts, totals, tokens = [], [], [], []
            for row, text in enumerate(some["text"].to_pylist()):
                ids = encode(text or "").astype("<u4").tobytes() + end
                start = 0
                for length in piece_lengths(len(ids) // 4, longest):
                    rows.append(row)
                    starts.append(start)
                    totals.append(len(ids) // 4)
                    tokens.append(ids[4 * start:4 * (start + length)])
                    start += length
            lengths = [len(t) // 4 for t in tokens]
            yield pa.RecordBatch.from_arrays(
                [some["id"].take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in (starts, lengths, totals)), pa.array(tokens, pa.binary())],
                ["id", "start", "length", "doc_tokens", "tokens"])


def pack(docs: DataFrame, vocabulary: str, longest: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per sequence: id, start (the document's tokens before it), length, doc_tokens, tokens and sequence_id.

    `tokens` holds little-endian unsigned 32-bit ids; `longest` is a power of two. Null and empty texts give one
    sequence with the end id alone. Rows that share an id are packed one by one. Tasks number their sequences
    apart from each other, so write the result before using sequence_id as a key."""
    if longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    kind = dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    packed = rows.mapInArrow(lambda it: pack_batches(it, vocabulary, longest), f"id {kind}, start long, length long, doc_tokens long, tokens binary")
    return packed.withColumnRenamed("id", id_col).withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(packed: DataFrame, path: str) -> None:
    """Writes packed sequences to one folder per length, from which batches of equal length are read."""
    packed.write.partitionBy("length").parquet(path)


def bucketed(packed: DataFrame) -> DataFrame:
    """`packed` written to a new folder by `write_buckets` and read back."""
    path = fresh_dir(packed.sparkSession, "sequence-buckets")
    write_buckets(packed, path)
    return packed.sparkSession.read.schema(packed.schema).parquet(path).select(packed.columns)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its tokens."""
    packed = pack(read(spark, data_dir), tokenizer_text())
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))
