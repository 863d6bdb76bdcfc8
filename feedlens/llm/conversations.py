"""The prefix trie of conversations: which of them begin with the same turns, and what sharing those would save.

Conversations with neighbouring ids form a shard. For each position and turn, a shard has the bitset of its
conversations with that turn there. Going depth first, a node's members are its parent's bitset cut with such a
bitset, which gives its children, its size and the conversations that end at it. Equal nodes of several shards are
then matched by a digest of their turns, so that a very common beginning is counted per shard before it is shuffled."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import stored

SHARD_BITS = 10  # a shard covers this many low bits of the ids
BATCH = 10_000
LOCAL = ("shard long, place long, depth long, node binary, first long, size long, n_convs long, inner boolean, ends array<long>")
COUNTED = ("conv_id long, depth long, parent_conv_id long, shard long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<long>")
ARROW = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64()), "string": pa.string()}


def in_batches(rows: Iterator[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    names, types = zip(*(c.split() for c in columns.split(", ")))
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, ARROW[t]) for c, t in zip(zip(*held), types)], names)

    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield batch()
            held = []
    if held:
        yield batch()


def turn_digest(role: Column, text: Column) -> Column:
    """128 bits that tell turns apart; the role's length keeps role and text from running into each other."""
    turn = F.concat(F.length(role).cast("string"), F.lit(" "), role, text)
    return F.unhex(F.substring(F.sha2(turn, 256), 1, 32))


def shard_nodes(shard: int, ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """The nodes of one shard, parents before their children and subtrees in one piece."""
    at: dict[tuple[int, bytes], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for i, own in enumerate(turns):
        for depth, (turn, _) in enumerate(own):
            at[depth, turn] |= 1 << i
        ending[len(own)] |= 1 << i
    waiting = [(0, b"", 0, (1 << len(ids)) - 1)]
    place = 0
    while waiting:
        depth, node, size, members = waiting.pop()
        over = members & ending.get(depth, 0)
        rest = members ^ over
        ends = []
        while over:
            ends.append(ids[(over & -over).bit_length() - 1])
            over &= over - 1
        first = ids[(members & -members).bit_length() - 1]
        yield shard, place, depth, node, first, size, members.bit_count(), rest != 0, ends
        place += 1
        while rest:
            turn, length = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & at[depth, turn]
            waiting.append((depth + 1, hashlib.blake2b(node + turn, digest_size=16).digest(), length, child))
            rest ^= child


def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each shard, from turns sorted by shard, conversation and position."""
    def nodes() -> Iterator[tuple]:
        current, ids, turns = None, [], []
        for batch in batches:
            for shard, conv, turn, size in zip(*(batch[c].to_pylist() for c in ("shard", "conv", "digest", "size"))):
                if shard != current:
                    if ids:
                        yield from shard_nodes(current, ids, turns)
                    current, ids, turns = shard, [], []
                if not ids or ids[-1] != conv:
                    ids.append(conv)
                    turns.append([])
                if turn is not None:
                    turns[-1].append((turn, size))
        if ids:
            yield from shard_nodes(current, ids, turns)

    return in_batches(nodes(), LOCAL)


def sum_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each shard adds to its nodes' totals, from nodes sorted by shard and place.

    `whole_first` and `whole_inner` describe a node over all shards. The shard that holds a node's first
    conversation counts the node itself; every shard counts its own conversations."""
    def nodes() -> Iterator[tuple]:
        path: list[list] = []

        def close() -> tuple:
            first, depth, shard, own, members, ends, children, leaves, saved = path.pop()
            if path:
                path[-1][6] += own
                path[-1][7] += leaves
                path[-1][8] += saved
            return first, depth, path[-1][0] if path else None, shard, members, children, leaves, saved, ends

        columns = ("shard", "depth", "first", "whole_first", "whole_inner", "size", "n_convs", "ends")
        for batch in batches:
            for shard, depth, first, whole, inner, size, members, ends in zip(*(batch[c].to_pylist() for c in columns)):
                while len(path) > depth:
                    yield close()
                own = first == whole
                path.append([whole, depth, shard, own, members, ends, 0, int(own and not inner), (members - own) * size])
        while path:
            yield close()

    return in_batches(nodes(), COUNTED)


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The trie of the conversations in `turns` as two tables, keyed by conv_id and depth.

    Nodes: every distinct sequence of first turns (role and text), from the root of depth 0. conv_id is the
    smallest conversation that begins so and parent_conv_id that of the node above. n_convs conversations begin so,
    n_children nodes lie directly below, n_leaves nodes of the subtree have none below, and saved_tokens adds up over
    the subtree what storing each node's last text once would save, in characters.

    Ends: the ids of the conversations that end at a node, in lists that are ascending by shard and inside.

    Turns are taken by `turn_col`, nulls first; those with equal numbers follow in a fixed order. Null roles and texts
    are empty, turns without a conversation id are left out, and repeated rows are turns of their own. `members` may
    name conversations that have no turns. A task holds the digests of the turns of one shard, never their texts."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"), turn_digest(role, text).alias("digest"),
                        F.length(text).cast("long").alias("size"))
    if members is not None:
        rows = rows.union(members.select(F.col(id_col).cast("long"), F.lit(None), F.lit(None), F.lit(None)))
    rows = rows.filter("conv IS NOT NULL").withColumn("shard", F.shiftright("conv", SHARD_BITS))
    rows = rows.repartition("shard").sortWithinPartitions("shard", "conv", F.asc_nulls_first("turn"), "digest")
    local = stored(rows.select("shard", "conv", "digest", "size").mapInArrow(build_shards, LOCAL), "shard-nodes")
    shared = (local.groupBy("node").agg(F.min("first").alias("_first"), F.bool_or("inner").alias("_inner"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").drop("n"))
    whole = local.join(stored(shared, "shared-nodes"), "node", "left")
    whole = whole.withColumns({"whole_first": F.coalesce("_first", "first"), "whole_inner": F.coalesce("_inner", "inner")}).drop("node", "_first", "_inner")
    counted = stored(whole.repartition("shard").sortWithinPartitions("shard", "place").mapInArrow(sum_subtrees, COUNTED), "counted-nodes")
    sums = (F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))
    nodes = counted.groupBy("conv_id", "depth").agg(F.max("parent_conv_id").alias("parent_conv_id"), *sums)
    return nodes, counted.filter("size(ends) > 0").select("conv_id", "depth", "shard", "ends")


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        current, digest = None, hashlib.sha256()
        for batch in batches:
            for conv, depth, ends in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "ends"))):
                if current != (conv, depth):
                    if current:
                        yield *current, digest.hexdigest()
                    current, digest = (conv, depth), hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(",".join(map(str, ends)).encode())
        if current:
            yield *current, digest.hexdigest()

    return in_batches(digests(), "conv_id long, depth long, ends_sha256 string")


def end_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): a SHA-256 of each node's ended conversations, ascending and joined by commas.

    The ids pass through the digest one list at a time, however many conversations end at a node."""
    dealt = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "shard")
    return dealt.mapInArrow(digest_ends, "conv_id long, depth long, ends_sha256 string")


def shared_beginnings(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Every node of the trie with its counts and the digest of the conversations that end at it."""
    nodes, ends = prefix_trie(turns, members)
    return nodes.join(end_digests(ends), ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
