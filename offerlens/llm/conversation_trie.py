"""The prefix trie of a collection of conversations: which of them begin alike, and for how long.

1. Conversations are dealt to *shards* of limited size. A shard keeps, for every (position, turn), the set
   of its conversations that have that turn there, as a bitmap. The trie is walked depth first: a node's
   children are its own bitmap cut with those of the next position's turns.
2. Nodes of all shards meet by a digest of their turns, one row per shard, however many conversations
   share them. That gives each node's size and its smallest conversation, whose shard *owns* the node.
3. Back in the shards, sums over subtrees run from the leaves up, each node counted by its owner only. As
   a shard has all ancestors of its nodes, the sums of all shards add up to those of the whole trie.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.storage import written

SHARD = 4096               # conversations in one shard
SHARD_TURNS = 1 << 16      # a shard is closed earlier when its conversations have so many turns
BLOCK = 1 << 16            # range of ids sorted together when the ends of a node are listed

NODE = ("shard long, place int, above int, key binary, depth int, first long, n_convs long, words long, "
        "inner boolean, ends array<long>")
_NODE_TYPES = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.int64(),
               pa.bool_(), pa.list_(pa.int64())]


def whole_conversations(rows: DataFrame) -> DataFrame:
    """``conv_id, turns`` from one row per turn (``conv_id, turn, role, text``).

    Turns are in the order of ``turn``, null first, then of role and text. A null role or text is empty.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(
        F.coalesce(t.role, F.lit("")).alias("role"), F.coalesce(t.text, F.lit("")).alias("text"))).alias("turns"))


def _members(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def shard_nodes(conversations: list[tuple[int, list[tuple[str, str]]]]) -> Iterator[tuple]:
    """The trie of some conversations, ``(id, turns)``, parents first: rows of `NODE` without ``shard``."""
    conversations = sorted(conversations, key=lambda c: c[0])
    having: dict[tuple, int] = defaultdict(int)          # (position, turn) -> conversations
    ending: dict[int, int] = defaultdict(int)            # number of turns -> conversations
    for number, (_, turns) in enumerate(conversations):
        bit = 1 << number
        ending[len(turns)] |= bit
        for position, turn in enumerate(turns):
            having[position, turn] |= bit
    place = 0
    waiting = [((1 << len(conversations)) - 1, 0, -1, b"", ("", ""))] if conversations else []
    while waiting:
        bits, depth, above, path, turn = waiting.pop()
        role, text = (part.encode() for part in turn)
        key = blake2b(path + b"%d:" % len(role) + role + text, digest_size=16).digest()
        ends = bits & ending[depth]
        longer = bits ^ ends
        first = conversations[(bits & -bits).bit_length() - 1][0]
        yield (place, above, key, depth, first, bits.bit_count(), len(text.split()), longer > 0,
               [conversations[i][0] for i in _members(ends)])
        while longer:
            turn = conversations[(longer & -longer).bit_length() - 1][1][depth]
            child = longer & having[depth, turn]
            waiting.append((child, depth + 1, place, key, turn))
            longer ^= child
        place += 1


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32

    def batch_of(conversations: list) -> pa.RecordBatch:
        columns = zip(*((shard, *node) for node in shard_nodes(conversations)), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, _NODE_TYPES, strict=True)],
                                          [field.split()[0] for field in NODE.split(", ")])

    waiting, n_turns = [], 0
    for batch in batches:
        for number, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            waiting.append((number, [(turn["role"], turn["text"]) for turn in turns]))
            n_turns += len(turns)
            if len(waiting) >= SHARD or n_turns >= SHARD_TURNS:
                yield batch_of(waiting)
                waiting, n_turns, shard = [], 0, shard + 1
    if waiting:
        yield batch_of(waiting)


SUMS = ("key binary, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long")


def _subtree_sums(table: pa.Table) -> pa.Table:
    """A shard's part of the sums over each node's subtree."""
    table = table.sort_by("place")
    above, conv, convs, words, own, leaf = (table.column(name).to_pylist() for name in (
        "above", "conv_id", "all_convs", "words", "own", "leaf"))
    children, leaves = [0] * len(above), [int(a and b) for a, b in zip(own, leaf, strict=True)]
    saved = [(n - 1) * w if mine else 0 for n, w, mine in zip(convs, words, own, strict=True)]
    for i in range(len(above) - 1, 0, -1):
        parent = above[i]
        children[parent] += own[i]
        leaves[parent] += leaves[i]
        saved[parent] += saved[i]
    parents = [None if parent < 0 else conv[parent] for parent in above]
    return pa.table({"key": table.column("key"), "depth": table.column("depth"), "conv_id": table.column("conv_id"),
                     "parent_conv_id": pa.array(parents, pa.int64()), "n_convs": table.column("all_convs"),
                     "n_children": pa.array(children, pa.int64()), "n_leaves": pa.array(leaves, pa.int64()),
                     "saved_tokens": pa.array(saved, pa.int64())})


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end at each node.

    ``conversations`` has ``conv_id, turns`` (see `whole_conversations`); ids are unique and not null, and
    a conversation may have no turns. Further columns are ignored. A node stands for the first ``depth``
    turns of its ``n_convs`` members; the root has depth 0. Without conversations there is no node.

    Nodes: ``key`` (a digest of the turns), ``depth``, ``conv_id`` (the smallest member), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the subtree) and ``saved_tokens``
    (words in the subtree's turns that need not be read again when each node is read once). Ends: ``key,
    block, conv_ids``, the ids in order within blocks of `BLOCK` ids.
    """
    nodes = written(conversations.select("conv_id", "turns").mapInArrow(_tries, NODE), "shard-tries")
    whole = nodes.groupBy("key").agg(
        F.min(F.struct("first", "shard")).alias("owner"), F.sum("n_convs").alias("all_convs"), F.max("inner").alias("any_inner"))
    informed = nodes.drop("ends", "inner", "n_convs", "first").join(whole, "key").select(
        "shard", "place", "above", "key", "depth", "words", "all_convs", F.col("owner.first").alias("conv_id"),
        (F.col("owner.shard") == F.col("shard")).alias("own"), (~F.col("any_inner")).alias("leaf"))
    sums = informed.groupBy("shard").applyInArrow(_subtree_sums, SUMS)
    same, added = ("depth", "conv_id", "parent_conv_id", "n_convs"), ("n_children", "n_leaves", "saved_tokens")
    trie = sums.groupBy("key").agg(*(F.max(c).alias(c) for c in same), *(F.sum(c).alias(c) for c in added))
    ends = nodes.select("key", F.explode("ends").alias("conv_id")).groupBy(
        "key", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
    return trie, ends


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each key's ids, comma-joined; rows of a key follow each other in order."""
    current, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if key != current:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = key, sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ids)).encode())
        yield _digest_rows(done)
    if current is not None:
        yield _digest_rows([(current, digest.hexdigest())])


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[0] for row in rows], pa.binary()),
                                       pa.array([row[1] for row in rows], pa.string())], ["key", "ends_sha256"])


def trie_report(conversations: DataFrame) -> DataFrame:
    """All nodes of the prefix trie, with a digest of the conversations that end at each."""
    trie, ends = prefix_trie(conversations)
    digests = ends.repartition("key").sortWithinPartitions("key", "block").select("key", "conv_ids").mapInArrow(
        _digests, "key binary, ends_sha256 string")
    return trie.join(digests, "key", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
