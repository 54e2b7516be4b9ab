"""The trie of conversation beginnings: which conversations share their first turns, and what that saves.

Conversations are sorted by their turns and cut into range shards. A shard numbers its distinct turns and lays
them out as matrices with one conversation a row, padded with 0. Where a row differs from the one above it, in
this column or an earlier one, a node of the trie starts; everything that is told of a node is a sum or minimum
over its rows. Only nodes at the edges of a shard can go on in the next one. Their parts are added up, less what
both shards counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.tables import stored
from pitchlake.operators.enrich import broadcast_if_small

SHARD_TURNS = 1_000_000  # about as many turns go to one shard
FIRST_COLUMNS = 8  # width of a shard's first matrix; later ones, for longer conversations, double the columns reached

_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
         " ends_sha256 string, key binary, parent_key binary, shard long, first boolean, last boolean, last_depth long,"
         " words long, ends string")
_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
_SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in (column.split() for column in _NODE.split(", "))])
_RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def keyed_turns(turns: DataFrame) -> DataFrame:
    """Turns (``conv_id, turn, role, text``) as ``conv_id, position, high, low, words``.

    Positions count from 1 in the order of ``turn``, NULL first; turns of one number are ordered by role and
    text. Turns with equal role and text have equal 128-bit keys ``high, low``; a NULL role or text is the same as an
    empty one. Rows without a ``conv_id`` are left out.
    """
    said = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return (turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *said)
            .select("conv_id", F.row_number().over(order).alias("position"), F.xxhash64("role", "text").alias("high"),
                    F.xxhash64(F.lit(1), "role", "text").alias("low"),
                    F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")))


def _bands(longest: int) -> Iterator[tuple[int, int]]:
    """First and last column of every matrix."""
    first, last = 0, FIRST_COLUMNS
    while first < longest:
        yield first, min(last, longest)
        first, last = last, 2 * last


class _Shard:
    """Conversations of one shard, in order: where each one's turns start, how many they are, and what each turn is."""

    def __init__(self, rows: pa.Table):
        rows = rows.combine_chunks()
        turns, self.conv = rows.column("turns").chunk(0), rows.column("conv_id").to_numpy()
        flat = turns.flatten()
        self.high, self.low, self.words = (flat.field(k).to_numpy(zero_copy_only=False) for k in range(3))
        self.length = np.diff(turns.offsets.to_numpy().astype(np.int64))
        self.start = np.append(0, np.cumsum(self.length))[:-1]
        order = np.lexsort((self.low, self.high))
        new = np.append(True, (np.diff(self.high[order]) != 0) | (np.diff(self.low[order]) != 0))[: len(order)]
        self.turn = np.empty(len(order), np.int64)  # numbers from 1, in the order of the keys
        self.turn[order] = np.cumsum(new)
        self._sort()

    def matrix(self, rows: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Turn numbers in the columns ``first`` to ``last`` of some rows, 0 after a conversation's end, and their places."""
        place = self.start[rows, None] + np.arange(first, last)
        inside = place < (self.start + self.length)[rows, None]
        return np.where(inside, self.turn[np.where(inside, place, 0)], 0), np.where(inside, place, -1)

    def _sort(self) -> None:
        """Sort by turns, then by id. The last columns come first and leave one rank per row to those before."""
        rank = np.zeros(len(self.conv), np.int64)
        for first, last in reversed(list(_bands(self.length.max()))):
            rows = np.flatnonzero(self.length > first)
            columns = np.column_stack([self.matrix(rows, first, last)[0], rank[rows]])
            order = np.lexsort(columns.T[::-1])
            changed = np.append(True, (columns[order[1:]] != columns[order[:-1]]).any(axis=1))
            rank[rows[order]] = np.cumsum(changed)
        order = np.lexsort((self.conv, rank))
        self.conv, self.start, self.length = self.conv[order], self.start[order], self.length[order]

    def starts(self) -> np.ndarray:
        """Per turn, whether a node starts there: it or a turn before it differs from the conversation above."""
        found = np.zeros(len(self.turn), bool)
        above = np.zeros(len(self.conv), np.int64)
        for first, last in _bands(self.length.max()):
            rows = np.flatnonzero(self.length > first)
            turns, place = self.matrix(rows, first, last)
            changed = np.ones(turns.shape, bool)
            changed[1:] = turns[1:] != turns[:-1]
            changed[1:, 0] |= np.diff(above[rows]) != 0
            changed = np.logical_or.accumulate(changed, axis=1)
            found[place[place >= 0]] = changed[place >= 0]
            above[rows] = np.cumsum(changed[:, -1])
        return found

    def keys(self, row: int) -> list[bytes]:
        """A key for the beginning of every length of one conversation."""
        a, b = self.start[row], self.start[row] + self.length[row]
        state, keys = hashlib.blake2b(digest_size=16), []
        keys.append(state.digest())
        for turn in np.column_stack([self.high[a:b], self.low[a:b]]):
            state.update(turn.tobytes())
            keys.append(state.digest())
        return keys


def _shard_nodes(rows: pa.Table, number: int) -> Iterator[pa.RecordBatch]:
    """All nodes of a shard, depth by depth; those that hold its first or last row with a key."""
    shard = _Shard(rows)
    conv, start, length, n = shard.conv, shard.start, shard.length, len(shard.conv)
    new = shard.starts()
    end = start + length
    shared_words = np.append(0, np.cumsum(np.where(new, 0, shard.words)))
    # A row is the last of a leaf unless the next one goes on from all its turns.
    same = (length[1:] >= length[:-1]) & ((length[:-1] == 0) | ~np.append(new, False)[np.minimum(start[1:] + length[:-1] - 1, len(new))])
    leaf = np.append(~same, True)
    keys = {0: shard.keys(0), n - 1: shard.keys(n - 1)}
    nothing = hashlib.sha256().hexdigest()
    above, above_key = np.zeros(n, np.int64), np.full(n, None, object)
    for depth in range(int(length.max()) + 1):
        rows = np.flatnonzero(length >= depth)
        first = np.flatnonzero(new[start[rows] + depth - 1]) if depth else np.zeros(1, np.int64)
        size = np.diff(np.append(first, len(rows)))
        place = start[rows] + depth
        goes_on = place < end[rows]
        children = goes_on & np.append(new, False)[np.where(goes_on, place, len(new))]
        ids = np.minimum.reduceat(conv[rows], first)
        n_ends = np.add.reduceat(~goes_on, first, dtype=np.int64)
        ends = [",".join(map(str, conv[rows[a : a + k]].tolist())) if k else "" for a, k in zip(first.tolist(), n_ends.tolist())]
        begins, closes = (np.zeros(len(first), bool) for _ in range(2))
        begins[0], closes[-1] = rows[0] == 0, rows[-1] == n - 1
        key = np.full(len(first), None, object)
        if closes[-1]:
            key[-1] = keys[n - 1][depth]
        if begins[0]:
            key[0] = keys[0][depth]
        edge = begins | closes
        words = shard.words[start[rows[first]] + depth - 1] if depth else np.zeros(1, np.int64)
        parent_key = pa.array(above_key[rows[first]], pa.binary())
        known = parent_key.is_null().to_numpy(zero_copy_only=False) & (depth > 0)
        columns = [
            ids, np.full(len(first), depth), pa.array(above[rows[first]], mask=~known),
            size, np.add.reduceat(children, first, dtype=np.int64), np.add.reduceat(leaf[rows], first, dtype=np.int64),
            np.add.reduceat(shared_words[end[rows]] - shared_words[start[rows] + max(depth - 1, 0)], first),
            [None if e else hashlib.sha256(t.encode()).hexdigest() if t else nothing for e, t in zip(edge, ends)],
            key, parent_key, np.full(len(first), number), begins, closes,
            np.full(len(first), length[-1]), words, [t if e else None for e, t in zip(edge, ends)]]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)
        node = np.repeat(np.arange(len(first)), size)
        above[rows], above_key[rows] = ids[node], key[node]


def _joined_digests(pieces: DataFrame) -> DataFrame:
    """``key, ends_sha256``: the digest of every node's pieces of text, in order of their shards and joined by commas.

    The pieces stream through one task per node, which keeps nothing but the state of the digest.
    """

    def digests(batches):
        current, state = None, None
        for batch in batches:
            done = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if key != current:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = key, hashlib.sha256(text.encode())
                else:
                    state.update(b"," + text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["key", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([state.hexdigest()])], ["key", "ends_sha256"])

    return (pieces.select("key", "shard", "ends").where("ends <> ''").repartition("key").sortWithinPartitions("key", "shard")
            .mapInArrow(digests, "key binary, ends_sha256 string"))


def _merged_edges(edges: DataFrame) -> DataFrame:
    """One row per node that lies at the edge of a shard, from its parts in all shards."""
    previous = (edges.where("depth = 0").select("shard", F.lag("shard").over(Window.orderBy("shard")).alias("previous")))  # a row per shard
    ending = edges.where("last").select(F.col("shard").alias("previous"), "key", "last_depth")
    shared = edges.where("first").join(previous, "shard").select("shard", "previous", "key", "depth", "words").join(ending, ["previous", "key"])
    # The first conversation of a shard starts no node that the last one before it already has.
    pair = Window.partitionBy("shard")
    common = F.max("depth").over(pair)
    twice = shared.select(
        "key", (-(F.col("depth") < common).cast("long")).alias("n_children"), (-(F.col("last_depth") == common).cast("long")).alias("n_leaves"),
        F.sum("words").over(pair.orderBy(F.desc("depth"))).alias("saved_tokens"))
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    return (edges.select("key", "depth", "parent_key", "conv_id", *sums).unionByName(twice, allowMissingColumns=True).groupBy("key")
            .agg(F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
                 *[F.sum(c).alias(c) for c in sums])
            .join(_joined_digests(edges), "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of conversations given as :func:`keyed_turns`: one row per distinct beginning.

    A node at ``depth`` d stands for the conversations that begin with the same d turns; the root has depth 0 and holds
    all. Columns: ``conv_id``, the node's smallest conversation; ``parent_conv_id``, that of the node one turn shorter;
    ``n_convs``; ``n_children``; ``n_leaves``, nodes below or equal to it without children; ``saved_tokens``, the words that need not be
    processed again from this node on because an earlier conversation had the same beginning; ``ends_sha256``, a digest of
    the comma-joined ids of the conversations that end here.

    ``conversations`` (``conv_id``) may name ones without any turn, which end at the root. The turns of one
    conversation are held in one row. No conversation, no row.
    """
    turn = F.struct("position", "high", "low", "words")
    paths = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["high"].alias("high"), t["low"].alias("low"), t["words"].alias("words"))).alias("turns"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        none = F.array().cast(paths.schema["turns"].dataType)
        paths = ids.join(paths, "conv_id", "left").withColumn("turns", F.coalesce("turns", none))
    paths = stored(paths, "conversation-turns")
    size = paths.agg(F.coalesce(F.sum(F.size("turns") + 1), F.lit(0))).first()[0]
    shards = max(paths.sparkSession.sparkContext.defaultParallelism, size // SHARD_TURNS + 1)

    def nodes(batches):
        from pyspark import TaskContext

        batches = [b for b in batches if len(b)]
        if batches:
            yield from _shard_nodes(pa.Table.from_batches(batches), TaskContext.get().partitionId())

    order = F.transform("turns", lambda t: F.struct(t["high"], t["low"]))
    found = stored(paths.repartitionByRange(shards, order, "conv_id").mapInArrow(nodes, _NODE), "conversation-nodes")
    edges = stored(_merged_edges(found.where("key is not null")), "conversation-edges")
    parents = broadcast_if_small(edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")))
    inner = found.where("key is null")
    below = inner.where("parent_key is not null").drop("parent_conv_id").join(parents, "parent_key", "left")
    return (inner.where("parent_key is null").select(*_RESULT).union(below.select(*_RESULT))
            .union(edges.join(parents, "parent_key", "left").select(*_RESULT)))
