"""The trie of conversation openings: which conversations start alike, and what sharing would save.

Turns become 128-bit numbers before anything is shuffled, and equal conversations become one row with a
count. These rows are sorted and cut into shards by ranges. A shard lays its rows out as padded
matrices of turn numbers and sorts them; a node of the trie starts wherever a column differs from
the row above, in it or in an earlier column. Sums from start to start then give each depth's nodes.

A node can span shards only if it holds the last row of the shard before or the first of the one
after. Each shard gets these two rows as guests, which aren't counted, and so knows which nodes it
shares. The parts of shared nodes are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelsync.session import materialize

SHARD_TURNS = 1 << 18
COLUMNS = 32  # turns in one matrix; longer conversations go on in further ones
NONE = hashlib.sha256(b"").hexdigest()
NODE = (
    "key string, parent_key string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string"
)
BEFORE, AFTER = -1, 1  # guests from the shard before and the one after; rows of the shard have 0


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, conv_id) in order, as (conv_id, n, ends): each key's first id, count and digest of all ids."""
    key, first, n, digest = None, None, 0, None
    for batch in batches:
        done = []
        for *now, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if now != key:
                if n:
                    done.append((first, n, digest.hexdigest()))
                key, first, n, digest = now, conv_id, 1, hashlib.sha256(b"%d" % conv_id)
            else:
                n += 1
                digest.update(b",%d" % conv_id)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["conv_id", "n", "ends"])
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (first, n, digest.hexdigest())], names=["conv_id", "n", "ends"])


def _before(sums: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The sum of all values before each position, from running sums."""
    return np.where(at > 0, sums[at - 1], 0) if len(sums) else np.zeros_like(at)


class Shard:
    """The rows of one shard: turn numbers (two for each turn), word counts and what is known of each row."""

    def __init__(self, table: pa.Table):
        column = {c: table[c].combine_chunks() for c in table.column_names}
        self.length = column["words"].value_lengths().to_numpy().astype(np.int64)
        self.ids = column["ids"].flatten().to_numpy().reshape(-1, 2)
        self.words = column["words"].flatten().to_numpy().astype(np.int64)
        self.first = np.cumsum(self.length) - self.length
        self.n, self.conv, self.guest = (column[c].to_numpy() for c in ("n", "conv_id", "guest"))
        self.ends = column["ends"].to_numpy(zero_copy_only=False)
        self.starts = np.zeros(len(self.words), dtype=bool)  # turns at which a row is the first of a node
        self.leaf = np.zeros(len(self.length), dtype=bool)

    def matrices(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(depth before, rows in order, change marks) for each matrix; marks ``starts`` and ``leaf`` on the way."""
        rows, group = np.arange(len(self.length)), np.zeros(len(self.length), dtype=np.int64)
        for depth in range(0, max(1, int(self.length.max())), COLUMNS):
            width = np.arange(min(COLUMNS, max(1, int(self.length.max()) - depth)))
            held = self.length[rows, None] > depth + width
            cells = np.full((*held.shape, 2), np.iinfo(np.int64).min)
            cells[held] = self.ids[(self.first[rows, None] + depth + width)[held]]
            keys = cells.reshape(len(rows), -1)
            order = np.lexsort((self.guest[rows], *keys.T[::-1], group))
            rows, group, cells, held = rows[order], group[order], cells[order], held[order]
            change = np.ones(held.shape, dtype=bool)
            change[1:] = (cells[1:] != cells[:-1]).any(axis=2)
            change[1:, 0] |= group[1:] != group[:-1]
            np.logical_or.accumulate(change, axis=1, out=change)
            self.starts[(self.first[rows, None] + depth + width)[held & change]] = True
            ended = np.flatnonzero((self.length[rows] > depth) & (self.length[rows] <= depth + COLUMNS))
            below = np.append(change[1:], np.ones((1, len(width)), dtype=bool), axis=0)
            self.leaf[rows[ended]] = below[ended, self.length[rows[ended]] - depth - 1]
            yield depth, rows, change
            on = self.length[rows] > depth + COLUMNS
            rows, group = rows[on], np.cumsum(change[:, -1])[on]

    def nodes(self) -> Iterator[dict[str, np.ndarray]]:
        """The shard's nodes, depth by depth."""
        matrices = list(self.matrices())
        real = self.guest == 0
        self.leaf[self.length == 0] = len(self.length) == 1
        all_words, new_words = np.cumsum(self.words), np.cumsum(self.words * self.starts)
        end = self.first + self.length
        keys = {g: self._keys(np.flatnonzero(self.guest == g)) for g in (BEFORE, AFTER)}
        conv_of, shared_of = np.zeros_like(self.conv), np.zeros_like(self.guest)  # of each row's node one turn up

        def at(depth: int, rows: np.ndarray, begin: np.ndarray) -> dict[str, np.ndarray]:
            """The nodes of ``depth``, whose rows begin at the places ``begin`` of ``rows``."""
            last = self.first[rows] + max(depth - 1, 0)  # the turn that leads to the node
            longer = self.length[rows] > depth
            child = np.zeros(len(rows), dtype=np.int64)
            child[longer] = self.starts[(self.first[rows] + depth)[longer]]
            saved = self.n[rows] * (_before(all_words, end[rows]) - _before(all_words, last))
            saved -= _before(new_words, end[rows]) - _before(new_words, last)
            values = {"n_convs": self.n[rows], "n_children": child, "n_leaves": self.leaf[rows].astype(np.int64), "saved_tokens": saved}
            found = {name: np.add.reduceat(v * real[rows], begin) for name, v in values.items()}
            found["conv_id"] = np.minimum.reduceat(self.conv[rows], begin)
            shared = np.minimum.reduceat(self.guest[rows], begin)
            shared = np.where(shared < 0, shared, np.maximum.reduceat(self.guest[rows], begin))
            ended = np.flatnonzero(~longer & real[rows])
            found["ends_sha256"] = np.full(len(begin), NONE, dtype=object)
            found["ends_sha256"][np.searchsorted(begin, ended, side="right") - 1] = self.ends[rows[ended]]
            found["depth"] = np.full(len(begin), depth)
            parent, shared_parent = conv_of[rows[begin]], shared_of[rows[begin]]
            found["parent_conv_id"] = np.ma.array(parent, mask=np.full(len(begin), depth == 0))
            for name, kinds, up in (("key", shared, depth), ("parent_key", shared_parent, depth - 1)):
                found[name] = np.full(len(begin), None, dtype=object)
                for k in np.flatnonzero(kinds):
                    found[name][k] = keys[kinds[k]][up]
            size = np.diff(np.append(begin, len(rows)))
            conv_of[rows], shared_of[rows] = np.repeat(found["conv_id"], size), np.repeat(shared, size)
            counted = found["n_convs"] > 0
            return {name: v[counted] for name, v in found.items()}

        yield at(0, matrices[0][1], np.zeros(1, dtype=np.int64))
        for depth, rows, change in matrices:
            for k in range(change.shape[1]):
                on = self.length[rows] > depth + k
                if not (on & real[rows]).any():
                    break
                yield at(depth + k + 1, rows[on], np.flatnonzero(change[on, k]))

    def _keys(self, guests: np.ndarray) -> list[str]:
        """A digest of each opening of a guest row, the empty one first."""
        digest, keys = hashlib.sha256(), []
        for row in guests:
            keys.append(digest.hexdigest())
            for turn in self.ids[self.first[row] : self.first[row] + self.length[row]]:
                digest.update(turn.tobytes())
                keys.append(digest.hexdigest())
        return keys


def _shard_nodes(table: pa.Table) -> pa.Table:
    found = list(Shard(table).nodes())
    names = [column.split()[0] for column in NODE.split(", ")]
    columns = {}
    for name in names:
        kind = pa.string() if name in ("key", "parent_key", "ends_sha256") else pa.int64()
        columns[name] = pa.chunked_array(
            [pa.array(np.ma.getdata(f[name]), kind, mask=np.ma.getmaskarray(f[name]) if kind == pa.int64() else None) for f in found]
        )
    return pa.table(columns)


def conversation_trie(
    turns: DataFrame, work_dir: str, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS
) -> DataFrame:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text): one for each distinct opening.

    An opening is a conversation's first turns, each a role and a text; null ones are empty. Turns
    are ordered by ``turn``, nulls first, and ties by a hash. ``conversations`` (conv_id) may name more
    of them, which have no turns. Rows without a conversation are left out, and other columns ignored. An
    empty table has no nodes.

    Returns ``conv_id``, the smallest id that starts so; ``depth`` in turns; the parent's ``conv_id``
    (null at the root); ``n_convs`` that start so; ``n_children``; ``n_leaves``, the childless nodes
    below or at it; ``saved_tokens``, the words that storing each node below or at it once would save; and
    ``ends_sha256`` of the ids that end there, in order and joined by commas. Work tables go to
    ``work_dir``. A task holds about ``shard_turns`` turns, and at least one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    gathered = (
        turns.where("conv_id is not null").select("conv_id", turn.alias("t"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    )
    if conversations is not None:
        known = conversations.where("conv_id is not null").select("conv_id").distinct()
        gathered = known.join(gathered, "conv_id", "full").withColumn("t", F.coalesce("t", F.array().cast(gathered.schema["t"].dataType)))
    ids = F.flatten(F.transform("t", lambda t: F.array(t["a"], t["b"])))
    convs = materialize(gathered.select("conv_id", ids.alias("ids"), F.col("t.words").alias("words")), f"{work_dir}/conversations")

    keyed = convs.select(F.xxhash64("ids").alias("k"), F.xxhash64(F.lit(1), "ids").alias("l"), "conv_id")
    groups = keyed.repartition("k", "l").sortWithinPartitions("k", "l", "conv_id").mapInArrow(_groups, "conv_id long, n long, ends string")
    shards = 1 + (convs.agg(F.sum(F.size("words"))).first()[0] or 0) // shard_turns
    rows = groups.join(convs, "conv_id").repartitionByRange(shards, "ids").withColumn("shard", F.spark_partition_id())
    rows = materialize(rows.withColumn("guest", F.lit(0)), f"{work_dir}/shards")

    edge = rows.groupBy("shard").agg(F.min("ids").alias("least"), F.max("ids").alias("most"))
    along = Window.orderBy("shard")  # one row for each shard
    near = edge.select("shard", F.lag("most").over(along).alias("before"), F.lead("least").over(along).alias("after"))
    guests = near.select("shard", F.explode(F.array(F.struct(F.lit(BEFORE).alias("guest"), F.col("before").alias("ids")),
                                                    F.struct(F.lit(AFTER).alias("guest"), F.col("after").alias("ids")))).alias("g"))
    guests = guests.where("g.ids is not null").select(
        F.lit((1 << 63) - 1).alias("conv_id"), F.lit(0).cast("long").alias("n"), F.lit(NONE).alias("ends"), "g.ids",
        F.array_repeat(F.lit(0), (F.size("g.ids") / 2).cast("int")).alias("words"), "shard", "g.guest",
    )
    nodes = materialize(rows.unionByName(guests).groupBy("shard").applyInArrow(_shard_nodes, NODE), f"{work_dir}/nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    ends = F.coalesce(F.max(F.when(F.col("ends_sha256") != NONE, F.col("ends_sha256"))), F.lit(NONE)).alias("ends_sha256")
    shared = nodes.where("key is not null").groupBy("key", "parent_key", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"), *sums, ends
    )
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    whole = nodes.where("key is null").unionByName(shared).join(parents, "parent_key", "left")
    return whole.withColumn("parent_conv_id", F.coalesce("shared_parent", "parent_conv_id")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
