"""Documents packed into training sequences of a fixed window by best-fit decreasing.

Each task packs the documents that it reads, so nothing is shuffled. A document longer than the
window first gives full windows of its own. What is left of the documents is taken in blocks,
longest first, and each rest goes to the open window with the least room that still holds it. A
segment tree over the room left finds that window in as many steps as the tree has levels.

Windows that stay emptier than a 64th are broken up, and their documents are cut to fill windows.
Less than a window is left then and goes on to the next block. What a task's last block leaves is
cut into sequences of a power of two, which need no padding.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from channelsync.llm.bpe import byte_letters
from channelsync.sources.tables import read_table

WINDOW = 1024
BLOCK = 1 << 14  # rests of documents that are packed at a time
SLACK = 64  # the share of a window that may be padding, as one part of this many
END = np.zeros(1, dtype="<u4")  # the id that ends each document
# How a byte-level vocabulary of this kind cuts a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

Piece = tuple[int | None, int, np.ndarray, int]  # doc_id, start, ids, tokens of the whole document
PIECES = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
    "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(), "ids": pa.list_(pa.int32()),
}
DDL = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"


@functools.cache
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The tokenizer of a byte-level ``tokenizers`` JSON file, loaded once in each Python process.

    Its ids are those of the ``tokenizers`` library; the strings of special tokens become theirs.
    """
    with open(path, encoding="utf-8") as f:
        told = json.load(f)
    special = {t["content"]: t["id"] for t in told["added_tokens"]}
    byte = {c: b for b, c in enumerate(byte_letters())}
    ranks = {bytes(byte[c] for c in t): i for t, i in told["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Rooms:
    """Open windows by the room left in them: a segment tree that counts windows below each node."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: list[list[list[Piece]]] = [[] for _ in range(window + 1)]

    def add(self, room: int, pieces: list[Piece]) -> None:
        self.at[room].append(pieces)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def tightest(self, need: int) -> tuple[int, list[Piece]] | None:
        """Take out the window with the least room of at least ``need``."""
        node = self.leaves + need
        while not self.count[node]:
            while node & 1:  # a right child: all rooms beside it are smaller
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.at[room].pop()


def pack(rests: list[Piece], window: int = WINDOW) -> list[tuple[int, list[Piece]]]:
    """Windows, each with its room left, that hold ``rests`` whole; none is longer than a window."""
    rooms = Rooms(window)
    for piece in sorted(rests, key=lambda p: -len(p[2])):
        need = len(piece[2])
        room, held = rooms.tightest(need) or (window, [])
        held.append(piece)
        rooms.add(room - need, held)
    return [(room, held) for room, here in enumerate(rooms.at) for held in here]


def fill(pieces: Iterable[Piece], sizes: Iterable[int]) -> Iterator[list[Piece]]:
    """Sequences of the given sizes that hold ``pieces`` in order; a piece is cut where one is full."""
    sizes = iter(sizes)
    held, room = [], next(sizes)
    for doc_id, start, ids, total in pieces:
        while len(ids):
            held.append((doc_id, start, ids[:room], total))
            taken = len(held[-1][2])
            start, ids, room = start + taken, ids[taken:], room - taken
            if not room:
                yield held
                held, room = [], next(sizes, 0)
    if held:
        yield held


def sequences(docs: Iterable[tuple[int | None, np.ndarray]], window: int = WINDOW, block: int = BLOCK) -> Iterator[list[Piece]]:
    """The sequences of (doc_id, ids): nearly full windows, and at the end some of a power of two."""
    rests: list[Piece] = []

    def packed() -> Iterator[list[Piece]]:
        loose = []
        for room, held in pack(rests, window):
            if room <= window // SLACK:
                yield held
            else:
                loose += held
        rests.clear()
        for held in fill(loose, itertools.repeat(window)):
            if sum(len(p[2]) for p in held) == window:
                yield held
            else:
                rests.extend(held)

    for doc_id, ids in docs:
        whole = len(ids) // window * window
        for start in range(0, whole, window):
            yield [(doc_id, start, ids[start : start + window], len(ids))]
        if whole < len(ids):
            rests.append((doc_id, whole, ids[whole:].copy(), len(ids)))
        if len(rests) >= block:
            yield from packed()
    yield from packed()
    left = sum(len(p[2]) for p in rests)
    if left:
        yield from fill(rests, [1 << k for k in reversed(range(left.bit_length())) if left >> k & 1])


def _packer(tokenizer: str, window: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_bpe(tokenizer)

        def encoded() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    ids = model.encode_to_numpy(text.as_py() or "", allowed_special="all")
                    yield doc_id.as_py(), np.concatenate([ids.astype("<u4"), END])

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), PIECES.values())], names=list(PIECES))

        rows, held = [], 0
        for number, pieces in enumerate(sequences(encoded(), window), TaskContext.get().partitionId() << 40):
            offset = 0
            for doc_id, start, ids, total in pieces:
                kept = ids.astype(np.int32) if keep_ids else None
                rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, number, offset, kept))
                offset += len(ids)
            held += offset
            if held > 1 << 20:
                yield table(rows)
                rows, held = [], 0
        if rows:
            yield table(rows)

    return run


def packed_sequences(docs: DataFrame, tokenizer: str, window: int = WINDOW, keep_ids: bool = True) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    A document is its token ids and then id 0, also where its text is null or empty. Returns a row
    for each piece of a document: ``start`` in the document, ``length``, ``ids_crc32`` over its ids
    as little-endian unsigned 32-bit numbers, ``doc_tokens`` of the whole document, ``sequence_id``,
    ``offset`` in that sequence and the ``ids`` (null without ``keep_ids``). Repeated rows are packed
    each on their own, and ids may be null; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_packer(tokenizer, window, keep_ids), DDL)


def default_tokenizer() -> str:
    """The byte-level tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; returns where each piece lies."""
    docs = read_table(spark, tables_dir, "documents")
    return packed_sequences(docs, default_tokenizer(), keep_ids=False).drop("ids")
