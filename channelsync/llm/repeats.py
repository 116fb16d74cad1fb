"""Removal of byte strings that repeat within or across documents, by blockwise suffix buckets.

A string of ``length`` bytes that also starts earlier in the corpus is removed. Comparing the
suffixes at all positions would ship every position of the corpus, so a cover of sampled
suffixes is used: in each window of ``length`` bytes, the sample is the start of the substring
with the smallest hash. Equal windows have their sample at the same place, wherever they stand.

The samples are dealt into buckets by what they start with, and each bucket is sorted on its
own. A unit is the run of windows that share a sample. Ties in a bucket are resolved by whole
units where those are equal; only where units differ are their single windows compared, again
in buckets. Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelsync.session import materialize, new_work_dir
from channelsync.sources.tables import read_table

LENGTH = 100
PIECE = 1 << 18  # bytes that are hashed at a time; their places fit in PLACE_BITS
PLACE_BITS = np.uint64(20)
HELD = 300_000  # entries that a task gathers before it hands them on
NO_ID = -(1 << 63)  # stands for a null id and so comes first
TABLE = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * ODD
    return h ^ (h >> np.uint64(29))


def substring_hashes(data: np.ndarray, lengths: list[int]) -> list[np.ndarray]:
    """Hashes of the substrings of each length at all positions, from those of half the length."""
    powers = [TABLE[data]]
    while 2 << (len(powers) - 1) <= max(lengths):
        half, step = powers[-1], 1 << (len(powers) - 1)
        powers.append(mix(half[:-step]) + half[step:])
    out = []
    for length in lengths:
        whole, done = None, 0
        for k in range(len(powers) - 1, -1, -1):
            if length >> k & 1:
                part = powers[k][done:]
                whole = part if whole is None else mix(whole[: len(part)]) + part
                done += 1 << k
        out.append(mix(whole[: len(data) - length + 1]))
    return out


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return values if done == width else np.minimum(values[: len(values) - (width - done)], values[width - done :])


def pieces(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Joined texts as bytes, with the row and the place in it of each byte.

    Longer texts are cut so that each of their windows is whole in exactly one piece.
    """
    parts: list[tuple[int, int, bytes]] = []
    size = 0
    for row, text in enumerate(texts):
        for start in range(0, max(1, len(text) - length + 1), PIECE):
            part = text[start : start + PIECE + length - 1]
            if len(part) >= length:
                if size + len(part) > 2 * PIECE:
                    yield _joined(parts)
                    parts, size = [], 0
                parts.append((row, start, part))
                size += len(part)
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = [len(p) for _, _, p in parts]
    begin = np.cumsum([0, *sizes[:-1]])
    place = np.arange(sum(sizes)) - np.repeat(begin - [start for _, start, _ in parts], sizes)
    return np.frombuffer(b"".join(p for _, _, p in parts), np.uint8), np.repeat([r for r, _, _ in parts], sizes), place


def units(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per piece: row, start, number of windows, sample's hash and own hash of each unit, and in
    the units' order the windows' hashes and keys.

    A window's key is the hash of what it shares with its neighbours in the unit, up to ``step``
    of them. Equal windows have equal keys, and a unit has few different ones.
    """
    gram, step = max(1, 2 * length // 5), max(1, length // 6)
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    for data, row, place in pieces(texts, length):
        grams, windows, cores = substring_hashes(data, [gram, length, length - step + 1])
        keyed = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        sample = (window_minima(keyed, length - gram + 1) & low).astype(np.int64)
        last = length - 1  # a window is whole if its last byte lies in the same part
        at = np.flatnonzero((row[: len(windows)] == row[last:]) & (place[last:] - place[: len(windows)] == last))
        if not len(at):
            continue
        first = np.flatnonzero(np.r_[True, (np.diff(sample[at]) != 0) | (np.diff(at) != 1)])
        n = np.diff(np.r_[first, len(at)])
        head, tail = at[first], at[first + n - 1]
        own = mix(mix(windows[head]) + windows[tail]) + n.astype(np.uint64)
        core = sample[at] - (sample[at] - at) // step * step
        yield row[head], place[head], n, grams[sample[head]], own, windows[at], cores[core]


def first_and_again(strings: list[np.ndarray], ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries are the first with their strings, and which stand elsewhere with the same ones.

    What remains are repeated rows of the first.
    """
    order = np.lexsort((places, ids, *strings[::-1]))
    ids, places = ids[order], places[order]
    new = np.any([np.diff(s[order]) != 0 for s in strings], axis=0)
    new = np.r_[True, new][: len(order)]
    start = np.flatnonzero(new)
    least = np.repeat(start, np.diff(np.r_[start, len(order)]))
    return order[new], order[(ids != ids[least]) | (places != places[least])]


def _blobs(bucket: np.ndarray, columns: list[np.ndarray | None]) -> pa.RecordBatch:
    """Columns packed by bucket, in their order; nothing for those that are None."""
    order = np.argsort(bucket, kind="stable")
    names, starts = np.unique(bucket[order], return_index=True)
    cut = [[b""] * len(names) if c is None else [x.tobytes() for x in np.split(c[order], starts[1:])] for c in columns]
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.int64()), *(pa.array(c, pa.binary()) for c in cut)], names=["bucket", *"abcde"[: len(columns)]]
    )


def _deal(rows: Callable, strings: int, buckets: int) -> Callable:
    """A task that gathers what ``rows`` makes of its batches and hands it on by bucket.

    ``rows`` gives keys, ``strings`` columns of strings' hashes, ids, places and maybe more. Of
    equal strings that a task holds, only the first has to be compared with those of other
    tasks. The rest repeat it, so they skip the comparison: they travel by document, in buckets
    below 0. A string that a large part of the corpus shares so fills no bucket.
    """

    def parcels(held: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        key, *columns = map(np.concatenate, zip(*held))
        ids = columns[strings]
        first, again = first_and_again(columns[:strings], ids, columns[strings + 1])
        yield _blobs(((key[first] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), [c[first] for c in columns])
        if len(again):
            yield _blobs(-1 - ids[again] % buckets, [None] * strings + [c[again] for c in columns[strings:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for columns in rows(batch):
                held.append(columns)
                size += len(columns[0])
                if size >= HELD:
                    yield from parcels(held)
                    held, size = [], 0
        if size:
            yield from parcels(held)

    return run


def _places(text: bytes, start: np.ndarray) -> np.ndarray:
    """Places in a text, told apart from those in another text with the same id."""
    return start.astype(np.uint64) | np.uint64(zlib.crc32(text) << 32)


def _slices(batch: pa.RecordBatch, size: int = 256) -> Iterator[list[list]]:
    for start in range(0, batch.num_rows, size):
        yield [c.to_pylist() for c in batch.slice(start, size).columns]


def _all_units(length: int) -> Callable:
    def rows(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
        for ids, texts in _slices(batch):
            keys = np.array([zlib.crc32(t) << 32 for t in texts], dtype=np.uint64)
            for row, start, n, gram, own, _, _ in units(texts, length):
                yield [gram, gram, own, np.array(ids, dtype=np.int64)[row], keys[row] | start.astype(np.uint64), n.astype(np.uint8)]

    return rows


def _open_windows(length: int) -> Callable:
    """Windows of the units that are marked as open (0 windows known to repeat)."""

    def rows(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
        for ids, texts, places, counts in _slices(batch):
            wanted = [np.frombuffer(b"".join(p), np.uint64)[np.frombuffer(b"".join(c), np.uint8) == 0] for p, c in zip(places, counts)]
            for row, start, n, _, _, windows, keys in units(texts, length):
                keep = np.zeros(len(row), dtype=bool)
                place = np.empty(len(row), dtype=np.uint64)
                for r in np.unique(row):
                    mine = row == r
                    place[mine] = _places(texts[r], start[mine])
                    keep[mine] = np.isin(place[mine], wanted[r])
                if keep.any():
                    step = np.arange(len(windows)) - np.repeat(np.cumsum(n) - n, n)
                    all_places = np.repeat(place, n) + step.astype(np.uint64)
                    of = np.repeat(keep, n)
                    yield [keys[of], windows[of], np.repeat(np.array(ids, dtype=np.int64)[row], n)[of], all_places[of]]

    return rows


def _by_document(ids: np.ndarray, places: np.ndarray, counts: np.ndarray) -> pa.Table:
    order = np.lexsort((places, ids))
    names, starts = np.unique(ids[order], return_index=True)
    cut = [np.split(c[order], starts[1:]) if len(names) else [] for c in (places, counts)]
    return pa.table([pa.array(names, pa.int64()), *(pa.array([x.tobytes() for x in c], pa.binary()) for c in cut)], names=["id", "places", "counts"])


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _is_known(table: pa.Table) -> bool:
    """Whether a bucket holds entries that are known to repeat others."""
    return table.column("bucket")[0].as_py() < 0


def _tied_units(table: pa.Table) -> pa.Table:
    """Units that repeat an earlier one, with their number of windows; those that stay open, with 0."""
    gram, own, ids, place, n = (_column(table, c, k) for c, k in zip("abcde", (np.uint64, np.uint64, np.int64, np.uint64, np.uint8)))
    if _is_known(table):
        return _by_document(ids, place, n)
    order = np.lexsort((place, ids, own, gram))
    gram, own, ids, place, n = (x[order] for x in (gram, own, ids, place, n))
    once = np.r_[True, (np.diff(place) != 0) | (np.diff(ids) != 0) | (np.diff(own) != 0)][: len(gram)]  # not a repeated row
    gram, own, ids, place, n = (x[once] for x in (gram, own, ids, place, n))
    other_gram = np.r_[True, gram[1:] != gram[:-1]][: len(gram)]
    first = other_gram | np.r_[True, own[1:] != own[:-1]][: len(gram)]
    group = np.cumsum(other_gram) - 1
    kinds = np.bincount(group, weights=first) if len(gram) else np.empty(0)
    keep = ~first | (kinds[group] > 1)
    return _by_document(ids[keep], place[keep], np.where(first, 0, n)[keep].astype(np.uint8))


def _tied_windows(table: pa.Table) -> pa.Table:
    """Windows that repeat an earlier one."""
    window, ids, place = (_column(table, c, k) for c, k in zip("abc", (np.uint64, np.int64, np.uint64)))
    again = np.arange(len(ids)) if _is_known(table) else first_and_again([window], ids, place)[1]
    return _by_document(ids[again], place[again], np.ones(len(again), dtype=np.uint8))


def cut_out(text: bytes, starts: np.ndarray, length: int) -> tuple[bytes, int]:
    """``text`` without the strings of ``length`` bytes at ``starts``, and the number of gaps."""
    starts = np.unique(starts)
    if not len(starts):
        return text, 0
    new = np.flatnonzero(np.r_[True, np.diff(starts) > length])
    begin, end = starts[new], starts[np.r_[new[1:] - 1, len(starts) - 1]] + length
    kept = [text[a:b] for a, b in zip(np.r_[0, end], np.r_[begin, len(text)])]
    return b"".join(kept), len(begin)


def _results(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for ids, texts, places, counts in _slices(batch):
                for i, text, place, count in zip(ids, texts, places, counts):
                    place, count = np.frombuffer(b"".join(place or ()), np.uint64), np.frombuffer(b"".join(count or ()), np.uint8)
                    mine = (place >> np.uint64(32)) == zlib.crc32(text)
                    start, count = (place[mine] & np.uint64(0xFFFFFFFF)).astype(np.int64), count[mine].astype(np.int64)
                    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    rest, n = cut_out(text, np.repeat(start, count) + step, length)
                    rows.append((None if i == NO_ID else i, len(text), len(text) - len(rest), n, hashlib.sha256(rest).hexdigest(), rest))
            if rows:
                kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
                names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return run


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` without the bytes of strings of ``length`` bytes that also start earlier.

    Earlier means in a document with a smaller id, or further ahead in the same one. Returns
    ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept`` (the rest, as
    UTF-8 bytes that may begin or end inside a character). Strings are judged on the texts as they
    come. A null text is empty; a null id comes before all others. A row that repeats another
    is the same document and gets the same answer; other texts with the same id are compared
    in the order of their CRC-32.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(
        F.coalesce(F.col(id_col), F.lit(NO_ID)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    out = "id long, places binary, counts binary"
    tied = (
        texts.mapInArrow(_deal(_all_units(length), 2, buckets), "bucket long, a binary, b binary, c binary, d binary, e binary")
        .groupBy("bucket")
        .applyInArrow(_tied_units, out)
    )
    tied = materialize(tied, f"{new_work_dir(spark, 'repeats')}/units")
    lists = lambda df: df.groupBy("id").agg(F.collect_list("places").alias("places"), F.collect_list("counts").alias("counts"))
    windows = (
        texts.join(lists(tied), "id")
        .mapInArrow(_deal(_open_windows(length), 1, buckets), "bucket long, a binary, b binary, c binary")
        .groupBy("bucket")
        .applyInArrow(_tied_windows, out)
    )
    results = texts.join(lists(tied.unionByName(windows)), "id", "left").mapInArrow(
        _results(length), "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
    return results.withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What all documents lose if strings of 100 bytes are kept only where they first occur."""
    return without_repeats(read_table(spark, tables_dir, "documents")).drop("kept")
