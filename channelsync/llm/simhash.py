"""Near-duplicate documents by SimHash, found with BK-trees.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its word
shingles, so texts that share most shingles differ in few bits. Two fingerprints within d
bits agree on one of d + 1 blocks of bits. Fingerprints are therefore dealt out by the
value of each block, and every such shard gets a BK-tree of its own: a node's children are
keyed by their Hamming distance to it, so a search follows only the edges that can lead
within d bits.

A shard with more fingerprints than a tree may hold is dealt out again by the same rule,
over the bits on which its members may still differ, until every part fits. Each time fewer
bits are left, and n bits can tell only 2^n fingerprints apart, so this ends however many
texts are near copies of one another.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelsync.llm.components import connected_components
from channelsync.session import ensure_checkpoint_dir
from channelsync.sources.tables import read_table

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BITS = 64
TREE_SIZE = 2000  # fingerprints in one shard's tree
SEED = 42
BLOCK = 1 << 16  # shingles hashed before their bits are counted


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit integer.

    A-Z are lower-cased and words are split at ASCII white space. A bit is set if more than
    half of the shingles' hashes have it. Shorter texts form one shingle; a text that is
    null, empty or blank has fingerprint 0.
    """
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, BLOCK):
        part = words[start : min(start + BLOCK, n) + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64
        )
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str, shingle_words: int, name: str = "fingerprint") -> DataFrame:
    """``docs`` with its texts' fingerprints as a long column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, of(F.col(text_col).cast("binary")))


def tree_links(members: Iterable[int], max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join all of ``members`` (distinct) within ``max_bits`` of one another.

    Each value is looked up in the BK-tree of those before it and then added. Of the values
    it is near, only one in each group already joined gets a link.
    """
    children: dict[int, dict[int, int]] = {}
    group: dict[int, int] = {}
    root = None

    def top(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    for value in members:
        group[value] = value
        if root is None:
            root = value
        else:
            look, node = [root], root
            while look:
                at = look.pop()
                far = (at ^ value).bit_count()
                if far <= max_bits and top(at) != top(value):
                    yield value, at
                    group[top(at)] = top(value)
                below = children[at]
                look += [below[k] for k in range(far - max_bits, far + max_bits + 1) if k in below]
            while (far := (node ^ value).bit_count()) in children[node]:
                node = children[node][far]
            children[node][far] = value
        children[value] = {}


def finer_masks(free: int, max_bits: int) -> list[int]:
    """What stays free when one of ``max_bits`` + 1 blocks of the ``free`` bits is held fixed.

    Values that agree outside ``free`` and differ in at most ``max_bits`` bits agree on one
    of these blocks too.
    """
    bits = [b for b in range(BITS) if free >> b & 1]
    edges = [len(bits) * k // (max_bits + 1) for k in range(max_bits + 2)]
    return [free & ~sum(1 << b for b in bits[low:high]) for low, high in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _search(max_bits: int, tree_size: int):
    """For tasks over sorted shards: the links within each, or its members with finer masks if it is over-full."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, finer, members, out = None, None, [], []

        def pass_on() -> None:
            out.extend((_signed(a), None, mask) for a in members for mask in finer)
            members.clear()

        def close() -> None:
            if finer:
                pass_on()
            elif len(members) > 1:
                out.extend((_signed(a), _signed(b), None) for a, b in tree_links(members, max_bits))

        for batch in batches:
            for free, fixed, value in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if (free, fixed) != shard:
                    close()
                    shard, finer, members = (free, fixed), None, []
                members.append(value % (1 << BITS))
                if len(members) > tree_size:
                    finer = finer or [_signed(mask) for mask in finer_masks(free % (1 << BITS), max_bits)]
                    pass_on()
                if len(out) >= BLOCK:
                    yield _links(out)
                    out.clear()
        close()
        if out:
            yield _links(out)

    return rows


def _links(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names=["u", "v", "free"])


def near_links(prints: DataFrame, max_bits: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (``u``, ``v``) that join all distinct values of ``fingerprint`` within ``max_bits``.

    Values near each other are always in one component of the links, and no link joins
    values that aren't joined by steps of at most ``max_bits``. ``tree_size`` only sets how
    finely the values are dealt out.
    """
    ensure_checkpoint_dir(prints.sparkSession)
    search = _search(max_bits, max(tree_size, 2 << max_bits))
    masks = F.array(*(F.lit(_signed(m)).cast("long") for m in finer_masks((1 << BITS) - 1, max_bits)))
    left = prints.select(F.col("fingerprint").alias("u")).where("u is not null").distinct()
    left = left.select("u", F.explode(masks).alias("free"))
    links = None
    while links is None or not left.isEmpty():
        found = (
            left.select("free", F.expr("u & ~free").alias("fixed"), "u")
            .repartition("free", "fixed")
            .sortWithinPartitions("free", "fixed", "u")
            .mapInArrow(search, "u long, v long, free long")
            .checkpoint()
        )
        near = found.where("free is null").select("u", "v")
        links = near if links is None else links.unionByName(near)
        left = found.where("free is not null").select("u", "free")
    return links


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int,
    max_bits: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """``id_col``, ``fingerprint`` (long) and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id that links lead to, the row's own included. Repeated
    rows stay and share a class. Rows without an id get the class of their text, which is
    null if only such rows have it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = with_fingerprint(docs.select(id_col, text_col), text_col, shingle_words)
    prints = prints.select(F.col(id_col).alias("id"), "fingerprint").checkpoint()
    classes = connected_components(near_links(prints, max_bits, tree_size))
    least = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    least = least.join(classes, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("class")
    )
    named = least.groupBy("class").agg(F.min("least").alias("component_id"))
    named = least.join(named, "class").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: shingles of three words, two bits apart at most."""
    classes = near_duplicate_classes(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return classes.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
