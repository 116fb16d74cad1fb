"""Packed sequences: every token once, little padding, and the library's token ids."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from channelsync.llm.packing import byte_bpe, default_tokenizer, document_sequences, pack, packed_sequences, sequences


def docs_of(sizes):
    return [(k, np.arange(n, dtype="<u4") + 7 * k) for k, n in enumerate(sizes)]


def padding(seqs, window):
    sizes = [sum(len(p[2]) for p in s) for s in seqs]
    assert max(sizes, default=0) <= window
    return sum(window - n for n in sizes if n & (n - 1))


@pytest.mark.parametrize(
    "sizes",
    [[], [1], [64], [65, 1, 1], [40] * 500, [33] * 100 + [31], [1] * 300, [1000, 64, 63, 2], [random.Random(5).randint(1, 200) for _ in range(3000)]],
)
def test_each_token_lies_in_one_piece(sizes):
    docs = docs_of(sizes)
    seqs = list(sequences(docs, window=64, block=50))
    found = defaultdict(list)
    for seq in seqs:
        for doc_id, start, ids, total in seq:
            assert total == sizes[doc_id] and len(ids)
            found[doc_id].append((start, ids))
    for doc_id, ids in docs:
        pieces = sorted(found[doc_id], key=lambda p: p[0])
        assert [s for s, _ in pieces] == np.cumsum([0, *(len(i) for _, i in pieces[:-1])]).tolist()
        assert np.array_equal(np.concatenate([i for _, i in pieces]), ids)
    assert padding(seqs, 64) <= sum(sizes) / 60


def test_the_tightest_open_window_is_taken():
    """The same windows as a plain search over all open ones gives."""
    rng = random.Random(8)
    for _ in range(30):
        rests = [(k, 0, np.zeros(n, "<u4"), n) for k, n in enumerate(rng.choices(range(1, 65), k=rng.randint(1, 120)))]
        rooms = []
        for n in sorted((len(r[2]) for r in rests), reverse=True):
            fits = [r for r in rooms if r >= n]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else 64) - n)
        assert sorted(room for room, _ in pack(rests, 64)) == sorted(rooms)


TEXTS = ["", " \n ", "Hello, World's end", "a  b\t\tc \n", "x\x1cy \x85 z", "I'LL we're", "12³½ ٣ __a", "日本語　テスト 👩‍👩‍👧", "a <|endoftext|> b", "é" * 5000, " " * 5000, "half " * 5000]


def test_ids_are_the_librarys():
    library = Tokenizer.from_file(default_tokenizer())
    for text in TEXTS:
        ids = byte_bpe(default_tokenizer()).encode(text, allowed_special="all")
        assert ids == library.encode(text, add_special_tokens=False).ids, text[:20]


def test_rows(spark):
    """Null ids and texts, repeated rows, and columns with the names of the result."""
    rows = [(None, "one two", 1), (1, None, 2), (2, "", 3), (3, "long text " * 900, 4), (3, "long text " * 900, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long")
    got = packed_sequences(docs.repartition(2), default_tokenizer()).collect()
    ids = {r.doc_id: r for r in got if r.doc_tokens == 1}
    assert ids.keys() == {1, 2} and all(r.ids == [0] and r.length == 1 for r in ids.values())
    assert sum(r.length for r in got if r.doc_id == 3) == 2 * next(r.doc_tokens for r in got if r.doc_id == 3)
    seqs = defaultdict(list)
    for r in got:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        seqs[r.sequence_id].append((r.offset, r.length))
    for pieces in seqs.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024
    assert packed_sequences(docs.limit(0), default_tokenizer()).count() == 0


def test_all_documents(spark, sf_small):
    library = Tokenizer.from_file(default_tokenizer())
    pieces = defaultdict(list)
    for r in document_sequences(spark, sf_small).collect():
        pieces[r.doc_id].append(r)
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").collect()
    assert pieces.keys() == {d.doc_id for d in docs}
    for d in docs:
        ids = np.array([*library.encode(d.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert sum(r.length for r in pieces[d.doc_id]) == len(ids)
        for r in pieces[d.doc_id]:
            assert r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
