"""Removed repeats against a dictionary of every string in the corpus."""

from __future__ import annotations

import random

import numpy as np
import pytest

from channelsync.llm import repeats
from channelsync.llm.repeats import cut_out, without_repeats


def plain(docs, length):
    """docs: distinct (id, bytes) in order; returns the kept bytes and number of gaps of each."""
    seen, out = set(), {}
    for i, text in docs:
        gone = np.zeros(len(text) + 1, dtype=bool)
        for k in range(len(text) - length + 1):
            if text[k : k + length] in seen:
                gone[k : k + length] = True
            seen.add(text[k : k + length])
        out[i] = bytes(b for b, g in zip(text, gone) if not g), int(np.count_nonzero(np.diff(np.r_[False, gone].astype(int)) == 1))
    return out


@pytest.mark.parametrize("length", [7, 20, 100])
def test_removes_exactly_the_repeats(spark, length):
    rng = random.Random(length)
    passages = ["".join(rng.choices("abcdé ", k=rng.randint(1, 4 * length))) for _ in range(12)]
    rows = [(k, "".join(rng.choices(passages, k=rng.randint(0, 5)))) for k in range(-5, 60)]
    rows += [(100, "a" * 700), (101, "ab" * 400), (102, ""), (103, None), (104, passages[0] * 9)]
    docs = spark.createDataFrame([(i, t, "x", b"y") for i, t in [*rows, rows[20]]], "doc_id long, text string, id string, kept binary")
    got = without_repeats(docs, length=length).collect()
    assert len(got) == len(rows) + 1
    want = plain([(i, (t or "").encode()) for i, t in rows], length)
    texts = dict(rows)
    for r in got:
        assert (r.kept, r.n_spans) == want[r.doc_id]
        assert r.n_bytes == len((texts[r.doc_id] or "").encode()) == r.n_removed + len(r.kept)


def test_long_texts_are_cut_into_whole_windows():
    rng = random.Random(1)
    text = bytes(rng.choices(range(256), k=3000))
    small, whole = [], []
    for piece, out in ((200, small), (1 << 18, whole)):
        repeats.PIECE, before = piece, repeats.PIECE
        for row, start, n, _, _, windows, keys in repeats.units([text, b"", text[:50], text[:500]], 100):
            places = [(int(r), int(s) + k) for r, s, c in zip(row, start, n) for k in range(c)]
            out += zip(places, windows.tolist(), keys.tolist())
        repeats.PIECE = before
    assert sorted(small) == sorted(whole) and len(whole) == 2901 + 401


def test_ids_that_are_null_or_shared(spark):
    text = "0123456789" * 3
    docs = spark.createDataFrame([(None, text), (1, text), (2, text + "x"), (2, "other")], "doc_id long, text string")
    got = {(r.doc_id, r.n_bytes): r.kept for r in without_repeats(docs, length=30).collect()}
    assert got == {(None, 30): text.encode(), (1, 30): b"", (2, 31): b"x", (2, 5): b"other"}
    assert without_repeats(docs.limit(0)).count() == 0


def test_neighbouring_strings_leave_one_gap():
    assert cut_out(b"abcdefgh", np.array([1, 3, 6]), 2) == (b"af", 2)
