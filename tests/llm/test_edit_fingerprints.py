"""Fingerprints of edited texts."""

from __future__ import annotations

import random

from channelsync.llm.edit_fingerprints import Walk, likeness, near_fingerprints, with_fingerprints

RNG = random.Random(12)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 9))) for _ in range(400)]


def text(n):
    return " ".join(RNG.choices(WORDS, k=n))


def test_few_edits_keep_most_slots_of_most_texts():
    """Walks fall into step again soon in most cases, though not in all."""
    near, far = [], []
    for _ in range(30):
        one = text(400)
        two = list(one)
        for _ in range(5):
            two.insert(RNG.randrange(len(two)), "x")
            del two[RNG.randrange(len(two))]
        near.append(likeness(Walk(one).fingerprint(), Walk("".join(two)).fingerprint()))
        far.append(likeness(Walk(one).fingerprint(), Walk(text(400)).fingerprint()))
    assert sorted(near)[15] > 0.8 and sorted(near)[6] > 0.5 and max(far) < 0.1


def test_walk_goes_on_from_a_cut():
    for one, cut, two in ((text(50), 100, text(9)), ("abc", 3, "d"), ("", 0, "x"), ("é👩z", 2, "")):
        assert Walk(one).edited(cut, two).fingerprint() == Walk(one[:cut] + two).fingerprint()


def test_tables(spark):
    one = text(300)
    rows = [(1, one), (2, one + " end" * 15), (3, one), (4, text(300)), (5, None), (6, ""), (7, "a" * 300000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, fingerprint int")
    got = with_fingerprints(docs, name="f")
    of = {r.doc_id: r.f for r in got.collect()}
    assert of[1] == of[3] != of[2] and of[5] == of[6] == bytes(128)
    links = near_fingerprints(got.selectExpr("f as fingerprint")).collect()
    assert {frozenset((bytes(r.a), bytes(r.b))) for r in links} == {frozenset((bytes(of[1]), bytes(of[2])))}
    assert near_fingerprints(with_fingerprints(docs.limit(0))).count() == 0
