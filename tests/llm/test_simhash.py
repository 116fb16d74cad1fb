"""SimHash classes against a direct calculation over all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from channelsync.llm.components import connected_components
from channelsync.llm.simhash import fingerprint, near_duplicate_classes, near_links, tree_links


def plain_fingerprint(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\r\x0b\x0c":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_classes(prints, max_bits):
    """Smallest member each value reaches, by repeated passes over all pairs."""
    of = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= max_bits and of[b] < of[a]:
                    of[a], changed = of[b], True
    return of


TEXTS = [None, "", " \n\t", "One", "one two", "One two THREE", "É one two three four é", "a b a b a b a b", "x y z w", "word " * 70000]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_counts_bits_of_all_shingles(text):
    got = fingerprint(None if text is None else text.encode(), 3) % (1 << 64)
    assert got == plain_fingerprint(text)


@pytest.mark.parametrize(("max_bits", "tree_size"), [(0, 1000), (1, 3), (2, 3), (2, 1000), (3, 3)])
def test_links_join_exactly_what_is_near(spark, max_bits, tree_size):
    rng = random.Random(max_bits)
    values = {0, -1, 1 << 62}
    for _ in range(12):
        seed = rng.getrandbits(64)
        for _ in range(5):
            seed ^= sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3)))
            values.add(seed - (1 << 64) if seed >> 63 else seed)
    df = spark.createDataFrame([(v,) for v in [*values, None]], "fingerprint long")
    got = {r.node: r.component for r in connected_components(near_links(df, max_bits, tree_size)).collect()}
    unsigned = {v % (1 << 64): v for v in values}
    want = plain_classes(sorted(unsigned), max_bits)
    groups = lambda of: {frozenset(a for a in values if of[a] == of[b]) for b in values}
    assert groups({v: got.get(v, v) for v in values}) == groups({v: want[v % (1 << 64)] for v in values})


@pytest.mark.parametrize("tree_size", [50, 2000])
def test_large_groups_of_near_values(spark, tree_size):
    rng = random.Random(4)
    spread = rng.sample(range(64), 16)
    steps = [0, *(1 << b for b in spread), *(1 << a | 1 << b for a in spread for b in spread if a < b)]
    centres = [rng.getrandbits(64) for _ in range(2)]
    values = {c ^ sum(1 << b for b in spread if rng.random() < 0.5) for c in centres for _ in range(7000)}
    of = {}
    for value in sorted(values):
        if value not in of:
            reach, of[value] = [value], value
            while reach:
                at = reach.pop()
                for near in (at ^ s for s in steps):
                    if near in values and near not in of:
                        of[near] = value
                        reach.append(near)
    df = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    got = {r.node % (1 << 64): r.component for r in connected_components(near_links(df, 2, tree_size)).collect()}
    pairs = {(got.get(v, v), of[v]) for v in values}
    assert len(values) > 10_000 and len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_tree_links_span_each_group_once():
    values = [0b0, 0b11, 0b1111, 0b111111, 7 << 40]
    assert len(list(tree_links(values, 2))) == 3


def test_classes_of_documents(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    base = [" ".join(rng.choices(words, k=400)) for _ in range(6)]
    rows = [(i, t) for i, t in enumerate([*TEXTS, *base])]
    rows += [(100 + i, t + " end") for i, t in enumerate(base)] + [(3, "One"), (None, base[0]), (None, "only here")]
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, component_id string, u int")
    got = near_duplicate_classes(docs, 3, 2).collect()
    assert len(got) == len(rows)
    of = plain_classes(sorted({plain_fingerprint(t) for _, t in rows}), 2)
    least = {}
    for i, t in rows:
        if i is not None:
            c = of[plain_fingerprint(t)]
            least[c] = min(i, least.get(c, i))
    want = sorted(((i, least.get(of[plain_fingerprint(t)])) for i, t in rows), key=str)
    assert sorted(((r.doc_id, r.component_id) for r in got), key=str) == want
    empty = near_duplicate_classes(docs.limit(0), 3, 2)
    assert empty.count() == 0 and empty.columns == ["doc_id", "fingerprint", "component_id"]
