"""Benchmark passages against a comparison of every run of words with every other."""

from __future__ import annotations

import random
import re

from channelsync.llm.decontamination import with_passages

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        n = min(window, len(other))
        for j in range(len(other) - n + 1 if n else 0):
            for k in range(len(doc) - n + 1):
                if doc[k : k + n] == other[j : j + n]:
                    hit |= set(range(k, k + n))
                    found.add(item)
    return len(doc), hit, sorted(i for i in found if i is not None)


def test_passages_match_a_plain_search(spark):
    rng = random.Random(6)
    vocabulary = ["a", "B", "ça", "d9", "e", "É"]
    make = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--", "\x00"]) for _ in range(n))
    items = [(k, make(rng.randint(1, 9))) for k in range(1, 8)] + [(8, None), (9, ""), (10, "!?"), (None, "zz top"), (1, "b a d9 e"), (12, "lone")]
    docs = [(k, make(rng.randint(0, 60))) for k in range(60)] + [(60, None), (61, ""), (62, "x ZZ-top y"), (62, "x ZZ-top y"), (None, "lone"), (63, "é" * 9 + " word " * 40000 + "lone")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    for limit in (10**6, 20):  # one automaton, and several passes
        got = with_passages(frame, tests, window=4, block_chars=limit).collect()
        assert len(got) == len(docs)
        for r in got:
            n, hit, found = plain(r.text if len(r.text or "") < 10**5 else "lone", items, 4)
            p = r.passages
            assert (p.n_hit, p.items) == (len(hit), found) and (p.n_words == n or len(r.text) > 10**5)
            spans = [words(r.text[s.start : s.end]) for s in p.spans]
            assert sum(map(len, spans)) == len(hit)
            if len(r.text or "") < 10**5:
                assert spans == [words(r.text)[s.first_word : s.last_word + 1] for s in p.spans]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    tests = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert with_passages(docs, tests.limit(0)).first().passages.n_hit == 0
    assert with_passages(docs.limit(0), tests).count() == 0
