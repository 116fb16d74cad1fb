"""Divergence of sources against a plain calculation with whole numbers."""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict

import pytest

from channelsync.llm.divergence import source_divergence
from channelsync.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string"


def plain(rows, least_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        sources = {s: c for (of, s), c in counts.items() if of == lang}

        def share(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = share(sum(sources.values(), Counter()))
        shares = {s: share(c) for s, c in sources.items()}

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        for s, p in shares.items():
            pair = [(-sum(f(p[t], q[t]) for t in kept), other.encode()) for other, q in shares.items() if other != s]
            term = [(-f(p[t], whole[t]), t.encode()) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                out |= {(lang, s, part, item.decode(), -v, k + 1) for k, (v, item) in enumerate(found)}
    return out


ROWS = [
    (1, "One two, TWO three_four é", "en", "a"), (2, "one Two Éa éa É", "en", "b"), (3, "two two two one", "en", "b"),
    (4, None, "en", "c"), (5, "", "en", None), (6, "only here", "fr", "a"), (7, "nothing shared", "fr", "b"),
    (8, "uno dos", None, "a"), (8, "uno dos", None, "a"), (None, "日本語 one-two 👩 ßẞ", "en", "a"), (9, "single one", "de", ""),
]


@pytest.mark.parametrize("part_words", [1 << 18, 2])
def test_small_rows(spark, part_words):
    """Nulls, repeated rows, a source without words, a language without common words, several vocabulary parts."""
    got = source_divergence(spark.createDataFrame(ROWS, SCHEMA), new_work_dir(spark, "d"), 2, 2, part_words).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain(ROWS, 2, 2)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA), new_work_dir(spark, "d")).count() == 0


def test_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text", "lang", "source")
    longest = docs.selectExpr("doc_id", "repeat(concat(text, ' '), 1 + int(2000000 / (1 + length(text)))) text", "lang", "source").limit(2)
    docs = docs.unionByName(longest)
    rows = [tuple(r) for r in docs.collect()]
    got = source_divergence(docs.withColumn("n", docs.doc_id), new_work_dir(spark, "d")).collect()
    assert {tuple(r) for r in got} == plain(rows, 10, 10)
    assert {r.rank for r in got if r.part == "pair"} >= set(itertools.islice(itertools.count(1), 5))
