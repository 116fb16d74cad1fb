"""How far the sources of a language differ in their use of words.

Every source gives each common word of its language a smoothed share, and two shares ``p`` and ``q``
differ by ``(p - q)² / (p + q)``. Between two sources these are summed over all common words, most of
which neither source, or only one, uses. Each source is therefore stored as sorted arrays of the words
that it does use, and a task takes the arrays of one unordered pair of sources. It looks the shorter
one's words up in the longer, prices the words that both use, those of one side, and, by their
number alone, those that neither uses. The arrays are cut by ranges of word numbers, so that a
task's memory doesn't grow with the vocabulary, and a pair's parts are added up.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelsync.session import materialize, new_work_dir
from channelsync.sources.tables import read_table

LEAST_DOCS = 10  # documents of a language that must hold a word
TOP_TERMS = 10
SCALE = 1_000_000_000  # shares are whole numbers of a billionth
HELD = 1 << 19  # different words that a task counts before it passes them on
PART = 1 << 18  # words in one part of a language's vocabulary
BUCKETS = 256
COUNT_BITS = 43  # an array's entry is a word's number and, in its lower bits, the count
COUNT_MASK = (1 << COUNT_BITS) - 1
WORD = re.compile(rb"[a-z\x80-\xff]+")  # over lower-cased UTF-8: letters of ASCII and all beyond it
COUNTS = "lang string, source string, term binary, n long, docs long"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of (lang, source, text) and the documents that hold them, added up while they fit."""
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    docs: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), words in counts.items():
            held = docs[lang, source]
            columns = [[lang] * len(words), [source] * len(words), [*words], [*words.values()], [held[w] for w in words]]
            kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "source", "term", "n", "docs"])
        counts.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            text = text.lower()  # of bytes, so that only A-Z change
            if len(text) < 1 << 20:
                words = WORD.findall(text)
                counts[lang, source].update(words)
                docs[lang, source].update(set(words))
            else:  # one word at a time, as a list would take several times the text's memory
                words = Counter(m[0] for m in WORD.finditer(text))
                for word, n in words.items():
                    counts[lang, source][word] += n
                docs[lang, source].update(words.keys())
        if sum(map(len, counts.values())) > HELD:
            yield from passed_on()
    yield from passed_on()


def kept_words(docs: DataFrame, least_docs: int) -> DataFrame:
    """Rows (lang, source, term, n, lang_n) of the words that ``least_docs`` documents of the language hold."""
    counts = (
        docs.select("lang", "source", F.col("text").cast("binary"))
        .mapInArrow(_count, COUNTS)
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )
    word = Window.partitionBy("lang", "term")
    summed = counts.withColumns({"lang_n": F.sum("n").over(word), "lang_docs": F.sum("docs").over(word)})
    return summed.where(F.col("lang_docs") >= least_docs).select("lang", "source", "term", "n", "lang_n")


def share_of(n: str, total: str) -> Column:
    """The smoothed share of a word with ``n`` of ``total`` occurrences, where the language has ``kept`` words."""
    return F.expr(f"1 + cast({n} + 2 as decimal(28,0)) * {SCALE} div ({total} + 2 * kept)")


def shares(n: np.ndarray, total: int, kept: int) -> np.ndarray:
    """The same for an array, by long division in steps that fit 64 bits."""
    whole, rest = np.zeros_like(n), n + 2
    for _ in range(3):
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // (total + 2 * kept), rest % (total + 2 * kept)
    return whole + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What two shares add to a divergence; exact, as shares are at most a billion and one."""
    return (p - q) ** 2 // (p + q)


def _pair_value(a: pa.Table, b: pa.Table) -> pa.Table:
    """The divergence of two sources over one part of their language's words."""
    key = {c: a[c][0].as_py() for c in ("lang", "a", "b", "words", "kept")}
    value = 0
    if key["kept"]:
        sides = []
        for side in (a, b):
            entries = side["entries"].combine_chunks().flatten().to_numpy()
            used = shares(np.append(entries & COUNT_MASK, 0), side["total"][0].as_py(), key["kept"])
            sides.append((entries >> COUNT_BITS, used[:-1], used[-1:]))
        (few, p, no_p), (many, q, no_q) = sorted(sides, key=lambda s: len(s[0]))
        at = np.searchsorted(many, few)  # sorted words are looked up from where the last one was found
        both = np.append(many, -1)[at] == few
        alone = np.ones(len(many), dtype=bool)
        alone[at[both]] = False
        neither = key["words"] - len(many) - np.count_nonzero(~both)
        parts = (p[both], q[at[both]]), (p[~both], no_q), (no_p, q[alone])
        value = sum(int(difference(x, y).sum()) for x, y in parts) + int(neither * difference(no_p, no_q)[0])
    return pa.table({"lang": [key["lang"]], "a": [key["a"]], "b": [key["b"]], "value": pa.array([value], pa.int64())})


def source_divergence(
    docs: DataFrame, work_dir: str, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS, part_words: int = PART
) -> DataFrame:
    """Compare the sources of each language in ``docs`` (text, lang, source), whose nulls count as ''.

    Returns (lang, source, part, item, value, rank). Rows of part 'pair' give the divergence from
    each other source of the language; those of part 'term' the ``top_terms`` words that a source
    uses more than its language does, by their part of the divergence from it. Ranks start at 1
    for the greatest value, ties going by item. Words are runs of letters of ASCII in either case and
    of any other characters. A language without common words has values of 0, and one
    with a single source no pairs; an empty table gives no rows. Repeated documents count each time,
    and other columns are ignored. Counts are stored in ``work_dir``.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = materialize(kept_words(docs, least_docs), f"{work_dir}/terms")
    size = terms.select("lang", "term").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    sizes = materialize(size.join(terms.groupBy("lang").agg(F.sum("n").alias("lang_total")), "lang"), f"{work_dir}/sizes")
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = materialize(
        docs.select("lang", "source").distinct().join(sizes, "lang", "left").join(totals, ["lang", "source"], "left")
        .fillna(0, ["kept", "total"]),
        f"{work_dir}/sources",
    )

    used = terms.join(sources, ["lang", "source"]).withColumns({"p": share_of("n", "total"), "q": share_of("lang_n", "lang_total")})
    words = used.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
        F.expr("(p - q) * (p - q) div (p + q)").alias("value"),
    )

    # A word's number is its place in one of 256 buckets of its slice of the vocabulary, and the bucket.
    count = 1 + (sizes.agg(F.max("kept")).first()[0] or 0) // part_words
    bucket = F.pmod(F.xxhash64("term"), F.lit(count * BUCKETS))
    dealt = terms.withColumns({"bucket": bucket, "slice": bucket % count})
    place = F.dense_rank().over(Window.partitionBy("lang", "bucket").orderBy("term")).cast("long")
    entry = F.shiftleft(place * BUCKETS + F.floor(F.col("bucket") / count), COUNT_BITS) + F.col("n")
    arrays = materialize(
        dealt.withColumn("entry", entry).groupBy("lang", "slice", "source").agg(F.sort_array(F.collect_list("entry")).alias("entries")),
        f"{work_dir}/arrays",
    )
    slices = dealt.select("lang", "slice", "term").distinct().groupBy("lang", "slice").agg(F.count(F.lit(1)).alias("words"))
    a = sources.select("lang", "kept", F.col("source").alias("a"), F.col("total").alias("a_total"))
    b = sources.select("lang", F.col("source").alias("b"), F.col("total").alias("b_total"))
    pairs = a.join(b, "lang").where("a < b").join(slices, "lang", "left").fillna(0, ["slice", "words"])
    key = ["lang", "a", "b", "slice"]

    def side(name: str) -> DataFrame:
        held = arrays.select("lang", "slice", F.col("source").alias(name), "entries")
        entries = F.coalesce("entries", F.array().cast("array<long>"))
        rows = pairs.join(held, ["lang", "slice", name], "left").select(*key, "words", "kept", f"{name}_total", entries)
        return rows.toDF(*key, "words", "kept", "total", "entries")  # new columns, as both sides come from one table

    priced = side("a").groupBy(*key).cogroup(side("b").groupBy(*key)).applyInArrow(_pair_value, "lang string, a string, b string, value long")
    summed = materialize(priced.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")), f"{work_dir}/pairs")
    both_ways = [summed.select("lang", F.col(x).alias("source"), F.lit("pair").alias("part"), F.col(y).alias("item"), "value") for x, y in ("ab", "ba")]

    def ranked(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.withColumn("rank", F.row_number().over(order))

    return ranked(both_ways[0].unionByName(both_ways[1])).unionByName(ranked(words).where(F.col("rank") <= top_terms))


def document_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare all sources of all documents, language by language."""
    return source_divergence(read_table(spark, tables_dir, "documents"), new_work_dir(spark, "divergence"))
