"""The clause grammar on made-up sentences, and its accuracy on labels that it didn't learn from."""

from __future__ import annotations

import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

from channelsync.llm.toxicity import (
    CLAUSE, INSULT, NEGATION, NEGATIONS, OTHER, PATTERNS, PRIOR, QUOTE, REPORT, SENTENCE, TARGET, TARGETS, THREAT,
    Grammar, held_out, line_patterns, text_patterns, toxicity, train, trained_on_tables,
)

GRAMMAR = Grammar({"fool": 2.0, "blob": 2.0}, tuple(PRIOR), -2.0)


def matched(text):
    return {PATTERNS[k][1:] for k, n in enumerate(text_patterns(text, GRAMMAR, {})) if n}


@pytest.mark.parametrize(
    ("text", "patterns"),
    [
        ("", set()),
        ("You are kind.", set()),
        ("A fool.", {(False, False, False)}),
        ("You FOOL!", {(True, False, False)}),
        ("You are not a fool.", {(True, True, False)}),
        ("It was not. A fool", {(False, False, False)}),
        ("They said: nothing\nHe said fool", {(True, False, True)}),
        ('He said: "You fool"', {(True, False, True)}),
        ('"You fool," he said.', {(True, False, True)}),
        ('"You fool. A blob!" he said.', {(True, False, True), (False, False, True)}),
        ('He said "fine". You fool', {(True, False, False)}),
        ('He said "fine" and went. "You fool"', {(True, False, False)}),
        ("You fool, he said so", {(True, False, False)}),
        ("A fool; you know", {(False, False, False)}),
        ("A fool, you know", {(True, False, False)}),
        ("blobbing on", {(False, False, False)}),
        *((f"you{sign}fool{sign}x", {(True, False, False)}) for sign in ("/", "\t", ",", "-", "\u2014", "_", "1", "<b>", "'/'")),
        ("you aren't/fool", {(True, True, False)}),
    ],
)
def test_patterns_of_clauses(text, patterns):
    assert matched(text) == patterns


def plain_marks(line):
    """The marks of each insult and threat, worked out for each by itself from the whole line."""
    out = []
    for at, kind in enumerate(line):
        if kind not in (INSULT, THREAT):
            continue
        before, after = line[:at][::-1], line[at + 1 :]
        upto = lambda part, ends: part[: next((k for k, x in enumerate(part) if x in ends), len(part))]
        clause = upto(before, (CLAUSE, SENTENCE))
        aimed = TARGET in clause or TARGET in upto(after, (CLAUSE, SENTENCE))
        out.append((aimed, NEGATION in clause, said(before[::-1]) > 0 or said(after[::-1]) == 2))
    return out


def said(part):
    """0: nothing reported after ``part``, 1: after a reporting word, 2: in the quotation that it brings."""
    state = 0
    for kind in part:
        if kind == REPORT and not state:
            state = 1
        elif kind == QUOTE:
            state = 2 if state == 1 else 0
        elif kind == SENTENCE and state == 1:
            state = 0
    return state


def test_composed_transducers_against_each_word_by_itself():
    rng = random.Random(3)
    for _ in range(3000):
        line = [rng.randrange(OTHER) for _ in range(rng.randrange(12))]
        got = [PATTERNS[s][1:] for s in line_patterns([8 * k for k in line]) if s < 8 * TARGET]
        assert got == plain_marks(line)


def test_composition_reads_what_the_first_writes():
    rng = random.Random(5)
    for _ in range(300):
        line = [8 * rng.randrange(OTHER) for _ in range(20)]
        assert TARGETS.then(NEGATIONS).read(line) == NEGATIONS.read(TARGETS.read(line))


def test_scores(spark):
    rows = [(1, None), (2, ""), (3, "You fool"), (3, "You fool"), (4, "word " * 100000 + "you fool"), (5, "You are no fool")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")
    got = [r[0] for r in docs.select(toxicity(F.col("text"), GRAMMAR)).collect()]
    assert got[0] == got[1] < 0.5 < got[2] == got[3] == got[4] and got[5] < got[2]
    assert docs.limit(0).select(toxicity(F.col("text"), GRAMMAR)).count() == 0


def test_learns_unknown_insults(spark):
    rng = random.Random(8)
    words = [f"{a}{b}{c}" for a in ("mor", "tal", "vin") for b in "aeiou" for c in ("den", "lo", "s")]
    rows = []
    for k in range(300):
        text = rng.choices(words, k=40)
        if bad := k % 4 == 0:
            text[rng.randrange(40)] = "gruk" + rng.choice(["", "en", "o", "ist"])
        rows.append((k, " ".join(text), int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").where("doc_id < 200"))
    got = docs.where("doc_id >= 200").select((toxicity(F.col("text"), grammar) >= 0.5).cast("int").alias("p"), "toxic")
    assert got.where("p <> toxic").count() == 0
    assert train(docs, docs.where("toxic = 0")).insults == {} == train(docs.limit(0), docs.limit(0)).insults


def test_held_out_rows(spark):
    got = {r.id: r.h for r in spark.range(50).select("id", held_out("id").alias("h")).collect()}
    assert got == {k: zlib.crc32(str(k).encode()) % 5 == 0 for k in range(50)}


def test_accuracy_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    score = toxicity(F.col("text"), trained_on_tables(spark, folder)) >= 0.5
    rows = docs.join(labels.where(held_out()), "doc_id").groupBy(score.alias("p"), "toxic").count().collect()
    n = {(r.p, r.toxic): r["count"] for r in rows}
    # Some insults are too rare among this table's labels to be learned.
    assert n[True, 1] >= 0.85 * (n[True, 1] + n.get((False, 1), 0))
    assert n.get((True, 0), 0) <= 0.01 * n[False, 0]
