"""Toxicity of texts by a weighted finite-state grammar over clauses.

Two one-word transducers, for insults and threats, read words and write marks with a
weight; others mark what is aimed at someone, negated or only reported. They are composed
into one that reads a line from right to left, for what a later word says of an earlier one
("a fool, you are"; "'You fool,' he said"), and one that then reads it from left to right.
A text is scored by the patterns that its clauses match, not by isolated words.

The insults are learned: words and beginnings of words that labelled toxic texts have and
others lack, in whatever language. The patterns' weights start from plain beliefs, such as
that negation excuses, and are fitted to the same labels.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelsync.sources.tables import read_table

INSULT, THREAT, TARGET, NEGATION, REPORT, QUOTE, CLAUSE, SENTENCE, OTHER = range(9)
AIMED, NEGATED, REPORTED = 4, 2, 1  # marks; a symbol is 8 x kind + its marks
# Function words of the grammar in English, German, French and Spanish.
WORDS = {
    THREAT: "kill hurt destroy punch strangle töten umbringen verprügeln vernichten tuer frapper détruire matar golpear destruir",
    TARGET: "you your yours yourself u he she they him her them du dich dir dein deine ihr euch sie tu toi te ton ta vous votre tú ti tu usted ustedes eres",
    NEGATION: "not never no nobody isn't aren't don't won't nicht nie kein keine niemals pas jamais aucun aucune nunca jamás ningún ninguna",
    REPORT: "said says called calls wrote reported quoted allegedly sagte sagt nannte schrieb angeblich dit disait appelé écrit dijo dice llamó escribió",
}
CLASSES = {word: kind for kind, words in WORDS.items() for word in words.split()}
# Words are letters, with apostrophes only between them. The first pattern finds them, the other, for Spark, what parts them.
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)*")
TOKEN = re.compile(WORD.pattern + r"""|["\u201c\u201d\u201e\u00ab\u00bb]|[.!?;:]+(?=\W*$)""")
BETWEEN = r"(?:[^\p{L}']|(?<!\p{L})'|'(?!\p{L}))+"
STEMS = (4, 5, 6)  # lengths of the word beginnings that are learned
# What a pattern stands for: (insult or threat) x aimed x negated x reported.
PATTERNS = list(product((INSULT, THREAT), (False, True), (False, True), (False, True)))


@dataclass(frozen=True)
class Grammar:
    """Learned insults with their strengths, and the weight of each clause pattern."""

    insults: dict[str, float]
    weights: tuple[float, ...] = ()
    bias: float = 0.0

    def word_class(self, word: str) -> tuple[int, float]:
        """The class of a lower-case word without the signs around it, and how strongly it counts."""
        told = max(self.insults.get(w, 0.0) for w in (word, *(word[:n] for n in STEMS if n < len(word))))
        return (INSULT, told) if told else (CLASSES.get(word, OTHER), 1.0)


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer: ``table[state][symbol]`` is the next state and the symbol written."""

    table: tuple[tuple[tuple[int, int], ...], ...]

    @classmethod
    def of(cls, states: int, step: Callable[[int, int], tuple[int, int]]) -> Transducer:
        """From a rule that tells of a state and a kind the next state and the marks it adds."""
        rows = []
        for state in range(states):
            steps = [step(state, symbol >> 3) for symbol in range(8 * OTHER)]
            rows.append(tuple((then, symbol | marks) for symbol, (then, marks) in enumerate(steps)))
        return cls(tuple(rows))

    def then(self, after: Transducer) -> Transducer:
        """The composition: ``after`` reads what this one writes."""
        n, rows = len(after.table), []
        for mine in self.table:
            for other in after.table:
                rows.append(tuple((state * n + other[wrote][0], other[wrote][1]) for state, wrote in mine))
        return Transducer(tuple(rows))

    def read(self, symbols: list[int]) -> list[int]:
        state, out = 0, []
        for symbol in symbols:
            state, wrote = self.table[state][symbol]
            out.append(wrote)
        return out


def _marks(kind: int, mark: int) -> int:
    return mark if kind in (INSULT, THREAT) else 0


def _within_clause(word: int, mark: int) -> Transducer:
    """Marks insults and threats that come after ``word`` in the same clause."""

    def step(seen: int, kind: int) -> tuple[int, int]:
        return (1 if kind == word else 0 if kind in (CLAUSE, SENTENCE) else seen), _marks(kind, mark * seen)

    return Transducer.of(2, step)


def _speech(least: int) -> Transducer:
    """Marks what is reported: from state ``least`` on.

    A reporting word leads to state 1, which lasts to the sentence's end, and a quotation in
    the same sentence to state 2, which lasts to the end of the quotation.
    """

    def step(state: int, kind: int) -> tuple[int, int]:
        if kind == REPORT:
            then = max(state, 1)
        elif kind == QUOTE:
            then = 2 if state == 1 else 0
        else:
            then = 0 if kind == SENTENCE and state == 1 else state
        return then, _marks(kind, REPORTED * (state >= least))

    return Transducer.of(3, step)


TARGETS = _within_clause(TARGET, AIMED)
NEGATIONS = _within_clause(NEGATION, NEGATED)
LEFTWARDS = TARGETS.then(_speech(2))  # a word said afterwards reports only quotations
RIGHTWARDS = TARGETS.then(NEGATIONS).then(_speech(1))


def line_patterns(symbols: list[int]) -> list[int]:
    """The symbols of one line with all marks that its other symbols give them."""
    return RIGHTWARDS.read(LEFTWARDS.read(symbols[::-1])[::-1])


def read_chunk(chunk: str, grammar: Grammar) -> list[tuple[int, float]]:
    """Symbols and weights of a string without spaces, words that say nothing left out."""
    out = []
    for token in TOKEN.findall(chunk.lower()):
        if token[0] in ".!?;:":
            kind, weight = (SENTENCE if set(token) & set(".!?") else CLAUSE), 0.0
        else:
            kind, weight = grammar.word_class(token) if token[0].isalpha() else (QUOTE, 0.0)
        if kind != OTHER:
            out.append((8 * kind, weight))
    return out


def text_patterns(text: str, grammar: Grammar, known: dict[str, list[tuple[int, float]]]) -> list[float]:
    """The strength of each pattern in a text. ``known`` remembers the strings seen before."""
    sums = [0.0] * len(PATTERNS)
    for line in text.split("\n"):
        read: list[tuple[int, float]] = []
        for chunk in line.replace("\t", " ").split(" "):
            told = known.get(chunk)
            if told is None:
                if len(known) > 1 << 18:
                    known.clear()
                told = known[chunk] = read_chunk(chunk, grammar)
            if told:
                read += told
        if any(symbol < 8 * TARGET for symbol, _ in read):
            for symbol, (_, weight) in zip(line_patterns([s for s, _ in read]), read):
                if symbol < 8 * TARGET:
                    sums[symbol] += weight
    return sums


def features(sums: list[float]) -> list[float]:
    return [math.log1p(n) for n in sums]


# Log-odds that one match adds before any label is seen.
PRIOR = np.array([
    (3.0 if kind == INSULT else 1.0) * (1.3 if aimed else 1.0) * (0.4 if negated else 1.0) * (0.5 if reported else 1.0)
    for kind, aimed, negated, reported in PATTERNS
])


def fit_weights(x: np.ndarray, y: np.ndarray, strength: float = 0.1, rounds: int = 30) -> tuple[tuple[float, ...], float]:
    """Logistic regression by Newton's method, held near ``PRIOR`` where the data say little."""
    x = np.hstack([x, np.ones((len(x), 1))])
    start = np.append(PRIOR, -2.0)
    w, hold = start.copy(), np.append(np.full(len(PRIOR), strength), 1e-3)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + hold * (w - start)
        w -= np.clip(np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + np.diag(hold), slope), -2, 2)
    return tuple(map(float, w[:-1])), float(w[-1])


def learn_insults(labelled: DataFrame, least: int, odds: float) -> dict[str, float]:
    """Words, and beginnings of words, that toxic texts have and others lack.

    ``labelled`` has ``text`` and ``toxic``. A string counts once a text. It is kept if
    ``least`` toxic texts have it and its smoothed log-odds beat those of all texts by more
    than ``odds``; what is beyond that is its strength. There are at most as many as strings in the
    toxic ones of the labelled texts, whose number ``train`` bounds.
    """
    words = F.array_distinct(F.split(F.lower("text"), BETWEEN))
    of = F.array_distinct(F.flatten(F.array(words, *(
        F.transform(F.filter(words, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.substring(w, 1, n)) for n in STEMS
    ))))
    base = labelled.agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good")).first()
    if not base.bad or not base.good:
        return {}
    told = F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5)) - math.log(base.bad / base.good)
    counted = labelled.select(F.explode(of).alias("word"), "toxic").where("word <> ''").groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good")
    )
    best = counted.where(F.col("bad") >= least).withColumn("told", told - odds).where("told > 0")
    return {r.word: r.told for r in best.orderBy(F.desc("told"), "word").collect()}


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample: int = 20_000,
    least: int = 5,
    odds: float = 4.0,
) -> Grammar:
    """Learn a grammar from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most ``sample`` labelled documents are used, those with the smallest hashes of their
    ids; labels that are null are left out, and of several for one id the largest holds.
    Without both kinds of label only the patterns' first weights remain.
    """
    some = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    labelled = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(some), "doc_id")
    insults = learn_insults(labelled, least, odds)
    grammar = Grammar(insults)

    @F.pandas_udf("array<double>")
    def patterns(texts: pd.Series) -> pd.Series:
        known: dict = {}
        return pd.Series([text_patterns(t, grammar, known) for t in texts], dtype=object)

    rows = labelled.select(patterns("text").alias("sums"), "toxic").collect()
    if not rows:
        return Grammar(insults, tuple(PRIOR), -2.0)
    x, y = np.array([features(r.sums) for r in rows]), np.array([float(r.toxic) for r in rows])
    return Grammar(insults, *fit_weights(x, y))


def toxicity(text: Column, grammar: Grammar) -> Column:
    """The probability that each text is toxic; a null text is scored as an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known: dict = {}
        x = np.array([features(text_patterns(t or "", grammar, known)) for t in texts]).reshape(-1, len(PATTERNS))
        return pd.Series(1 / (1 + np.exp(-np.clip(x @ np.array(grammar.weights) + grammar.bias, -30, 30))))

    return score(text)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's label is kept for tests: those whose id's CRC-32 is divisible by 5."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def trained_on_tables(spark: SparkSession, tables_dir: str) -> Grammar:
    """The grammar learned from the labels that aren't held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return train(read_table(spark, tables_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of the whole texts of all documents."""
    score = toxicity(F.col("text"), trained_on_tables(spark, tables_dir))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return docs.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
