"""Fingerprints of texts that tell edited copies, by a randomised edit embedding.

A random walk reads a text: at each step the current character is written, and a coin that
is shared by all texts decides, for this step and character, whether to move on to the next.
After an edit the walks of two texts mostly fall into step again soon, so a small edit
distance is likely to become a small number of places where their outputs differ. A fingerprint samples places of
the output, the same ones for texts of about the same length, and keeps eight bits of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 128
GRAM = 8  # characters that a sampled place stands for
BAND = 4  # slots in a band
STEPS = 512  # steps after which the coins repeat
CLASSES = 64  # groups of characters that share their coins
_random = np.random.default_rng(11)


def _stays() -> list[list[int]]:
    """For each class and step, how many steps the walk spends on a character."""
    moves = _random.integers(0, 2, (CLASSES, STEPS), dtype=bool)
    moves[:, 0] = True
    table = np.empty((CLASSES, STEPS), dtype=int)
    left = np.zeros(CLASSES, dtype=int)
    for step in [*range(STEPS - 1, -1, -1)] * 2:
        left = np.where(moves[:, step], 1, left + 1)
        table[:, step] = left
    return table.tolist()


def _sampled() -> np.ndarray:
    """For each slot, the places it takes in turn as outputs grow.

    They are the successive minima of a random order of all places, so each place of an output
    is as likely to be the one that holds, and outputs of similar length mostly share it.
    """
    places = np.full((SLOTS, 160), np.iinfo(np.int64).max)
    for slot in range(SLOTS):
        place, least = 0, _random.random()
        for k in range(places.shape[1]):
            places[slot, k] = place
            skip = np.log(_random.random()) / np.log1p(-least)
            if place + skip > 1 << 60:
                break
            place, least = place + 1 + int(skip), least * _random.random()
    return places


STAYS, SAMPLED = _stays(), _sampled()
WEIGHTS = _random.integers(0, 1 << 63, GRAM, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Walk:
    """A text's characters and the output place at which the walk reaches each of them."""

    def __init__(self, text: str, codes: np.ndarray | None = None, places: np.ndarray | None = None, end: int = 0):
        new = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        at, reached = end, np.empty(len(new), dtype=np.int64)
        for k, kind in enumerate((new * np.uint32(2654435761) >> np.uint32(26)).astype(np.uint8).tobytes()):
            reached[k] = at
            at += STAYS[kind][at % STEPS]
        self.codes = new if codes is None else np.concatenate([codes, new])
        self.places = reached if places is None else np.concatenate([places, reached])
        self.end = at

    def edited(self, cut: int, text: str) -> Walk:
        """The walk over the first ``cut`` characters followed by ``text``; only the latter is read."""
        end = int(self.places[cut]) if cut < len(self.places) else self.end
        return Walk(text, self.codes[:cut], self.places[:cut], end)

    def fingerprint(self) -> bytes:
        """One byte for each slot; all zero for an empty text."""
        if not len(self.codes):
            return bytes(SLOTS)
        place = SAMPLED[np.arange(SLOTS), (SAMPLED < self.end).sum(axis=1) - 1]
        char = np.searchsorted(self.places, place, side="right") - 1
        around = char[:, None] + np.arange(GRAM)
        codes = np.where(around < len(self.codes), self.codes[np.minimum(around, len(self.codes) - 1)], 0).astype(np.uint64)
        mixed = ((codes + np.uint64(1)) * WEIGHTS).sum(axis=1, dtype=np.uint64)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * WEIGHTS[0]
        return (mixed >> np.uint64(56)).astype(np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """The share of slots that agree, from 0 to 1."""
    return float(np.mean(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)))


def with_fingerprints(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with a binary fingerprint of each text; null is fingerprinted as an empty text."""

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([Walk(t or "").fingerprint() for t in texts], dtype=object)

    return docs.withColumn(name, of(text_col))


def near_fingerprints(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Links (``a``, ``b``, ``likeness``) between different values of ``fingerprint``.

    Fingerprints that agree in a band of slots are candidates, and only pairs of at least
    ``least`` likeness are returned. Each value is compared with the smallest one of its bands,
    so a band that very many share costs one comparison for each of them.
    """

    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype=float)

    bands = F.array(*(F.struct(F.lit(k).alias("k"), F.substring("fingerprint", k + 1, BAND).alias("bits")) for k in range(0, SLOTS, BAND)))
    dealt = prints.select("fingerprint").distinct().select("fingerprint", F.explode(bands).alias("band"))
    least_of = dealt.groupBy("band").agg(F.min("fingerprint").alias("b"))
    pairs = dealt.join(least_of, "band").where("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b").distinct()
    return pairs.withColumn("likeness", alike("a", "b")).where(F.col("likeness") >= least)
