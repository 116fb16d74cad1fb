"""Benchmark passages in documents, found with one Aho-Corasick automaton.

Texts are compared as words: A-Z lower-cased, and split at every ASCII sign that is neither
letter nor digit. Each run of ``window`` words of a test item, or a shorter item as a whole,
is a pattern of the automaton. A document is read once; only where patterns occur are their
places traced back to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import accumulate

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelsync.session import materialize, new_work_dir
from channelsync.sources.tables import read_table

WINDOW = 10
BLOCK_CHARS = 2_000_000  # characters of test items in one automaton
WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz"
# Byte for byte, so that places in the folded text are those in the original.
FOLD = bytes(b if b >= 0x80 or b in WORD_BYTES else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
FOUND = (
    "struct<n_words: long, n_hit: long, items: array<long>, "
    "spans: array<struct<first_word: long, last_word: long, start: long, end: long>>>"
)


class Passages:
    """Every window of the test items, and the items that each comes from."""

    def __init__(self, items: Iterable[tuple[int | None, str | None]], window: int = WINDOW):
        of: dict[str, tuple[int, set[int]]] = {}
        for item, text in items:
            words = (text or "").encode().translate(FOLD).split()
            for k in range(max(1, len(words) - window + 1) if words else 0):
                part = words[k : k + window]
                key = f" {b' '.join(part).decode('latin-1')} "
                of.setdefault(key, (len(part), set()))[1].update([] if item is None else [item])
        self.automaton = ahocorasick.Automaton()
        for key, value in of.items():
            self.automaton.add_word(key, value)
        if of:
            self.automaton.make_automaton()
        self.empty = not of

    def scan(self, text: bytes | None) -> tuple[int, list[list[int]], set[int]]:
        """Number of words, runs of hit words (first, last) in order, and items found."""
        words = (text or b"").translate(FOLD).split()
        runs: list[list[int]] = []
        items: set[int] = set()
        if words and not self.empty:
            found = [(end, *value) for end, value in self.automaton.iter(f" {b' '.join(words).decode('latin-1')} ")]
            if found:
                word_at = {end: k for k, end in enumerate(accumulate(len(w) + 1 for w in words))}
                for first, last in sorted((word_at[end] - n + 1, word_at[end]) for end, n, _ in found):
                    if runs and first <= runs[-1][1] + 1:
                        runs[-1][1] = max(runs[-1][1], last)
                    else:
                        runs.append([first, last])
                items.update(*(of for _, _, of in found))
        return len(words), runs, items


def places(text: bytes, runs: list[list[int]]) -> Iterator[tuple[int, int]]:
    """Start and end in characters of each run of words in the original text."""
    at = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(FOLD))]
    chars = done = 0
    for first, last in runs:
        start = chars + len(text[done : at[first][0]].decode())
        end = start + len(text[at[first][0] : at[last][1]].decode())
        yield start, end
        chars, done = end, at[last][1]


def _blocks(items: DataFrame, id_col: str, text_col: str, limit: int) -> Iterator[list[tuple]]:
    block, size = [], 0
    for row in items.select(id_col, text_col).toLocalIterator():
        if block and size + len(row[1] or "") > limit:
            yield block
            block, size = [], 0
        block.append(tuple(row))
        size += len(row[1] or "")
    yield block


def with_passages(
    docs: DataFrame,
    items: DataFrame,
    name: str = "passages",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``docs`` with a struct ``name`` of what each text holds of the test items.

    It has the number of words, the number of them in passages, the ids of the items (sorted)
    and the passages' places. A null or empty text has no words; items without words match
    nothing; one without an id is found but not listed. Test items go to the tasks in blocks
    of bounded size. A set that fits in one is looked for in a single pass; further blocks
    take a pass each and add to what is known.
    """
    spark = docs.sparkSession
    docs = docs.withColumn(name, F.lit(None).cast(FOUND))
    blocks = _blocks(items, item_id_col, item_text_col, block_chars)
    block = next(blocks)
    while block is not None:
        docs = docs.withColumn(name, _scan(block, window)(F.col(text_col).cast("binary"), name))
        block = next(blocks, None)
        if block is not None:
            docs = materialize(docs, new_work_dir(spark, "passages"))
    return docs


def _scan(block: list[tuple], window: int):
    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        passages = Passages(block, window)
        for texts, known in batches:
            rows = []
            for text, before, spans in zip(texts, known["items"], known["spans"]):
                n, runs, items = passages.scan(text)
                if spans is not None and len(spans):
                    items |= set(map(int, before))
                    runs = _merged([*runs, *([int(s["first_word"]), int(s["last_word"])] for s in spans)])
                at = places(text, runs) if runs else ()
                rows.append((n, sum(b - a + 1 for a, b in runs), sorted(items), [
                    {"first_word": a, "last_word": b, "start": start, "end": end} for (a, b), (start, end) in zip(runs, at)
                ]))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])

    return scan


def _merged(runs: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words in the whole texts of all documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_passages(docs, read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.transform("passages.items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "passages.n_words",
        "passages.n_hit",
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.col("passages.n_hit") > 0).alias("contaminated"),
    )
