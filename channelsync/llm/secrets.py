"""Secrets in texts: known formats, and random strings told by their token efficiency.

Words and identifiers are made of pieces that a byte-pair vocabulary holds, so they take few
tokens for their length. Keys and passwords are random and fall apart into short tokens. A
string with few characters to a token is therefore reported, unless it is a digest or an
identifier of a known shape. Strings in the form of words and names have to fall apart further
than others, as rare words do so too. Under 12 characters the two can't be told apart.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelsync.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST = 12  # characters of a random string
LONG = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST)
JOINTS = re.compile(r"[+/_=-]+")
# Digests of 64 to 512 bits in hex and their first 12 digits, UUIDs, times and numbers.
KNOWN = re.compile(
    r"(?:[0-9a-f]{12}|[0-9a-f]{16}|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9]{4}-?[0-9]{2}-?[0-9]{2}[T_-][0-9]{2,6}Z?"
    r"|[0-9_/=+-]+)"
)
# Names joined from words: snake_case, kebab-case, paths, and camelCase with digits at the end
# of a word only.
NAME = re.compile(
    r"(?:[_/=+-]*+(?:[A-Z]?[a-z]{3,}+[0-9]{0,4}+|[A-Z]{3,}+[0-9]{0,4}+|[0-9]++)(?:[_/=+-]++(?:[A-Z]?[a-z]++|[A-Z]++)?[0-9]*+)*+"
    r"|(?:[A-Z]?[a-z]{2,}+)++[0-9]{0,4}+)"
)
CHARS_PER_TOKEN = 2.0
# Shares of that limit for words of up to 19 characters and for longer ones. Fewer than 2 in 1,000 of the
# long words in English, German, French and Spanish program texts stay below, mostly lists of option letters.
SHORT_WORD, LONG_WORD = 0.75, 0.95
ALPHABET = "abcdefghijklmnopqrstuvwxyz" * 2
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def vocabulary(path: str) -> tiktoken.Encoding:
    """The vocabulary of a ``.tiktoken`` rank file, loaded once in each Python process."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def default_vocabulary() -> str:
    """The byte-level vocabulary's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.lru_cache(1 << 16)
def is_random(string: str, path: str, chars_per_token: float = CHARS_PER_TOKEN) -> bool:
    """Whether a string, or a word of a name, has too few characters to a token."""
    if KNOWN.fullmatch(string):
        return False
    named = NAME.fullmatch(string) is not None
    for part in JOINTS.split(string) if named else [string]:
        if len(part) < LEAST or part.lower() in ALPHABET:
            continue
        limit = chars_per_token
        if named or len(part) < 20 and JOINTS.search(part):
            limit *= SHORT_WORD if len(part) < 20 else LONG_WORD
        if len(part) < limit * len(vocabulary(path).encode_ordinary(part)):
            return True
    return False


def find_secrets(text: str, path: str, chars_per_token: float = CHARS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """Spans (start, kind's place in ``KINDS``, end) in order, in characters, ends exclusive.

    Spans of the known formats may overlap each other. Random strings are added where no such
    span touches them.
    """
    found = []
    if "=" in text or ":" in text:
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    random = []
    for run in LONG.finditer(text):  # holds every access key and hex string whole
        string, at = run.group(), run.start()
        if len(string) >= 20:
            found += [(at + m.start(), 1, at + m.end()) for m in ACCESS.finditer(string)]
            found += [(at + m.start(), 2, at + m.end()) for m in HEX.finditer(string)]
        if is_random(string, path, chars_per_token):
            random.append((at, 3, run.end()))
    found += [r for r in random if all(r[2] <= start or end <= r[0] for start, _, end in found)]
    return sorted(found)


def secret_spans(text: Column, path: str) -> Column:
    """``kind``, ``start`` and ``end`` of each secret in a text; a null text has none."""

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(texts: pd.Series) -> pd.Series:
        found = ([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t or "", path)] for t in texts)
        return pd.Series(list(found), index=texts.index, dtype=object)

    return spans(text)


def redacted(text: Column, path: str, mark: str = "[secret]") -> Column:
    """Each text with ``mark`` in the place of every run of secrets; null stays null."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        def one(t: str | None) -> str | None:
            kept, done = [], 0
            for start, _, end in find_secrets(t or "", path):
                if start >= done:
                    kept += [t[done:start], mark]
                done = max(done, end)
            return "".join([*kept, t[done:]]) if kept else t

        return pd.Series([one(t) for t in texts], index=texts.index, dtype=object)

    return redact(text)


def secret_digests(text: Column, path: str) -> Column:
    """Numbers of secrets by kind, and all spans as ``kind:start:end`` in one string."""
    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long")
    def digest(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            found = find_secrets(t or "", path)
            named = [(k, f"{KINDS[k]}:{a}:{b}") for a, k, b in found]
            base = ",".join(x for k, x in named if k < 3)
            *n, n_random = [sum(k == kind for k, _ in named) for kind in range(4)]
            rows.append((*n, hashlib.sha256(base.encode()).hexdigest(), ",".join(x for _, x in named), n_random))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"])

    return digest(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the whole texts of all documents."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", secret_digests(F.col("text"), default_vocabulary()).alias("s")).select("doc_id", "s.*")
