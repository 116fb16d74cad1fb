"""Byte-pair encoding and decoding as a streaming transducer with bounded lookahead.

A merge list replaces pairs of adjacent symbols in a fixed order of priority. Text further
on can change the tokens before it only through a chain of merges of rising rank, each of
which reaches one symbol further left. ``MergeList`` computes from the merges how far such
a chain can reach. A token that ends at least that far before the end of what has been read
is final, so words of any length are encoded through a window of fixed size.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from channelsync.sources.tables import read_table

WORD_END = "</w>"
CACHE = 1 << 18  # strings whose tokens are remembered at least, each of at most LONGEST characters
LONGEST = 40
BLOCK = 4096  # strings that are passed on at a time
SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
CONTROL_SPACE = re.compile(r"[\x1c-\x1f]")  # white space to str.split, but not to a tokenizer
# A word of Latin letters, and the ASCII signs after it: two pieces to any of the split patterns.
SIMPLE = re.compile(r"([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+)([!-/:-@\[-`{-~]*)")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in plain)
    letters = {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}
    return [letters[b] for b in range(256)]


class Recent(dict):
    """Texts worked out by ``make`` and remembered. When full, those not asked for since it last
    was full are forgotten; keys over LONGEST characters never stay."""

    def __init__(self, make: Callable[[str], str]):
        self.make, self.older = make, {}

    def __missing__(self, key: str) -> str:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= LONGEST:
            if len(self) >= CACHE:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class MergeList:
    """The ranked merges of one vocabulary, and the lookahead that they need."""

    def __init__(self, vocab: dict[str, int], merges: Iterable[tuple[str, str]], block: int = 256):
        pairs = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        self.ranks = {(a, b): k for k, (a, b, _) in enumerate(pairs)}
        self.whole = [whole for _, _, whole in pairs]
        self.size = {i: len(t.removesuffix(WORD_END)) for t, i in vocab.items()}
        self.lookahead = self._lookahead()
        self.window = self.lookahead + max(self.size.values()) + block

    def _lookahead(self) -> int:
        """How many symbols before the end of a text what follows can still change its tokens.

        ``reach`` has, for each symbol, how far left it can stand as the first one that
        differs between two continuations. Merges are taken in the order in which they apply.
        """
        reach: dict[int, int] = {}
        for (left, right), k in self.ranks.items():
            whole = self.whole[k]
            far = max(self.size[whole] - 1, reach.get(left, 0))
            if right in reach:
                far = max(far, reach[right] + self.size[left])
            for symbol in (left, whole):
                reach[symbol] = max(far, reach.get(symbol, 0))
        return max(reach.values(), default=0)

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to a short sequence: the best rank first, and the leftmost of its pairs."""
        rank, never = self.ranks.get, len(self.whole)
        symbols = [*symbols]
        ranks = [rank(pair, never) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            symbols[at : at + 2] = [self.whole[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((symbols[at - 1], symbols[at]), never)
            if at < len(ranks):
                ranks[at] = rank((symbols[at], symbols[at + 1]), never)
        return symbols

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens of a sequence of any length, each given out once nothing can change it."""
        held: list[int] = []
        for symbol in symbols:
            held.append(symbol)
            if len(held) >= self.window:
                stable = len(held) - self.lookahead
                done = 0
                for token in self.merge(held):
                    if done + self.size[token] > stable:
                        break
                    done += self.size[token]
                    yield token
                del held[:done]
        yield from self.merge(held)


class WordBpe:
    """A tokenizer for lower-cased words, read from a ``tokenizers`` JSON file.

    The library normalises a text and cuts it into words, so that characters are classed as
    it does; the merges are done here. Words are byte-level symbols of which the last has an
    end mark. ``encode`` gives the ids that the library gives without added special tokens;
    the strings of special tokens in a text become their ids.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            told = json.load(f)
        library = Tokenizer.from_file(path)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.vocab = told["model"]["vocab"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in told["model"]["merges"]]
        self.merges = MergeList(self.vocab, merges)
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.special_at = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.strings = {i: t for t, i in (self.vocab | self.special).items()}
        self.letters = byte_letters()
        of = {c: bytes([b]) for b, c in enumerate(self.letters)}
        self.bytes = {i: b"".join(of[c] for c in t.removesuffix(WORD_END)) + b" " * t.endswith(WORD_END)
                      for t, i in self.vocab.items()} | {i: t.encode() for t, i in self.special.items()}
        self.numbers = Recent(self._numbers)  # the ids of strings without white space, as decimal numbers

    def _word(self, word: str) -> list[int]:
        """Tokens of a word whose bytes are written as the vocabulary writes them."""
        symbols = [*map(self.vocab.__getitem__, word)]
        symbols[-1] = self.vocab[word[-1] + WORD_END]
        return self.merges.merge(symbols) if len(symbols) < 32 else list(self.merges.stream(symbols))

    def _numbers(self, chunk: str) -> str:
        """Ids of a string without white space."""
        if chunk in self.special:
            return str(self.special[chunk])
        simple = SIMPLE.fullmatch(chunk)
        if not simple:
            cut = self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(chunk))
            return " ".join(str(i) for word, _ in cut for i in self._word(word))
        word, signs = simple[1].lower(), simple[2]
        if signs:
            return f"{self.numbers[word]} {self.numbers[signs]}"
        if word != chunk:
            return self.numbers[word]
        return " ".join(map(str, self._word(word if word.isascii() else "".join(map(self.letters.__getitem__, word.encode())))))

    def read(self, text: str) -> Iterator[str]:
        """The ids of ``text`` as decimal numbers joined by spaces, a block of strings at a time."""
        for part in self.special_at.split(text) if "<|" in text else [text]:
            chunks = SPACE.split(part) if CONTROL_SPACE.search(part) else part.split()
            for k in range(0, len(chunks), BLOCK):
                numbers = " ".join(map(self.numbers.__getitem__, chunks[k : k + BLOCK]))
                if "  " in numbers or numbers[:1] in ("", " ") or numbers[-1] == " ":  # some strings have no tokens
                    numbers = " ".join(numbers.split())
                if numbers:
                    yield numbers

    def encode(self, text: str) -> list[int]:
        """The token ids of ``text``; none for an empty or blank one."""
        return [int(i) for numbers in self.read(text) for i in numbers.split()]

    def decode(self, ids: Iterable[int]) -> str:
        """The vocabulary's strings joined by spaces, as the library does for a file without decoder."""
        return " ".join(map(self.strings.__getitem__, ids))

    def text(self, ids: Iterable[int]) -> Iterator[str]:
        """The readable text, piece by piece: bytes of a character split between tokens are kept
        back until it is whole, and what isn't UTF-8 becomes U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            if piece := state.decode(self.bytes[i]):
                yield piece
        if rest := state.decode(b"", final=True):
            yield rest


@functools.cache
def word_bpe(path: str) -> WordBpe:
    """The tokenizer of a file, loaded once in each Python process."""
    return WordBpe(path)


def token_ids(text: Column, tokenizer: str) -> Column:
    """The ids of each text as an array of ints; a null text has none."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        model = word_bpe(tokenizer)
        return pd.Series([model.encode(t or "") for t in texts], dtype=object)

    return encode(text)


def token_digests(text: Column, tokenizer: str, keep_ids: bool = False) -> Column:
    """``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of each text, and ``readable_sha256`` of
    the text that its tokens spell; with ``keep_ids`` also the ``ids``. Tokens go to the digests in blocks,
    so that memory doesn't grow with the text unless its ids are kept."""
    digests = ["ids_sha256", "decoded_sha256", "readable_sha256"]
    kinds = ", ".join(["n_tokens long", *(f"{d} string" for d in digests), *["ids array<int>"] * keep_ids])

    @F.pandas_udf(kinds)
    def digest(texts: pd.Series) -> pd.DataFrame:
        model = word_bpe(tokenizer)
        rows = []
        for t in texts:
            n, kept, state = 0, array("i"), codecs.getincrementaldecoder("utf-8")("replace")
            of_ids, of_strings, of_text = made = [hashlib.sha256() for _ in digests]
            for numbers in model.read(t or ""):
                ids, between = [*map(int, numbers.split())], " " if n else ""
                n += len(ids)
                of_ids.update((between + numbers).encode())
                of_strings.update((between + model.decode(ids)).encode())
                of_text.update(state.decode(b"".join(map(model.bytes.__getitem__, ids))).encode())
                if keep_ids:
                    kept.extend(ids)
            of_text.update(state.decode(b"", final=True).encode())
            rows.append((n, *(m.hexdigest() for m in made), *[np.array(kept)] * keep_ids))
        return pd.DataFrame(rows, columns=["n_tokens", *digests, *["ids"] * keep_ids])

    return digest(text)


def default_tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents and decode them again; returns digests of both."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", token_digests(F.col("text"), default_tokenizer()).alias("t")).select("doc_id", "t.*")
