"""The word tokenizer against the library that its file is made for."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from channelsync.llm.bpe import WordBpe, token_digests, token_ids


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def both(path):
    library = Tokenizer.from_file(path)
    return WordBpe(path), lambda text: library.encode(text, add_special_tokens=False).ids, library


TEXTS = ["", " \n ", "Hello, World's end", "x\x1cy \x1f z", "Σας ΟΔΟΣ", "I'm you'RE 12³½ __a", "é é ́", "日本語　テスト 👩‍👩‍👧",
         "a<|endoftext|>B <|startoftext|>", "<|end", "STRASSE ß İ ŉ", "half " * 5000]


@pytest.mark.parametrize("text", TEXTS)
def test_ids_and_decoded_text_are_the_librarys(both, text):
    model, ids, library = both
    got = model.encode(text)
    assert got == ids(text)
    assert model.decode(got) == library.decode(got, skip_special_tokens=False)


def test_words_longer_than_the_window(both):
    """Random words from few letters hold the long chains of merges that a short window would cut."""
    model, ids, _ = both
    rng = random.Random(2)
    for n in range(60):
        word = "".join(rng.choices("aehinorst"[: rng.randint(1, 9)], k=rng.randint(1, 3000)))
        assert model.encode(word) == ids(word)


def test_stable_tokens_do_not_depend_on_what_follows(both):
    """Any continuation leaves the tokens that end before the lookahead as they are."""
    merges = both[0].merges
    vocab = both[0].vocab
    rng = random.Random(3)
    for _ in range(40):
        head = [vocab[c] for c in rng.choices("aeinst", k=merges.lookahead + 60)]
        kept = []
        for _ in range(4):
            ends, at = [], 0
            for token in merges.merge(head + [vocab[c] for c in rng.choices("aeinst", k=rng.randint(0, 80))]):
                at += merges.size[token]
                if at <= len(head) - merges.lookahead:
                    ends.append(token)
            kept.append(ends)
        assert all(k == kept[0] for k in kept)


def test_text_comes_back_in_whole_characters(both):
    model, _, _ = both
    ids = model.encode("naïve 👩 café")
    assert "".join(model.text(ids)) == "naïve 👩 café "
    assert all("�" not in piece for piece in model.text(ids))
    assert "�" in "".join(model.text([model.vocab[both[0].letters[0xF0]]]))


def test_columns(spark, both, path):
    rows = [(1, None), (2, ""), (3, "One two"), (3, "One two"), (None, "É")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = docs.select("text", token_ids(F.col("text"), path).alias("ids"), token_digests(F.col("text"), path).alias("d"))
    for r in got.collect():
        ids = both[1](r.text or "")
        assert r.ids == ids and r.d.n_tokens == len(ids)
        assert r.d.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.d.decoded_sha256 == hashlib.sha256(both[2].decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert docs.limit(0).select(token_digests(F.col("text"), path)).count() == 0
