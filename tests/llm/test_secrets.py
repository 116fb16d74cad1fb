"""Secret spans against plain use of the patterns. All credentials here are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from channelsync.llm.secrets import KINDS, find_secrets, redacted, secret_digests, secret_spans


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def plain_spans(text):
    """Spans of the known formats, each pattern used on its own over the whole text."""
    name = "(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
    out = [(m.start(), 0, m.end()) for m in re.finditer(name + "[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", text) if len(m[1]) >= 6]
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out)


def test_known_formats_are_all_found(path):
    rng = random.Random(4)
    parts = ["password", "PassWd", "ſecret", "secret", "token", "apikey", "API_KEY", "toKen", " ", "  ", "\t", ":", "=", '"', "'",
             "AKIA", "AKIAAKIA", "A1B2C3D4E5F6G7H8", "abc123", "deadbeef" * 3, "deadbeef", "é", "\n", "x", ".", "-", "hunter2hunter"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert [s for s in find_secrets(text, path) if s[1] < 3] == plain_spans(text), text


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("see Zq8xV2mK9pL4wR7tY1nB3cJ6 here", 1),
        ("id 123e4567-e89b-12d3-a456-426614174000", 0),
        ("D41D8CD98F00B204E9800998ECF8427E" .lower(), 0),
        ("read_table_from_folder2 and getElementsByTagName12", 0),
        ("https://example.org/articles/2024/long-title-of-page", 0),
        ("thtiondesreingstthertiontheand", 0),
        ("1234567890123456789012345", 0),
        ("a key xQvTzKpWmRbJhYcGfLdNsXqV of letters", 1),
        ("login k9Xv2mQz7Lp4wRtB now", 1),
        ("login kXvmQzLpwRtBjHqY now", 1),
        ("/files/xkqzvbnmwplrtyhgjfdq/readme", 1),
        ("Rechtsschutzversicherungsgesellschaften, INTERNATIONALIZATION, desafortunadamente", 0),
        ("abcdefghijklmnopqrstuvwxyz at 2024-01-02T10:20:30 in f6c831d2ab01, HAVE_SETJMP_H", 0),
    ],
)
def test_random_strings_are_told_from_names_and_digests(path, text, found):
    assert sum(k == 3 for _, k, _ in find_secrets(text, path)) == found


def test_random_keys_of_letters_and_short_ones(path):
    rng = random.Random(5)
    letters = string.ascii_letters
    for signs, size in ((letters, 24), (letters, 16), (letters + string.digits, 20), (letters + string.digits, 16)):
        keys = ["".join(rng.choices(signs, k=size)) for _ in range(500)]
        assert sum(find_secrets(f"see {key} here", path) == [(4, 3, 4 + size)] for key in keys) >= 490


def test_columns(spark, path):
    rows = [(1, None, 1), (2, "", 2), (3, "a password=abcdef0123 b", 3), (3, "a password=abcdef0123 b", 3), (4, "clean " * 50000, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    text = F.col("text")
    got = docs.select("text", secret_spans(text, path).alias("s"), redacted(text, path).alias("r"), secret_digests(text, path).alias("d")).collect()
    assert [[(KINDS.index(s.kind), s.start, s.end) for s in r.s] for r in got] == [[], [], [(0, 2, 21)], [(0, 2, 21)], []]
    assert [r.r for r in got] == [None, "", "a [secret] b", "a [secret] b", "clean " * 50000]
    assert [(r.d.n_assign, r.d.spans) for r in got][1:3] == [(0, ""), (1, "assign:2:21")]
    assert docs.limit(0).select(secret_digests(text, path)).count() == 0
