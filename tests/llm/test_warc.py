"""Archives: a round trip of pages, and ranges of every size."""

from __future__ import annotations

import gzip
import hashlib
import tempfile

import pyarrow as pa
import pytest

from channelsync.llm.warc import members, read_archives, record, write_archives


def test_every_range_size_finds_each_record_once():
    inner = gzip.compress(b"not a record") + b"\x1f\x8b\x08"
    data = [b"a" * 10, inner * 3, b"", bytes(range(256)) * 40]
    file = b"".join(record("response", k, "http://a/ b", None, "0", d) for k, d in enumerate(data))
    want = [gzip.decompress(record("response", k, "http://a/ b", None, "0", d)) for k, d in enumerate(data)]
    for step in (1, 7, 100, 333, 10**6):
        got = [m for at in range(0, len(file), step) for m in members(pa.BufferReader(file), at, at + step)]
        assert got == want
    with pytest.raises(EOFError):
        list(members(pa.BufferReader(file[:-5]), 0, len(file)))


def test_round_trip(spark):
    same = "<p>é" * 40
    rows = [(1, "u", None), (2, None, ""), (3, "u", same), (4, "u", same), (4, "u", same), (5, "u", "short"), (6, "u", "short"),
            (None, "u", same), (7, "u", "x" * 3_000_000), (-2, "u\n", "y" * 100), (-3, "u", "y" * 100)]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, digest string")
    files = write_archives(pages, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    got = [tuple(r) for r in read_archives(files, range_bytes=700).collect()]
    assert len(got) == len(rows)
    by_id = {r[1]: r for r in got}
    for page, _, text in rows:
        data = (text or "").encode()
        r = by_id[f"<urn:page:{'' if page is None else page}>"]
        first = {same: 3, "y" * 100: -3}.get(text, page)
        assert r[0] == ("response" if first == page else "revisit")
        assert r[3] == (None if first == page else f"<urn:page:{first}>")
        assert r[4:6] == (hashlib.sha256(data).hexdigest(), len(data))
        assert r[6] == (data if first == page else None)
    none = write_archives(pages.limit(0), tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert read_archives(none).count() == 0
