"""CSV message parsing against a character-by-character reference parser."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from channelsync.sources import messages as msg
from channelsync.sources.variants import flatten_variant_responses
from tests.conftest import data_root


def reference_records(body: str) -> list[tuple[str, bool, list[str] | None]]:
    """Split a body into (record text, balanced, fields) by walking it one character at a time."""
    out = []
    i, n = 0, len(body)
    while i < n:
        while i < n and body[i] in "\r\n":
            i += 1
        if i >= n:
            break
        start, in_quote = i, False
        while i < n:
            c = body[i]
            if c == '"':
                in_quote = not in_quote
            elif c in "\r\n" and not in_quote:
                break
            i += 1
        record = body[start:i]
        if in_quote:
            out.append((record, False, None))
            continue
        fields, cur, quoted, j = [], [], False, 0
        while j < len(record):
            c = record[j]
            if quoted:
                if c == '"' and j + 1 < len(record) and record[j + 1] == '"':
                    cur.append('"')
                    j += 1
                elif c == '"':
                    quoted = False
                else:
                    cur.append(c)
            elif c == '"':
                quoted = True
            elif c == ",":
                fields.append("".join(cur))
                cur = []
            else:
                cur.append(c)
            j += 1
        fields.append("".join(cur))
        out.append((record, True, fields))
    return out


def reference_lines(messages: pd.DataFrame, route: str, width: int) -> set:
    rows = set()
    for m in messages[messages["route"] == route].itertuples():
        for pos, (record, ok, fields) in enumerate(reference_records(m.body)):
            if ok and len(fields) == width:
                rows.add((m.message_id, pos, tuple(fields)))
    return rows


def _messages(spark, scale):
    path = os.path.join(data_root(), scale, "edi_messages.parquet")
    return spark.read.parquet(path)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_order_lines_match_reference_parser(spark, scale):
    df = _messages(spark, scale)
    want = reference_lines(df.toPandas(), "order_import", 24)
    got = msg.message_records(df, ["order_import"]).filter("balanced and size(fields) = 24").collect()
    assert {(r.message_id, r.line_no, tuple(r.fields)) for r in got} == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_payment_lines_match_reference_parser(spark, scale):
    df = _messages(spark, scale)
    want = reference_lines(df.toPandas(), "payment_import", 21)
    got = msg.message_records(df, ["payment_import"]).filter("balanced and size(fields) = 21").collect()
    assert {(r.message_id, r.line_no, tuple(r.fields)) for r in got} == want


def _one_message(spark, body: str, route: str = "order_import"):
    # Made-up message for the test.
    return spark.createDataFrame(
        [(1, route, "in", "X", dt.datetime(2024, 1, 4, 12, 0), body)],
        "message_id bigint, route string, direction string, external_id string, received_at timestamp_ntz, body string",
    )


def test_odd_records(spark):
    good = ["#1", "ACC", "SKU-1", "", 'Desk, "oak"', "2", "10.50"] + [""] * 17
    quoted = ",".join('"' + f.replace('"', '""') + '"' if any(c in f for c in ',"\n') else f for f in good)
    multiline = quoted.replace("Desk", "Desk\nline two")
    body = "\r\n".join([quoted, "#2,ACC,short", multiline, "", quoted]) + '\r\n#3,"never closed,x\r\nmore'
    df = _one_message(spark, body)
    lines = msg.parse_order_lines(df).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == [0, 2, 3]
    assert lines[0].sku == "SKU-1" and str(lines[0].qty) == "2.000" and str(lines[0].price) == "10.50"
    assert lines[1].sku == "SKU-1"
    bad = {r.line_no: (r.reason, r.fields) for r in msg.csv_quarantine(df).collect()}
    assert bad == {1: ("field_count", 3), 4: ("unbalanced_quote", None)}


def test_stock_feed_quantities(spark):
    body = "\r\n".join(
        [
            "product_id,potential_qty,default_code,region,date_added,colour",
            "1,12.9,A,UK,2024-01-01 10:00:00,Oak",
            "2,-2.7,B,UK,2024-01-01 10:00:00,",
            "3,,C,UK,bad date,",
            "x,n/a,D,UK,2024-01-01 10:00:00,",
        ]
    )
    rows = msg.parse_stock_feed(_one_message(spark, body, "stock_feed_full")).orderBy("line_no").collect()
    assert [(r.product_id, r.qty, r.valid) for r in rows] == [(1, 12, True), (2, -2, True), (3, 0, True), (None, None, False)]
    assert rows[2].date_added is None and rows[0].date_added == dt.datetime(2024, 1, 1, 10, 0)


def test_stock_feed_quantities_are_cut_not_rounded_and_open_quotes_are_invalid(spark):
    body = "potential_qty,default_code\r\n12.9999999999,A\r\n-0.99999999999,B\r\n5,\"never closed\r\n6,C"
    rows = msg.parse_stock_feed(_one_message(spark, body, "stock_feed_full")).orderBy("line_no").collect()
    assert [(r.default_code, r.qty, r.valid) for r in rows] == [("A", 12, True), ("B", 0, True), ("", None, False)]


def test_lookup_answers_followed_by_text_are_not_json(spark):
    good = '{"data":{"productVariants":{"edges":[]}}}'
    bodies = [good, good + " and more", good + "," + good, "", "[]", '{"data":null}', good[:-2]]
    answers = spark.createDataFrame(
        [(k, "A", "L", 200, b, dt.datetime(2024, 1, 4)) for k, b in enumerate(bodies)],
        "response_id long, requested_sku string, location_gid string, status_code int, body string, fetched_at timestamp_ntz",
    )
    got = [r.error for r in flatten_variant_responses(answers).orderBy("response_id").collect()]
    assert got == ["no_data"] + ["invalid_structure"] * 6
