"""Audit logs parse back to the reconciled rows; envelopes number messages after the last one."""

from __future__ import annotations

import csv
import io
import json
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from channelsync.config import DEFAULT_CLOCK
from channelsync.operators import reconcile as ops
from channelsync.operators.outbox import reserve_ids
from channelsync.plans.reconcile import Reconciliation, message_outbox, write_reconciliation
from channelsync.plans.outputs import read_latest
from channelsync.session import new_work_dir
from channelsync.sources.tables import Tables
from tests.conftest import data_root


def _rows(body: str) -> list[list[str]]:
    return list(csv.reader(io.StringIO(body, newline="")))


def test_compact_log_round_trip(spark):
    rec = Reconciliation(Tables(spark, os.path.join(data_root(), "sf0.01")))
    full = rec.rows.filter("route = 'stock_feed_full'")
    rows = {r.message_id: [] for r in rec.messages.filter("route = 'stock_feed_full'").collect()}
    for r in full.orderBy("message_id", "line_no").collect():
        rows[r.message_id].append(r)
    logs = {r.message_id: r.body for r in ops.audit_log_compact(rec.messages, rec.rows, DEFAULT_CLOCK).collect()}
    assert set(logs) == set(rows)
    for message_id, body in logs.items():
        table = _rows(body)
        assert table[0] == ops.COMPACT_COLUMNS
        items = [t for t in table[1:] if t[1] != "BATCH"]
        batches = [t for t in table[1:] if t[1] == "BATCH"]
        assert len(items) == len(rows[message_id])
        for line, row in zip(items, rows[message_id]):
            assert len(line) == 9
            assert line[6] == row.sku and line[7] == row.status
            assert line[5] == ("#N/A" if row.delta is None else str(row.delta))
        assert len(batches) == len({r.batch_no for r in rows[message_id] if r.batch_no is not None})


def test_detailed_log_round_trip(spark):
    rec = Reconciliation(Tables(spark, os.path.join(data_root(), "sf0.01")))
    changed = rec.rows.filter("route = 'stock_feed_changed'").orderBy("message_id", "line_no").collect()
    logs = {r.message_id: r.body for r in ops.audit_log_detailed(rec.messages, rec.rows, DEFAULT_CLOCK).collect()}
    assert set(logs) == {r.message_id for r in rec.messages.filter("route = 'stock_feed_changed'").collect()}
    for message_id, body in logs.items():
        table = _rows(body)
        assert table[0] == ops.DETAILED_COLUMNS and all(len(t) == 15 for t in table)
        mine = [r for r in changed if r.message_id == message_id]
        items = [t for t in table[1:] if t[1] != "BATCH"]
        assert [(t[7], t[9]) for t in items] == [(r.sku, r.status) for r in mine]


def test_outbox_numbers_after_last_message(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    last = spark.read.parquet(os.path.join(tables_dir, "edi_messages.parquet")).agg(F.max("message_id")).first()[0]
    out = message_outbox(spark, tables_dir).orderBy("message_id").collect()
    assert [r.message_id for r in out] == list(range(last + 1, last + 1 + len(out)))
    assert {r.direction for r in out} == {"in", "out"} and {r.type for r in out} == {"STOCK"}
    assert all(r.body.startswith(("product_id,", "Time,")) for r in out)


def test_reconcile_writes_batches_logs_and_envelopes_also_without_kept_rows(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    last = t.edi_messages.agg(F.max("message_id")).first()[0]
    # A made-up feed message whose only SKU is on no price list.
    bare = t.edi_messages.filter(F.col("message_id") == last).withColumns({
        "message_id": F.col("message_id") + 1,
        "route": F.lit("stock_feed_changed"),
        "body": F.lit("product_id,potential_qty,default_code,region\r\n1,2,no such SKU,UK\r\n"),
    })
    rec = Reconciliation(t, messages=t.edi_messages.unionByName(bare))
    out = new_work_dir(spark, "reconcile_test")
    feeds = rec.messages.filter("route like 'stock_feed%'").count()
    for run_id in (1, 2, 2):
        paths = write_reconciliation(rec, out, run_id=run_id)
    logs = read_latest(spark, paths["logs"], rec.logs.schema)
    assert logs.count() == feeds
    assert logs.filter(F.col("message_id") == last + 1).first().body == ",".join(ops.DETAILED_COLUMNS) + "\r\n"
    pending = rec.rows.filter("batch_no is not null").select("message_id", "batch_no").distinct()
    assert read_latest(spark, paths["batches"], rec.batches.schema).count() == pending.count() > 0
    envelopes = spark.read.parquet(paths["envelopes"])
    assert envelopes.count() == 2 * feeds == envelopes.select("message_id").distinct().count()
    assert {(r.direction, r.type) for r in envelopes.collect()} == {("out", "STOCK")}


def test_logs_tell_what_became_of_batches_and_what_the_channel_said(spark, sf_mid):
    """Batch rows agree with the stored answers, read here one by one."""
    t = Tables(spark, sf_mid)
    answers = {}
    for r in t.write_responses.filter("kind = 'stock_adjustment'").collect():
        try:
            body = json.loads(r.body)
        except ValueError:
            body = None
        ok = r.status_code == 200 and isinstance(body, dict) and isinstance(body.get("data"), dict) and "errors" not in body
        ok = ok and not any((v or {}).get("userErrors") for v in body["data"].values())
        answers.setdefault((r.message_id, r.key), []).append(ok)
    lookups = {}
    for r in t.variant_responses.filter(F.col("location_gid") == Reconciliation(t).cfg.location).orderBy("fetched_at", "response_id").collect():
        lookups[r.requested_sku] = r.body
    seen = set()
    for log in Reconciliation(t).logs.collect():
        table = _rows(log.body)
        for line in table[1:]:
            if len(line) == 15 and line[1] != "BATCH":
                assert line[12] == lookups.get(line[7], "")
        status = 9 if len(table[0]) == 15 else 7
        for batch_no, line in enumerate(line for line in table[1:] if line[1] == "BATCH"):
            got = answers.get((log.message_id, str(batch_no)))
            assert line[status] == ("Queued" if got is None else "Success" if any(got) else "Fail")
            seen.add(line[status])
    assert seen == {"Queued", "Success", "Fail"}


def test_jobs_never_share_a_message_id(spark):
    """Ranges reserved at once by several threads don't overlap."""
    ledger = new_work_dir(spark, "ids")
    with ThreadPoolExecutor(8) as pool:
        firsts = list(pool.map(lambda n: (reserve_ids(spark, ledger, n, 100), n), [3, 1, 4, 1, 5, 9, 2, 6] * 3))
    ids = [first + k for first, n in firsts for k in range(n)]
    assert len(ids) == len(set(ids)) and min(ids) > 100
