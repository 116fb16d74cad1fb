"""Streams over several micro-batches, a restart, and a re-run batch give the batch result."""

from __future__ import annotations

import itertools
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from channelsync.operators import payments as pay_ops
from channelsync.plans.orders import OrderImport
from channelsync.plans.outputs import read_latest
from channelsync.plans.reconcile import Reconciliation, stored_matches
from channelsync.plans.stock import run_stock_feed
from channelsync.session import new_work_dir
from channelsync.sources import messages as msg
from channelsync.sources.variants import sku_variant_match
from channelsync.sources.tables import Tables
from channelsync.streaming import jobs
from channelsync.streaming.common import run_available, table_stream
from tests.conftest import data_root


def _land(spark, tables_dir: str, table: str, order: list[str], parts: int) -> str:
    """Split a table into ``parts`` files in arrival order, in a fresh landing folder."""
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    frame = spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet")).orderBy(*order).toPandas()
    size = -(-len(frame) // parts)
    for i in range(parts):
        chunk = pa.Table.from_pandas(frame.iloc[i * size : (i + 1) * size], preserve_index=False)
        micros = pa.schema(
            [pa.field(f.name, pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f for f in chunk.schema]
        )
        pq.write_table(chunk.cast(micros), os.path.join(landing, f"part-{i:03d}.parquet"))
    return landing


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _rerun_last_batch(checkpoint: str) -> None:
    """Forget the last batch's commit (and its checksum) so a restart runs that batch again."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_payments_stream_batches_restart_and_rerun(spark):
    tables_dir = os.path.join(data_root(), "sf0.001")
    t = Tables(spark, tables_dir)
    landing = _land(spark, tables_dir, "edi_messages", ["message_id"], 3)
    out = new_work_dir(spark, "payments_stream_test")
    schema = pay_ops.import_payments(msg.parse_payment_lines(t.edi_messages), t.partners, t.currencies).schema
    want = pay_ops.import_payments(msg.parse_payment_lines(t.edi_messages), t.partners, t.currencies)

    jobs.stream_payments_job(spark, tables_dir, out, max_files=1, arrivals_dir=landing)
    assert len([n for n in os.listdir(f"{out}/_checkpoint/commits") if n.isdigit()]) == 3
    assert _same(read_latest(spark, f"{out}/payments", schema), want)

    jobs.stream_payments_job(spark, tables_dir, out, max_files=1, arrivals_dir=landing)
    _rerun_last_batch(f"{out}/_checkpoint")
    jobs.stream_payments_job(spark, tables_dir, out, max_files=1, arrivals_dir=landing)
    assert _same(read_latest(spark, f"{out}/payments", schema), want)


def test_orders_stream_over_batches_matches_batch_import(spark):
    tables_dir = os.path.join(data_root(), "sf0.001")
    t = Tables(spark, tables_dir)
    landing = _land(spark, tables_dir, "edi_messages", ["received_at", "message_id"], 3)
    out = new_work_dir(spark, "orders_stream_test")
    schema = OrderImport(t).orders.schema
    jobs.stream_orders_job(spark, tables_dir, out, max_files=1, arrivals_dir=landing)
    _rerun_last_batch(f"{out}/_checkpoint")
    jobs.stream_orders_job(spark, tables_dir, out, max_files=1, arrivals_dir=landing)
    cols = ["message_id", "client_order_ref", "partner_id", "promised_at", "carrier_ref", "shipping_price", "lines"]
    got = read_latest(spark, f"{out}/orders", schema).select(*cols)
    want = OrderImport(t).orders.select(*cols)
    assert _same(got, want)


def test_drained_queue_over_batches_and_a_restart(spark, sf_small):
    """Each batch sends what single feed runs over its queue send, one after another."""
    t = Tables(spark, sf_small)
    landing = _land(spark, sf_small, "stock_changes", ["change_id"], 3)
    out = new_work_dir(spark, "stock_stream_test")
    jobs.stream_stock_feed_job(spark, sf_small, out, max_files=1, arrivals_dir=landing)
    _rerun_last_batch(f"{out}/_checkpoint")
    jobs.stream_stock_feed_job(spark, sf_small, out, max_files=1, arrivals_dir=landing)
    sent, left = [], t.stock_changes.limit(0)
    for part in range(3):
        left = left.unionByName(spark.read.schema(left.schema).parquet(f"{landing}/part-{part:03d}.parquet"))
        for run in itertools.count():
            paths = run_stock_feed(spark, t.override(stock_changes=left), f"{out}/single/{part}/{run}")
            rows = spark.read.parquet(paths["feed"]).collect()
            left = spark.read.parquet(paths["remaining"]).select(left.columns)
            if not rows:
                break
            sent += rows
    got = spark.read.parquet(f"{out}/feed").drop("run_id", "run_no").collect()
    assert sorted(map(str, got)) == sorted(map(str, sent)) != []
    bodies = spark.read.parquet(f"{out}/bodies").collect()
    assert sum(b.rows for b in bodies) == len(got) and all(b.rows <= 1000 for b in bodies)
    assert _same(spark.read.parquet(f"{out}/remaining/run_id=2").select(left.columns), left)


def test_reconcile_over_batches_and_a_restart(spark, sf_small):
    """Several batches, the last one run again, give the rows, batches and logs of one run."""
    landing = _land(spark, sf_small, "edi_messages", ["message_id"], 3)
    out, rec = new_work_dir(spark, "reconcile_stream_test"), Reconciliation(Tables(spark, sf_small))
    jobs.stream_reconcile_job(spark, sf_small, out, max_files=1, arrivals_dir=landing)
    _rerun_last_batch(f"{out}/_checkpoint")
    jobs.stream_reconcile_job(spark, sf_small, out, max_files=1, arrivals_dir=landing)
    for name, want in (("rows", rec.rows), ("batches", rec.batches), ("logs", rec.logs)):
        assert _same(read_latest(spark, f"{out}/{name}", want.schema), want), name
    envelopes = spark.read.parquet(f"{out}/envelopes")
    assert envelopes.count() == envelopes.select("message_id").distinct().count() == rec.logs.count()


def test_stored_answers_are_those_of_all_answers(spark, sf_small):
    """Answers that arrive in parts, older ones of a SKU after newer ones too, are merged into the current ones."""
    t, store = Tables(spark, sf_small), new_work_dir(spark, "answers_test")
    location = Reconciliation(t).cfg.location
    middle = t.variant_responses.agg(F.floor(F.avg("response_id"))).first()[0]
    for part in (t.variant_responses.filter(F.col("response_id") <= middle), t.variant_responses, t.variant_responses):
        got = stored_matches(part, store, location)
    want = sku_variant_match(t.variant_responses, location)
    assert _same(got.select(want.columns), want)


def accepted(answer) -> bool:
    try:
        body = json.loads(answer.body)
    except ValueError:
        return False
    if not isinstance(body, dict) or not isinstance(body.get("data"), dict) or "errors" in body:
        return False
    refused = any((payload or {}).get("userErrors") for payload in body["data"].values())
    return not refused and (answer.kind == "price_document" or answer.status_code == 200)


def test_tables_stored_as_folders_are_streamed_whole(spark, sf_small, tmp_path):
    """A table of several part files gives the rows that the single file gives."""
    for name in ("edi_messages", "partners", "currencies"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    want = table_stream(spark, sf_small, "edi_messages")
    got = table_stream(spark, str(tmp_path), "edi_messages")
    rows = {}
    for key, stream in (("file", want), ("folder", got)):
        seen = rows[key] = []
        run_available(stream, lambda df, _, seen=seen: seen.extend(r[0] for r in df.select("message_id").collect()), f"{tmp_path}/{key}", key)
    assert sorted(rows["folder"]) == sorted(rows["file"]) != []
