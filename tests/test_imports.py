"""Order imports in parts, one of them repeated, store what a single import stores."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from channelsync.operators.orders import sequential_address_creation
from channelsync.plans.orders import OrderImport, stored_order_schema, stored_outcomes, write_import, write_new_messages
from channelsync.plans.outputs import committed_rows, committed_runs, read_latest
from channelsync.session import new_work_dir
from channelsync.sources.tables import Tables
from tests.conftest import data_root


def test_imports_in_two_parts_with_a_repeat(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    arrivals = sorted(r.received_at for r in t.edi_messages.filter("route = 'order_import'").collect())
    middle = F.lit(arrivals[len(arrivals) // 2]).cast("timestamp_ntz")
    early, late = t.edi_messages.filter(F.col("received_at") <= middle), t.edi_messages.filter(F.col("received_at") > middle)
    parts = new_work_dir(spark, "import_parts")
    for run_id, messages in enumerate([early, late, late, early]):
        paths = write_import(t, parts, messages, run_id)
    whole = write_import(t, new_work_dir(spark, "import_whole"))
    schema = stored_order_schema(t)
    got, want = read_latest(spark, paths["orders"], schema), read_latest(spark, whole["orders"], schema)
    columns = [c for c in want.columns if c != "shipping_address_id"]
    assert got.select(columns).exceptAll(want.select(columns)).isEmpty()
    assert got.count() == want.count() == want.select("partner_id", "client_order_ref").distinct().count() > 0
    addresses, once = spark.read.parquet(paths["addresses"]), spark.read.parquet(whole["addresses"])
    ids = addresses.select("address_id").distinct()
    assert addresses.count() == ids.count() == once.count() > 0
    assert ids.join(t.partners, F.col("address_id") == F.col("partner_id"), "left_semi").isEmpty()


class Stopped(Exception):
    """What ends an import early in this test."""


def test_an_interrupted_import_can_be_repeated(spark, sf_small, monkeypatch):
    """An import stopped amid its writes or just before its record, then finished, stores what an undisturbed one does."""
    t = Tables(spark, sf_small)
    stopped, plain = new_work_dir(spark, "import_stopped"), new_work_dir(spark, "import_plain")
    for store in (stopped, plain):
        write_import(t, store)
    write_new_messages(t, plain, t.new_messages)

    def stop_at(name):
        save = DataFrameWriter.parquet

        def some(self, path, *args, **kwargs):
            if f"/{name}/" in path:
                raise Stopped
            save(self, path, *args, **kwargs)

        return some

    for name in ("orders", "notes", "_messages"):
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", stop_at(name))
            with pytest.raises(Stopped):
                write_new_messages(t, stopped, t.new_messages)
    write_new_messages(t, stopped, t.new_messages)
    assert sorted(map(str, stored_outcomes(t, stopped, t.new_messages).collect())) == sorted(map(str, stored_outcomes(t, plain, t.new_messages).collect()))
    runs = committed_runs(spark, stopped)
    assert len(runs) == 2
    for name in ("orders", "rejects", "addresses", "notes", "charges", "quarantine"):
        want = spark.read.parquet(f"{plain}/{name}").drop("run_id")
        got = committed_rows(spark, stopped, name, want.schema).drop("run_id")
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), name


def test_new_messages_are_imported_beside_older_ones(spark, sf_mid):
    """The outcome is that of one import of all messages, and a repeated run changes nothing."""
    t = Tables(spark, sf_mid)
    store = new_work_dir(spark, "import_new")
    write_import(t, store)
    before = spark.read.parquet(f"{store}/orders").collect()
    write_new_messages(t, store, t.new_messages)
    got = stored_outcomes(t, store, t.new_messages).collect()
    write_new_messages(t, store, t.new_messages)
    assert sorted(map(str, stored_outcomes(t, store, t.new_messages).collect())) == sorted(map(str, got))
    assert {str(r) for r in before} <= {str(r) for r in spark.read.parquet(f"{store}/orders").collect()}
    addresses = spark.read.parquet(f"{store}/addresses")
    assert addresses.count() == addresses.select("address_id").distinct().count()

    both = OrderImport(t, messages=t.edi_messages.unionByName(t.new_messages)).materialize(new_work_dir(spark, "import_both"))
    new_ids = {r.message_id for r in t.new_messages.select("message_id").collect()}
    places = {
        (r.message_id, r.client_order_ref): "partners" if r.address_id else "this_run" if r.creator_message_id in new_ids else "earlier_run"
        for r in sequential_address_creation(both.links).collect()
    }
    verdicts = both.verdicts.join(both.promised, ["message_id", "client_order_ref"], "left").collect()
    want = {
        (r.message_id, r.client_order_ref): (r.partner_id, r.status, r.reason, r.promised_at, places[r.message_id, r.client_order_ref])
        if r.status == "confirmed" else (r.partner_id, r.status, r.reason, None, None)
        for r in verdicts if r.message_id in new_ids
    }
    found = {(r.message_id, r.client_order_ref): (r.partner_id, r.status, r.reason, r.promised_at, r.address_from) for r in got}
    assert found == want and len(got) == len(want) > 0
    assert {"partners", "earlier_run", "this_run", None} == {r.address_from for r in got}
