"""Order-by-order address creation against a direct sequential replay."""

from __future__ import annotations

import os
import random

from channelsync.operators.orders import sequential_address_creation
from channelsync.plans.orders import OrderImport
from channelsync.sources.tables import Tables
from tests.conftest import data_root


def test_sequential_creation_matches_replay(spark):
    imp = OrderImport(Tables(spark, os.path.join(data_root(), "sf0.01")))
    links = imp.links.collect()
    got = {(r.message_id, r.client_order_ref): r for r in sequential_address_creation(imp.links).collect()}
    assert len(got) == len(links)
    created = []  # (group, lower postcode, creating order)
    ordered = sorted((r for r in links if r.is_new), key=lambda r: (r.received_at, r.message_id, r.first_line_no))
    want = {}
    for r in ordered:
        group = (r.contact.lower(), r.company, r.street, r.phone)
        code = r.postcode.lower()
        owner = next((c for c in created if c[0] == group and code in c[1]), None)
        if owner is None:
            owner = (group, code, (r.message_id, r.client_order_ref))
            created.append(owner)
        want[(r.message_id, r.client_order_ref)] = owner[2]
    for key, creator in want.items():
        row = got[key]
        assert (row.creator_message_id, row.creator_client_order_ref) == creator
        assert row.creates_address == (creator == key)
    for r in links:
        if not r.is_new:
            assert got[(r.message_id, r.client_order_ref)].address_id == r.address_id


def test_long_and_odd_postcodes_match_a_replay(spark):
    rng = random.Random(6)
    codes = ["", "a", "B1", "ab1 2cd", "ÄÖ1", "%", "_", "x" * 16, "x" * 17, "x" * 40, "y" + "x" * 17 + "z", "ab" * 20_000, "ba" * 9_000]
    rows = []
    for k in range(300):
        code = rng.choice(codes)
        start = rng.randrange(len(code) + 1)
        code = code[start : start + rng.choice([1, 3, 16, 17, 20, 50_000])].upper() if rng.random() < 0.5 else code
        rows.append((k, str(k), rng.choice(["Ann", "ANN", "Bo"]), "c", "s", "1", code, k // 2, 0, None, True))
    schema = (
        "message_id long, client_order_ref string, contact string, company string, street string, phone string, "
        "postcode string, received_at long, first_line_no long, address_id long, is_new boolean"
    )
    got = {r.message_id: r.creator_message_id for r in sequential_address_creation(spark.createDataFrame(rows, schema)).collect()}
    created, want = [], {}
    for k, _, contact, *_, code, _, _, _, _ in rows:
        group, code = contact.lower(), code.lower()
        owner = next((c for c in created if c[0] == group and code in c[1]), None)
        if owner is None:
            owner = (group, code, k)
            created.append(owner)
        want[k] = owner[2]
    assert got == want
