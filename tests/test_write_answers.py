"""Labels of stored write answers against reading each answer with Python's JSON parser."""

from __future__ import annotations

import json
import os
from channelsync.plans.reconcile import classify_write_responses
from channelsync.plans.resend import resend_failed_writes


def _expected(kind: str, status: int, body: str) -> str:
    try:
        doc = json.loads(body)
    except ValueError:
        doc = None
    if kind == "stock_adjustment":
        if status != 200:
            return f"HTTP {status}"
        if not isinstance(doc, dict) or (doc.get("data") is None and not doc.get("errors")):
            return "No data"
    elif doc is None:
        return "Invalid JSON"
    if doc.get("errors"):
        return doc["errors"][0]["message"]
    payload = next(iter((doc.get("data") or {}).values()), None) or {}
    if payload.get("userErrors"):
        return payload["userErrors"][0]["message"]
    return "Success"


def test_labels_match_reading_each_answer(spark, sf_mid):
    answers = {r.response_id: r for r in spark.read.parquet(os.path.join(sf_mid, "write_responses.parquet")).collect()}
    labelled = classify_write_responses(spark, sf_mid).collect()
    assert len(labelled) == len(answers) > 0
    for row in labelled:
        a = answers[row.response_id]
        want = _expected(a.kind, a.status_code, a.body)
        assert row.message == want and row.ok == (want == "Success")
