"""Compare a Spark query with its reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb

from channelsync.plans.sql import reference_sql
from channelsync.sources.tables import TABLE_NAMES


def duckdb_rows(tables_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(reference_sql(query))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("list", tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("list", tuple(_norm(x) for x in v))
    return ("str", v)


def normalise(rows, cols: list[str], json_cols: tuple[str, ...] = ()) -> Counter:
    out = Counter()
    for r in rows:
        vals = []
        for c, v in zip(cols, r):
            if c in json_cols and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            vals.append(_norm(v))
        out[tuple(vals)] += 1
    return out


def assert_matches(df, tables_dir: str, query: str, json_cols: tuple[str, ...] = ()):
    cols, expected = duckdb_rows(tables_dir, query)
    actual = df.select(*cols).collect()
    got = normalise(actual, cols, json_cols)
    want = normalise(expected, cols, json_cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{query}: {len(actual)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
    )
