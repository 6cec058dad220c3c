"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = [
    "raw_messages",
    "cleaned_messages",
    "served_events",
    "funnel_snapshots",
    "device_country_snapshots",
    "page_metric_snapshots",
    "referrer_sources",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return Decimal(value).quantize(Decimal("0.01"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def normalise(rows, ordered: bool) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return out if ordered else sorted(out, key=_key)


def assert_same_rows(actual, expected, ordered: bool = False, rel: float = 1e-9) -> None:
    a, e = normalise(actual, ordered), normalise(expected, ordered)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (ra, re) in enumerate(zip(a, e)):
        assert len(ra) == len(re), f"row {i}: {ra} vs {re}"
        for va, ve in zip(ra, re):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-6), f"row {i}: {ra} vs {re}"
            else:
                assert va == ve, f"row {i}: {ra} vs {re}"


def duckdb_rows_in_range(tables_dir: str, sql: str, start, end) -> tuple[list[str], list[tuple]]:
    """Run `sql` with the event table and snapshot logs cut to [start, end].

    The event table is filtered on event time and the logs on window start,
    so the whole-table statement answers the ranged question.
    """
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    lo, hi = start.strftime("%Y-%m-%d %H:%M:%S.%f+00"), end.strftime("%Y-%m-%d %H:%M:%S.%f+00")
    for name in TABLES:
        src = f"read_parquet('{tables_dir}/{name}.parquet')"
        column = "event_ts" if name == "served_events" else "window_start" if name.endswith("snapshots") else None
        where = f" WHERE {column} BETWEEN TIMESTAMPTZ '{lo}' AND TIMESTAMPTZ '{hi}'" if column else ""
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {src}{where}")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()
