"""Helpers for checking a query against SQL run by DuckDB over the same Parquet files.

DuckDB runs in-process on the driver and is used only to test small inputs;
it is imported lazily so the library does not depend on it.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

from pyspark.sql import DataFrame


def run_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every ``<name>.parquet`` under ``root`` as a view ``name``."""
    import duckdb

    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


def difference(df: DataFrame, root: str, sql: str, limit: int = 5) -> str | None:
    """``None`` when ``df`` and the SQL agree as multisets of rows; else a short report."""
    names, expected = run_sql(root, sql)
    if list(df.columns) != names:
        return f"columns differ: {df.columns} vs {names}"
    got = normalise([tuple(r) for r in df.collect()])
    want = normalise(expected)
    if got == want:
        return None
    missing = [r for r in want if r not in got][:limit]
    extra = [r for r in got if r not in want][:limit]
    return f"rows differ: spark {len(got)} vs sql {len(want)}; missing {missing}; extra {extra}"
