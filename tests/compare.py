"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["quake_feed", "feed_pulls", "area_pulls", "feed_lines", "view_filters"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _measured(df, nodes: str, metric: str) -> int:
    """Sum of a metric over the plan nodes whose names start with ``nodes``; ``df`` is
    computed for it."""

    def size(plan) -> int:
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            return size(plan.executedPlan())
        if name.endswith("QueryStage"):
            return size(plan.plan())
        own = plan.metrics().apply(metric).value() if name.startswith(nodes) else 0
        return own + sum(size(plan.children().apply(i)) for i in range(plan.children().size()))

    df.collect()
    return size(df._jdf.queryExecution().executedPlan())


def shuffled_bytes(df) -> int:
    """Bytes that go through the shuffles of ``df``."""
    return _measured(df, "Exchange", "dataSize")


def scanned_rows(df) -> int:
    """Rows that ``df`` reads from files, counted again for every scan."""
    return _measured(df, "Scan ", "numOutputRows")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        return f + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    def part(x):
        if isinstance(x, float):
            x = round(x, 4)
        return (x is None, "" if x is None else str(type(x)), x if x is not None else 0)

    return tuple(part(x) for x in row)


def _same(a, b) -> bool:
    """Rows equal, floats within 1e-9 relative (sums arrive in other orders)."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str, cols):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    data = cur.fetchall()
    idx = [names.index(c) for c in cols]
    return names, [tuple(_norm(r[i]) for i in idx) for r in data]


def diff(spark_df, con, sql: str, ordered: bool = False, limit: int = 5):
    """None when equal, else a short description of the first differences."""
    cols, left = rows_of_spark(spark_df)
    names, right = rows_of_duck(con, sql, cols)
    if sorted(names) != sorted(cols):
        return f"columns differ: spark {cols} duckdb {names}"
    if not ordered:
        left = sorted(left, key=_key)
        right = sorted(right, key=_key)
    if len(left) != len(right):
        only_l = [r for r in left if r not in right][:limit]
        only_r = [r for r in right if r not in left][:limit]
        return f"row counts {len(left)} vs {len(right)}; spark only {only_l}; duckdb only {only_r}"
    bad = [(a, b) for a, b in zip(left, right) if not _same(a, b)]
    if not bad:
        return None
    return f"{len(bad)} rows differ, e.g. {bad[:limit]}"


def same_rows(left, right) -> bool:
    """Two sorted row lists equal up to float rounding."""
    return len(left) == len(right) and all(_same(a, b) for a, b in zip(left, right))
