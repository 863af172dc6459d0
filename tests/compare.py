"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

from tests.conftest import TABLES


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, places=6):
    return sorted((tuple(_norm(x, places) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(folder, sql, places=6):
    con = duck(folder)
    rows = con.execute(sql).fetchall()
    return sorted((tuple(_norm(x, places) for x in r) for r in rows), key=repr)


def assert_same(df, folder, sql, places=6):
    got = rows_of_spark(df, places)
    want = rows_of_sql(folder, sql, places)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = sorted(gs - ws, key=repr)[:5]
        only_want = sorted(ws - gs, key=repr)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only in result: {only_got}; only expected: {only_want}"
        )


def steps(df):
    """Name and number of rows given of every step of the plan that ``df`` has just run by."""
    todo, found = [df._jdf.queryExecution().executedPlan()], []
    while todo:
        step = todo.pop()
        name, rows = step.nodeName(), step.metrics().get("numOutputRows")
        found.append((name, rows.get().value() if rows.isDefined() else 0))
        if name.startswith("AdaptiveSparkPlan"):
            todo.append(step.executedPlan())
        elif name.endswith("QueryStage"):
            todo.append(step.plan())
        else:
            todo += [step.children().apply(k) for k in range(step.children().size())]
    return found
