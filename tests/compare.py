"""Helpers that compare Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["weather_raw", "responses", "stations", "pending_records"]


def duckdb_rows(sql: str, data_dir: str, **relations) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    for name, df in relations.items():
        con.register(name, df.toArrow())
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 0.0, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _split(row, places):
    """(exact part, float part) of a row; floats are compared with a tolerance."""
    exact, floats = [], []
    for v in row:
        v = _norm(v, places)
        if isinstance(v, float):
            exact.append("<float>")
            floats.append(v)
        else:
            exact.append(v)
    return tuple(exact), tuple(floats)


def _close(a: tuple, b: tuple) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def diff_rows(expected, got, places: int = 12):
    """Rows missing from ``got`` and extra in ``got``, as multisets with float tolerance."""
    groups: dict = {}
    for r in expected:
        k, f = _split(r, places)
        groups.setdefault(k, ([], []))[0].append(f)
    for r in got:
        k, f = _split(r, places)
        groups.setdefault(k, ([], []))[1].append(f)
    missing, extra = [], []
    for k, (e, g) in groups.items():
        e, g = sorted(e), sorted(g)
        unmatched = list(g)
        for fe in e:
            hit = next((i for i, fg in enumerate(unmatched) if _close(fe, fg)), None)
            if hit is None:
                missing.append((k, fe))
            else:
                unmatched.pop(hit)
        extra += [(k, fg) for fg in unmatched]
    return missing, extra


def assert_same_rows(spark_df, sql: str, data_dir: str, places: int = 12, **relations) -> None:
    """``relations`` are DataFrames that the SQL reads besides the stored tables."""
    names, expected = duckdb_rows(sql, data_dir, **relations)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    missing, extra = diff_rows(expected, got, places)
    assert not missing and not extra, (
        f"{len(missing)} missing, {len(extra)} extra; "
        f"missing e.g. {missing[:3]}; extra e.g. {extra[:3]}")
