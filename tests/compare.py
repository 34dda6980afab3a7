"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("news_lines", "loan_listings", "econ_observations", "econ_series", "saved_day_tones")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _split(row: tuple) -> tuple[tuple, tuple]:
    key = tuple(v if not isinstance(v, float) else "<f>" for v in row)
    return key, tuple(v for v in row if isinstance(v, float))


def _close(a: tuple, b: tuple, rel: float) -> bool:
    if rel == 0:
        return a == b
    return all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-9) for x, y in zip(a, b))


def _normalize(rows: list[dict], cols: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in cols) for r in rows]


def multiset_diff(a: list[tuple], b: list[tuple], rel: float = 1e-7) -> tuple[list, list]:
    """Rows of a without a match in b and vice versa; floats match within `rel`."""
    ga: dict = {}
    gb: dict = {}
    for r in a:
        k, f = _split(r)
        ga.setdefault(k, []).append((f, r))
    for r in b:
        k, f = _split(r)
        gb.setdefault(k, []).append((f, r))
    only_a, only_b = [], []
    for k in set(ga) | set(gb):
        xa = sorted(ga.get(k, []), key=lambda t: tuple((v is None, v or 0.0) for v in t[0]))
        xb = sorted(gb.get(k, []), key=lambda t: tuple((v is None, v or 0.0) for v in t[0]))
        used = [False] * len(xb)
        for fa, ra in xa:
            hit = False
            for j, (fb, _) in enumerate(xb):
                if not used[j] and _close(fa, fb, rel):
                    used[j] = hit = True
                    break
            if not hit:
                only_a.append(ra)
        only_b += [rb for j, (_, rb) in enumerate(xb) if not used[j]]
    return only_a, only_b


def compare(spark_df, con, sql: str, limit: int = 5, rel: float = 1e-7) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal)."""
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    drows = [dict(zip(dcols, r)) for r in res.fetchall()]
    scols = spark_df.columns
    problems = []
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        problems.append(f"columns differ: spark={scols} sql={dcols}")
        common = [c for c in scols if c.lower() in {d.lower() for d in dcols}]
    else:
        common = scols
    lower = {d.lower(): d for d in dcols}
    srows = [r.asDict() for r in spark_df.collect()]
    a = _normalize(srows, common)
    b = _normalize([{c: r[lower[c.lower()]] for c in common} for r in drows], common)
    only_s, only_d = multiset_diff(a, b, rel)
    if only_s or only_d:
        problems.append(f"rows differ: spark={len(srows)} sql={len(drows)} "
                        f"only_spark={len(only_s)} only_sql={len(only_d)}")
        problems += [f"  spark-only {r}" for r in only_s[:limit]]
        problems += [f"  sql-only   {r}" for r in only_d[:limit]]
    return problems
