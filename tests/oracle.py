"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ("click_log", "buy_log", "test_click_log", "log_lines", "session_scores")


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def compare(df, con, sql, ordered=False, rel=1e-9):
    cols = df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols, f"columns {cols} != {names}"
    exp = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert len(got) == len(exp), f"{len(got)} rows != {len(exp)}"
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert _close(g, e, rel), f"{g} != {e}"
