"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import pandas as pd


def _norm(v, json_col: bool = False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 7) + 0.0
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return int(ts.value // 1000)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) and v and isinstance(v[0], tuple) and len(v[0]) == 2:
        return tuple(sorted((k, _norm(x)) for k, x in v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if json_col and isinstance(v, str):
        return json.dumps(json.loads(v, parse_int=float, parse_float=lambda s: float(s) + 0.0), sort_keys=True)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def rows_of_spark(df, json_cols=()):
    cols = df.columns
    return sorted(
        (tuple(_norm(r[c], c in json_cols) for c in cols) for r in df.collect()), key=repr
    )


def rows_of_duck(con, sql, cols, json_cols=()):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c], c in json_cols) for c in cols))
    return sorted(out, key=repr)


def assert_same(df, con, sql, json_cols=(), ordered=False):
    got = rows_of_spark(df, json_cols)
    want = rows_of_duck(con, sql, df.columns, json_cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    extra = Counter(got) - Counter(want)
    missing = Counter(want) - Counter(got)
    assert not extra and not missing, f"unexpected {list(extra)[:3]}; missing {list(missing)[:3]}"
