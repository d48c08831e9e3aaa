"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["fares", "fare_requests", "price_history", "form_choices", "model_scores"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf[cols].itertuples(index=False, name=None)]


def _sort_key(r):
    return tuple((0, "") if v is None else (1, str(v)) for v in r)


def assert_same(spark_df, root: str, sql: str, keys: list[str] | None = None,
                ordered: bool = False, rel: float = 1e-6) -> None:
    got = spark_df.toPandas()
    want = duck(root, sql)
    cols = list(got.columns)
    assert cols == list(want.columns), f"columns differ: {cols} vs {list(want.columns)}"
    g, w = rows(got, cols), rows(want, cols)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs duckdb {len(w)}"
    if not ordered:
        idx = [cols.index(k) for k in (keys or cols)]
        g = sorted(g, key=lambda r: _sort_key([r[i] for i in idx]))
        w = sorted(w, key=lambda r: _sort_key([r[i] for i in idx]))
    for a, b in zip(g, w):
        assert _close(a, b, rel), f"rows differ:\n spark  {a}\n duckdb {b}"
