"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def data_root() -> str:
    root = os.environ["TEST_DATA_DIR"]
    return root


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", v.timestamp())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return ("n", float(v))
    if hasattr(v, "__float__") and not isinstance(v, str):
        return ("n", float(v))
    if v is None:
        return ("z", None)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def _sort_key(row):
    out = []
    for kind, v in row:
        if kind == "n":
            out.append((kind, 0 if math.isnan(v) else 1, round(v, 6) if not math.isnan(v) else 0.0))
        elif kind == "z":
            out.append(("a", 0, 0))
        else:
            out.append((kind, 1, v))
    return out


def _close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    ka, va = a
    kb, vb = b
    if ka == "n" and kb == "n":
        if math.isnan(va) or math.isnan(vb):
            return math.isnan(va) and math.isnan(vb)
        return math.isclose(va, vb, rel_tol=rel, abs_tol=abs_)
    if ka == "l" and kb == "l":
        return len(va) == len(vb) and all(_close(x, y, rel, abs_) for x, y in zip(va, vb))
    return a == b


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*[f"`{c}`" for c in cols]).collect()]


def rows_of_duck(con, sql, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    cols = columns or names
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(spark_rows, duck_rows, rel=1e-6):
    """Equal as multisets of rows, numbers within a relative tolerance."""
    assert len(spark_rows) == len(duck_rows), f"{len(spark_rows)} rows against {len(duck_rows)}"
    a = sorted(spark_rows, key=_sort_key)
    b = sorted(duck_rows, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y)
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"row {i}: {x} != {y}"
