"""Compare a Spark job's rows with the rows of its DuckDB SQL.

Rows are compared as multisets after normalising values: doubles are
rounded to nine places (and compared within a tolerance), NaN and NULL are both treated as missing, and
arrays and dates become plain tuples and text.
"""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["incidents", "incident_arrivals", "export_lines", "schools", "beat_overrides"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9) + 0.0
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat(sep=" ") if isinstance(v, datetime.datetime) else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return normalised([tuple(r) for r in df.collect()])


def sql_rows(con, sql: str):
    return normalised(con.execute(sql).fetchall())


def diff(a, b, limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, sql {len(b)} rows\nonly spark: {only_a}\nonly sql: {only_b}"


def same(a, b, tol: float = 1e-6) -> bool:
    """Equal row lists, doubles within ``tol`` (absolute or relative)."""
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
                    return False
            elif x != y:
                return False
    return True


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def sort_coarse(rows):
    """Sort rows with doubles rounded coarsely, so tiny float noise cannot reorder them."""
    return sorted(rows, key=lambda r: _key(tuple(_coarse(v) for v in r)))
