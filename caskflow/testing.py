"""Helpers for checking job results against DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections.abc import Iterable

from caskflow.sources.landing import SOURCE_NAMES


def duckdb_connection(data_dir: str, tables: Iterable[str] = SOURCE_NAMES):
    """An in-process DuckDB connection with each ``<data_dir>/<t>.parquet`` as view ``t``."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, str(v)))
    return out


def rows_equal(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> tuple[bool, str]:
    """Compare two result sets as multisets, numbers within a small tolerance."""
    ra = sorted([tuple(_norm(v) for v in r) for r in a], key=_sort_key)
    rb = sorted([tuple(_norm(v) for v in r) for r in b], key=_sort_key)
    if len(ra) != len(rb):
        return False, f"row counts differ: {len(ra)} vs {len(rb)}"
    for x, y in zip(ra, rb):
        for i, (u, v) in enumerate(zip(x, y)):
            if u is None or v is None:
                if u is not v and not (u is None and v is None):
                    return False, f"column {i}: {x} vs {y}"
                continue
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) \
                    and not isinstance(u, bool) and not isinstance(v, bool):
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"column {i}: {x} vs {y}"
            elif u != v:
                return False, f"column {i}: {x} vs {y}"
    return True, ""
