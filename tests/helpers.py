"""Comparison helpers: Spark results against DuckDB statements or plain values."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["satisfaction_train", "satisfaction_score", "label_feedback", "sparse_lines", "feature_catalog"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df, places: int = 6) -> list[tuple]:
    return sorted((tuple(norm(x, places) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str, places: int = 6) -> list[tuple]:
    return sorted((tuple(norm(x, places) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, con, sql: str, places: int = 6, rel: float = 1e-9) -> None:
    """Same rows, doubles equal to 6 places or within ``rel`` of each other.

    The relative bound covers values near 1e10, where doubles summed in a
    different order differ beyond the sixth decimal.
    """
    got, want = rows_of(df, places), sql_rows(con, sql, places)
    assert len(got) == len(want), (len(got), len(want))
    mismatched = [(g, w) for g, w in zip(got, want) if not close(g, w, rel)]
    assert not mismatched, mismatched[:3]


def brute_auc(pairs: list[tuple[float, float]]) -> float | None:
    """AUC by comparing every positive with every negative; ties count half."""
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))
