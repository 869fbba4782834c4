"""Comparison helpers for tests: DuckDB over the same Parquet tables."""

import contextlib
import io
import math
import os

import duckdb

TABLES = ("sales_transactions", "sales_feed", "catalog_columns", "profile_baselines",
          "eval_questions", "sql_attempts", "result_rows", "eval_run_log")


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def same_rows(got, want, tol=0.0):
    """Multiset equality of two row lists, numbers within ``tol``."""
    key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
    g, w = sorted(got, key=key), sorted(want, key=key)
    if len(g) != len(w):
        return False
    for a, b in zip(g, w):
        if len(a) != len(b):
            return False
        for x, y in zip(a, b):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and x is not None and y is not None:
                if abs(x - y) > tol + 1e-9:
                    return False
            elif x != y:
                return False
    return True


def plan_text(df):
    """The plan of a query as ``explain`` prints it."""
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain("formatted")
    return text.getvalue()
