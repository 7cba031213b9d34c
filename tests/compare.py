"""Compare a Spark result with the reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from metricwatch.reference_sql import RAW_TABLES, statement


def duckdb_result_sql(base: str, sql: str) -> pd.DataFrame:
    """Run SQL in DuckDB with the raw tables of ``base`` registered as views under their names."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def duckdb_result(base: str, name: str) -> pd.DataFrame:
    return duckdb_result_sql(base, statement(name))


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (pd.Timestamp,)):
        return v.isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:+.6e}") for v in row)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False)), key=_key)


def close(a, b, rel: float = 1e-9, abs_: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, limit: int = 5) -> list[str]:
    """Differences between two results, ignoring row order; empty when they agree."""
    problems = []
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return [f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"]
    if len(spark_pdf) != len(duck_pdf):
        problems.append(f"row count {len(spark_pdf)} vs {len(duck_pdf)}")
    cols = list(spark_pdf.columns)
    a, b = rows_of(spark_pdf, cols), rows_of(duck_pdf, cols)
    for ra, rb in zip(a, b):
        if not all(close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra}\n  sql {rb}")
            if len(problems) >= limit:
                break
    return problems
