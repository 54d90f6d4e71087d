"""Multiset comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import json
from collections import Counter

import duckdb

TABLES = ("posts", "status_lines", "language_lines", "tag_totals", "pages")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value, name: str):
    if name == "json" and isinstance(value, str):
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, "") for v in value)
    if hasattr(value, "asDict"):
        return tuple(sorted(value.asDict().items()))
    return value


def rows_of_spark(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c], c) for c in cols) for r in df.toLocalIterator())


def rows_of_duck(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(v, c) for v, c in zip(row, cols)) for row in rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (same column names), else a short report."""
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duck(con, sql)
    if list(s_cols) != list(d_cols):
        return f"columns differ: spark {s_cols} vs reference {d_cols}"
    if s_rows == d_rows:
        return None
    extra = list((s_rows - d_rows).items())[:limit]
    missing = list((d_rows - s_rows).items())[:limit]
    return (f"spark {sum(s_rows.values())} rows, reference {sum(d_rows.values())}; "
            f"only in spark: {extra}; only in reference: {missing}")
