"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("yellow_tripdata", "green_tripdata", "file_deliveries", "taxi_zones")

# DuckDB type names and the Spark simple type names they correspond to.
_TYPE_MAP = {
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def duckdb_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _spark_type(duck: str) -> str:
    if duck.startswith("DECIMAL"):
        return duck.lower().replace(" ", "")
    return _TYPE_MAP.get(duck, duck.lower())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _key(row):
    """Sorts rows; doubles by six digits, so that those that count as equal meet."""
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _same(a, b) -> bool:
    """Equal values; doubles may differ by a billionth."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_same, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, drop: tuple[str, ...] = ()) -> None:
    """Assert equal column names, types and rows (as multisets; doubles to a billionth)."""
    rel = con.sql(sql)
    duck_cols = [c for c in rel.columns if c not in drop]
    duck_types = {c: _spark_type(str(t)) for c, t in zip(rel.columns, rel.types)}
    sdf = spark_df.drop(*drop)
    assert sdf.columns == duck_cols, f"columns differ:\n spark {sdf.columns}\n sql   {duck_cols}"
    spark_types = dict(sdf.dtypes)
    for c in duck_cols:
        assert spark_types[c] == duck_types[c], f"type of {c}: spark {spark_types[c]} sql {duck_types[c]}"
    got = sorted((tuple(_norm(v) for v in r) for r in sdf.collect()), key=_key)
    idx = [rel.columns.index(c) for c in duck_cols]
    want = sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} sql {len(want)}"
    for g, w in zip(got, want):
        assert _same(g, w), f"first differing row:\n spark {g}\n sql   {w}"
