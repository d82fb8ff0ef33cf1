"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import decimal

import duckdb

from tests.conftest import SOURCE_TABLES


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in SOURCE_TABLES:
        con.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')"
        )
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows(values) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in values]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(df, sql: str, source_dir: str) -> None:
    got = rows(df.collect())
    expected = rows(duck(source_dir).execute(sql).fetchall())
    assert len(got) == len(expected), (len(got), len(expected))
    if got != expected:
        only_got = [r for r in got if r not in expected][:5]
        only_expected = [r for r in expected if r not in got][:5]
        raise AssertionError(f"differs: spark-only {only_got} sql-only {only_expected}")
