"""Helpers shared by the tests: test-data folders, DuckDB views and row comparison."""

import datetime
import math
import os

import duckdb

TABLES = ["questions", "answers", "tags", "post_updates", "trend_coefficients"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, datetime.datetime):
        if value.tzinfo:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    return value


def rows(records) -> list[tuple]:
    """Rows as comparable, sorted tuples (floats rounded, times in naive UTC)."""
    out = [tuple(norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df) -> list[tuple]:
    return rows(df.collect())
