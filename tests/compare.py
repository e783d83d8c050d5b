"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = (
    "sale_text",
    "incident_csv",
    "weather_msgs",
    "weather_json",
    "click_msgs",
    "click_count_log",
    "lookup_requests",
)


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


class Expected:
    """Column names and rows of a DuckDB result."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def __len__(self) -> int:
        return len(self.rows)


def duckdb_result(folder: str, sql: str) -> Expected:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return Expected(columns, cursor.fetchall())


def _normal(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, int):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff(spark_df, expected: Expected, ordered: bool = False) -> list[str]:
    """Differences between a Spark DataFrame and an expected result."""
    if spark_df.columns != expected.columns:
        return [f"columns {spark_df.columns} != {expected.columns}"]
    got_rows = [tuple(_normal(v) for v in row) for row in spark_df.collect()]
    want_rows = [tuple(_normal(v) for v in row) for row in expected.rows]
    problems = []
    if len(got_rows) != len(want_rows):
        problems.append(f"row count {len(got_rows)} != {len(want_rows)}")
    if not ordered:
        got_rows, want_rows = sorted(got_rows, key=_key), sorted(want_rows, key=_key)
    for g, w in zip(got_rows, want_rows):
        if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w)):
            problems.append(f"{g} != {w}")
            if len(problems) > 10:
                break
    return problems
