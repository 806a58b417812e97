"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pytest

from keyedflow.session import local_session
from keyedflow.sources.topics import TOPICS, topic_path


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8, app="keyedflow-tests")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each topic dump registered as a view."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TOPICS:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{topic_path(folder, t)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v))
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        return ("num", round(v, 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", v)
    return v


def canon(rows) -> list[tuple]:
    """Rows as sorted tuples of comparable values."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return canon(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return canon(con.sql(sql).fetchall())


ENVELOPE_DDL = "key binary, value binary, ts timestamp, partition int, offset bigint"
T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    """A timestamp ``seconds`` after 2024-01-01 00:00:00 UTC."""
    return T0 + dt.timedelta(seconds=seconds)


def text(s):
    return None if s is None else s.encode("utf-8")


def be(n: int) -> bytes:
    return int(n).to_bytes(8, "big", signed=True)


def envelope(spark, rows):
    """Raw topic rows: (key, value, ts, partition, offset); text is UTF-8 encoded."""
    fixed = [
        (text(k) if isinstance(k, str) else k, text(v) if isinstance(v, str) else v, ts, p, o)
        for k, v, ts, p, o in rows
    ]
    return spark.createDataFrame(fixed, ENVELOPE_DDL)


def in_order(rows, partition: int = 0, start_seconds: float = 0.0, step: float = 1.0):
    """(key, value) pairs as raw rows of one partition, one second apart."""
    return [(k, v, at(start_seconds + i * step), partition, i) for i, (k, v) in enumerate(rows)]
