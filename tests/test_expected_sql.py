"""Every query that has a SQL statement of its result, against DuckDB running that statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from quotelake import queries as q
from quotelake.expected_sql import EXPECTED_SQL

TABLES = ("landed_responses", "market_quotes", "price_points")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.8g}") + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(v)
    return v


def normalised(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_query_matches_sql(spark, tables, duck, name):
    got = getattr(q, name)(spark, tables).collect()
    want = duck.execute(EXPECTED_SQL[name]).fetchall()
    assert normalised(got) == normalised(want)
