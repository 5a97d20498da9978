"""Which bodies count as complete JSON, and how exactly their values are kept."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotelake import queries as q
from quotelake.operators import normalize
from quotelake.plans import warehouse as tables
from quotelake.plans.warehouse import Warehouse
from quotelake.schemas import ENVELOPE
from quotelake.sources import landed as landing
from quotelake.streaming.landed import refresh_batch


def _classified(spark, endpoint: str, *bodies: str | None):
    at = dt.datetime(2026, 10, 31, 9, 0, 5)
    rows = [(n, endpoint, "bitcoin" if endpoint == "market_chart" else None, 200, at, at, body) for n, body in enumerate(bodies)]
    return landing.classify(spark.createDataFrame(rows, ENVELOPE))


# Bodies damaged on purpose, made up for the test.
@pytest.mark.parametrize(
    ("endpoint", "body"),
    [
        ("markets", '[{"id":"a"}] trailing'),
        ("markets", '[{"id":"a"}][1]'),
        ("markets", "[{'id':'a'}]"),
        ("markets", '[{"id":"a"}],"end"'),
        ("markets", '"[]"'),
        ("markets", "NaN"),
        ("markets", None),
        ("market_chart", '{"prices":[[1,2]]} junk'),
        ("market_chart", "NaN"),
        ("market_chart", "[1]"),
    ],
)
def test_broken_bodies_are_rejected(spark, endpoint, body):
    assert [r["reason"] for r in _classified(spark, endpoint, body).collect()] == ["malformed_body"]


def test_values_keep_their_type_and_digits(spark):
    body = '[{"id":"a","market_cap":12345678901234567.5,"total_volume":1.5E12}, "{\\"id\\":\\"x\\"}", 5, null]'
    rows = landing.snapshot_elements(_classified(spark, "markets", body)).orderBy("position").collect()
    assert [(r["id"], r["present"]) for r in rows] == [("a", ["id", "market_cap", "total_volume"]), (None, []), (None, []), (None, [])]
    quotes = normalize.normalize_market(_classified(spark, "markets", body)).collect()
    assert [(r["id"], r["market_cap"], r["total_volume"]) for r in quotes] == [("a", 12345678901234567, 1_500_000_000_000)]


def test_only_arrays_that_start_with_an_integer_are_pairs(spark):
    body = '{"prices":[[1,"2.5"],"[5,6]",["7",8],[1.5,2],[12],null,{"a":1}]}'
    pairs = landing.history_pairs(_classified(spark, "market_chart", body)).collect()
    assert [(r["position"], r["ts_ms"], r["price"]) for r in pairs] == [(0, 1, 2.5), (4, 12, 0.0)]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (q.mart_top_coins, tables.MART_TOP_COINS),
        (q.mart_portfolio, tables.MART_PORTFOLIO),
        (q.mart_price_change, tables.MART_PRICE_CHANGE),
        (q.mart_market_overview, tables.MART_MARKET_OVERVIEW),
    ],
)
def test_mart_queries_replace_what_the_mart_held(spark, small_dir, tmp_path, query, table):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create_layers()
    old = spark.range(3).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema.fields])
    warehouse.overwrite_mart(table, old)
    found = query(spark, small_dir, warehouse=warehouse).collect()
    assert found and not any(all(v is None for v in row) for row in found)
    assert sorted(map(str, warehouse.read(table).collect())) == sorted(map(str, found))


def test_a_late_batch_leaves_the_marts_on_the_newest_day(spark, small_dir, tmp_path):
    landed = q.landed_responses(spark, small_dir)
    day = F.to_date("fetched_at")
    fetched = landed.where("endpoint = 'markets' and status = 200").select(day).distinct().collect()
    *_, earlier, last = sorted(r[0] for r in fetched)
    late, newest = landed.where(day == F.lit(earlier)), landed.where(day == F.lit(last))
    found = []
    for name, batches in (("apart", [newest, late]), ("together", [newest.union(late)])):
        warehouse = Warehouse(spark, str(tmp_path / name))
        warehouse.create_layers()
        for number, batch in enumerate(batches):
            refresh_batch(warehouse, batch, number)
        marts = (tables.MART_TOP_COINS, tables.MART_PORTFOLIO, tables.MART_PRICE_CHANGE, tables.MART_MARKET_OVERVIEW)
        found.append([sorted(map(str, warehouse.read(mart).collect())) for mart in marts])
    assert found[0] == found[1] and len(found[0][3]) == 1


def test_of_a_repeated_key_the_last_value_counts(spark):
    body = '[{"id":"a","current_price":1,"id":"b"},{"id":"c"}]'
    rows = landing.snapshot_elements(_classified(spark, "markets", body)).orderBy("position").collect()
    assert [(r["id"], r["present"]) for r in rows] == [("b", ["id", "current_price"]), ("c", ["id"])]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_only_complete_lines_are_read(spark, tmp_path):
    # Lines made up for the test, some of them damaged on purpose.
    lines = ['{"response_id":1,"body":"x\\n\\u2028é","status":200,"fetched_at":"2026-10-31T09:00:00.123456Z"}', '{"response_id":2,"status":200', '{"response_id":3} {}', "[4]", "", '{"extra":5,"endpoint":"markets"}']
    (tmp_path / "landed.jsonl").write_text("\n".join(lines) + "\n")
    rows = landing.read_landed_lines(spark, str(tmp_path)).collect()
    assert [r.line for r in rows] == lines and all(r.file.endswith("landed.jsonl") for r in rows)
    assert [r.broken for r in rows] == [False, True, True, True, True, False]
    assert all(set(tuple(r)[:7]) == {None} for r in rows if r.broken)
    first, last = rows[0], rows[-1]
    assert (first.response_id, first.body, first.status, first.fetched_at) == (1, "x\n\u2028é", 200, dt.datetime(2026, 10, 31, 9, 0, 0, 123456))
    assert (last.response_id, last.endpoint) == (None, "markets")
