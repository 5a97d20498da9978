"""Repairs of the stored layers, over small tables made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from quotelake import queries as q
from quotelake.operators import series
from quotelake.plans import jobs, repairs
from quotelake.plans.warehouse import CLEANED_HISTORY_TABLE, CLEANED_MARKET_TABLE, MARTS, RAW_HISTORY_TABLE, RAW_MARKET_TABLE, Warehouse

AS_OF, RUN_TS = "2026-10-31", "2026-10-31T23:59:59Z"
DAY = dt.date(2026, 10, 30)


def at(day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2026, 10, day, hour)


def quotes(spark, *rows):
    """Raw quotes from (coin, price, quoted, loaded, position)."""
    full = [(c, "s", "n", "", p, 100, 10, p, p, 0.0, 0.0, quoted, loaded, pos) for c, p, quoted, loaded, pos in rows]
    return spark.createDataFrame(full, RAW_MARKET_TABLE.schema)


def points(spark, *rows):
    """Raw history points from (day, price, coin, loaded, position)."""
    return spark.createDataFrame(list(rows), RAW_HISTORY_TABLE.schema)


def values(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repair_rewrites_only_days_that_late_rows_changed(spark):
    warehouse = Warehouse.fresh(spark, "repair")
    on_time = quotes(spark, ("a", 1.0, at(29), at(29), 0), ("a", 2.0, at(30), at(30), 1))
    late = quotes(spark, ("a", 3.0, at(30, 10), at(31), 2), ("b", 4.0, at(30), at(31), 3), ("c", 5.0, at(28), at(31), 4))
    history = points(spark, (DAY, 7.0, "a", at(30), 0))
    jobs.seed_cleaned(warehouse, on_time, history)
    jobs.seed_raw(warehouse, on_time.union(late), history)
    assert values(repairs.repair_cleaned_days(warehouse, AS_OF, RUN_TS)) == [
        ("cleaned.market_data", dt.date(2026, 10, 28), 1, 0),
        ("cleaned.market_data", DAY, 1, 1),
    ]
    assert values(warehouse.read(CLEANED_MARKET_TABLE)) == values(series.cleaned_market_rows(on_time.union(late)))
    assert {r["coin_id"] for r in warehouse.read(MARTS["top_coins"]).collect()} == {"a", "b", "c"}
    assert repairs.repair_cleaned_days(warehouse, AS_OF, RUN_TS).count() == 0


def test_gaps_take_the_quoted_price_until_a_history_comes(spark):
    warehouse = Warehouse.fresh(spark, "gaps")
    odd = [("nan", float("nan")), ("inf", float("inf")), ("zero", 0.0)]
    quoted = quotes(
        spark, ("a", 1.5, at(29), at(29), 0), ("a", 2.5, at(30), at(30), 1), ("b", 9.0, at(30), at(30), 2),
        *[(coin, price, at(30), at(30), 3 + i) for i, (coin, price) in enumerate(odd)],
    )
    history = points(spark, (DAY, 0.0, "a", at(30), 0), (DAY, 8.0, "b", at(30), 1))
    jobs.seed_raw(warehouse, None, history)
    jobs.seed_cleaned(warehouse, quoted, history)
    first = values(repairs.fill_history_gaps(warehouse, RUN_TS))
    assert [r[:3] for r in first] == [("a", dt.date(2026, 10, 29), 1.5), ("a", DAY, 2.5), ("b", DAY, 8.0)]
    assert first[0][3] == dt.datetime(2026, 10, 31, 23, 59, 59)
    assert values(repairs.fill_history_gaps(warehouse, RUN_TS)) == first
    assert warehouse.read(RAW_HISTORY_TABLE).count() == 4
    assert warehouse.read(MARTS["price_change_pct"]).count() == 3
    jobs.upsert_cleaned_history(warehouse, points(spark, (DAY, 2.6, "a", dt.datetime(2026, 11, 1), 0)))
    assert ("a", DAY, 2.6) in [r[:3] for r in values(warehouse.read(CLEANED_HISTORY_TABLE))]


@pytest.mark.parametrize("folder", ["odd"])
def test_restored_tables_equal_the_plain_queries(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {r["table_name"]: r for r in q.restore_warehouse(spark, tables).collect()}
    assert len(got) == 8
    market, history = q.normalize_market(spark, tables), q.normalize_history(spark, tables)
    cleaned = series.cleaned_market_rows(market)
    assert got["raw.market_data"]["row_count"] == market.count()
    assert got["raw.price_history"]["row_count"] == history.count()
    assert got["raw.price_history"]["coins"] == history.where("coin_id is not null").select("coin_id").distinct().count()
    assert got["cleaned.market_data"]["row_count"] == cleaned.count()
    assert got["cleaned.market_data"]["days"] == cleaned.select("price_date").distinct().count()
    assert got["cleaned.price_history"]["row_count"] == series.cleaned_history_rows(history).count()
    assert got["mart.market_overview"]["row_count"] == 1 and got["mart.top_coins"]["coins"] is None
