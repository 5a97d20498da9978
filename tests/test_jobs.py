"""Warehouse writes and batch jobs: results, reruns and failure before any write."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotelake import queries as q
from quotelake.operators import series
from quotelake.plans import jobs
from quotelake.plans.warehouse import (
    CLEANED_HISTORY_TABLE,
    CLEANED_MARKET_TABLE,
    MARTS,
    QUARANTINE_LINES,
    QUARANTINE_RESPONSES,
    RAW_HISTORY_TABLE,
    RAW_MARKET_TABLE,
    Warehouse,
)

from . import plain_python as pp

AS_OF = dt.date(2026, 10, 31)
RUN_TS = "2026-10-31T23:59:59Z"


@pytest.fixture(scope="module")
def tables(odd_dir):
    return odd_dir


@pytest.fixture(scope="module")
def landed(tables):
    return pq.read_table(os.path.join(tables, "landed_responses.parquet")).to_pylist()


@pytest.fixture(scope="module")
def stored_quotes(tables):
    rows = pq.read_table(os.path.join(tables, "market_quotes.parquet")).to_pylist()
    return [
        (
            r["id"], r["symbol"], r["name"], r["image"], r["current_price"], r["market_cap"], r["total_volume"],
            r["high_24h"], r["low_24h"], r["price_change_24h"], r["price_change_percentage_24h"],
            pp.utc_naive(r["last_updated"]), pp.utc_naive(r["loaded_at"]), r["src_pos"],
        )
        for r in rows
    ]


def cleaned_of(quotes):
    """Plain dedup of raw quote tuples into cleaned rows keyed by (coin_id, price_date)."""
    best = {}
    for qt in quotes:
        key = (qt[0], qt[11].date())
        if key not in best or (qt[12], qt[13]) > (best[key][12], best[key][13]):
            best[key] = qt
    return {
        key: (qt[0], qt[1], qt[2], qt[4], qt[5], qt[6], qt[7], qt[8], qt[10], qt[11].date(), qt[12])
        for key, qt in best.items()
    }


@pytest.fixture(scope="module")
def stored_points(tables):
    rows = pq.read_table(os.path.join(tables, "price_points.parquet")).to_pylist()
    return [(r["date"], r["price"], r["coin_id"], pp.utc_naive(r["loaded_at"]), r["src_pos"]) for r in rows]


def cleaned_points(points):
    """Plain dedup of raw history tuples into cleaned rows keyed by (coin_id, date)."""
    newest = {(p[2], p[0]): p for p in sorted(points, key=lambda p: p[3:])}
    return {key: (p[2], p[0], p[1], p[3]) for key, p in newest.items()}


def rows(df):
    return sorted((tuple(pp.utc_naive(x) if isinstance(x, dt.datetime) else x for x in r) for r in df.collect()), key=repr)


def test_refresh_day_promotes_only_the_run_day(spark, tables, landed, stored_quotes):
    todays = [r for r in landed if pp.utc_naive(r["fetched_at"]).date() == AS_OF]
    new = pp.normalize_market(todays)
    want = [v for (coin, day), v in cleaned_of(stored_quotes + new).items() if day == AS_OF]
    got = rows(q.refresh_day(spark, tables))
    assert got == sorted(want, key=repr)


def test_retry_refresh_day_equals_one_run(spark, tables):
    assert rows(q.retry_refresh_day(spark, tables)) == rows(q.refresh_day(spark, tables))


def test_retry_leaves_marts_as_one_run(spark, tables):
    once, twice = Warehouse.fresh(spark, "once"), Warehouse.fresh(spark, "twice")
    landed = q.landed_responses(spark, tables)
    for warehouse in (once, twice):
        jobs.seed_raw(warehouse, q.market_quotes(spark, tables), q.price_points(spark, tables))
    jobs.refresh_day(once, landed, AS_OF, RUN_TS)
    jobs.load_day(twice, landed, AS_OF)
    jobs.refresh_day(twice, landed, AS_OF, RUN_TS)
    for table in MARTS.values():
        assert rows(once.read(table)) == rows(twice.read(table))
    assert rows(once.read(CLEANED_HISTORY_TABLE)) == rows(twice.read(CLEANED_HISTORY_TABLE))


def test_refresh_day_fails_before_any_write_without_a_history_feed(spark, tables):
    warehouse = Warehouse.fresh(spark, "one-feed")
    only_markets = q.landed_responses(spark, tables).where(F.col("endpoint") == "markets")
    with pytest.raises(jobs.NoUsableResponse):
        jobs.refresh_day(warehouse, only_markets, AS_OF, RUN_TS)
    for table in (RAW_MARKET_TABLE, RAW_HISTORY_TABLE, CLEANED_MARKET_TABLE, QUARANTINE_RESPONSES):
        assert warehouse.read(table).count() == 0


def test_rebuild_range_keeps_days_outside_and_clears_empty_days(spark, tables, stored_quotes):
    warehouse = Warehouse.fresh(spark, "rebuild")
    quotes = q.market_quotes(spark, tables)
    jobs.seed_cleaned(warehouse, quotes, None)
    before = {r["price_date"]: r for r in warehouse.read(CLEANED_MARKET_TABLE).groupBy("price_date").count().collect()}
    # Raw holds only quotes up to 2026-10-20; rebuilding 10-15..10-31 must empty 10-21..10-31.
    jobs.seed_raw(warehouse, quotes.where(F.col("last_updated") < F.lit(dt.datetime(2026, 10, 21))), None)
    start, end = dt.date(2026, 10, 15), dt.date(2026, 10, 31)
    for _ in range(2):
        jobs.rebuild_range(warehouse, start, end, AS_OF, RUN_TS)
    after = warehouse.read(CLEANED_MARKET_TABLE)
    cut = [qt for qt in stored_quotes if qt[11] < dt.datetime(2026, 10, 21)]
    want = {k: v for k, v in cleaned_of(cut).items() if start <= k[1] <= end}
    assert rows(after.where(F.col("price_date").between(start, end))) == sorted(want.values(), key=repr)
    outside = after.where(~F.col("price_date").between(start, end)).groupBy("price_date").count().collect()
    assert {r["price_date"]: r["count"] for r in outside} == {
        d: r["count"] for d, r in before.items() if not start <= d <= end
    }


def test_replace_day_with_empty_slice_clears_only_that_day(spark, tables):
    warehouse = Warehouse.fresh(spark, "empty-day")
    jobs.seed_cleaned(warehouse, q.market_quotes(spark, tables), None)
    full = rows(warehouse.read(CLEANED_MARKET_TABLE))
    empty = spark.createDataFrame([], CLEANED_MARKET_TABLE.schema)
    warehouse.replace_day(CLEANED_MARKET_TABLE, empty, AS_OF)
    assert rows(warehouse.read(CLEANED_MARKET_TABLE)) == [r for r in full if r[9] != AS_OF]


def test_upsert_cleaned_market_keeps_newest_version(spark, tables, landed, stored_quotes):
    table = cleaned_of(stored_quotes)
    batch = cleaned_of(pp.normalize_market(landed))
    merged = dict(table)
    for key, row in batch.items():
        if key not in table or row[10] >= table[key][10]:
            merged[key] = row
    assert rows(q.upsert_cleaned_market(spark, tables)) == sorted(merged.values(), key=repr)


def test_dedup_does_not_depend_on_partitioning(spark, tables):
    quotes = q.market_quotes(spark, tables)
    shuffled = quotes.repartition(13, F.rand(seed=7)).sortWithinPartitions(F.rand(seed=3))
    assert rows(series.cleaned_market_rows(shuffled)) == rows(series.cleaned_market_rows(quotes))


def test_refresh_marts_is_rerunnable(spark, tables):
    warehouse = Warehouse.fresh(spark, "marts")
    jobs.seed_cleaned(warehouse, q.market_quotes(spark, tables), q.price_points(spark, tables))
    first = rows(jobs.refresh_marts(warehouse, AS_OF, RUN_TS))
    contents = {name: rows(warehouse.read(t)) for name, t in MARTS.items()}
    assert rows(jobs.refresh_marts(warehouse, AS_OF, RUN_TS)) == first
    assert {name: rows(warehouse.read(t)) for name, t in MARTS.items()} == contents
    counts = dict(first)
    assert counts["top_coins"] <= 10 and counts["portfolio_5"] <= 5 and counts["market_overview"] == 1


def test_price_change_is_never_negative_with_positive_prices(spark, tables):
    change = q.mart_price_change(spark, tables)
    by_coin = change.groupBy("coin_id").agg(F.min("price").alias("low"), F.min("change_pct").alias("least"))
    for r in by_coin.collect():
        if r["low"] > 0:
            assert r["least"] == pytest.approx(0.0)


def test_create_layers_declares_every_table_and_seeds_raw_and_cleaned(spark, tables):
    got = {(r["layer"], r["table_name"]): r for r in q.create_layers(spark, tables).collect()}
    quotes = pq.read_table(os.path.join(tables, "market_quotes.parquet")).to_pylist()
    points = pq.read_table(os.path.join(tables, "price_points.parquet")).to_pylist()
    assert set(got) == {
        ("raw", "market_data"),
        ("raw", "price_history"),
        ("cleaned", "market_data"),
        ("cleaned", "price_history"),
        ("mart", "top_coins"),
        ("mart", "portfolio_5"),
        ("mart", "price_change_pct"),
        ("mart", "market_overview"),
        ("quarantine", "responses"),
        ("quarantine", "elements"), ("quarantine", "lines"),
    }
    assert got[("raw", "market_data")]["row_count"] == len(quotes)
    assert got[("raw", "price_history")]["row_count"] == len(points)
    market_keys = {(r["id"], pp.utc_naive(r["last_updated"]).date()) for r in quotes}
    assert got[("cleaned", "market_data")]["row_count"] == len(market_keys)
    assert got[("cleaned", "price_history")]["row_count"] == len({(r["coin_id"], r["date"]) for r in points})
    assert all(row["row_count"] == 0 for key, row in got.items() if key[0] in ("mart", "quarantine"))
    assert got[("cleaned", "market_data")]["partition_columns"] == ["price_date"]
    assert got[("cleaned", "market_data")]["sort_key"] == ["price_date", "coin_id"]
    assert got[("raw", "market_data")]["columns"][-2:] == ["loaded_at", "src_pos"]


def test_appends_keep_every_stored_and_new_row(spark, tables, landed, stored_quotes, stored_points):
    assert rows(q.append_raw_market(spark, tables)) == sorted(stored_quotes + pp.normalize_market(landed), key=repr)
    assert rows(q.append_raw_history(spark, tables)) == sorted(stored_points + pp.normalize_history(landed), key=repr)


def test_replaced_day_holds_only_the_new_slice(spark, tables, landed, stored_quotes, stored_points):
    for query, stored, new in (
        (q.replace_day_slice, cleaned_of(stored_quotes), cleaned_of(pp.normalize_market(landed))),
        (q.replace_history_day_slice, cleaned_points(stored_points), cleaned_points(pp.normalize_history(landed))),
    ):
        want = [v for k, v in stored.items() if k[1] != AS_OF] + [v for k, v in new.items() if k[1] == AS_OF]
        assert rows(query(spark, tables)) == sorted(want, key=repr)


def test_upsert_cleaned_history_keeps_newest_version(spark, tables, landed, stored_points):
    merged = cleaned_points(stored_points)
    for key, row in cleaned_points(pp.normalize_history(landed)).items():
        if key not in merged or row[3] >= merged[key][3]:
            merged[key] = row
    assert rows(q.upsert_cleaned_history(spark, tables)) == sorted(merged.values(), key=repr)


def test_refresh_history_day_takes_stored_and_fetched_points(spark, tables, landed, stored_points):
    todays = [r for r in landed if pp.utc_naive(r["fetched_at"]).date() == AS_OF]
    want = [v for k, v in cleaned_points(stored_points + pp.normalize_history(todays)).items() if k[1] == AS_OF]
    assert rows(q.refresh_history_day(spark, tables)) == sorted(want, key=repr)


def test_published_tables_answer_sql_after_each_refresh(spark, tables):
    warehouse = Warehouse.fresh(spark, "published")
    warehouse.publish()
    assert spark.sql("SELECT * FROM mart.top_coins").count() == 0
    jobs.seed_cleaned(warehouse, q.market_quotes(spark, tables), q.price_points(spark, tables))
    jobs.refresh_marts(warehouse, AS_OF, RUN_TS)
    warehouse.publish()
    assert rows(spark.sql("SELECT * FROM mart.top_coins")) == rows(warehouse.read(MARTS["top_coins"])) != []
    day = spark.sql(f"SELECT count(*) FROM cleaned.market_data WHERE price_date = DATE'{AS_OF}'").first()[0]
    assert day == warehouse.read_days(CLEANED_MARKET_TABLE, AS_OF, AS_OF).count() > 0


def test_load_counts_every_landing_once(spark, tables, landed):
    warehouse = Warehouse.fresh(spark, "load-counts")
    jobs.load_raw(warehouse, q.landed_responses(spark, tables), load_id="first")
    jobs.load_raw(warehouse, q.landed_responses(spark, tables), load_id="second")
    want = {"raw/market_data": len(pp.normalize_market(landed)), "raw/price_history": len(pp.normalize_history(landed))}
    loaded = lambda load: {t.folder: warehouse.read_with_partitions(t).where(F.col("load_id") == load).count() for t in (RAW_MARKET_TABLE, RAW_HISTORY_TABLE)}
    assert loaded("first") == loaded("second") == want


@pytest.mark.parametrize(
    ("table", "key"), [(RAW_MARKET_TABLE, ["id", "last_updated"]), (CLEANED_MARKET_TABLE, ["coin_id"])]
)
def test_stored_files_are_sorted_by_coin(spark, tables, table, key):
    warehouse = Warehouse.fresh(spark, "sorted")
    jobs.seed_raw(warehouse, q.market_quotes(spark, tables), None)
    jobs.seed_cleaned(warehouse, q.market_quotes(spark, tables), None)
    files = [os.path.join(d, f) for d, _, fs in os.walk(warehouse.path(table)) for f in fs if f.endswith(".parquet")]
    assert files
    for file in files:
        stored = [tuple(r.values()) for r in pq.ParquetFile(file).read(columns=key).to_pylist()]
        assert stored == sorted(stored)


def test_inserts_by_sql_are_stamped_with_their_time(spark):
    before = dt.datetime.now()
    Warehouse(spark, Warehouse.fresh(spark, "sql-defaults").root).create_layers()
    spark.sql("INSERT INTO mart.market_overview (total_market_cap, total_volume_24h, total_coins) VALUES (1, 2, 3)")
    spark.sql("INSERT INTO raw.price_history (price, coin_id, src_pos, date, load_id) VALUES (1.5, 'kavo', 1, DATE '2026-10-31', 'by-hand')")
    for table in ("mart.market_overview", "raw.price_history"):
        (stamp,) = [r.loaded_at for r in spark.table(table).collect()]
        assert before - dt.timedelta(seconds=1) <= stamp <= dt.datetime.now()
    names = {f"{t.namespace[0]}.{t.name}" for layer in ("raw", "cleaned", "mart") for t in spark.catalog.listTables(layer)}
    assert len(names) == 8


def test_text_lines_load_like_parquet_and_broken_ones_go_to_quarantine(spark, tables, tmp_path):
    landed = q.landed_responses(spark, tables)
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "timeZone": "UTC"}
    landed.select(F.to_json(F.struct("*"), options)).write.option("lineSep", "\n").text(f"{tmp_path}/lines")
    # A line cut short, made up for the test.
    (tmp_path / "lines" / "cut.txt").write_text('{"response_id": 7, "status"\n')
    warehouse, other = Warehouse.fresh(spark, "lines"), Warehouse.fresh(spark, "parquet")
    read = jobs.load_json_lines(warehouse, f"{tmp_path}/lines")
    assert read.where("not broken").drop("broken").exceptAll(landed).isEmpty() and read.count() == landed.count() + 1
    jobs.load_raw(other, landed)
    for table in (RAW_MARKET_TABLE, RAW_HISTORY_TABLE, QUARANTINE_RESPONSES):
        assert rows(warehouse.read(table)) == rows(other.read(table))
    assert [r.line for r in warehouse.read(QUARANTINE_LINES).collect()] == ['{"response_id": 7, "status"']
