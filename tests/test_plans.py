"""Physical plans: filters reach the scan, scans read only used columns, no Python in the plans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from quotelake import queries as q
from quotelake.plans.checkpoints import broadcast_if_small

PURE_QUERIES = (
    "to_double_or_zero", "to_long_or_zero", "parse_timestamp_or_now", "fill_null_timestamps", "epoch_ms_to_date",
    "timestamp_to_date", "stamp_loaded_at", "relative_change", "scan_market_snapshots", "scan_price_history",
    "scan_many_histories", "decode_json_bodies", "select_known_columns", "explode_price_pairs", "tag_coin_id",
    "normalize_market", "normalize_history", "union_histories", "clean_market", "clean_history", "dedup_market",
    "dedup_history", "filter_as_of_day", "filter_watchlist", "filter_trailing_days", "filter_date_range",
    "filter_coins", "max_date_per_coin", "latest_per_coin", "window_min_price", "window_first_price",
    "coins_left_feed", "raw_load_counts", "sum_cap_and_volume", "count_distinct_coins", "top_k_by_cap",
    "page_by_cap", "mart_top_coins", "mart_portfolio", "mart_price_change", "mart_change_from_start",
    "mart_market_overview", "dash_kpis", "dash_top_bar", "dash_trend", "dash_trend_range", "dash_details",
    "daily_returns", "late_quotes", "fetch_day_coverage", "quarantine_summary", "price_return_stats",
    "cap_dominance", "daily_cap_rank", "rank_moves",
)


def plan(df) -> str:
    """The formatted physical plan, which lists each scan's pushed filters and read schema in full."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PURE_QUERIES)
def test_no_python_in_plan(spark, small_dir, name):
    text = plan(getattr(q, name)(spark, small_dir))
    assert "PythonUDF" not in text and "EvalPython" not in text and "MapInPandas" not in text


def test_run_day_filter_reaches_the_scan(spark, small_dir):
    text = plan(q.dash_kpis(spark, small_dir))
    assert "PushedFilters: [IsNotNull(last_updated), GreaterThanOrEqual(last_updated" in text


def test_day_totals_read_only_their_columns(spark, small_dir):
    text = plan(q.sum_cap_and_volume(spark, small_dir))
    schema = text[text.index("ReadSchema: ") :].split("\n")[0]
    assert "name" not in schema and "symbol" not in schema and "market_cap" in schema


def test_top_coins_is_a_top_k(spark, small_dir):
    assert "TakeOrderedAndProject" in plan(q.dash_top_bar(spark, small_dir))


def test_coin_filter_reaches_the_scan(spark, small_dir):
    text = plan(q.filter_coins(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\n]*In\(coin_id, \[bitcoin,solana\]\)", text)


def test_history_date_filter_reaches_the_scan(spark, small_dir):
    text = plan(q.dash_trend_range(spark, small_dir))
    assert "GreaterThanOrEqual(date,2026-10-01)" in text and "LessThanOrEqual(date,2026-10-15)" in text


def test_dedup_combines_before_the_shuffle(spark, small_dir):
    text = plan(q.dedup_market(spark, small_dir))
    assert text.index("Exchange") < text.rindex("partial_max")


def test_return_stats_window_reaches_the_scan(spark, small_dir):
    text = plan(q.price_return_stats(spark, small_dir))
    assert "GreaterThanOrEqual(date,2026-10-01)" in text and "LessThanOrEqual(date,2026-10-31)" in text


def test_day_totals_are_broadcast_and_quotes_not_shuffled_by_day(spark, small_dir):
    text = plan(q.cap_dominance(spark, small_dir))
    assert "BroadcastHashJoin" in text
    assert text.count("Exchange (") == text.count("BroadcastExchange (")
    assert "Scan parquet" not in text, "quotes are computed once and read back"


def test_broadcast_only_below_the_row_bound(spark):
    days = spark.range(40).selectExpr("date_add(DATE'2026-01-01', CAST(id AS INT)) AS d", "id AS v")
    rows = spark.range(400).selectExpr("date_add(DATE'2026-01-01', CAST(id % 40 AS INT)) AS d", "id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = rows.join(broadcast_if_small(days, max_rows=40), "d")
        large = rows.join(broadcast_if_small(days, max_rows=39), "d")
        assert "BroadcastHashJoin" in plan(small) and "BroadcastHashJoin" not in plan(large)
        assert small.count() == large.count() == 400
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_daily_rank_numbers_rows_per_partition_and_day(spark, small_dir):
    text = plan(q.daily_cap_rank(spark, small_dir))
    assert "BroadcastHashJoin" in text
    assert re.search(r"row_number\(\) windowspecdefinition\(_part#\d+, price_date#\d+", text)


@pytest.mark.parametrize("name", ["normalize_market", "normalize_history"])
def test_each_body_is_parsed_once(spark, small_dir, name):
    physical = getattr(q, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"concat\(\[, body", physical)) == 1


def test_no_element_text_is_shuffled(spark, small_dir):
    text = plan(q.select_known_columns(spark, small_dir))
    exchanged = re.findall(r"\) Exchange\nInput [^\n]*", text)
    assert exchanged and not any("element" in line for line in exchanged)
