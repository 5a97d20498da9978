"""Named queries over a folder of lake tables.

Each function takes ``(spark, tables_dir)`` plus keyword parameters with the
documented defaults, reads ``landed_responses``, ``market_quotes`` and/or
``price_points`` from ``tables_dir`` and returns a DataFrame.  Pure queries
only build a plan; queries about table writes build a fresh warehouse in the
session's shared folder, run the job and return the table read back.

Filters that only touch key columns are applied to the raw scan before
deduplication, where they are equivalent, so the Parquet reader can skip
data: a run-day filter becomes a ``last_updated`` range, a coin filter an
``IN`` list on ``id`` or ``coin_id``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.columns import (
    as_date,
    date_literal,
    day_end,
    day_start,
    epoch_ms_to_date as epoch_ms_to_date_column,
    fill_null_timestamps as fill_null_timestamp_columns,
    load_time,
    parse_timestamp_or_now as parse_timestamp_column,
    relative_change as relative_change_column,
    to_double_or_zero as to_double_column,
    to_long_or_zero as to_long_column,
    utc_date,
)
from .operators import as_known, breaks, feed_health, market, marts, normalize, periods, series
from .plans import jobs, repairs
from .plans.warehouse import (
    CLEANED_HISTORY_TABLE,
    CLEANED_MARKET_TABLE,
    MART_MARKET_OVERVIEW,
    MART_PORTFOLIO,
    MART_PRICE_CHANGE,
    MART_TOP_COINS,
    MARKET_VERSIONS,
    QUARANTINE_ELEMENTS,
    QUARANTINE_RESPONSES,
    RAW_HISTORY_TABLE,
    RAW_MARKET_TABLE,
    TableSpec,
    Warehouse,
    new_folder,
    new_load_id,
)
from .schemas import CLEANED_MARKET, PORTFOLIO_COLUMNS, RAW_HISTORY, RAW_MARKET, WATCHLIST, names
from .sources import landed as landing

AS_OF = "2026-10-31"
RUN_TS = "2026-10-31T23:59:59Z"
HISTORY_START = "2026-08-03"
HISTORY_END = "2026-10-31"
SHOWN_START = "2026-10-01"
SHOWN_END = "2026-10-15"
PICKED_COINS = ("bitcoin", "solana")


# ------------------------------------------------------------------- tables


def landed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.read_landed(spark, f"{tables_dir}/landed_responses.parquet")


def market_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(RAW_MARKET).parquet(f"{tables_dir}/market_quotes.parquet")


def price_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(RAW_HISTORY).parquet(f"{tables_dir}/price_points.parquet")


def _decoded(spark, tables_dir) -> DataFrame:
    return landing.classify(landed_responses(spark, tables_dir))


def _cleaned_market(spark, tables_dir) -> DataFrame:
    return series.cleaned_market_rows(market_quotes(spark, tables_dir))


def _cleaned_market_day(spark, tables_dir, as_of, columns=series.CLEANED_MARKET_COLUMNS) -> DataFrame:
    """Cleaned market rows of one day; the day filter reaches the scan as a last_updated range."""
    return series.cleaned_market_rows(series.filter_as_of_day(market_quotes(spark, tables_dir), as_of), columns)


# The columns that the day totals read.
_TOTAL_COLUMNS = ("coin_id", "price_date", "market_cap", "volume_24h")


def _cleaned_history(spark, tables_dir, coins=None, start=None, end=None) -> DataFrame:
    """Cleaned history rows, optionally for some coins and dates (filtered at the scan)."""
    points = price_points(spark, tables_dir)
    if coins is not None:
        points = points.where(F.col("coin_id").isin(list(coins)))
    if start is not None:
        points = series.filter_date_range(points, start, end)
    return series.cleaned_history_rows(points)


def _elements_once(spark, tables_dir) -> DataFrame:
    """Accepted snapshot elements, one row per (response_id, position)."""
    elements = landing.snapshot_elements(_decoded(spark, tables_dir))
    return elements.dropDuplicates(["response_id", "position"])


def _pairs_once(spark, tables_dir) -> DataFrame:
    return landing.history_pairs(_decoded(spark, tables_dir)).dropDuplicates(["response_id", "position"])


# ------------------------------------------------------------ scalar columns


def to_double_or_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _elements_once(spark, tables_dir).select(
        "response_id", "position", to_double_column("current_price").alias("current_price")
    )


def to_long_or_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _elements_once(spark, tables_dir).select(
        "response_id", "position", to_long_column("market_cap").alias("market_cap")
    )


def parse_timestamp_or_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _elements_once(spark, tables_dir).select(
        "response_id", "position", parse_timestamp_column("last_updated", "loaded_at").alias("last_updated")
    )


def fill_null_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised timestamp columns before defaults (unreadable text is null), then filled with the load time."""
    parsed = _elements_once(spark, tables_dir).select(
        "response_id",
        "position",
        parse_timestamp_column("last_updated", F.lit(None).cast("timestamp")).alias("last_updated"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
        load_time("fetched_at").alias("_load_ts"),
    )
    filled = fill_null_timestamp_columns(parsed, F.col("_load_ts"))
    return filled.select("response_id", "position", "last_updated", "loaded_at")


def epoch_ms_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs_once(spark, tables_dir).select(
        "response_id", "position", epoch_ms_to_date_column("ts_ms").alias("date")
    )


def timestamp_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = market_quotes(spark, tables_dir).select("src_pos", utc_date("last_updated").alias("price_date"))
    return quotes.dropDuplicates(["src_pos"])


def stamp_loaded_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    stamped = landed_responses(spark, tables_dir).select("response_id", load_time("fetched_at").alias("loaded_at"))
    return landing.once_per_response(stamped)


def relative_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    change = relative_change_column("current_price", "low_24h")
    finite = F.abs(change) < float("inf")
    quotes = market_quotes(spark, tables_dir).select("src_pos", F.when(finite, change).alias("rel_change"))
    return quotes.dropDuplicates(["src_pos"])


# ---------------------------------------------------------- landed responses


def scan_market_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _elements_once(spark, tables_dir).select("response_id", "position", "id", "fetched_at")


def _history_points(spark, tables_dir, points, *columns, coin=None) -> DataFrame:
    """The columns and a count of ``points`` for each accepted history, counted before copies are dropped."""
    landed = landed_responses(spark, tables_dir)
    if coin is not None:
        landed = landed.where(F.col("coin_id") == coin)
    histories = landing.fetched_histories(landing.with_decoded_body(landed))
    counted = F.when(F.col("prices").isNotNull(), F.size(points)).cast("int").alias("points")
    return landing.once_per_response(histories.select("response_id", *columns, counted)).where(F.col("points").isNotNull())


def scan_price_history(spark: SparkSession, tables_dir: str, coin: str = "bitcoin") -> DataFrame:
    return _history_points(spark, tables_dir, "prices", "fetched_at", coin=coin)


def scan_many_histories(spark: SparkSession, tables_dir: str, coins: Sequence[str] = WATCHLIST) -> DataFrame:
    landed = landed_responses(spark, tables_dir).where(F.col("coin_id").isin(list(coins)))
    pairs = landing.history_pairs(landing.with_decoded_body(landed))
    return pairs.select("coin_id", "response_id", "position", "ts_ms", "price").dropDuplicates(
        ["response_id", "position"]
    )


def split_failed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the responses that cannot be loaded to the quarantine of a fresh warehouse and read them back."""
    warehouse = _warehouse(spark, "split-failed")
    warehouse.quarantine(jobs.rejected_responses(_decoded(spark, tables_dir)), None, new_load_id())
    return warehouse.read(QUARANTINE_RESPONSES)


def decode_json_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = landed_responses(spark, tables_dir).where(F.col("status") == 200)
    decoded = landing.with_decoded_body(landed)
    is_markets = F.col("endpoint") == "markets"
    ok = F.when(is_markets, F.col("elements").isNotNull()).otherwise(F.col("prices").isNotNull())
    ok = F.coalesce(ok & F.col("body").isNotNull(), F.lit(False))
    size = F.when(is_markets, F.size("elements")).otherwise(F.size("prices"))
    report = decoded.select("response_id", "endpoint", ok.alias("decoded"), F.when(ok, size).cast("int").alias("elements"))
    return landing.once_per_response(report)


def select_known_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _elements_once(spark, tables_dir).select("response_id", "position", "present")


def explode_price_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs_once(spark, tables_dir).select("response_id", "position", "ts_ms", "price")


def tag_coin_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted history response: its envelope coin id and the number of readable pairs.

    The count is taken inside the row (a filter over the prices array), so it
    needs no explode and no join.
    """
    readable = F.filter("prices", lambda pair: landing.pair_time(pair).isNotNull())
    return _history_points(spark, tables_dir, readable, F.col("coin_id").cast("string").alias("coin_id"))


def normalize_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize_market(_decoded(spark, tables_dir))


def normalize_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize_history(_decoded(spark, tables_dir))


def reject_market_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write refused coin objects to the quarantine of a fresh warehouse and read them back."""
    warehouse = _warehouse(spark, "reject-objects")
    warehouse.quarantine(None, normalize.reject_market_objects(_decoded(spark, tables_dir)), new_load_id())
    return warehouse.read(QUARANTINE_ELEMENTS)


def union_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.union_histories(price_points(spark, tables_dir), normalize_history(spark, tables_dir))


# ------------------------------------------------------------- cleaned layer


def clean_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.clean_market(market_quotes(spark, tables_dir))


def clean_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.clean_history(price_points(spark, tables_dir))


def dedup_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaned_market(spark, tables_dir)


def dedup_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaned_history(spark, tables_dir)


def filter_as_of_day(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return series.filter_as_of_day(market_quotes(spark, tables_dir), as_of)


def filter_watchlist(spark: SparkSession, tables_dir: str, watchlist: Sequence[str] = WATCHLIST) -> DataFrame:
    quotes = market_quotes(spark, tables_dir).where(F.col("id").isin(list(watchlist)))
    return series.filter_watchlist(series.cleaned_market_rows(quotes), watchlist)


def filter_trailing_days(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    start, end = series.trailing_window(as_of, days)
    return _cleaned_history(spark, tables_dir, start=start, end=end)


def filter_date_range(spark: SparkSession, tables_dir: str, start=SHOWN_START, end=SHOWN_END) -> DataFrame:
    return _cleaned_history(spark, tables_dir, start=start, end=end)


def filter_coins(spark: SparkSession, tables_dir: str, selection: Sequence[str] = PICKED_COINS) -> DataFrame:
    return _cleaned_history(spark, tables_dir, coins=series.selected_coins(selection))


def max_date_per_coin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.max_date_per_coin(market_quotes(spark, tables_dir))


def latest_per_coin(spark: SparkSession, tables_dir: str, columns=series.CLEANED_MARKET_COLUMNS) -> DataFrame:
    return series.latest_per_coin(series.clean_market(market_quotes(spark, tables_dir)), columns)


def window_min_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.window_min_price(_cleaned_history(spark, tables_dir))


def window_first_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.window_first_price(_cleaned_history(spark, tables_dir))


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.daily_returns(_cleaned_history(spark, tables_dir))


def price_return_stats(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Per-coin statistics of daily returns over the trailing window (a volatility column)."""
    start, end = series.trailing_window(as_of, days)
    return series.return_stats(_cleaned_history(spark, tables_dir, start=start, end=end), as_of, days)


def coins_left_feed(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    latest = latest_per_coin(spark, tables_dir, ("coin_id", "price_date"))
    latest = latest.where(F.col("price_date") < date_literal(as_of))
    return latest.select(
        "coin_id",
        F.col("price_date").alias("last_price_date"),
        F.datediff(date_literal(as_of), F.col("price_date")).cast("int").alias("days_absent"),
    )


def raw_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    def counts(frame: DataFrame, table: str) -> DataFrame:
        grouped = frame.groupBy("loaded_at").agg(F.count(F.lit(1)).alias("row_count"))
        return grouped.select(F.lit(table).alias("table_name"), "loaded_at", "row_count")

    return counts(market_quotes(spark, tables_dir), "market_quotes").unionByName(
        counts(price_points(spark, tables_dir), "price_points")
    )


def late_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_health.late_quotes(market_quotes(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_health.quarantine_summary(_decoded(spark, tables_dir))


def fetch_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_health.fetch_day_coverage(_decoded(spark, tables_dir))


# --------------------------------------------------- aggregates and rankings


def sum_cap_and_volume(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    totals = marts.day_totals(_cleaned_market_day(spark, tables_dir, as_of, _TOTAL_COLUMNS))
    return totals.select("total_market_cap", "total_volume_24h")


def count_distinct_coins(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    day = series.filter_as_of_day(market_quotes(spark, tables_dir), as_of)
    return day.agg(F.count_distinct("id").cast("bigint").alias("total_coins"))


def top_k_by_cap(spark: SparkSession, tables_dir: str, as_of=AS_OF, k: int = 10) -> DataFrame:
    day = _cleaned_market_day(spark, tables_dir, as_of, ("coin_id", "price_date", "market_cap"))
    ranked = series.top_k_by_cap(day, k)
    return ranked.select(F.col("rank").cast("int"), "coin_id", "market_cap")


def sort_by_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = series.sort_by_cap(latest_per_coin(spark, tables_dir, ("coin_id", "market_cap", "price_date")))
    return ranked.select("rank", "coin_id", "market_cap", "price_date")


def page_by_cap(spark: SparkSession, tables_dir: str, as_of=AS_OF, per_page: int = 50, page: int = 1) -> DataFrame:
    day = _cleaned_market_day(spark, tables_dir, as_of, ("coin_id", "price_date", "market_cap", "price_usd"))
    ranked = series.page_by_cap(day, per_page, page)
    return ranked.select(F.col("rank").cast("int"), "coin_id", "market_cap", "price_usd")


# -------------------------------------------------------- marts and dashboard


def daily_cap_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.daily_cap_rank(series.dedup_market(series.clean_market(market_quotes(spark, tables_dir)), _SHARE_COLUMNS))


def rank_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.rank_moves(daily_cap_rank(spark, tables_dir))


def cap_dominance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.cap_shares(series.dedup_market(series.clean_market(market_quotes(spark, tables_dir)), _SHARE_COLUMNS))


_SHARE_COLUMNS = ("coin_id", "price_date", "market_cap")


def period_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.period_candles(market_quotes(spark, tables_dir))


def coins_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct coins over 1, 7 and 30 days, from sketches that are stored once per day."""
    folder = new_folder(spark, "coin-sketches")
    periods.daily_coin_sketches(market_quotes(spark, tables_dir)).write.parquet(folder)
    return periods.coins_in_period(spark.read.parquet(folder))


def price_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breaks.price_breaks(_cleaned_history(spark, tables_dir))


def market_index(spark: SparkSession, tables_dir: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    columns = ("coin_id", "price_date", "price_usd", "market_cap")
    return market.market_index(series.cleaned_market_rows(market_quotes(spark, tables_dir), columns), start, end)


def portfolio_backtest(spark: SparkSession, tables_dir: str, start=HISTORY_START, end=HISTORY_END, amount: float = 100.0) -> DataFrame:
    """The watchlist coins at their history prices, with gaps filled by quotes."""
    return market.portfolio_backtest(fill_history_gaps(spark, tables_dir), WATCHLIST, start, end, amount)


def price_known_at_quote(spark: SparkSession, tables_dir: str) -> DataFrame:
    return as_known.price_known_at_quote(market_quotes(spark, tables_dir), price_points(spark, tables_dir))


def cleaned_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of the cleaned market rows, stored in a warehouse beside those of the history."""
    warehouse = _warehouse(spark, "versions")
    jobs.store_versions(warehouse, market_quotes(spark, tables_dir), price_points(spark, tables_dir))
    return warehouse.read(MARKET_VERSIONS)


def _top_coins(spark, tables_dir) -> DataFrame:
    return marts.mart_top_coins(series.clean_market(market_quotes(spark, tables_dir)))


def _portfolio(spark, tables_dir, watchlist=WATCHLIST) -> DataFrame:
    quotes = market_quotes(spark, tables_dir).where(F.col("id").isin(list(watchlist)))
    return marts.mart_portfolio(series.clean_market(quotes), watchlist)


def _market_overview(spark, tables_dir, as_of=AS_OF, run_ts=RUN_TS) -> DataFrame:
    return marts.mart_market_overview(_cleaned_market_day(spark, tables_dir, as_of, _TOTAL_COLUMNS), as_of, run_ts)


def _stored_mart(spark, table: TableSpec, rows: DataFrame, warehouse: Warehouse | None) -> DataFrame:
    """Overwrite a mart in full and read it back; without a warehouse, in a fresh one."""
    warehouse = warehouse or _warehouse(spark, table.folder.replace("/", "-"))
    warehouse.overwrite_mart(table, rows)
    return warehouse.read(table)


def mart_top_coins(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return _stored_mart(spark, MART_TOP_COINS, _top_coins(spark, tables_dir), warehouse)


def mart_portfolio(
    spark: SparkSession, tables_dir: str, watchlist: Sequence[str] = WATCHLIST, warehouse: Warehouse | None = None
) -> DataFrame:
    return _stored_mart(spark, MART_PORTFOLIO, _portfolio(spark, tables_dir, watchlist), warehouse)


def mart_price_change(spark: SparkSession, tables_dir: str, run_ts=RUN_TS, warehouse: Warehouse | None = None) -> DataFrame:
    rows = marts.mart_price_change(_cleaned_history(spark, tables_dir), run_ts)
    return _stored_mart(spark, MART_PRICE_CHANGE, rows, warehouse)


def mart_change_from_start(spark: SparkSession, tables_dir: str, run_ts=RUN_TS) -> DataFrame:
    return marts.mart_change_from_start(_cleaned_history(spark, tables_dir), run_ts)


def mart_market_overview(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, run_ts=RUN_TS, warehouse: Warehouse | None = None
) -> DataFrame:
    return _stored_mart(spark, MART_MARKET_OVERVIEW, _market_overview(spark, tables_dir, as_of, run_ts), warehouse)


def dash_kpis(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return marts.dash_kpis(_market_overview(spark, tables_dir, as_of))


def dash_top_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.dash_top_bar(_top_coins(spark, tables_dir)).select(
        F.col("rank").cast("int"), "coin_id", "name", "market_cap"
    )


def dash_trend(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 30, selection=()) -> DataFrame:
    start, end = series.trailing_window(as_of, days)
    history = _cleaned_history(spark, tables_dir, coins=series.selected_coins(selection), start=start, end=end)
    return marts.dash_trend(history, as_of, days, selection)


def dash_trend_range(spark: SparkSession, tables_dir: str, start=SHOWN_START, end=SHOWN_END, selection=()) -> DataFrame:
    history = _cleaned_history(spark, tables_dir, coins=series.selected_coins(selection), start=start, end=end)
    return marts.dash_trend_range(history, start, end, selection)


def dash_details(spark: SparkSession, tables_dir: str, selection=()) -> DataFrame:
    return marts.dash_details(_portfolio(spark, tables_dir), selection)


# ------------------------------------------------------ warehouse and jobs


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse.fresh(spark, name)


def create_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the raw, cleaned, mart and quarantine tables in a fresh warehouse and seed raw and cleaned.

    Returns the warehouse catalog: each declared table with its layout and
    row count (raw holds the stored rows, cleaned their dedup, marts and
    quarantine are declared and empty).
    """
    warehouse = _warehouse(spark, "create-layers")
    warehouse.create_layers()
    quotes, points = market_quotes(spark, tables_dir), price_points(spark, tables_dir)
    jobs.seed_raw(warehouse, quotes, points)
    jobs.seed_cleaned(warehouse, quotes, points)
    return warehouse.catalog()


def scan_layer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store market_quotes as the raw market table, then read the table back."""
    warehouse = _warehouse(spark, "scan-layer")
    warehouse.append_raw_market(market_quotes(spark, tables_dir))
    return warehouse.read(RAW_MARKET_TABLE)


def append_raw_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = _warehouse(spark, "append-market")
    warehouse.append_raw_market(market_quotes(spark, tables_dir))
    warehouse.append_raw_market(normalize_market(spark, tables_dir))
    return warehouse.read(RAW_MARKET_TABLE)


def append_raw_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = _warehouse(spark, "append-history")
    warehouse.append_raw_history(price_points(spark, tables_dir))
    warehouse.append_raw_history(normalize_history(spark, tables_dir))
    return warehouse.read(RAW_HISTORY_TABLE)


def default_loaded_at(spark: SparkSession, tables_dir: str, run_ts=RUN_TS) -> DataFrame:
    """Insert market_quotes without loaded_at; the table fills it with the run time."""
    warehouse = _warehouse(spark, "default-loaded-at")
    warehouse.insert_raw(RAW_MARKET_TABLE, market_quotes(spark, tables_dir).drop("loaded_at"), run_ts)
    return warehouse.read(RAW_MARKET_TABLE)


def replace_day_slice(spark: SparkSession, tables_dir: str, day=AS_OF) -> DataFrame:
    warehouse = _warehouse(spark, "replace-day")
    jobs.seed_cleaned(warehouse, market_quotes(spark, tables_dir), None)
    new_slice = series.cleaned_market_rows(normalize_market(spark, tables_dir))
    warehouse.replace_day(CLEANED_MARKET_TABLE, new_slice, day)
    return warehouse.read(CLEANED_MARKET_TABLE)


def replace_history_day_slice(spark: SparkSession, tables_dir: str, day=AS_OF) -> DataFrame:
    warehouse = _warehouse(spark, "replace-history-day")
    jobs.seed_cleaned(warehouse, None, price_points(spark, tables_dir))
    new_slice = series.cleaned_history_rows(normalize_history(spark, tables_dir))
    warehouse.replace_day(CLEANED_HISTORY_TABLE, new_slice, day)
    return warehouse.read(CLEANED_HISTORY_TABLE)


def overwrite_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the top-coins mart with other rows first, then overwrite it with mart_top_coins."""
    warehouse = _warehouse(spark, "overwrite-mart")
    earlier = _portfolio(spark, tables_dir).select(
        *[
            F.col(c) if c in PORTFOLIO_COLUMNS else F.lit(None).cast(CLEANED_MARKET[c].dataType).alias(c)
            for c in names(CLEANED_MARKET)
        ]
    )
    warehouse.overwrite_mart(MART_TOP_COINS, earlier)
    warehouse.overwrite_mart(MART_TOP_COINS, _top_coins(spark, tables_dir))
    return warehouse.read(MART_TOP_COINS)


def write_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = _warehouse(spark, "write-sorted")
    warehouse.write_cleaned(CLEANED_MARKET_TABLE, dedup_market(spark, tables_dir))
    return warehouse.read(CLEANED_MARKET_TABLE)


def upsert_cleaned_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = _warehouse(spark, "upsert-market")
    jobs.seed_cleaned(warehouse, market_quotes(spark, tables_dir), None)
    jobs.upsert_cleaned_market(warehouse, normalize_market(spark, tables_dir))
    return warehouse.read(CLEANED_MARKET_TABLE)


def upsert_cleaned_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = _warehouse(spark, "upsert-history")
    jobs.seed_cleaned(warehouse, None, price_points(spark, tables_dir))
    jobs.upsert_cleaned_history(warehouse, normalize_history(spark, tables_dir))
    return warehouse.read(CLEANED_HISTORY_TABLE)


def load_raw_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = _warehouse(spark, "load-raw")
    return jobs.load_raw(warehouse, landed_responses(spark, tables_dir))


def refresh_day(spark: SparkSession, tables_dir: str, as_of=AS_OF, run_ts=RUN_TS) -> DataFrame:
    warehouse = _warehouse(spark, "refresh-day")
    jobs.seed_raw(warehouse, market_quotes(spark, tables_dir), price_points(spark, tables_dir))
    return jobs.refresh_day(warehouse, landed_responses(spark, tables_dir), as_of, run_ts)


def retry_refresh_day(spark: SparkSession, tables_dir: str, as_of=AS_OF, run_ts=RUN_TS) -> DataFrame:
    """The daily job stopped after its raw appends, then run again in full."""
    warehouse = _warehouse(spark, "retry-refresh-day")
    jobs.seed_raw(warehouse, market_quotes(spark, tables_dir), price_points(spark, tables_dir))
    landed = landed_responses(spark, tables_dir)
    jobs.load_day(warehouse, landed, as_of)
    return jobs.refresh_day(warehouse, landed, as_of, run_ts)


def refresh_history_day(spark: SparkSession, tables_dir: str, as_of=AS_OF, run_ts=RUN_TS) -> DataFrame:
    warehouse = _warehouse(spark, "refresh-history-day")
    points = price_points(spark, tables_dir)
    jobs.seed_raw(warehouse, None, points)
    jobs.seed_cleaned(warehouse, None, points)
    jobs.refresh_day(warehouse, landed_responses(spark, tables_dir), as_of, run_ts)
    return warehouse.read_days(CLEANED_HISTORY_TABLE, as_of, as_of)


def rebuild_range(
    spark: SparkSession, tables_dir: str, start=HISTORY_START, end=HISTORY_END, as_of=AS_OF, run_ts=RUN_TS
) -> DataFrame:
    warehouse = _warehouse(spark, "rebuild-range")
    jobs.seed_raw(warehouse, market_quotes(spark, tables_dir), None)
    return jobs.rebuild_range(warehouse, start, end, as_of, run_ts)


def rebuild_history_range(
    spark: SparkSession, tables_dir: str, start=HISTORY_START, end=HISTORY_END, run_ts=RUN_TS
) -> DataFrame:
    warehouse = _warehouse(spark, "rebuild-history-range")
    jobs.seed_raw(warehouse, None, price_points(spark, tables_dir))
    return jobs.rebuild_history_range(warehouse, start, end, run_ts)


def refresh_marts(spark: SparkSession, tables_dir: str, as_of=AS_OF, run_ts=RUN_TS) -> DataFrame:
    warehouse = _warehouse(spark, "refresh-marts")
    jobs.seed_cleaned(warehouse, market_quotes(spark, tables_dir), price_points(spark, tables_dir))
    return jobs.refresh_marts(warehouse, as_of, run_ts)


def fill_history_gaps(spark: SparkSession, tables_dir: str, run_ts=RUN_TS) -> DataFrame:
    warehouse = _warehouse(spark, "fill-gaps")
    points = price_points(spark, tables_dir)
    jobs.seed_raw(warehouse, None, points)
    jobs.seed_cleaned(warehouse, market_quotes(spark, tables_dir), points)
    return repairs.fill_history_gaps(warehouse, run_ts)


def restore_warehouse(spark: SparkSession, tables_dir: str, as_of=AS_OF, run_ts=RUN_TS) -> DataFrame:
    warehouse = _warehouse(spark, "restore")
    return repairs.restore_warehouse(warehouse, landed_responses(spark, tables_dir), as_of, run_ts)
