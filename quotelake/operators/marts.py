"""Marts and dashboard datasets built from the cleaned layer."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import date_literal, relative_change, timestamp_literal
from ..plans.checkpoints import broadcast_if_small, shared_checkpoint_dir
from ..schemas import MARKET_OVERVIEW, PORTFOLIO_COLUMNS, PRICE_CHANGE, WATCHLIST, names
from .series import (
    by_cap,
    filter_coins,
    filter_date_range,
    filter_trailing_days,
    filter_watchlist,
    latest_per_coin,
    numbered,
    selected_coins,
    window_first_price,
    window_min_price,
)


def exact_total(column: str) -> F.Column:
    """Exact integer sum; the running sum is decimal so it cannot wrap, and empty input gives 0."""
    total = F.sum(F.col(column).cast("decimal(38,0)"))
    return F.coalesce(total, F.lit(0)).cast("bigint")


def day_totals(cleaned_day: DataFrame) -> DataFrame:
    """One row: total_market_cap, total_volume_24h and total_coins of the given cleaned rows."""
    return cleaned_day.agg(
        exact_total("market_cap").alias("total_market_cap"),
        exact_total("volume_24h").alias("total_volume_24h"),
        F.count_distinct("coin_id").cast("bigint").alias("total_coins"),
    )


def cap_shares(cleaned: DataFrame) -> DataFrame:
    """Each cleaned quote's share of its day's total market cap (market dominance).

    The quotes are checkpointed, so that they are computed once for both uses.
    The day totals are one row per day, reduced map-side before their
    shuffle.  They are joined back to the quotes by day; a day holds every
    coin quoted on it, so shuffling the quotes by day would put a whole day
    in one task.  The totals are broadcast instead, once their row count is
    proven under a bound; past it the join shuffles and adaptive execution
    splits skewed days.  Columns: price_date, coin_id, market_cap,
    day_market_cap (exact, decimal) and cap_share (null when the day's total
    is zero).
    """
    shared_checkpoint_dir(cleaned.sparkSession)
    quotes = cleaned.select("price_date", "coin_id", "market_cap").checkpoint()
    totals = quotes.groupBy("price_date").agg(
        F.coalesce(F.sum(F.col("market_cap").cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)").alias(
            "day_market_cap"
        )
    )
    joined = quotes.join(broadcast_if_small(totals), "price_date")
    share = F.when(F.col("day_market_cap") != 0, F.col("market_cap") / F.col("day_market_cap").cast("double"))
    return joined.select("price_date", "coin_id", "market_cap", "day_market_cap", share.alias("cap_share"))


def mart_top_coins(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The k largest coins by market cap, each at its own latest cleaned quote."""
    return latest_per_coin(cleaned).orderBy(*by_cap()).limit(k)


def mart_portfolio(cleaned: DataFrame, watchlist: Iterable[str] = WATCHLIST) -> DataFrame:
    """Latest cleaned quote of each watchlist coin, without the 24-hour high and low."""
    return latest_per_coin(filter_watchlist(cleaned, watchlist)).select(*PORTFOLIO_COLUMNS)


def mart_price_change(history: DataFrame, run_ts) -> DataFrame:
    """Every cleaned price relative to its coin's minimum price, as a fraction."""
    with_min = window_min_price(history)
    return with_min.select(
        "coin_id",
        "date",
        "price",
        relative_change("price", "min_price").alias("change_pct"),
        timestamp_literal(run_ts).alias("loaded_at"),
    ).select(*names(PRICE_CHANGE))


def mart_change_from_start(history: DataFrame, run_ts) -> DataFrame:
    """Every cleaned price relative to its coin's first price, as a fraction."""
    with_first = window_first_price(history)
    return with_first.select(
        "coin_id",
        "date",
        "price",
        relative_change("price", "first_price").alias("change_pct"),
        timestamp_literal(run_ts).alias("loaded_at"),
    )


def mart_market_overview(cleaned: DataFrame, as_of, run_ts) -> DataFrame:
    """One row for the run day: total cap, total volume and number of coins (zeros when empty)."""
    day = cleaned.where(F.col("price_date") == date_literal(as_of))
    return day_totals(day).select("*", timestamp_literal(run_ts).alias("loaded_at")).select(*names(MARKET_OVERVIEW))


def dash_kpis(overview: DataFrame) -> DataFrame:
    return overview.select("total_market_cap", "total_volume_24h", "total_coins")


def dash_top_bar(top_coins: DataFrame) -> DataFrame:
    """The top-coins mart numbered in its order, for the bar chart."""
    return numbered(top_coins, by_cap()).select("rank", "coin_id", "name", "market_cap")


def change_from_first_percent(history: DataFrame) -> DataFrame:
    """Change in percent from each coin's first price among the given rows.

    The baseline is measured after any filter the caller applied, so rows
    outside the shown period never influence it.
    """
    first = F.min_by("price", "date").over(Window.partitionBy("coin_id"))
    return history.select(
        "coin_id", "date", "price", (F.lit(100.0) * relative_change(F.col("price"), first)).alias("change_pct")
    )


def dash_trend(history: DataFrame, as_of, days: int = 30, selection=None) -> DataFrame:
    """Trailing-window change of the selected watchlist coins, in percent from the window's start."""
    shown = filter_trailing_days(filter_coins(history, selection), as_of, days)
    return change_from_first_percent(shown)


def dash_trend_range(history: DataFrame, start, end, selection=None) -> DataFrame:
    """Change in percent from the first day inside a date range."""
    shown = filter_date_range(filter_coins(history, selection), start, end)
    return change_from_first_percent(shown)


def dash_details(portfolio: DataFrame, selection=None, watchlist: Iterable[str] = WATCHLIST) -> DataFrame:
    """Detail table rows for the selected watchlist coins."""
    chosen = selected_coins(selection, watchlist)
    return portfolio.where(F.col("coin_id").isin(chosen)).select(
        "coin_id", "name", "price_usd", "market_cap", "volume_24h", "change_24h_pct", "price_date"
    )
