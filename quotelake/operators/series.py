"""The cleaned layer: projection, deduplication, filters, windows and rankings.

Deduplication keeps, per key, the row with the greatest ``(loaded_at,
src_pos)``.  It is written as a grouped ``max`` over a struct whose leading
fields are the version, so Spark combines rows map-side before the shuffle:
a coin that holds a large share of all rows (frequent ticker loads) is
reduced inside each input partition instead of being shipped whole to one
task.  Rows equal in version are identical copies, so the result does not
depend on input order or partitioning.
"""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_date, date_literal, on_utc_day, relative_change, utc_date
from ..plans.checkpoints import broadcast_if_small, shared_checkpoint_dir
from ..schemas import CLEANED_HISTORY, CLEANED_MARKET, WATCHLIST, names

CLEANED_MARKET_COLUMNS = names(CLEANED_MARKET)
CLEANED_HISTORY_COLUMNS = names(CLEANED_HISTORY)


# ---------------------------------------------------------------- projection


def clean_market(raw_market: DataFrame) -> DataFrame:
    """Raw quotes renamed into the cleaned columns, with the promotion day; keeps src_pos."""
    return raw_market.select(
        F.col("id").alias("coin_id"),
        "symbol",
        "name",
        F.col("current_price").alias("price_usd"),
        "market_cap",
        F.col("total_volume").alias("volume_24h"),
        "high_24h",
        "low_24h",
        F.col("price_change_percentage_24h").alias("change_24h_pct"),
        utc_date("last_updated").alias("price_date"),
        "loaded_at",
        "src_pos",
    )


def clean_history(raw_history: DataFrame) -> DataFrame:
    """Raw history rows in the cleaned column order; keeps src_pos."""
    return raw_history.select("coin_id", "date", "price", "loaded_at", "src_pos")


# ------------------------------------------------------------- deduplication


def keep_newest(rows: DataFrame, key: Sequence[str], version: Sequence[str], out: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, projected to ``out``.

    A grouped max over ``struct(version..., rest...)``, where ``rest`` holds
    only the other columns of ``out``, so a caller that needs few columns
    lets the scan read few.  Ties in version are identical rows, and the
    remaining fields make the choice total anyway.
    """
    rest = [c for c in out if c not in key and c not in version]
    winner = F.max(F.struct(*[F.col(c) for c in (*version, *rest)])).alias("_w")
    reduced = rows.groupBy(*key).agg(winner)
    return reduced.select(*key, *[F.col(f"_w.{c}").alias(c) for c in (*version, *rest)]).select(*out)


def dedup_market(cleaned_rows: DataFrame, columns: Sequence[str] = CLEANED_MARKET_COLUMNS) -> DataFrame:
    """Newest loaded quote per (coin_id, price_date); src_pos is not output.

    ``columns`` narrows the output (and so the scan) for callers that need
    only some of the cleaned columns.
    """
    return keep_newest(cleaned_rows, ["coin_id", "price_date"], ["loaded_at", "src_pos"], columns)


def dedup_history(cleaned_rows: DataFrame) -> DataFrame:
    """Newest loaded price per (coin_id, date); several points of one load keep the later one."""
    return keep_newest(cleaned_rows, ["coin_id", "date"], ["loaded_at", "src_pos"], CLEANED_HISTORY_COLUMNS)


def cleaned_market_rows(raw_market: DataFrame, columns: Sequence[str] = CLEANED_MARKET_COLUMNS) -> DataFrame:
    """The cleaned market rows of a raw quote table: clean_market, then dedup_market."""
    return dedup_market(clean_market(raw_market), columns)


def cleaned_history_rows(raw_history: DataFrame) -> DataFrame:
    """The cleaned history rows of a raw history table: clean_history, then dedup_history."""
    return dedup_history(clean_history(raw_history))


# ------------------------------------------------------------------- filters


def filter_as_of_day(raw_market: DataFrame, as_of) -> DataFrame:
    """Raw quotes whose last_updated falls on ``as_of`` (UTC); pushed to the scan as a range."""
    return raw_market.where(on_utc_day("last_updated", as_of))


def filter_watchlist(cleaned: DataFrame, watchlist: Iterable[str] = WATCHLIST) -> DataFrame:
    return cleaned.where(F.col("coin_id").isin(list(watchlist)))


def trailing_window(as_of, days: int) -> tuple[dt.date, dt.date]:
    """The dates from ``as_of - days`` to ``as_of``."""
    end = as_date(as_of)
    return end - dt.timedelta(days=days), end


def filter_trailing_days(history: DataFrame, as_of, days: int = 30, column: str = "date") -> DataFrame:
    """Rows dated from ``as_of - days`` to ``as_of``, both ends included."""
    start, end = trailing_window(as_of, days)
    return filter_date_range(history, start, end, column)


def filter_date_range(history: DataFrame, start, end, column: str = "date") -> DataFrame:
    """Rows with start <= date <= end; an end before start gives no rows."""
    return history.where(F.col(column).between(date_literal(start), date_literal(end)))


def selected_coins(selection: Iterable[str] | None, watchlist: Iterable[str] = WATCHLIST) -> list[str]:
    """The dashboard coin picker: selected watchlist coins; an empty selection means all."""
    watch = list(watchlist)
    chosen = [c for c in (selection or []) if c in watch]
    return chosen if selection else watch


def filter_coins(history: DataFrame, selection: Iterable[str] | None, watchlist: Iterable[str] = WATCHLIST) -> DataFrame:
    return history.where(F.col("coin_id").isin(selected_coins(selection, watchlist)))


# ------------------------------------------------------------ latest per coin


def max_date_per_coin(raw_market: DataFrame) -> DataFrame:
    """Latest UTC day of last_updated per coin id (a hash aggregate with map-side combine)."""
    return raw_market.groupBy(F.col("id").alias("coin_id")).agg(F.max(utc_date("last_updated")).alias("price_date"))


def latest_per_coin(cleaned: DataFrame, columns: Sequence[str] = CLEANED_MARKET_COLUMNS) -> DataFrame:
    """Each coin's cleaned row on its own latest day, however old that day is.

    Equivalent to a semi join of the cleaned rows with ``max_date_per_coin``
    on (coin_id, price_date), but done in a single aggregation: the greatest
    (price_date, loaded_at, src_pos) row of a coin is its dedup winner on its
    latest day.  Accepts rows before or after dedup_market.  ``columns``
    narrows the output for callers that need only some columns.
    """
    version = ["price_date", "loaded_at"] + (["src_pos"] if "src_pos" in cleaned.columns else [])
    return keep_newest(cleaned, ["coin_id"], version, columns)


# -------------------------------------------------------------------- windows


def window_min_price(history: DataFrame) -> DataFrame:
    """Attach each coin's minimum price over all its rows (not a running minimum)."""
    return history.select(
        "coin_id", "date", "price", F.min("price").over(Window.partitionBy("coin_id")).alias("min_price")
    )


def window_first_price(history: DataFrame) -> DataFrame:
    """Attach each coin's price on its earliest date (dates are unique per coin)."""
    first = F.min_by("price", "date").over(Window.partitionBy("coin_id"))
    return history.select("coin_id", "date", "price", first.alias("first_price"))


def daily_returns(history: DataFrame) -> DataFrame:
    """Each cleaned price against the coin's previous cleaned day, as a fraction.

    Cleaned history holds one row per coin and day, so a coin's window is
    bounded by its number of days.  ``gap_days`` is more than one where days
    are missing between the two prices; the return is null for a coin's
    first day and where the previous price is zero.
    """
    by_date = Window.partitionBy("coin_id").orderBy("date")
    prior = history.select(
        "coin_id",
        "date",
        "price",
        F.lag("date").over(by_date).alias("prev_date"),
        F.lag("price").over(by_date).alias("prev_price"),
    )
    return prior.select(
        "coin_id",
        "date",
        "price",
        "prev_date",
        "prev_price",
        F.datediff("date", "prev_date").cast("int").alias("gap_days"),
        relative_change("price", "prev_price").alias("daily_return"),
    )


def return_stats(history: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per coin: count, mean, spread and range of its returns over the trailing window.

    Returns are taken between consecutive cleaned days that both lie in the
    window from ``as_of - days`` to ``as_of``, so the window filter reaches
    the scan.  Every coin with a price in the window appears; ``returns``
    counts its non-null returns, the mean and range are null when it has
    none and the sample standard deviation is null with fewer than two.
    ``max_gap_days`` is the widest step between two of its prices.  One
    aggregate keyed by coin, after a window bounded by the days per coin.
    """
    steps = daily_returns(filter_trailing_days(history, as_of, days))
    ret = F.col("daily_return")
    return steps.groupBy("coin_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(ret).cast("bigint").alias("returns"),
        F.avg(ret).alias("mean_return"),
        F.stddev_samp(ret).alias("return_stddev"),
        F.min(ret).alias("min_return"),
        F.max(ret).alias("max_return"),
        F.max("gap_days").cast("int").alias("max_gap_days"),
    )


# ------------------------------------------------------------ sorts and top-k


def by_cap() -> list[Column]:
    """Market cap descending, ties by coin_id ascending in binary order."""
    return [F.col("market_cap").desc(), F.col("coin_id").asc()]


def numbered(rows: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number a small, bounded result (a top-k or a page) in the given order."""
    return rows.select(F.row_number().over(Window.orderBy(*order)).alias(name), "*")


def top_k_by_cap(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the largest market cap, ranked 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition keeps
    its own k best rows, so only k rows per partition cross the network.
    """
    return numbered(rows.orderBy(*by_cap()).limit(k), by_cap())


def global_rank(rows: DataFrame, order: Sequence[Column], name: str = "rank", within: Sequence[str] = ()) -> DataFrame:
    """Number every row 1..n in a total order without funnelling rows into one task.

    Rows are range-partitioned and sorted by ``within`` then ``order``; each
    partition numbers its rows locally, and a table of per-partition counts
    supplies each partition's offset.  With ``within`` the numbering restarts
    for every group (for example every day): a large group spans several
    partitions instead of landing in one task.  The count table has one row
    per partition and group that meet; since groups lead the range key, each
    partition holds a contiguous run of groups, so the table is bounded by
    partitions plus groups, and its size is checked before it is broadcast.
    The partitioned rows are checkpointed to the session's shared folder,
    which also cuts the lineage.
    """
    shared_checkpoint_dir(rows.sparkSession)
    keys = ["_part", *within]
    # Materialise the partitioned rows once, so that the numbering and the
    # counts below see the same partition of every row.
    spread = (
        rows.repartitionByRange(*[F.col(c) for c in within], *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    local = spread.withColumn("_local", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    counts = spread.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(*within) if within else Window).orderBy("_part")
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    # One row per partition without groups; checked when groups multiply it.
    small = broadcast_if_small(offsets) if within else F.broadcast(offsets)
    match = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    joined = local.join(small, reduce(operator.and_, match))
    return joined.select((F.col("_offset") + F.col("_local")).cast("int").alias(name), *rows.columns)


def sort_by_cap(rows: DataFrame) -> DataFrame:
    """Every row ranked by market cap with no limit (rank 1..n)."""
    return global_rank(rows, by_cap())


def daily_cap_rank(cleaned: DataFrame) -> DataFrame:
    """Each coin's market-cap rank within its day (1 = largest), ties by coin_id.

    A day holds every coin quoted on it, so the ranking restarts per day
    through :func:`global_rank` rather than a window partitioned by day,
    which would put a whole day in one task.  Columns: price_date, rank,
    coin_id, market_cap.
    """
    quotes = cleaned.select("price_date", "coin_id", "market_cap")
    ranked = global_rank(quotes, by_cap(), within=["price_date"])
    return ranked.select("price_date", "rank", "coin_id", "market_cap")


def rank_moves(ranks: DataFrame) -> DataFrame:
    """Each coin's daily rank against its previous ranked day, from :func:`daily_cap_rank` rows.

    ``rank_change`` is the previous rank minus the current one, so a coin
    that climbs has a positive change; it is null on a coin's first day.
    The window is keyed by coin and holds one row per day the coin was
    quoted.  Columns: price_date, coin_id, rank, prev_date, prev_rank,
    rank_change.
    """
    by_day = Window.partitionBy("coin_id").orderBy("price_date")
    moved = ranks.select(
        "price_date",
        "coin_id",
        "rank",
        F.lag("price_date").over(by_day).alias("prev_date"),
        F.lag("rank").over(by_day).alias("prev_rank"),
    )
    return moved.withColumn("rank_change", (F.col("prev_rank") - F.col("rank")).cast("int"))


def page_by_cap(rows: DataFrame, per_page: int = 50, page: int = 1) -> DataFrame:
    """Ranks (page-1)*per_page+1 .. page*per_page of the market-cap order; empty past the end."""
    return global_rank(rows, by_cap()).where(F.col("rank").between((page - 1) * per_page + 1, page * per_page))
