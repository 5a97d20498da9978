"""Jobs that mend the stored layers: wrong cleaned days, gaps in histories, a lost warehouse."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import timestamp_literal, utc_date
from ..operators.marts import mart_price_change
from ..operators.series import clean_history, clean_market, dedup_history, dedup_market
from .checkpoints import shared_checkpoint_dir
from .jobs import at_once, load_raw, refresh_marts, upsert_cleaned_history
from .warehouse import CLEANED_HISTORY_TABLE, CLEANED_MARKET_TABLE, MARTS, RAW_HISTORY_TABLE, RAW_MARKET_TABLE, Warehouse, sql_name


def _market_from_raw(raw: DataFrame) -> DataFrame:
    return dedup_market(clean_market(raw))


def _history_from_raw(raw: DataFrame) -> DataFrame:
    return dedup_history(clean_history(raw))


# Each cleaned table with its raw table and the way from one to the other.
_PROMOTIONS = (
    (CLEANED_MARKET_TABLE, RAW_MARKET_TABLE, _market_from_raw),
    (CLEANED_HISTORY_TABLE, RAW_HISTORY_TABLE, _history_from_raw),
)


def changed_days(stored: DataFrame, right: DataFrame, day: str) -> DataFrame:
    """Per day on which they differ: coins that ``stored`` lacks, and coins whose row isn't that of ``right``."""
    row = F.struct(*right.columns)
    none = F.lit(None)
    both = right.select("coin_id", day, row.alias("right"), none.alias("stored")).unionByName(
        stored.select("coin_id", day, none.alias("right"), row.alias("stored"))
    )
    rows = both.groupBy("coin_id", day).agg(F.max("right").alias("right"), F.max("stored").alias("stored"))
    wrong = rows.where(F.col("right").isNotNull() & ~F.col("right").eqNullSafe(F.col("stored")))
    return wrong.groupBy(F.col(day).alias("day")).agg(
        F.count_if(F.col("stored").isNull()).alias("rows_added"), F.count_if(F.col("stored").isNotNull()).alias("rows_replaced")
    )


def repair_cleaned_days(warehouse: Warehouse, as_of, run_ts) -> DataFrame:
    """Rewrite the cleaned days that differ from what raw holds by now, then the marts.

    Late quotes, back-dated histories and missed runs leave such days behind.
    Returns one row per cleaned table and day that was wrong, with the coins added
    and replaced; a second run returns none.  Days that are right aren't touched.
    """
    shared_checkpoint_dir(warehouse.spark)
    reports = []
    for table, raw, promoted in _PROMOTIONS:
        day = table.partition_names[0]
        report = changed_days(warehouse.read(table), promoted(warehouse.read(raw)), day).checkpoint()
        days = [r["day"] for r in report.select("day").collect()]
        warehouse.overwrite_days(table, promoted(warehouse.read_listed_days(raw, days)), days)
        reports.append(report.select(F.lit(sql_name(table)).alias("table_name"), "day", "rows_added", "rows_replaced"))
    refresh_marts(warehouse, as_of, run_ts)
    return reduce(DataFrame.unionByName, reports)


def rebuild_cleaned(warehouse: Warehouse) -> None:
    """Write both cleaned tables anew from every day of raw."""
    at_once(*[partial(warehouse.write_cleaned, table, promoted(warehouse.read(raw))) for table, raw, promoted in _PROMOTIONS])


def fill_history_gaps(warehouse: Warehouse, run_ts) -> DataFrame:
    """Give coins without a price in the history the price of that day's quote; returns the cleaned history.

    A day counts as missing when the cleaned history has no row for it, or a price of
    zero loaded before ``run_ts``.  Filled prices are appended to raw with
    ``run_ts`` as load time, so a history fetched later replaces them.  Only
    finite prices above zero are taken, and nothing is interpolated.
    """
    price = F.col("price")
    quoted = warehouse.read(CLEANED_MARKET_TABLE).select(
        "coin_id", F.col("price_date").alias("date"), F.col("price_usd").alias("price"), F.lit(0).cast("bigint").alias("src_pos")
    )
    history = warehouse.read(CLEANED_HISTORY_TABLE)
    settled = history.where((price != 0) | (F.col("loaded_at") >= timestamp_literal(run_ts)))
    shared_checkpoint_dir(warehouse.spark)
    filled = quoted.where((price > 0) & (price < float("inf"))).join(settled, ["coin_id", "date"], "left_anti").checkpoint()
    warehouse.insert_raw(RAW_HISTORY_TABLE, filled, run_ts)
    upsert_cleaned_history(warehouse, filled.withColumn("loaded_at", timestamp_literal(run_ts)))
    warehouse.overwrite_mart(MARTS["price_change_pct"], mart_price_change(warehouse.read(CLEANED_HISTORY_TABLE), run_ts))
    return warehouse.read(CLEANED_HISTORY_TABLE)


def restore_warehouse(warehouse: Warehouse, landed: DataFrame, as_of, run_ts) -> DataFrame:
    """Fill an empty warehouse from the landed responses alone and make it readable by SQL.

    Every day is promoted, so a quote stamped before its fetch goes to its own day.
    Returns one row per table with its rows and, for raw and cleaned, its distinct
    coins and days.
    """
    load_raw(warehouse, landed)
    rebuild_cleaned(warehouse)
    refresh_marts(warehouse, as_of, run_ts)
    warehouse.publish()
    keys = {
        RAW_MARKET_TABLE: ("id", utc_date("last_updated")),
        RAW_HISTORY_TABLE: ("coin_id", F.col("date")),
        CLEANED_MARKET_TABLE: ("coin_id", F.col("price_date")),
        CLEANED_HISTORY_TABLE: ("coin_id", F.col("date")),
    }
    counts = []
    for table in (*keys, *MARTS.values()):
        coin, day = keys.get(table, (None, None))
        counts.append(
            warehouse.read(table).agg(
                F.lit(sql_name(table)).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                (F.count_distinct(coin) if coin else F.lit(None).cast("bigint")).alias("coins"),
                (F.count_distinct(day) if coin else F.lit(None).cast("bigint")).alias("days"),
            )
        )
    return reduce(DataFrame.unionByName, counts)
