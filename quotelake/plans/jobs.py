"""Batch jobs of the lake: load landed responses, promote days, rebuild marts.

Each job is a short chain of DataFrame plans and table writes.  The clock
never enters a job: the run day ``as_of`` and the stamp ``run_ts`` are
parameters, and raw rows carry the fetch time of their response, so a rerun
or a replay computes the same tables.

Raw appends are at-least-once (a retried run appends its batch again);
cleaned days are rebuilt from raw and deduplicated by ``(loaded_at,
src_pos)``, so repeated batches leave the cleaned layer and the marts as
after a single run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.columns import as_date, utc_date
from ..operators.as_known import history_versions, market_versions
from ..operators.marts import mart_market_overview, mart_portfolio, mart_price_change, mart_top_coins
from ..operators.normalize import points_of, quotes_of, refused_objects_of, typed_items
from ..operators.series import clean_market, clean_history, dedup_history, dedup_market, keep_newest
from ..schemas import HISTORY_ENDPOINT, MARKETS_ENDPOINT, names
from ..sources.landed import classify, fetched_on, once_per_response, read_landed_lines
from .checkpoints import shared_checkpoint_dir
from .warehouse import (
    CLEANED_HISTORY_TABLE,
    CLEANED_MARKET_TABLE,
    HISTORY_VERSIONS,
    MARKET_VERSIONS,
    MARTS,
    RAW_HISTORY_TABLE,
    RAW_MARKET_TABLE,
    TableSpec,
    Warehouse,
    day_range,
    new_load_id,
    written_rows,
)


log = logging.getLogger(__name__)


class NoUsableResponse(RuntimeError):
    """The run's landed responses hold no accepted snapshot or no accepted history."""


# ---------------------------------------------------------------- raw layer


def rejected_responses(decoded: DataFrame) -> DataFrame:
    """Responses that cannot be loaded, once per response_id, with the reason."""
    responses = decoded.select("response_id", "endpoint", F.col("coin_id").cast("string").alias("coin_id"), "status", "reason")
    return once_per_response(responses).where(F.col("reason").isNotNull())


def accepted_feeds(items: DataFrame) -> set[str]:
    """The endpoints that have at least one accepted response (a two-row aggregate)."""
    rows = items.where(F.col("response_reason").isNull()).groupBy("endpoint").agg(F.count(F.lit(1))).collect()
    return {r[0] for r in rows}


def load_report(items: DataFrame) -> DataFrame:
    """One row per response_id: endpoint, status, outcome, rows_loaded and rows_rejected.

    ``items`` are the rows of :func:`typed_items`.  Counts are per landing: a
    response's copies are identical, so its totals are divided by the number
    of its landings, each of which has one row at the first position or none.
    """
    counted = items.groupBy("response_id", "endpoint", "status", "response_reason").agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("landings"),
        F.count_if(F.col("kind").isin("quote", "point")).alias("loaded"),
        F.count_if(F.col("kind") == "refused").alias("refused"),
    )
    return counted.select(
        "response_id",
        "endpoint",
        "status",
        F.when(F.col("response_reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("outcome"),
        F.expr("loaded div landings").alias("rows_loaded"),
        F.expr("refused div landings").alias("rows_rejected"),
    )


def load_raw(
    warehouse: Warehouse,
    landed: DataFrame,
    require_both_feeds: bool = False,
    load_id: str | None = None,
    replayable: bool = False,
) -> DataFrame:
    """Split failures, normalise both feeds, append them to raw and quarantine the rejects.

    Bodies are read and parsed once, into typed items that are checkpointed in the
    shared folder; the appends, the quarantine and the report read those, also
    after an executor is lost.  With ``require_both_feeds`` the load fails before
    any write unless both feeds have an accepted response.  With ``replayable``
    the load id names the batch and rewriting it replaces the earlier attempt.
    Returns the per-response report.
    """
    load_id = load_id or new_load_id()
    shared_checkpoint_dir(warehouse.spark)
    items = typed_items(classify(landed)).checkpoint()
    if require_both_feeds:
        missing = {MARKETS_ENDPOINT, HISTORY_ENDPOINT} - accepted_feeds(items)
        if missing:
            raise NoUsableResponse(f"no accepted response for: {', '.join(sorted(missing))}")
    write = warehouse.rewrite_raw_load if replayable else warehouse.append_raw
    responses = items.withColumn("reason", F.col("response_reason"))
    quotes, points = Observation(), Observation()
    at_once(
        lambda: write(RAW_MARKET_TABLE, quotes_of(items.where(F.col("kind") == "quote")), load_id, written=quotes),
        lambda: write(RAW_HISTORY_TABLE, points_of(items.where(F.col("kind") == "point")), load_id, written=points),
        lambda: warehouse.quarantine(rejected_responses(responses), None, load_id),
        lambda: warehouse.quarantine(None, refused_objects_of(items.where(F.col("kind") == "refused")), load_id),
    )
    log.info("load %s appended %d quotes and %d history points", load_id, written_rows(quotes), written_rows(points))
    return load_report(items)


def at_once(*writes: Callable[[], Any]) -> list:
    """Run writes to different tables side by side, so that small ones don't wait for each other; give their results."""
    with ThreadPoolExecutor(max(1, len(writes))) as pool:
        return [done.result() for done in [pool.submit(write) for write in writes]]


def load_json_lines(warehouse: Warehouse, path: str) -> DataFrame:
    """Load JSON-lines text into raw as :func:`load_raw` does, and quarantine its broken lines.

    Returns one row per line: the response's fields and whether the line was broken.
    """
    lines = read_landed_lines(warehouse.spark, path)
    load_id = new_load_id()
    load_raw(warehouse, lines.where("not broken").drop("broken", "line", "file"), load_id=load_id)
    warehouse.quarantine(None, None, load_id, lines=lines.where("broken"))
    return lines.drop("line", "file")


# ------------------------------------------------------------ cleaned layer


def raw_market_days(warehouse: Warehouse, start, end) -> DataFrame:
    """Raw quotes whose last_updated falls from start to end (UTC); reads only those day folders."""
    return warehouse.read_days(RAW_MARKET_TABLE, start, end)


def raw_history_days(warehouse: Warehouse, start, end) -> DataFrame:
    return warehouse.read_days(RAW_HISTORY_TABLE, start, end)


def promote_market_day(warehouse: Warehouse, as_of) -> None:
    """Replace cleaned market day ``as_of`` with the dedup of every raw quote stamped that day."""
    rows = dedup_market(clean_market(raw_market_days(warehouse, as_of, as_of)))
    warehouse.replace_day(CLEANED_MARKET_TABLE, rows, as_of)


def promote_history_day(warehouse: Warehouse, as_of) -> None:
    """Replace cleaned history day ``as_of`` with the dedup of every raw point dated that day."""
    rows = dedup_history(clean_history(raw_history_days(warehouse, as_of, as_of)))
    warehouse.replace_day(CLEANED_HISTORY_TABLE, rows, as_of)


def rebuild_market_range(warehouse: Warehouse, start, end) -> None:
    """Recompute cleaned market days start..end from raw; range days without quotes end empty."""
    rows = dedup_market(clean_market(raw_market_days(warehouse, start, end)))
    warehouse.overwrite_days(CLEANED_MARKET_TABLE, rows, day_range(start, end))


def rebuild_history_days(warehouse: Warehouse, start, end) -> None:
    """Recompute cleaned history days start..end from raw history; empty days end empty."""
    rows = dedup_history(clean_history(raw_history_days(warehouse, start, end)))
    warehouse.overwrite_days(CLEANED_HISTORY_TABLE, rows, day_range(start, end))


def store_versions(warehouse: Warehouse, quotes: DataFrame, points: DataFrame) -> None:
    """Write every version of the cleaned market and history rows, each with the time in which it held."""
    warehouse.write_cleaned(MARKET_VERSIONS, market_versions(quotes))
    warehouse.write_cleaned(HISTORY_VERSIONS, history_versions(points))


def promote_fetch_days(warehouse: Warehouse, days: Iterable, history: bool = True) -> None:
    """Rebuild cleaned days from the raw rows fetched on the same day only.

    Used by the incremental load: a quote or point belongs to day d when it
    is stamped d and its response was fetched on d, so a response landing
    late still reaches its own fetch day and never another.
    """
    days = sorted({as_date(d) for d in days})
    if not days:
        return
    quotes = clean_market(warehouse.read_listed_days(RAW_MARKET_TABLE, days))
    same_day = quotes.where(F.col("price_date") == utc_date("loaded_at"))
    warehouse.overwrite_days(CLEANED_MARKET_TABLE, dedup_market(same_day), days)
    if history:
        points = clean_history(warehouse.read_listed_days(RAW_HISTORY_TABLE, days))
        points = points.where(F.col("date") == utc_date("loaded_at"))
        warehouse.overwrite_days(CLEANED_HISTORY_TABLE, dedup_history(points), days)


def merge_newest(current: DataFrame, batch: DataFrame, key: list[str], out: list[str]) -> DataFrame:
    """Upsert rule: per key, the newest batch row replaces the current row when its loaded_at is not older.

    Both sides are reduced together by one grouped max over (loaded_at, side,
    src_pos), with the batch on the higher side, so an equal loaded_at goes to
    the batch and the batch's own copies resolve by src_pos.
    """
    table_side = current.select(*out, F.lit(0).alias("_side"), F.lit(-1).cast("bigint").alias("src_pos"))
    batch_side = batch.select(*out, F.lit(1).alias("_side"), "src_pos")
    both = table_side.unionByName(batch_side)
    return keep_newest(both, key, ["loaded_at", "_side", "src_pos"], out)


def upsert_cleaned(warehouse: Warehouse, table: TableSpec, batch: DataFrame, key: list[str]) -> None:
    """Merge a batch of cleaned-shaped rows (with src_pos) into a cleaned table, rewriting only the batch's days.

    The batch is computed once and checkpointed.  The days it touches are
    collected (one row per day, bounded by the batch's date span); only those
    partitions are read, merged and rewritten.
    """
    day_col = table.partition_names[0]
    shared_checkpoint_dir(warehouse.spark)
    batch = batch.checkpoint()
    days = [r[0] for r in batch.select(day_col).distinct().collect()]
    if not days:
        return
    merged = merge_newest(warehouse.read_listed_days(table, days), batch, key, table.columns)
    warehouse.overwrite_days(table, merged, days)


def upsert_cleaned_market(warehouse: Warehouse, quotes: DataFrame) -> None:
    """Merge normalised quotes (raw market columns) into the cleaned market table."""
    upsert_cleaned(warehouse, CLEANED_MARKET_TABLE, clean_market(quotes), ["coin_id", "price_date"])


def upsert_cleaned_history(warehouse: Warehouse, points: DataFrame) -> None:
    """Merge normalised history points (raw history columns) into the cleaned history table."""
    upsert_cleaned(warehouse, CLEANED_HISTORY_TABLE, clean_history(points), ["coin_id", "date"])


# -------------------------------------------------------------------- marts


def mart_results(warehouse: Warehouse, as_of, run_ts) -> dict[str, DataFrame]:
    """The four marts computed from the cleaned tables."""
    market = warehouse.read(CLEANED_MARKET_TABLE)
    history = warehouse.read(CLEANED_HISTORY_TABLE)
    return {
        "top_coins": mart_top_coins(market),
        "portfolio_5": mart_portfolio(market),
        "price_change_pct": mart_price_change(history, run_ts),
        "market_overview": mart_market_overview(market, as_of, run_ts),
    }


def refresh_marts(warehouse: Warehouse, as_of, run_ts) -> DataFrame:
    """Overwrite the four marts from the cleaned tables and report each mart's row count."""
    marts = mart_results(warehouse, as_of, run_ts)
    counts = at_once(*[partial(warehouse.overwrite_mart, MARTS[name], rows) for name, rows in marts.items()])
    return warehouse.spark.createDataFrame(list(zip(marts, counts, strict=True)), "mart_name string, row_count bigint")


# --------------------------------------------------------------- daily jobs


def load_day(warehouse: Warehouse, landed: DataFrame, as_of) -> DataFrame:
    """First half of the daily job: load the responses fetched on ``as_of`` into raw.

    Fails before writing anything when either feed has no accepted response.
    """
    return load_raw(warehouse, fetched_on(landed, as_of), require_both_feeds=True)


def refresh_day(warehouse: Warehouse, landed: DataFrame, as_of, run_ts) -> DataFrame:
    """The daily job; returns the cleaned market rows of ``as_of`` afterwards.

    Loads the day's responses into raw, replaces day ``as_of`` in both
    cleaned tables from every raw row of that day (quotes stamped an earlier
    day stay in raw), then rebuilds the four marts in full.
    """
    load_day(warehouse, landed, as_of)
    at_once(lambda: promote_market_day(warehouse, as_of), lambda: promote_history_day(warehouse, as_of))
    refresh_marts(warehouse, as_of, run_ts)
    return warehouse.read_days(CLEANED_MARKET_TABLE, as_of, as_of)


def rebuild_range(warehouse: Warehouse, start, end, as_of, run_ts) -> DataFrame:
    """Recompute cleaned market days start..end from raw, then the marts; returns those days."""
    rebuild_market_range(warehouse, start, end)
    refresh_marts(warehouse, as_of, run_ts)
    return warehouse.read_days(CLEANED_MARKET_TABLE, start, end)


def rebuild_history_range(warehouse: Warehouse, start, end, run_ts) -> DataFrame:
    """Recompute cleaned history days start..end from raw history, then the price-change mart."""
    rebuild_history_days(warehouse, start, end)
    history = warehouse.read(CLEANED_HISTORY_TABLE)
    warehouse.overwrite_mart(MARTS["price_change_pct"], mart_price_change(history, run_ts))
    return warehouse.read_days(CLEANED_HISTORY_TABLE, start, end)


def seed_raw(warehouse: Warehouse, market_quotes: DataFrame | None, price_points: DataFrame | None) -> None:
    """Fill empty raw tables with stored raw rows (one load each)."""
    given = ((RAW_MARKET_TABLE, market_quotes), (RAW_HISTORY_TABLE, price_points))
    at_once(*[partial(warehouse.append_raw, table, rows) for table, rows in given if rows is not None])


def seed_cleaned(warehouse: Warehouse, market_quotes: DataFrame | None, price_points: DataFrame | None) -> None:
    """Fill the cleaned tables with the deduplicated rows of stored raw rows."""
    writes = []
    if market_quotes is not None:
        writes.append(partial(warehouse.write_cleaned, CLEANED_MARKET_TABLE, dedup_market(clean_market(market_quotes))))
    if price_points is not None:
        writes.append(partial(warehouse.write_cleaned, CLEANED_HISTORY_TABLE, dedup_history(clean_history(price_points))))
    at_once(*writes)
