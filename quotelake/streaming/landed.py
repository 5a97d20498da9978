"""Structured Streaming loads over the landing zone.

The landing zone is a folder of Parquet files of response envelopes; the file
source picks files up oldest first, so batches follow landing order.  Each
micro-batch is handed to a batch job through ``foreachBatch``:

* :func:`stream_to_raw` appends both feeds to the raw tables and quarantines
  the rejects;
* :func:`stream_refresh` does the same and then, for every fetch day met in
  the batch, rebuilds that cleaned day and the marts.

Exactly-once output comes from the checkpoint plus idempotent writes: every
batch writes its raw rows as the load ``batch-<id>``, replacing whatever an
interrupted attempt of the same batch left behind, and cleaned days are
recomputed from raw.  A stop and restart therefore neither loses nor repeats
rows.  The streams hold no state beyond the file checkpoint, so they need no
watermark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from ..plans.jobs import load_raw, promote_fetch_days, refresh_marts
from ..plans.warehouse import CLEANED_MARKET_TABLE, Warehouse
from ..schemas import ENVELOPE


def read_landing(spark: SparkSession, landing_path: str, max_files_per_trigger: int = 64) -> DataFrame:
    """The landing zone as a stream of envelopes, in landing order, with the declared schema."""
    return (
        spark.readStream.schema(ENVELOPE)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_path)
    )


def batch_load_id(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"


def load_batch_to_raw(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """One micro-batch into raw: replaying the same batch id rewrites the same load."""
    load_raw(warehouse, batch, load_id=batch_load_id(batch_id), replayable=True)


def refresh_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """One micro-batch through the daily job: raw appends, then its fetch days and the marts.

    A batch holding only one feed is loaded as it is.  The fetch days met are
    collected (one row per UTC day in the batch) and rebuilt together.  The
    marts show the newest cleaned day, so a batch of late files never takes
    them back to an older one.
    """
    load_batch_to_raw(warehouse, batch, batch_id)
    days = [r["day"] for r in batch.select(utc_date("fetched_at").alias("day")).distinct().collect()]
    if not days:
        return
    promote_fetch_days(warehouse, days)
    quotes = warehouse.read(CLEANED_MARKET_TABLE)
    newest = quotes.agg(F.max(F.struct("price_date", F.unix_seconds("loaded_at").alias("loaded")))).first()[0]
    if newest is not None:
        refresh_marts(warehouse, newest["price_date"], dt.datetime.fromtimestamp(newest["loaded"], dt.timezone.utc))


def run_available(
    spark: SparkSession,
    landing_path: str,
    checkpoint_path: str,
    handler,
    max_files_per_trigger: int,
    name: str,
) -> None:
    """Hand every file landed since the last run to ``handler(batch, batch_id)``, then stop."""
    query = (
        read_landing(spark, landing_path, max_files_per_trigger)
        .writeStream.queryName(name)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_to_raw(
    spark: SparkSession,
    landing_path: str,
    warehouse: Warehouse,
    checkpoint_path: str,
    max_files_per_trigger: int = 64,
) -> None:
    """Process every file landed since the last run into the raw tables, then stop."""
    run_available(
        spark,
        landing_path,
        checkpoint_path,
        lambda batch, batch_id: load_batch_to_raw(warehouse, batch, batch_id),
        max_files_per_trigger,
        "landed_to_raw",
    )


def stream_refresh(
    spark: SparkSession,
    landing_path: str,
    warehouse: Warehouse,
    checkpoint_path: str,
    max_files_per_trigger: int = 64,
) -> None:
    """The recurring load: every file landed since the last run, through raw, cleaned and marts."""
    run_available(
        spark,
        landing_path,
        checkpoint_path,
        lambda batch, batch_id: refresh_batch(warehouse, batch, batch_id),
        max_files_per_trigger,
        "landed_refresh",
    )
