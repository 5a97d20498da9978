"""Silences of the feeds: stretches without an accepted response, found while responses land.

The stream keeps one small row per response, without its body, in a log that a repeated
batch rewrites.  Silences are then computed from the whole log, so a response that lands
late changes them as if it had been on time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import MARKETS_ENDPOINT
from ..sources.landed import classify, once_per_response
from .landed import batch_load_id, run_available

#: The daily schedule and an hour.
MAX_GAP = dt.timedelta(hours=25)
_OUTCOME = "response_id long, endpoint string, coin_id string, fetched_at timestamp, accepted boolean"


def outcomes(landed: DataFrame) -> DataFrame:
    """Which responses were accepted; all market snapshots are one feed, so they have no coin."""
    coin = F.when(F.col("endpoint") != MARKETS_ENDPOINT, F.col("coin_id").cast("string"))
    return classify(landed).select("response_id", "endpoint", coin.alias("coin_id"), "fetched_at", F.col("reason").isNull().alias("accepted"))


def stream_outcomes(spark: SparkSession, landing_path: str, log_path: str, checkpoint_path: str, max_files_per_trigger: int = 64) -> None:
    """Add the outcome of every response landed since the last run to the log, then stop."""

    def add(batch: DataFrame, batch_id: int) -> None:
        outcomes(batch).write.mode("overwrite").parquet(f"{log_path}/batch={batch_load_id(batch_id)}")

    run_available(spark, landing_path, checkpoint_path, add, max_files_per_trigger, "feed_outcomes")


def read_outcomes(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(f"{_OUTCOME}, batch string").parquet(log_path).drop("batch")


def feed_gaps(log: DataFrame, max_gap: dt.timedelta = MAX_GAP) -> DataFrame:
    """Every silence longer than ``max_gap``: the feed, its accepted responses before and after, and how many failed between.

    Time is cut into stretches of ``max_gap``.  No silence fits into one, so a feed is first
    reduced to a row for each, however many responses it has.  A feed whose last accepted
    response is that much older than the newest response of all is still silent.
    """
    width = int(max_gap.total_seconds() * 1_000_000)
    feed = ["endpoint", "coin_id"]
    rows = once_per_response(log).withColumn("at", F.unix_micros("fetched_at")).withColumn("stretch", F.floor(F.col("at") / width))
    newest = rows.agg(F.max("at").alias("newest"))
    accepted = F.when(F.col("accepted"), F.col("at"))
    near = Window.partitionBy(*feed, "stretch")
    rows = rows.withColumn("first", F.min(accepted).over(near)).withColumn("last", F.max(accepted).over(near))
    failed, late = ~F.col("accepted"), F.coalesce(F.col("at") > F.col("last"), F.lit(False))
    early = F.coalesce(F.col("at") < F.col("first"), F.lit(True))
    stretches = rows.groupBy(*feed, "stretch", "first", "last").agg(F.count_if(failed & early).alias("before"), F.count_if(failed & late).alias("after"))
    in_order = Window.partitionBy(*feed).orderBy("stretch")
    stretches = stretches.withColumn("failed", F.sum(F.col("before") + F.col("after")).over(in_order))
    stretches = stretches.withColumn("all_failed", F.sum(F.col("before") + F.col("after")).over(Window.partitionBy(*feed)))
    heard = stretches.where(F.col("first").isNotNull())
    heard = heard.withColumns({"until": F.lead("first").over(in_order), "failed_until": F.lead(F.col("failed") - F.col("after")).over(in_order)})
    silent = heard.join(F.broadcast(newest)).where(F.coalesce("until", "newest") - F.col("last") > width)
    return silent.select(
        *feed,
        F.timestamp_micros("last").alias("silent_from"),
        F.timestamp_micros("until").alias("silent_until"),
        (F.coalesce("failed_until", "all_failed") - F.col("failed") + F.col("after")).alias("failed_responses"),
    )
