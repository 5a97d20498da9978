"""Summaries of whole periods that are put together from one small row per day."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from .risk import usable

PERIODS = ("day", "week", "month")
#: Trailing days over which distinct coins are counted.
SPANS = (1, 7, 30)


def period_candles(quotes: DataFrame) -> DataFrame:
    """First, highest, lowest and last price of each coin per day, week (from Monday) and month, from one scan of the raw quotes.

    Quotes are reduced to days where they lie, and weeks and months are made of those days.
    Repeated rows share ``src_pos`` and count once.
    """
    moment = F.struct("last_updated", "loaded_at", "src_pos", "current_price")
    days = (
        quotes.where(usable("current_price"))
        .groupBy(F.col("id").alias("coin_id"), utc_date("last_updated").alias("date"))
        .agg(F.min(moment).alias("first"), F.max("current_price").alias("high"), F.min("current_price").alias("low"), F.max(moment).alias("last"), F.count_distinct("src_pos").alias("quotes"))
    )
    starts = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("start") if p != "day" else F.col("date").alias("start")) for p in PERIODS]))
    whole = days.withColumn("in", starts).groupBy("coin_id", "in.period", "in.start")
    candles = whole.agg(F.min("first").alias("first"), F.max("high").alias("high"), F.min("low").alias("low"), F.max("last").alias("last"), F.sum("quotes").alias("quotes"))
    return candles.select("coin_id", "period", "start", F.col("first.current_price").alias("open"), "high", "low", F.col("last.current_price").alias("close"), "quotes")


def daily_coin_sketches(quotes: DataFrame) -> DataFrame:
    """One sketch per UTC day of the coins quoted on it; sketches of several days can be merged."""
    return quotes.groupBy(utc_date("last_updated").alias("date")).agg(F.hll_sketch_agg("id", F.lit(14)).alias("coins"))


def coins_in_period(sketches: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """About how many distinct coins were quoted in the days up to each date: ``date, days, coins``.

    Only sketches are read, a few kilobytes a day, however many quotes they stand for.  Counts
    are off by about one in a hundred.
    """
    dates = sketches.select("date").distinct()
    ends = F.explode(F.flatten(F.array(*[F.transform(F.sequence(F.lit(0), F.lit(days - 1)), _ending(days)) for days in spans])))
    counts = sketches.withColumn("until", ends).groupBy(F.col("until.date").alias("date"), "until.days").agg(F.hll_sketch_estimate(F.hll_union_agg("coins")).alias("coins"))
    return counts.join(dates, "date", "left_semi").select("date", "days", "coins")


def _ending(days: int) -> Callable[[Column], Column]:
    return lambda later: F.struct(F.date_add("date", later).alias("date"), F.lit(days).alias("days"))
