"""Reports on the health of the feed: what the daily job leaves behind.

The daily job promotes one UTC day from raw into the cleaned layer, so two
kinds of gap only a range rebuild can close:

* quotes stamped on a day before the day they were loaded (late quotes)
  stay in raw, because the load day's job looks only at the load day;
* days with no accepted snapshot (a missed or failed run) have no cleaned
  market rows at all.

A third report counts what the loader refuses (whole responses and single
coin objects) per fetch day and reason, to watch the feed's health over time.

Both reports reduce their input to one row per day with map-side partial
aggregates, so their output grows with the number of days, not with rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from .normalize import coerced_elements
from ..schemas import HISTORY_ENDPOINT, MARKETS_ENDPOINT
from ..sources.landed import once_per_response


def late_quotes(raw_market: DataFrame) -> DataFrame:
    """Per UTC load day: raw quotes stamped on an earlier day, the coins they cover and the longest delay.

    Copies of a raw row (equal ``src_pos``) count once.  Columns: load_date,
    late_quotes (bigint), coins (bigint), max_days_late (int).
    """
    stamped = raw_market.select(
        "id",
        "src_pos",
        utc_date("last_updated").alias("quote_date"),
        utc_date("loaded_at").alias("load_date"),
    )
    late = stamped.where(F.col("quote_date") < F.col("load_date")).dropDuplicates(["src_pos"])
    return late.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("late_quotes"),
        F.count_distinct("id").alias("coins"),
        F.max(F.datediff("load_date", "quote_date")).cast("int").alias("max_days_late"),
    )


def fetch_day_coverage(decoded: DataFrame) -> DataFrame:
    """One row per UTC day from the first to the last fetch day: accepted responses and gaps.

    ``decoded`` is the output of :func:`quotelake.sources.landed.classify`.
    Columns: fetch_date, snapshots (accepted ``markets`` responses),
    histories (accepted ``market_chart`` responses), history_coins (distinct
    coins with an accepted history), rejected (responses that cannot be
    loaded) and missed_run (no accepted snapshot that day, so the day needs
    a backfill).  Days with no response at all appear with zeros.  Copies of
    a response count once.
    """
    responses = once_per_response(
        decoded.select(
            "response_id",
            "endpoint",
            F.col("coin_id").cast("string").alias("coin_id"),
            utc_date("fetched_at").alias("fetch_date"),
            F.col("reason").isNull().alias("accepted"),
        )
    )
    accepted = F.col("accepted")
    per_day = responses.groupBy("fetch_date").agg(
        F.count_if(accepted & (F.col("endpoint") == MARKETS_ENDPOINT)).alias("snapshots"),
        F.count_if(accepted & (F.col("endpoint") == HISTORY_ENDPOINT)).alias("histories"),
        F.count_distinct(F.when(accepted & (F.col("endpoint") == HISTORY_ENDPOINT), F.col("coin_id"))).alias(
            "history_coins"
        ),
        F.count_if(~accepted).alias("rejected"),
    )
    # The calendar has one row per day of the covered span.
    calendar = per_day.agg(
        F.explode(F.sequence(F.min("fetch_date"), F.max("fetch_date"))).alias("fetch_date")
    )
    counts = ("snapshots", "histories", "history_coins", "rejected")
    joined = calendar.join(per_day, "fetch_date", "left")
    return joined.select(
        "fetch_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        (F.coalesce(F.col("snapshots"), F.lit(0)) == 0).alias("missed_run"),
    )


def quarantine_summary(decoded: DataFrame) -> DataFrame:
    """Per UTC fetch day: what the loader refuses, by kind, endpoint and reason.

    ``decoded`` is the output of :func:`quotelake.sources.landed.classify`.
    Two kinds of refusal are counted: whole responses (``kind`` 'response';
    reasons 'http_status', 'malformed_body', 'no_prices') and coin objects
    of accepted snapshots that cannot become quotes (``kind``
    'coin_object', endpoint 'markets'; reasons 'missing_id',
    'negative_value').  One outer explode yields both kinds from a single
    pass over the bodies; copies of a response count once.  Columns:
    fetch_date, kind, endpoint, reason, rejected (bigint: responses or
    objects) and coins (bigint: distinct non-empty coin ids named by the
    refused rows).  Only combinations with at least one refusal appear.
    """
    rows = coerced_elements(decoded, with_responses=True)
    is_object = F.col("position").isNotNull()
    coin = F.when(is_object, F.col("raw_id")).otherwise(F.col("coin_id"))
    refusals = rows.select(
        "response_id",
        "position",
        F.when(is_object, F.lit("coin_object")).otherwise(F.lit("response")).alias("kind"),
        "endpoint",
        F.when(is_object, F.col("reason")).otherwise(F.col("response_reason")).alias("reason"),
        F.when(coin != "", coin).alias("coin_id"),
        utc_date("loaded_at").alias("fetch_date"),
    ).where(F.col("reason").isNotNull())
    once = refusals.dropDuplicates(["response_id", "position"])
    counts = once.groupBy("fetch_date", "kind", "endpoint", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("rejected"), F.count_distinct("coin_id").cast("bigint").alias("coins")
    )
    return counts.select("fetch_date", "kind", "endpoint", "reason", "rejected", "coins")
