"""Coerce decoded responses into typed raw rows, and list what cannot be loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import epoch_ms_to_date, parse_timestamp_or_now, to_double_or_zero, to_long_or_zero
from ..schemas import HISTORY_ENDPOINT, RAW_HISTORY, RAW_MARKET, names
from ..sources.landed import RESPONSE_COLUMNS, history_pairs, pair_price, pair_time, snapshot_elements

_TEXT_FIELDS = ("id", "symbol", "name", "image")
_DOUBLE_FIELDS = ("current_price", "high_24h", "low_24h", "price_change_24h", "price_change_percentage_24h")
_LONG_FIELDS = ("market_cap", "total_volume")


def coerced_elements(decoded: DataFrame, with_responses: bool = False) -> DataFrame:
    """Snapshot elements with every used field coerced, plus the raw id and a reject reason.

    Keeps response_id and position next to the fourteen raw market columns so
    reports can key the rows by response.  ``raw_id`` is the id as received
    (null when absent); ``reason`` is 'missing_id', 'negative_value' or null.
    With ``with_responses`` the rows of :func:`snapshot_elements` for other
    responses are kept too (null position, null ``reason``), with the columns
    that they carry along.
    """
    elements = snapshot_elements(decoded, with_responses)
    carried = [c for c in (*RESPONSE_COLUMNS, "element") if c in elements.columns]
    typed = elements.select(
        "response_id",
        "position",
        F.col("id").alias("raw_id"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in _TEXT_FIELDS],
        *[to_double_or_zero(c).alias(c) for c in ("current_price",)],
        *[to_long_or_zero(c).alias(c) for c in _LONG_FIELDS],
        *[to_double_or_zero(c).alias(c) for c in _DOUBLE_FIELDS[1:]],
        parse_timestamp_or_now("last_updated", "loaded_at").alias("last_updated"),
        "loaded_at",
        F.col("position").cast("bigint").alias("src_pos"),
        *carried,
    )
    reason = F.when(F.col("position").isNotNull(), refusal_reason())
    return typed.withColumn("reason", reason)


def refusal_reason() -> Column:
    """Why a coerced coin object cannot become a quote ('missing_id', 'negative_value'), or null."""
    return F.when(F.col("raw_id").isNull() | (F.col("raw_id") == ""), F.lit("missing_id")).when(
        (F.col("market_cap") < 0) | (F.col("total_volume") < 0), F.lit("negative_value")
    )


def quotes_of(elements: DataFrame) -> DataFrame:
    """The accepted rows of :func:`coerced_elements`, in the raw market table's columns."""
    return elements.where(F.col("reason").isNull()).select(*names(RAW_MARKET))


def refused_objects_of(elements: DataFrame) -> DataFrame:
    """The refused rows of :func:`coerced_elements`, once per response and position."""
    rejected = elements.where(F.col("reason").isNotNull())
    return rejected.select("response_id", "position", F.col("raw_id").alias("id"), "reason").dropDuplicates(
        ["response_id", "position"]
    )


def typed_items(decoded: DataFrame) -> DataFrame:
    """Coin objects and price pairs of all responses, from one pass over their bodies.

    Rows are those of :func:`coerced_elements` with responses, plus one row per
    price pair with its ``ts_ms`` and ``price``.  ``kind`` is 'quote' or 'point' for rows
    that can be loaded, 'refused' for coin objects that cannot, and null for the rest.
    """
    items = coerced_elements(decoded.withColumn("elements", F.coalesce("elements", "prices")), with_responses=True)
    is_item, is_pair = F.col("position").isNotNull(), F.col("endpoint") == HISTORY_ENDPOINT
    timed = items.withColumn("ts_ms", F.when(is_pair, pair_time(F.col("element")))).withColumn(
        "price", F.when(is_pair, pair_price(F.col("element")))
    )
    kind = (
        F.when(is_item & is_pair & epoch_ms_to_date("ts_ms").isNotNull(), F.lit("point"))
        .when(is_item & ~is_pair & F.col("reason").isNull(), F.lit("quote"))
        .when(is_item & ~is_pair, F.lit("refused"))
    )
    return timed.withColumn("kind", kind).drop("element")


def normalize_market(decoded: DataFrame) -> DataFrame:
    """Typed raw quote rows (the raw market table's fourteen columns).

    Every landing counts: a response landed twice yields its rows twice,
    which the cleaned layer's deduplication absorbs.
    """
    return quotes_of(coerced_elements(decoded))


def reject_market_objects(decoded: DataFrame) -> DataFrame:
    """Snapshot elements that cannot become raw quotes, once per response and position."""
    return refused_objects_of(coerced_elements(decoded))


def normalize_history(decoded: DataFrame) -> DataFrame:
    """Typed raw history rows: one per readable ``prices`` pair of every landing."""
    return points_of(history_pairs(decoded))


def points_of(pairs: DataFrame) -> DataFrame:
    """Raw history rows of the readable pairs given by :func:`history_pairs`."""
    return pairs.select(
        epoch_ms_to_date("ts_ms").alias("date"),
        "price",
        "coin_id",
        "loaded_at",
        F.col("position").cast("bigint").alias("src_pos"),
    ).where(F.col("date").isNotNull()).select(*names(RAW_HISTORY))


def union_histories(stored: DataFrame, *batches: DataFrame) -> DataFrame:
    """Stack stored raw history with new batches by column name, keeping every duplicate."""
    out = stored.select(*names(RAW_HISTORY))
    for batch in batches:
        out = out.unionByName(batch.select(*names(RAW_HISTORY)))
    return out
