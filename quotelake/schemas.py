"""Schemas, column orders and fixed parameters of the lake."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Envelope of one landed API response, as the landing zone stores it.
ENVELOPE = StructType(
    [
        StructField("response_id", LongType()),
        StructField("endpoint", StringType()),
        StructField("coin_id", StringType()),
        StructField("status", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("landed_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

MARKETS_ENDPOINT = "markets"
HISTORY_ENDPOINT = "market_chart"
HTTP_OK = 200

# The twelve snapshot fields the loader uses, in the order it reports them.
SNAPSHOT_FIELDS = (
    "id",
    "symbol",
    "name",
    "image",
    "current_price",
    "market_cap",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_24h",
    "last_updated",
)

# Coins tracked by the portfolio mart and the dashboard.
WATCHLIST = ("bitcoin", "ethereum", "solana", "cardano", "polkadot")

RAW_MARKET = StructType(
    [
        StructField("id", StringType()),
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        StructField("image", StringType()),
        StructField("current_price", DoubleType()),
        StructField("market_cap", LongType()),
        StructField("total_volume", LongType()),
        StructField("high_24h", DoubleType()),
        StructField("low_24h", DoubleType()),
        StructField("price_change_24h", DoubleType()),
        StructField("price_change_percentage_24h", DoubleType()),
        StructField("last_updated", TimestampType()),
        StructField("loaded_at", TimestampType()),
        StructField("src_pos", LongType()),
    ]
)

RAW_HISTORY = StructType(
    [
        StructField("date", DateType()),
        StructField("price", DoubleType()),
        StructField("coin_id", StringType()),
        StructField("loaded_at", TimestampType()),
        StructField("src_pos", LongType()),
    ]
)

CLEANED_MARKET = StructType(
    [
        StructField("coin_id", StringType()),
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        StructField("price_usd", DoubleType()),
        StructField("market_cap", LongType()),
        StructField("volume_24h", LongType()),
        StructField("high_24h", DoubleType()),
        StructField("low_24h", DoubleType()),
        StructField("change_24h_pct", DoubleType()),
        StructField("price_date", DateType()),
        StructField("loaded_at", TimestampType()),
    ]
)

CLEANED_HISTORY = StructType(
    [
        StructField("coin_id", StringType()),
        StructField("date", DateType()),
        StructField("price", DoubleType()),
        StructField("loaded_at", TimestampType()),
    ]
)

PORTFOLIO_COLUMNS = (
    "coin_id",
    "symbol",
    "name",
    "price_usd",
    "market_cap",
    "volume_24h",
    "change_24h_pct",
    "price_date",
    "loaded_at",
)

PRICE_CHANGE = StructType(
    [
        StructField("coin_id", StringType()),
        StructField("date", DateType()),
        StructField("price", DoubleType()),
        StructField("change_pct", DoubleType()),
        StructField("loaded_at", TimestampType()),
    ]
)

MARKET_OVERVIEW = StructType(
    [
        StructField("total_market_cap", LongType()),
        StructField("total_volume_24h", LongType()),
        StructField("total_coins", LongType()),
        StructField("loaded_at", TimestampType()),
    ]
)


def versioned(schema: StructType) -> StructType:
    """``schema`` with the time in which a row held in place of its load time."""
    kept = [f for f in schema.fields if f.name != "loaded_at"]
    return StructType([*kept, StructField("valid_from", TimestampType()), StructField("valid_to", TimestampType())])


def names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]


def sub_schema(schema: StructType, columns) -> StructType:
    by_name = {f.name: f for f in schema.fields}
    return StructType([by_name[c] for c in columns])


PORTFOLIO = sub_schema(CLEANED_MARKET, PORTFOLIO_COLUMNS)
