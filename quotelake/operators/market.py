"""The market as a whole, and portfolios in it, day by day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import as_date, date_literal
from .risk import suspect_market_caps, usable

#: Days for which a coin's last quote stands in for missing ones in the index.
QUOTE_HOLDS_DAYS = 7


def calendar(spark: SparkSession, start, end) -> DataFrame:
    """Every date from ``start`` to ``end``, both included."""
    days = (as_date(end) - as_date(start)).days + 1
    return spark.range(max(days, 0)).select(F.date_add(date_literal(start), F.col("id").cast("int")).alias("date"))


def _held_on(rows: DataFrame, day: str, last: Column) -> DataFrame:
    """Each row once for every ``date`` from ``day`` up to ``last`` or the day before the coin's next row, whichever comes first."""
    following = F.lead(day).over(Window.partitionBy("coin_id").orderBy(day))
    spans = rows.withColumn("_dates", F.sequence(F.col(day), F.greatest(F.col(day), F.least(last, F.date_sub(following, 1)))))
    return spans.drop("date").withColumn("date", F.explode("_dates")).drop("_dates")


def market_index(cleaned: DataFrame, start, end) -> DataFrame:
    """A chained index of all coins, 100 on ``start``, weighted by the market caps of the day before.

    Each day's growth is taken over coins that were in the market on both days, so coins
    that join or leave don't move it.  Suspect caps are left out, and a coin's last quote
    stands for up to six days without one.
    """
    rows = cleaned.where(usable("price_usd") & (F.col("market_cap") > 0)).select("coin_id", "price_date", "price_usd", "market_cap")
    rows = rows.join(suspect_market_caps(cleaned).select("coin_id", "price_date"), ["coin_id", "price_date"], "left_anti")
    rows = rows.where(F.col("price_date").between(F.date_sub(date_literal(start), QUOTE_HOLDS_DAYS), date_literal(end)))
    in_market = _held_on(rows, "price_date", F.date_add("price_date", QUOTE_HOLDS_DAYS - 1))
    coin = Window.partitionBy("coin_id").orderBy("date")
    steps = in_market.select("date", F.col("price_usd").alias("price"), *[F.lag(c).over(coin).alias(f"last_{c}") for c in ("date", "price_usd", "market_cap")])
    steps = steps.where((F.datediff("date", "last_date") == 1) & (F.col("date") >= date_literal(start)))
    grown = F.sum(F.col("last_market_cap") * (F.col("price") / F.col("last_price_usd")))
    days = steps.groupBy("date").agg(F.count("*").alias("coins"), (grown / F.sum("last_market_cap")).alias("growth"))
    # One row per calendar day is left.
    chained = F.product("growth").over(Window.orderBy("date"))
    growth = F.when(F.col("date") > date_literal(start), F.coalesce("growth", F.lit(1.0))).otherwise(1.0)
    whole = calendar(cleaned.sparkSession, start, end).join(days, "date", "left").withColumn("growth", growth)
    return whole.select("date", F.coalesce("coins", F.lit(0)).alias("coins"), (100 * chained).alias("index_value"))


def portfolio_backtest(prices: DataFrame, coins: Sequence[str], start, end, amount: float = 100.0, base: str = "bitcoin") -> DataFrame:
    """What ``amount`` split equally between ``coins`` would be worth each day, left alone or evened out monthly, beside ``base`` alone.

    ``prices`` are ``coin_id, date, price`` rows; a coin's newest price up to a day is its
    price on that day.  The coins are bought on the first day from ``start`` on which all
    have a price; those without any up to ``end`` are left out.
    """
    wanted = prices.where(F.col("coin_id").isin([*coins, base]) & usable("price") & (F.col("date") <= date_literal(end)))
    held = _held_on(wanted, "date", date_literal(end)).where(F.col("date") >= date_literal(start))
    # From here on there are a few coins a day.
    ours, coin = F.col("coin_id").isin(list(coins)), Window.partitionBy("coin_id").orderBy("date")
    bought = held.where(ours).groupBy("coin_id").agg(F.min("date").alias("date")).agg(F.max("date").alias("bought"))
    rows = held.join(F.broadcast(bought), F.col("date") >= F.col("bought")).withColumn("evened", F.greatest(F.trunc("date", "month"), "bought"))
    rows = rows.withColumn("grown", F.col("price") / F.first("price").over(coin))
    rows = rows.withColumn("since", F.col("price") / F.first("price").over(Window.partitionBy("coin_id", "evened").orderBy("date")))
    # The growth of all coins together from one evening out to the next, and its product up to each.
    step = F.col("price") / F.lag("price").over(coin)
    steps = rows.where((F.col("date") == F.col("evened")) & ours).select("evened", step.alias("step")).groupBy("evened").agg(F.avg("step").alias("step"))
    levels = steps.select("evened", F.product(F.coalesce("step", F.lit(1.0))).over(Window.orderBy("evened")).alias("level"))
    days = rows.groupBy("date", "evened").agg(
        F.avg(F.when(ours, F.col("grown"))).alias("held"),
        F.avg(F.when(ours, F.col("since"))).alias("since"),
        F.max(F.when(F.col("coin_id") == base, F.col("grown"))).alias("base"),
    )
    return days.join(F.broadcast(levels), "evened").select(
        "date",
        (amount * F.col("held")).alias("held_value"),
        (amount * F.col("level") * F.col("since")).alias("rebalanced_value"),
        (amount * F.col("base")).alias("bitcoin_value"),
    )
