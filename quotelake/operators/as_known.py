"""What was known at a given time: prices stored before a quote, and the versions of cleaned rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import relative_change, utc_date
from .risk import usable
from .series import clean_history, clean_market


def price_known_at_quote(quotes: DataFrame, points: DataFrame) -> DataFrame:
    """Each raw quote beside the newest usable history price that had been loaded by then.

    Quotes and loads of a coin are put on one time line, which is cut into UTC days, so a coin with
    very many quotes is dealt to many tasks.  What the days before had brought is
    a running maximum over one row per coin and day.  Repeated rows count once.
    """
    known = F.struct("date", "loaded_at", "src_pos", "price")
    events = points.where(usable("price")).select("coin_id", F.col("loaded_at").alias("at"), known.alias("known"))
    asked = quotes.select(F.col("id").alias("coin_id"), F.col("last_updated").alias("at"), F.struct("src_pos", "last_updated", "current_price").alias("quote"))
    line = events.unionByName(asked, allowMissingColumns=True).withColumn("day", utc_date("at"))
    earlier = Window.partitionBy("coin_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = line.groupBy("coin_id", "day").agg(F.max("known").alias("known")).select("coin_id", "day", F.max("known").over(earlier).alias("before"))
    # A load counts for quotes of the same instant: range frames take in all rows of equal time.
    so_far = Window.partitionBy("coin_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = line.withColumn("known", F.max("known").over(so_far)).where(F.col("quote").isNotNull())
    found = placed.join(days, ["coin_id", "day"]).withColumn("known", F.greatest("known", "before")).dropDuplicates(["coin_id", "day", "quote"])
    price = F.col("quote.current_price")
    real = (F.abs(price) < float("inf")) & (price != 0)
    return found.select(
        "quote.src_pos",
        "coin_id",
        "quote.last_updated",
        "quote.current_price",
        F.col("known.date").alias("known_date"),
        F.col("known.price").alias("known_price"),
        F.when(real, relative_change(price, F.col("known.price"))).alias("change"),
    )


def _versions(rows: DataFrame, key: list[str]) -> DataFrame:
    """Every version of each key's row: the last one of each load, with the time from which and until which it held."""
    values = [c for c in rows.columns if c not in (*key, "loaded_at", "src_pos")]
    loads = rows.groupBy(*key, "loaded_at").agg(F.max(F.struct("src_pos", *values)).alias("row"))
    following = F.lead("loaded_at").over(Window.partitionBy(*key).orderBy("loaded_at"))
    held = {c: F.col(f"row.{c}") for c in values}
    kept = [held.get(c, F.col(c)).alias(c) for c in rows.columns if c not in ("loaded_at", "src_pos")]
    return loads.select(*kept, F.col("loaded_at").alias("valid_from"), following.alias("valid_to"))


def market_versions(quotes: DataFrame) -> DataFrame:
    """Every state that the cleaned market row of a coin and day has had, as raw quotes tell it."""
    return _versions(clean_market(quotes), ["coin_id", "price_date"])


def history_versions(points: DataFrame) -> DataFrame:
    """Every state that the cleaned history row of a coin and day has had."""
    return _versions(clean_history(points), ["coin_id", "date"])


def as_known_at(versions: DataFrame, time) -> DataFrame:
    """The rows that held at ``time``, a timestamp column or literal."""
    return versions.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
