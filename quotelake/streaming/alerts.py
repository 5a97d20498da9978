"""Price alerts while quotes arrive: a coin's price has moved by a tenth since its last alert."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..operators.risk import usable
from ..schemas import RAW_MARKET

THRESHOLD = 0.1
_ALERT = "coin_id string, last_updated timestamp, base_price double, price double, change double"
_STATE = "newest long, base_price double"


def alerts_of(times: list[int], prices: list[float], state: tuple[int, float] | None, threshold: float) -> tuple[list[tuple[int, float, float, float]], tuple[int, float] | None]:
    """The alerts ``(time, base price, price, change)`` that one coin's quotes raise in load order, and its state after them.

    The state is the newest quote time counted so far and the price of the last alert.
    Quotes that aren't newer than every one before them don't count.
    """
    alerts = []
    for time, price in zip(times, prices, strict=True):
        if state is None:
            state = (time, price)
        elif time > state[0]:
            change = price / state[1] - 1
            moved = abs(change) >= threshold
            if moved:
                alerts.append((time, state[1], price, change))
            state = (time, price if moved else state[1])
    return alerts, state


def stream_price_alerts(
    spark: SparkSession, quotes_path: str, alerts_path: str, checkpoint_path: str, threshold: float = THRESHOLD, max_files_per_trigger: int = 1000
) -> None:
    """Append the alerts of all raw quotes that arrived since the last run to ``alerts_path``, then stop.

    Files must arrive in load order; inside a batch, quotes are put in order of ``loaded_at`` and
    ``src_pos``.  Each coin's state lives in the checkpoint, so a restart goes on where the last
    run ended.  A batch holds one coin's quotes in one task, so bound it by its files.
    """

    def raise_alerts(key: tuple[Any, ...], parts: Iterator[pd.DataFrame], state: Any) -> Iterator[pd.DataFrame]:
        quotes = pd.concat(parts).sort_values(["loaded", "src_pos"])
        found, after = alerts_of(quotes["time"].tolist(), quotes["price"].tolist(), state.get if state.exists else None, threshold)
        if after is not None:
            state.update(after)
        if found:
            rows = pd.DataFrame(found, columns=["last_updated", "base_price", "price", "change"])
            rows["last_updated"] = pd.to_datetime(rows["last_updated"], unit="us")
            rows.insert(0, "coin_id", key[0])
            yield rows

    quotes = spark.readStream.schema(RAW_MARKET).option("maxFilesPerTrigger", max_files_per_trigger).parquet(quotes_path)
    counted = quotes.where(usable("current_price")).select(
        F.col("id").alias("coin_id"), F.unix_micros("last_updated").alias("time"), F.col("current_price").alias("price"), F.unix_micros("loaded_at").alias("loaded"), "src_pos"
    )
    alerts = counted.groupBy("coin_id").applyInPandasWithState(raise_alerts, _ALERT, _STATE, "append", "NoTimeout")
    query = alerts.writeStream.option("checkpointLocation", checkpoint_path).outputMode("append").format("parquet").trigger(availableNow=True).start(alerts_path)
    query.awaitTermination()
