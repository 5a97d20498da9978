"""Days on which a coin's price moved to another level and stayed there."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .risk import usable

#: A new level must lower the squared error of log prices by this many times their usual daily variance.
PENALTY = 20.0
#: Days that a level lasts at least.
LEAST_DAYS = 5


def level_starts(values: np.ndarray, penalty: float, least: int = LEAST_DAYS) -> list[int]:
    """Where each level starts in the division of ``values`` into levels with the least squared error plus ``penalty`` a level.

    Dynamic programming over the end of the last level; sums of squares come from running
    totals, so a series of n values takes n steps of array work.
    """
    size = len(values)
    total, squares = np.append(0.0, np.cumsum(values)), np.append(0.0, np.cumsum(values**2))
    cost, start = np.full(size + 1, np.inf), np.zeros(size + 1, int)
    cost[0] = 0.0
    for end in range(min(least, size), size + 1):
        begins = np.arange(0, max(end - least, 0) + 1)
        length = end - begins
        error = squares[end] - squares[begins] - (total[end] - total[begins]) ** 2 / np.maximum(length, 1)
        whole = cost[begins] + error + penalty
        start[end] = begins[np.argmin(whole)]
        cost[end] = whole.min()
    starts, end = [], size
    while end:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def price_breaks(history: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Every day on which a coin's cleaned price history changes its level: ``coin_id, date, level_before, level_after, days``.

    Levels are geometric means of the prices between two breaks, and ``days`` is how many prices the new
    one has.  A coin has one price a day, so its history fits a task.
    """

    def find(prices: pd.DataFrame) -> pd.DataFrame:
        prices = prices.sort_values("date", ignore_index=True)
        logs = np.log(prices["price"].to_numpy())
        noise = float(np.median(np.diff(logs) ** 2)) if len(logs) > 1 else 0.0
        starts = level_starts(logs, penalty * max(noise, 1e-8))
        levels = [float(np.exp(part.mean())) for part in np.split(logs, starts[1:])]
        ends = [*starts[1:], len(logs)]
        rows = [(prices["coin_id"][0], prices["date"][at], levels[i], levels[i + 1], ends[i + 1] - at) for i, at in enumerate(starts[1:])]
        return pd.DataFrame(rows, columns=["coin_id", "date", "level_before", "level_after", "days"])

    rows = history.where(usable("price") & F.col("coin_id").isNotNull()).select("coin_id", "date", "price")
    return rows.groupBy("coin_id").applyInPandas(find, "coin_id string, date date, level_before double, level_after double, days long")
