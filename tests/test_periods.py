"""Distinct coins from sketches against exact counts, and price levels against a search of all divisions."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np

from quotelake import queries as q
from quotelake.operators import breaks


def test_sketches_count_coins_nearly_exactly(spark, small_dir):
    coins = {}
    for r in q.market_quotes(spark, small_dir).select("id", "last_updated").collect():
        coins.setdefault(r.last_updated.date(), set()).add(r.id)
    found = q.coins_in_period(spark, small_dir).collect()
    assert len(found) == 3 * len(coins)
    for r in found:
        exact = len(set().union(*(coins.get(r.date - dt.timedelta(days=i), set()) for i in range(r.days))))
        assert abs(r.coins - exact) <= max(1, 0.03 * exact)


def _error(values, starts) -> float:
    return sum(((part - part.mean()) ** 2).sum() for part in np.split(values, starts[1:]))


def test_levels_equal_the_best_of_all_divisions():
    random.seed(5)
    for size in (1, 2, 5, 9, 11):
        values = np.array([random.choice([0.0, 0.0, 3.0]) + random.random() for _ in range(size)])
        found = breaks.level_starts(values, 1.5, least=2)
        divisions = [[0, *cuts] for n in range(size) for cuts in itertools.combinations(range(1, size), n)]
        allowed = [d for d in divisions if all(b - a >= 2 for a, b in zip(d, [*d[1:], size], strict=True))] or [[0]]
        assert found in allowed
        assert abs(_error(values, found) + 1.5 * len(found) - min(_error(values, d) + 1.5 * len(d) for d in allowed)) < 1e-9


def test_a_lasting_move_is_a_break_and_a_spike_is_not(spark):
    random.seed(1)
    price = lambda day: (20.0 if day >= 30 else 10.0) * random.uniform(0.99, 1.01) * (3 if day == 10 else 1)
    rows = [("kavo", dt.date(2026, 8, 1) + dt.timedelta(days=d), price(d)) for d in range(60)] + [("new", dt.date(2026, 8, 1), 1.0), ("zero", dt.date(2026, 8, 1), 0.0)]
    found = breaks.price_breaks(spark.createDataFrame(rows, "coin_id string, date date, price double")).collect()
    assert any(r.date == dt.date(2026, 8, 31) and 1.8 < r.level_after / r.level_before < 2.2 for r in found)
    assert {r.coin_id for r in found} == {"kavo"}
