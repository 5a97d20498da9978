"""The market index, the backtest, silent feeds and known prices against plain loops, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quotelake.operators import as_known, market
from quotelake.streaming.gaps import feed_gaps

DAY = dt.timedelta(days=1)
START, END = dt.date(2026, 8, 20), dt.date(2026, 10, 10)


def _prices() -> dict[str, dict[dt.date, float]]:
    random.seed(2)
    days = [START - 5 * DAY + i * DAY for i in range(60)]
    prices = {coin: {d: random.uniform(1, 9) for d in days if random.random() < 0.7} for coin in ("bitcoin", "kavo", "late")}
    prices["late"] = {d: p for d, p in prices["late"].items() if d >= START + 4 * DAY}
    prices["never"] = {}
    return prices


def test_backtest_equals_a_plain_loop(spark):
    prices = _prices()
    at = lambda coin, day: prices[coin][max(d for d in prices[coin] if d <= day)]
    coins = ["bitcoin", "kavo", "late"]
    day = next(d for d in (START + i * DAY for i in range(60)) if all(any(x <= d for x in prices[c]) for c in coins))
    held = even = {c: 100 / 3 / at(c, day) for c in coins}
    first, wanted = day, {}
    while day <= END:
        value = sum(n * at(c, day) for c, n in even.items())
        if day.day == 1 and day > first:
            even = {c: value / 3 / at(c, day) for c in coins}
        wanted[day] = (sum(n * at(c, day) for c, n in held.items()), value, 100 * at("bitcoin", day) / at("bitcoin", first))
        day += DAY
    rows = [(c, d, p) for c, known in prices.items() for d, p in known.items()] + [("kavo", START + DAY * 70, 5.0), ("never", START, 0.0), ("bitcoin", dt.date(2026, 8, 1), float("inf"))]
    table = spark.createDataFrame(rows, "coin_id string, date date, price double")
    got = {r.date: tuple(r)[1:] for r in market.portfolio_backtest(table, [*coins, "never"], START, END).collect()}
    assert set(got) == set(wanted)
    assert all(got[d] == pytest.approx(wanted[d]) for d in wanted)


def _plain_gaps(log, max_gap):
    newest = max(r[3] for r in log)
    gaps = []
    for feed in {r[1:3] for r in log}:
        rows = sorted({r for r in log if r[1:3] == feed}, key=lambda r: r[3])
        heard = [r[3] for r in rows if r[4]]
        for a, b in zip(heard, [*heard[1:], None], strict=False):
            if (b or newest) - a > max_gap:
                failed = sum(1 for r in rows if not r[4] and r[3] > a and (b is None or r[3] < b))
                gaps.append((*feed, a, b, failed))
    return sorted(gaps, key=repr)


@pytest.mark.parametrize("hours", [1, 7, 25])
def test_silences_equal_a_plain_walk(spark, hours):
    random.seed(hours)
    base = dt.datetime(2026, 10, 1)
    at = lambda: base + dt.timedelta(hours=random.choice([random.randint(0, 400), 8 * random.randint(0, 50)]))
    log = [(i, *random.choice([("markets", None), ("market_chart", "kavo"), ("market_chart", None)]), at(), random.random() < 0.4) for i in range(120)]
    log += [(500, "market_chart", "failed only", base, False), log[0], log[0]]
    gap = dt.timedelta(hours=hours)
    found = feed_gaps(spark.createDataFrame(log, "response_id long, endpoint string, coin_id string, fetched_at timestamp, accepted boolean"), gap)
    assert sorted(map(tuple, found.collect()), key=repr) == _plain_gaps(log, gap)


def test_versions_give_the_rows_of_any_past_moment(spark, odd_dir):
    from quotelake import queries as q
    from quotelake.operators.series import clean_market, dedup_market

    quotes = q.market_quotes(spark, odd_dir)
    versions = as_known.market_versions(quotes)
    moment = F.timestamp_seconds(F.lit(int(dt.datetime(2026, 9, 20, 12, tzinfo=dt.timezone.utc).timestamp())))
    then = dedup_market(clean_market(quotes.where(F.col("loaded_at") <= moment))).withColumnRenamed("loaded_at", "valid_from")
    known = as_known.as_known_at(versions, moment).select(then.columns)
    assert 0 < known.count() == then.count() and known.exceptAll(then).isEmpty()
