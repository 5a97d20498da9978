"""Feed-health reports and daily returns on small hand-built rows with awkward cases.

All rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from quotelake.operators import feed_health, series
from quotelake.schemas import ENVELOPE, RAW_MARKET
from quotelake.sources.landed import classify

D = dt.date
T = dt.datetime


def _snapshot(*ids):
    return json.dumps([{"id": i, "current_price": 1.0, "market_cap": 10, "total_volume": 1} for i in ids])


def _history(*prices):
    return json.dumps({"prices": [[1_790_000_000_000 + n, p] for n, p in enumerate(prices)]})


@pytest.fixture(scope="module")
def landed(spark):
    rows = [
        # Day 1: one snapshot landed twice (a copy), one history, one failed history.
        (1, "markets", None, 200, T(2026, 9, 1, 9, 0, 1), T(2026, 9, 1, 9, 1), _snapshot("a", "b")),
        (1, "markets", None, 200, T(2026, 9, 1, 9, 0, 1), T(2026, 9, 2, 3, 0), _snapshot("a", "b")),
        (2, "market_chart", "a", 200, T(2026, 9, 1, 9, 0, 2), T(2026, 9, 1, 9, 1), _history(1.0, 2.0)),
        (3, "market_chart", "b", 429, T(2026, 9, 1, 9, 0, 3), T(2026, 9, 1, 9, 1), '{"error": "rate limit"}'),
        # Day 2: nothing landed at all.
        # Day 3: a truncated snapshot and two histories of the same coin.
        (4, "markets", None, 200, T(2026, 9, 3, 9, 0, 1), T(2026, 9, 3, 9, 1), '[{"id": "a", "current_'),
        (5, "market_chart", "a", 200, T(2026, 9, 3, 9, 0, 2), T(2026, 9, 3, 9, 1), _history(3.0)),
        (6, "market_chart", "a", 200, T(2026, 9, 3, 23, 59, 59), T(2026, 9, 4, 0, 1), _history(4.0)),
        # Day 4: a good snapshot, and a history body with no prices.
        (7, "markets", None, 200, T(2026, 9, 4, 0, 0, 0), T(2026, 9, 4, 0, 1), _snapshot("a")),
        (8, "market_chart", "b", 200, T(2026, 9, 4, 0, 0, 1), T(2026, 9, 4, 0, 1), '{"market_caps": []}'),
    ]
    return spark.createDataFrame(rows, ENVELOPE)


def test_fetch_day_coverage_counts_each_response_once_and_fills_empty_days(landed):
    got = sorted(tuple(r) for r in feed_health.fetch_day_coverage(classify(landed)).collect())
    assert got == [
        (D(2026, 9, 1), 1, 1, 1, 1, False),
        (D(2026, 9, 2), 0, 0, 0, 0, True),
        (D(2026, 9, 3), 0, 2, 1, 1, True),
        (D(2026, 9, 4), 1, 0, 0, 1, False),
    ]


def _quote(coin, last_updated, loaded_at, src_pos):
    return (coin, coin.upper(), coin, "", 1.0, 10, 1, 1.0, 1.0, 0.0, 0.0, last_updated, loaded_at, src_pos)


def test_late_quotes_counts_copies_once_and_ignores_quotes_of_their_load_day(spark):
    rows = [
        _quote("a", T(2026, 9, 5, 8, 0), T(2026, 9, 5, 9, 0), 1),  # on time
        _quote("a", T(2026, 9, 3, 8, 0), T(2026, 9, 5, 9, 0), 2),  # two days late
        _quote("a", T(2026, 9, 3, 8, 0), T(2026, 9, 5, 9, 0), 2),  # a copy of the row above
        _quote("b", T(2026, 9, 4, 23, 59, 59), T(2026, 9, 5, 0, 0), 3),  # one second, but the day before
        _quote("b", T(2026, 9, 6, 0, 0), T(2026, 9, 6, 0, 0), 4),  # stamped with the load time itself
        _quote("c", T(2026, 9, 1, 0, 0), T(2026, 9, 6, 12, 0), 5),  # five days late
    ]
    got = sorted(tuple(r) for r in feed_health.late_quotes(spark.createDataFrame(rows, RAW_MARKET)).collect())
    assert got == [(D(2026, 9, 5), 2, 2, 2), (D(2026, 9, 6), 1, 1, 5)]


def test_daily_returns_handles_first_days_gaps_and_zero_prices(spark):
    history = spark.createDataFrame(
        [
            ("a", D(2026, 9, 1), 2.0, T(2026, 9, 1)),
            ("a", D(2026, 9, 2), 3.0, T(2026, 9, 2)),
            ("a", D(2026, 9, 5), 0.0, T(2026, 9, 5)),  # three days later, price missing upstream
            ("a", D(2026, 9, 6), 1.0, T(2026, 9, 6)),  # after a zero price
            ("b", D(2026, 9, 2), 5.0, T(2026, 9, 2)),  # a coin with a single day
        ],
        "coin_id string, date date, price double, loaded_at timestamp",
    )
    got = sorted(tuple(r) for r in series.daily_returns(history).collect())
    assert got == [
        ("a", D(2026, 9, 1), 2.0, None, None, None, None),
        ("a", D(2026, 9, 2), 3.0, D(2026, 9, 1), 2.0, 1, pytest.approx(0.5)),
        ("a", D(2026, 9, 5), 0.0, D(2026, 9, 2), 3.0, 3, pytest.approx(-1.0)),
        ("a", D(2026, 9, 6), 1.0, D(2026, 9, 5), 0.0, 1, None),
        ("b", D(2026, 9, 2), 5.0, None, None, None, None),
    ]


def test_quarantine_summary_counts_refused_responses_and_objects_once(spark, landed):
    # A snapshot landed twice whose objects are refused for every reason; made up for the test.
    objects = json.dumps(
        [
            {"id": "a", "market_cap": 5, "total_volume": 1},
            {"current_price": 1.0},
            {"id": "", "market_cap": 1},
            {"id": "c", "market_cap": -3, "total_volume": 1},
            {"id": "c", "market_cap": 2, "total_volume": -1},
            "not an object",
        ]
    )
    extra = spark.createDataFrame(
        [
            (10, "markets", None, 200, T(2026, 9, 7, 9, 0, 1), T(2026, 9, 7, 9, 1), objects),
            (10, "markets", None, 200, T(2026, 9, 7, 9, 0, 1), T(2026, 9, 8, 1, 0), objects),
            (11, "markets", None, 500, T(2026, 9, 7, 9, 0, 2), T(2026, 9, 7, 9, 1), "oops"),
        ],
        ENVELOPE,
    )
    got = sorted(tuple(r) for r in feed_health.quarantine_summary(classify(landed.unionByName(extra))).collect())
    assert got == [
        (D(2026, 9, 1), "response", "market_chart", "http_status", 1, 1),
        (D(2026, 9, 3), "response", "markets", "malformed_body", 1, 0),
        (D(2026, 9, 4), "response", "market_chart", "no_prices", 1, 1),
        (D(2026, 9, 7), "coin_object", "markets", "missing_id", 3, 0),
        (D(2026, 9, 7), "coin_object", "markets", "negative_value", 2, 1),
        (D(2026, 9, 7), "response", "markets", "http_status", 1, 0),
    ]


def test_return_stats_keeps_single_day_coins_and_stays_inside_the_window(spark):
    history = spark.createDataFrame(
        [
            ("a", D(2026, 9, 1), 2.0, T(2026, 9, 1)),
            ("a", D(2026, 9, 2), 3.0, T(2026, 9, 2)),
            ("a", D(2026, 9, 5), 0.0, T(2026, 9, 5)),
            ("a", D(2026, 9, 6), 1.0, T(2026, 9, 6)),  # after a zero price: no return
            ("b", D(2026, 9, 2), 5.0, T(2026, 9, 2)),
        ],
        "coin_id string, date date, price double, loaded_at timestamp",
    )
    whole = sorted(tuple(r) for r in series.return_stats(history, "2026-09-06", 30).collect())
    assert whole == [
        ("a", D(2026, 9, 1), D(2026, 9, 6), 2, pytest.approx(-0.25), pytest.approx(1.125**0.5), -1.0, 0.5, 3),
        ("b", D(2026, 9, 2), D(2026, 9, 2), 0, None, None, None, None, None),
    ]
    # From 2026-09-02 to 2026-09-05 only: the first step of coin a starts inside the window.
    short = sorted(tuple(r) for r in series.return_stats(history, "2026-09-05", 3).collect())
    assert short == [
        ("a", D(2026, 9, 2), D(2026, 9, 5), 1, -1.0, None, -1.0, -1.0, 3),
        ("b", D(2026, 9, 2), D(2026, 9, 2), 0, None, None, None, None, None),
    ]
