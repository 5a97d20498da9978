"""Pages and full rankings by market cap: the top-k path and the distributed path agree.

All rows below are made up for the test.
"""

from __future__ import annotations

import pytest

from quotelake.operators import series


@pytest.fixture(scope="module")
def coins(spark):
    # 25 coins with repeated caps, so ties are broken by coin_id.
    rows = [(f"c{n:02d}", (n * 7) % 5 * 1_000, float(n)) for n in range(25)]
    return spark.createDataFrame(rows, "coin_id string, market_cap bigint, price_usd double").repartition(4)


def _plain_order(df):
    ordered = sorted(df.collect(), key=lambda r: (-r["market_cap"], r["coin_id"]))
    return [(i + 1, r["coin_id"]) for i, r in enumerate(ordered)]


@pytest.mark.parametrize("page", [1, 2, 3, 4, 5])
def test_pages_agree_with_a_plain_sort(coins, page):
    want = [(rank, coin) for rank, coin in _plain_order(coins) if (page - 1) * 7 < rank <= page * 7]
    found = series.page_by_cap(coins, per_page=7, page=page)
    assert sorted((r["rank"], r["coin_id"]) for r in found.collect()) == want
    if page == 5:
        assert want == []


def test_sort_by_cap_numbers_every_row_once(coins):
    got = sorted((r["rank"], r["coin_id"]) for r in series.sort_by_cap(coins).collect())
    assert got == _plain_order(coins)


def test_daily_cap_rank_restarts_per_day_even_when_one_day_spans_partitions(spark):
    import datetime as dt

    # One hot day with most rows, two small days and a row with no day; made up for the test.
    hot, other = dt.date(2026, 9, 1), dt.date(2026, 9, 2)
    rows = [(hot, f"h{n:03d}", (n * 13) % 17 * 10) for n in range(300)]
    rows += [(other, f"o{n}", n % 3) for n in range(6)] + [(dt.date(2026, 9, 3), "solo", 5), (None, "undated", 1)]
    frame = spark.createDataFrame(rows, "price_date date, coin_id string, market_cap bigint").repartition(5)
    got = sorted((tuple(r) for r in series.daily_cap_rank(frame).collect()), key=repr)
    by_day = {}
    for day, coin, cap in rows:
        by_day.setdefault(day, []).append((coin, cap))
    want = []
    for day, members in by_day.items():
        ordered = sorted(members, key=lambda m: (-m[1], m[0]))
        want += [(day, i + 1, coin, cap) for i, (coin, cap) in enumerate(ordered)]
    assert got == sorted(want, key=repr)


def test_rank_moves_compare_each_coin_with_its_previous_quoted_day(spark):
    import datetime as dt

    d1, d2, d4 = dt.date(2026, 9, 1), dt.date(2026, 9, 2), dt.date(2026, 9, 4)
    # Coin b overtakes a on day 2; c is missing on day 2 and returns on day 4. Made up for the test.
    rows = [(d1, "a", 30), (d1, "b", 20), (d1, "c", 10), (d2, "a", 5), (d2, "b", 50), (d4, "c", 99), (d4, "a", 1)]
    ranks = series.daily_cap_rank(spark.createDataFrame(rows, "price_date date, coin_id string, market_cap bigint"))
    got = sorted(tuple(r) for r in series.rank_moves(ranks).collect())
    assert got == [
        (d1, "a", 1, None, None, None),
        (d1, "b", 2, None, None, None),
        (d1, "c", 3, None, None, None),
        (d2, "a", 2, d1, 1, -1),
        (d2, "b", 1, d1, 2, 1),
        (d4, "a", 2, d2, 2, 0),
        (d4, "c", 1, d1, 3, 2),
    ]
