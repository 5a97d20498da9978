"""Dedup, the upsert merge rule and ranking within groups against brute-force walks on generated rows.

Rows are generated for the test: few coins, days and load times, so repeated
keys, equal versions and copies are common.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotelake.operators import series
from quotelake.plans.jobs import merge_newest

BASE = dt.datetime(2026, 9, 1)
SCHEMA = "coin_id string, date date, price double, loaded_at timestamp, src_pos bigint"

row = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.integers(0, 2).map(lambda d: BASE.date() + dt.timedelta(days=d)),
    st.sampled_from([0.0, 1.5, -2.0, 3.25]),
    st.integers(0, 3).map(lambda h: BASE + dt.timedelta(hours=h)),
    st.integers(0, 4),
)


def _unique_versions(rows):
    """Make rows equal in (loaded_at, src_pos) identical copies, as the tables promise."""
    first = {}
    return [first.setdefault((r[3], r[4]), r) for r in rows]


def _newest(rows, key=lambda r: (r[0], r[1]), version=lambda r: (r[3], r[4])):
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or version(r) > version(best[k]):
            best[k] = r
    return best


relaxed = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@relaxed
@given(st.lists(row, max_size=40))
def test_dedup_history_equals_brute_force(spark, generated):
    rows = _unique_versions(generated)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in series.dedup_history(frame).collect())
    want = sorted(r[:4] for r in _newest(rows).values())
    assert got == want


@relaxed
@given(st.lists(row, max_size=25), st.lists(row, max_size=25))
def test_merge_newest_lets_the_batch_win_ties(spark, current_rows, batch_rows):
    current = list(_newest(_unique_versions(current_rows)).values())
    batch = _unique_versions(batch_rows)
    out = ["coin_id", "date", "price", "loaded_at"]
    merged = merge_newest(
        spark.createDataFrame([r[:4] for r in current], SCHEMA.rsplit(",", 1)[0]),
        spark.createDataFrame(batch, SCHEMA),
        ["coin_id", "date"],
        out,
    )
    want = {(r[0], r[1]): r[:4] for r in current}
    for k, r in _newest(batch).items():
        if k not in want or r[3] >= want[k][3]:
            want[k] = r[:4]
    assert sorted(tuple(r) for r in merged.collect()) == sorted(want.values())


ranked_row = st.tuples(st.sampled_from([None, 1, 2, 3]), st.integers(0, 5))


@relaxed
@given(st.lists(ranked_row, max_size=60), st.integers(1, 6))
def test_rank_within_groups_equals_a_plain_sort(spark, generated, parts):
    from pyspark.sql import functions as F

    rows = [(group, f"c{n:03d}", cap) for n, (group, cap) in enumerate(generated)]
    frame = spark.createDataFrame(rows, "grp int, coin_id string, market_cap bigint").repartition(parts)
    ranked = series.global_rank(frame, [F.col("market_cap").desc(), F.col("coin_id")], within=["grp"])
    got = sorted((tuple(r) for r in ranked.collect()), key=repr)
    want = []
    for group in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[2], r[1]))
        want += [(i + 1, *r) for i, r in enumerate(members)]
    assert got == sorted(want, key=repr)
