"""The decoding and coercion queries against a plain-Python walk over the same landed responses."""

from __future__ import annotations

import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest

from quotelake import queries as q

from . import plain_python as pp


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9) if abs(v) < 1e12 else float(f"{v:.15g}")
    if isinstance(v, dt.datetime):
        return pp.utc_naive(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def expected(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def landed(tables):
    return pq.read_table(os.path.join(tables, "landed_responses.parquet")).to_pylist()


def test_split_failed_responses(spark, tables, landed):
    want = [
        (r["response_id"], r["endpoint"], r["coin_id"], r["status"], pp.reason(r))
        for r in pp.once(landed)
        if pp.reason(r) is not None
    ]
    assert rows_of(q.split_failed_responses(spark, tables)) == expected(want)


def test_scan_market_snapshots(spark, tables, landed):
    want = [
        (r["response_id"], pos, pp.element_fields(el)["id"], pp.utc_naive(r["fetched_at"]))
        for r, pos, el in pp.snapshot_elements(landed)
    ]
    assert rows_of(q.scan_market_snapshots(spark, tables)) == expected(want)


def test_select_known_columns(spark, tables, landed):
    want = [
        (r["response_id"], pos, [n for n in pp.SNAPSHOT_FIELDS if isinstance(el, dict) and n in el])
        for r, pos, el in pp.snapshot_elements(landed)
    ]
    assert rows_of(q.select_known_columns(spark, tables)) == expected(want)


def test_to_double_or_zero(spark, tables, landed):
    want = [
        (r["response_id"], pos, pp.to_double(pp.element_fields(el)["current_price"]))
        for r, pos, el in pp.snapshot_elements(landed)
    ]
    assert rows_of(q.to_double_or_zero(spark, tables)) == expected(want)


def test_to_long_or_zero(spark, tables, landed):
    want = [
        (r["response_id"], pos, pp.to_long(pp.element_fields(el)["market_cap"]))
        for r, pos, el in pp.snapshot_elements(landed)
    ]
    assert rows_of(q.to_long_or_zero(spark, tables)) == expected(want)


def test_parse_timestamp_or_now(spark, tables, landed):
    want = [
        (r["response_id"], pos, pp.parse_time(pp.element_fields(el)["last_updated"], pp.load_time(r)))
        for r, pos, el in pp.snapshot_elements(landed)
    ]
    assert rows_of(q.parse_timestamp_or_now(spark, tables)) == expected(want)


def test_fill_null_timestamps(spark, tables, landed):
    want = [
        (r["response_id"], pos, pp.parse_time(pp.element_fields(el)["last_updated"], pp.load_time(r)), pp.load_time(r))
        for r, pos, el in pp.snapshot_elements(landed)
    ]
    assert rows_of(q.fill_null_timestamps(spark, tables)) == expected(want)


def test_stamp_loaded_at(spark, tables, landed):
    want = [(r["response_id"], pp.load_time(r)) for r in pp.once(landed)]
    assert rows_of(q.stamp_loaded_at(spark, tables)) == expected(want)


def _pairs(landed):
    for r, pos, pair in pp.history_elements(landed):
        readable = pp.readable_pair(pair)
        if readable is not None:
            yield r, pos, readable


def test_explode_price_pairs(spark, tables, landed):
    want = [(r["response_id"], pos, ts, price) for r, pos, (ts, price) in _pairs(landed)]
    assert rows_of(q.explode_price_pairs(spark, tables)) == expected(want)


def test_epoch_ms_to_date(spark, tables, landed):
    want = [(r["response_id"], pos, pp.ms_to_date(ts)) for r, pos, (ts, _) in _pairs(landed)]
    assert rows_of(q.epoch_ms_to_date(spark, tables)) == expected(want)


def test_scan_many_histories(spark, tables, landed):
    watch = {"bitcoin", "ethereum", "solana", "cardano", "polkadot"}
    want = [
        (r["coin_id"], r["response_id"], pos, ts, price)
        for r, pos, (ts, price) in _pairs(landed)
        if r["coin_id"] in watch
    ]
    assert rows_of(q.scan_many_histories(spark, tables)) == expected(want)


def test_scan_price_history(spark, tables, landed):
    want = [
        (r["response_id"], pp.utc_naive(r["fetched_at"]), len(pp.accepted_history(r)))
        for r in pp.once(landed)
        if r["coin_id"] == "bitcoin" and pp.accepted_history(r) is not None
    ]
    assert rows_of(q.scan_price_history(spark, tables)) == expected(want)


def test_tag_coin_id(spark, tables, landed):
    want = [
        (r["response_id"], r["coin_id"], sum(pp.readable_pair(p) is not None for p in pp.accepted_history(r)))
        for r in pp.once(landed)
        if pp.accepted_history(r) is not None
    ]
    assert rows_of(q.tag_coin_id(spark, tables)) == expected(want)


def test_normalize_market(spark, tables, landed):
    assert rows_of(q.normalize_market(spark, tables)) == expected(pp.normalize_market(landed))


def test_normalize_history(spark, tables, landed):
    assert rows_of(q.normalize_history(spark, tables)) == expected(pp.normalize_history(landed))


def test_reject_market_objects(spark, tables, landed):
    want = []
    for r, pos, el in pp.snapshot_elements(landed):
        _, why = pp.market_row(r, pos, el)
        if why is not None:
            want.append((r["response_id"], pos, pp.element_fields(el)["id"], why))
    assert rows_of(q.reject_market_objects(spark, tables)) == expected(want)


def test_quarantine_summary(spark, tables, landed):
    counts, coins = {}, {}

    def add(key, coin):
        counts[key] = counts.get(key, 0) + 1
        coins.setdefault(key, set())
        if coin not in (None, ""):
            coins[key].add(coin)

    for r in pp.once(landed):
        why = pp.reason(r)
        if why is not None:
            add((pp.utc_naive(r["fetched_at"]).date(), "response", r["endpoint"], why), r["coin_id"])
    for r, pos, el in pp.snapshot_elements(landed):
        _, why = pp.market_row(r, pos, el)
        if why is not None:
            add((pp.load_time(r).date(), "coin_object", "markets", why), pp.element_fields(el)["id"])
    want = [(*key, n, len(coins[key])) for key, n in counts.items()]
    assert rows_of(q.quarantine_summary(spark, tables)) == expected(want)


def test_load_raw_layer(spark, tables, landed):
    assert rows_of(q.load_raw_layer(spark, tables)) == expected(pp.load_report(landed))


def test_union_histories(spark, tables, landed):
    stored = pq.read_table(os.path.join(tables, "price_points.parquet")).to_pylist()
    want = [(s["date"], s["price"], s["coin_id"], s["loaded_at"], s["src_pos"]) for s in stored]
    want += pp.normalize_history(landed)
    assert rows_of(q.union_histories(spark, tables)) == expected(want)
