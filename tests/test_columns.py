"""Column functions on hand-built values, including the awkward ones the feeds send."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotelake.functions import columns as C


def _one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def _apply(spark, values, fn, type_="string"):
    df = _one_column(spark, values, type_)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_to_double_or_zero(spark):
    values = ["7", "12.9", "-3.5e2", "9007199254740993", "n/a", "NaN", None, "", "1e400", "Infinity", " 7", "0x10"]
    got = _apply(spark, values, C.to_double_or_zero)
    assert got == [7.0, 12.9, -350.0, 9007199254740992.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_to_long_or_zero(spark):
    values = [
        "12.9", "-12.9", "9007199254740993", "1.5e12", "1e30", "NaN", None, "abc",
        "9223372036854775807", "9223372036854775808", "-0.5", "", "12.9999999999999999999", "12345678901234567.5", ".5",
    ]
    got = _apply(spark, values, C.to_long_or_zero)
    assert got == [12, -12, 9007199254740993, 1500000000000, 0, 0, 0, 0, 9223372036854775807, 0, 0, 0, 12, 12345678901234567, 0]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_parse_timestamp_or_now_ignores_session_zone(spark, zone):
    load = dt.datetime(2026, 10, 31, 9, 0, 5)
    rows = [
        ("2024-01-30T01:30:00+03:00", dt.datetime(2024, 1, 29, 22, 30, 0)),
        ("2026-10-31T10:00:00.999Z", dt.datetime(2026, 10, 31, 10, 0, 0)),
        ("2026-10-31T10:00:00", dt.datetime(2026, 10, 31, 10, 0, 0)),
        ("2026-10-31T10:00Z", dt.datetime(2026, 10, 31, 10, 0, 0)),
        ("2026-10-31T10:00+0200", dt.datetime(2026, 10, 31, 8, 0, 0)),
        ("2026-10-31 10:00", dt.datetime(2026, 10, 31, 10, 0, 0)),
        ("2026", load),
        ("20240", load),
        ("2026-10-31", load),
        ("2026-10-31T10:00:00 Europe/Paris", load),
        ("2026-10-31T25:00:00Z", load),
        ("junk", load),
        (None, load),
    ]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in rows], "v string")
        out = df.select(
            F.unix_seconds(C.parse_timestamp_or_now(F.col("v"), C.timestamp_literal("2026-10-31T09:00:05Z"))).alias("s")
        )
        got = [r["s"] for r in out.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    want = [int(w.replace(tzinfo=dt.timezone.utc).timestamp()) for _, w in rows]
    assert got == want


def test_epoch_ms_to_date(spark):
    got = _apply(spark, [1706572799999, 1706572800000, -1, None, 10**18], C.epoch_ms_to_date, "bigint")
    assert got == [dt.date(2024, 1, 29), dt.date(2024, 1, 30), dt.date(1969, 12, 31), None, None]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_utc_date_ignores_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ts = C.timestamp_literal("2026-10-30T23:59:59Z")
        got = spark.range(1).select(C.utc_date(ts)).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == dt.date(2026, 10, 30)


def test_relative_change(spark):
    df = spark.createDataFrame([(110.0, 100.0), (5.0, 0.0), (0.0, 0.0), (None, 3.0)], "v double, b double")
    got = [r[0] for r in df.select(C.relative_change("v", "b")).collect()]
    assert got[0] == pytest.approx(0.1)
    assert got[1:] == [None, None, None]


def test_load_time_drops_fractions(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 10, 31, 9, 0, 5, 999999),)], "t timestamp")
    assert df.select(C.load_time("t")).first()[0] == dt.datetime(2026, 10, 31, 9, 0, 5)


def test_fill_null_timestamps_fills_every_timestamp_column(spark):
    df = spark.createDataFrame(
        [(None, dt.datetime(2026, 1, 1), "x"), (None, None, None)], "a timestamp, b timestamp, c string"
    )
    load = C.timestamp_literal("2026-10-31T00:00:00Z")
    rows = C.fill_null_timestamps(df, load).collect()
    assert [tuple(r) for r in rows] == [
        (dt.datetime(2026, 10, 31), dt.datetime(2026, 1, 1), "x"),
        (dt.datetime(2026, 10, 31), dt.datetime(2026, 10, 31), None),
    ]
