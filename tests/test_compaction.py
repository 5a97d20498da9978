"""Merging raw loads: every row stays, also when a merge is stopped at any step and run again."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from quotelake.plans import compaction
from quotelake.plans.warehouse import RAW_HISTORY_TABLE, Warehouse
from quotelake.schemas import RAW_HISTORY


def _points(load: int) -> list[tuple]:
    """Rows made up for the test, with one repeated row in each load and one day that only the first load has."""
    at = dt.datetime(2026, 10, 20 + load, 9)
    rows = [(dt.date(2026, 10, 1 + i % 4), float(i), f"coin{i % 7}", at, load * 100 + i) for i in range(20)]
    return [*rows, rows[0], *([(dt.date(2026, 11, 1), 1.0, "alone", at, 99)] if load == 0 else [])]


@pytest.fixture
def warehouse(spark):
    warehouse = Warehouse.fresh(spark, "compaction-test")
    for load in range(3):
        warehouse.append_raw_history(spark.createDataFrame(_points(load), RAW_HISTORY))
    return warehouse


def _stored(warehouse) -> Counter:
    return Counter(map(tuple, warehouse.read(RAW_HISTORY_TABLE).collect()))


WANTED = Counter(row for load in range(3) for row in _points(load))


def test_days_are_merged_and_every_row_stays(warehouse):
    report = {r.day: r for r in compaction.compact_table(warehouse, RAW_HISTORY_TABLE).collect()}
    assert _stored(warehouse) == WANTED
    assert len(report) == 5 and all(r.files_after == 1 for r in report.values())
    merged, alone = report[dt.date(2026, 10, 1)], report[dt.date(2026, 11, 1)]
    assert (merged.row_count, merged.loads, merged.files_before) == (18, 3, 3)
    assert (alone.row_count, alone.loads, alone.files_before) == (1, 1, 1)
    again = {r.day: (r.row_count, r.loads) for r in compaction.compact_table(warehouse, RAW_HISTORY_TABLE).collect()}
    assert again == {day: (r.row_count, r.loads) for day, r in report.items()}


class Stopped(Exception):
    """The process ended here."""


@pytest.mark.parametrize("step", ["first note", "first day", "second day", "half a day", "last note"])
def test_a_stopped_merge_is_completed_by_the_next(spark, warehouse, monkeypatch, step):
    write_note, overwrite_day, days = compaction._write_note, compaction._overwrite_day, []

    def note(*args, finished):
        if step == ("last note" if finished else "first note"):
            raise Stopped
        write_note(*args, finished=finished)

    def day(warehouse, table, stage, merge_id, day, files):
        days.append(day)
        if step == "first day" or (step == "second day" and len(days) > 1):
            raise Stopped
        overwrite_day(warehouse, table, stage, merge_id, day, files)
        if step == "half a day":
            # The old files are gone and no new ones are there yet.
            nothing = spark.createDataFrame([], "price double, coin_id string, load_id string")
            nothing.write.mode("overwrite").partitionBy("load_id").parquet(f"{warehouse.path(table)}/date={day}")
            raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(compaction, "DAYS_AT_ONCE", 1)
        patched.setattr(compaction, "_write_note", note)
        patched.setattr(compaction, "_overwrite_day", day)
        with pytest.raises(Stopped):
            compaction.compact_table(warehouse, RAW_HISTORY_TABLE)
    later = [(dt.date(2026, 10, 2), 5.0, "later", dt.datetime(2026, 10, 30), 1000)]
    warehouse.append_raw_history(spark.createDataFrame(later, RAW_HISTORY))
    report = compaction.compact_table(warehouse, RAW_HISTORY_TABLE)
    assert _stored(warehouse) == WANTED + Counter(later)
    assert all(r.files_after == 1 for r in report.collect())


def test_an_empty_table_has_nothing_to_merge(spark):
    assert compaction.compact_raw_layer(Warehouse.fresh(spark, "compaction-empty")).collect() == []
