"""Text exports of an old warehouse, and price alerts over a stream, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from quotelake.plans import imports
from quotelake.plans.warehouse import CLEANED_HISTORY_TABLE, MARTS, RAW_MARKET_TABLE, Warehouse, new_folder
from quotelake.schemas import RAW_MARKET, names
from quotelake.streaming.alerts import alerts_of, stream_price_alerts

HEADER = ",".join(c for c in names(RAW_MARKET) if c != "src_pos") + "\n"


def _line(name: str, price: str, loaded: str = "09:00:00") -> str:
    return f'"kavo","","{name}","null",{price},12345678901234567,5,0,0,0,1.5,2026-10-31 08:59:59,2026-10-31 {loaded}\n'


def test_exports_keep_text_and_digits_and_the_later_row_wins(spark, tmp_path):
    (tmp_path / "quotes").mkdir()
    odd = ' a, ""b""\r\n\né '
    (tmp_path / "quotes" / "part-0.csv").write_bytes((HEADER + _line("first", "1.5") + _line("second", "2.5")).encode())
    (tmp_path / "quotes" / "part-1.csv").write_bytes((HEADER + _line(odd, "0.1234567890123456") + _line("old", "9", "08:00:00")).encode())
    (tmp_path / "points.csv").write_text("date,price,coin_id,loaded_at\n2026-10-30,1.25,\"kavo\",2026-10-31 09:00:00\n")
    warehouse = Warehouse.fresh(spark, "import-test")
    for _ in range(2):
        found = imports.import_exports(warehouse, f"{tmp_path}/quotes", f"{tmp_path}/points.csv", "2026-10-31", "2026-10-31T23:59:59Z")
        (row,) = found.collect()
        assert (row.symbol, row.name, row.price_usd, row.market_cap) == ("", odd.replace('""', '"'), 0.1234567890123456, 12345678901234567)
        assert (row.price_date, row.loaded_at) == (dt.date(2026, 10, 31), dt.datetime(2026, 10, 31, 9))
        assert warehouse.read(RAW_MARKET_TABLE).count() == 4 and {r.image for r in warehouse.read(RAW_MARKET_TABLE).collect()} == {"null"}
        assert warehouse.read(CLEANED_HISTORY_TABLE).count() == warehouse.read(MARTS["top_coins"]).count() == 1


def test_slow_moves_add_up_and_late_quotes_never_count():
    alerts, state = alerts_of([1, 2, 2, 5, 4, 6], [100.0, 105.0, 200.0, 111.0, 50.0, 112.0], None, 0.1)
    assert [(t, base, price) for t, base, price, _ in alerts] == [(5, 100.0, 111.0)]
    assert state == (6, 111.0)


def test_restarts_change_no_alert(spark):
    random.seed(9)
    at = dt.datetime(2026, 10, 1)
    quote = lambda i: (random.choice("abc"), "", "", "", random.choice([0.0, float("nan"), random.uniform(1, 2)]), 1, 1, 0.0, 0.0, 0.0, 0.0, at + dt.timedelta(minutes=i + random.randint(-5, 5)), at + dt.timedelta(minutes=i // 3), i)
    quotes = [quote(i) for i in range(240)]
    wanted = []
    for coin in "abc":
        mine = [r for r in quotes if r[0] == coin and r[4] > 0]
        wanted += [(coin, time, base, price, change) for time, base, price, change in alerts_of([r[11] for r in mine], [r[4] for r in mine], None, 0.1)[0]]
    for parts in (1, 4):
        arriving, found, checkpoint = (new_folder(spark, name) for name in ("arriving", "alerts", "alerts-checkpoint"))
        for part in range(parts):
            rows = quotes[part * 240 // parts : (part + 1) * 240 // parts]
            spark.createDataFrame(rows + rows[:2], RAW_MARKET).repartition(3).write.mode("append").parquet(arriving)
            stream_price_alerts(spark, arriving, found, checkpoint)
        assert sorted(map(tuple, spark.read.parquet(found).collect())) == sorted(wanted)
