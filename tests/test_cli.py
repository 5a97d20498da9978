"""The command-line jobs against a warehouse seeded from the odd tables."""

from __future__ import annotations

import os

from quotelake import queries as q
from quotelake.__main__ import _parser, run
from quotelake.plans import jobs
from quotelake.plans.settings import scale_settings
from quotelake.plans.warehouse import CLEANED_MARKET_TABLE, MARTS, Warehouse, new_folder


def test_refresh_day_then_marts_from_the_command_line(spark, odd_dir, capsys):
    before = {key: spark.conf.get(key, None) for key in scale_settings(0)}
    try:
        _run_jobs(spark, odd_dir, capsys)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _run_jobs(spark, odd_dir, capsys):
    root = new_folder(spark, "cli")
    warehouse = Warehouse(spark, root)
    warehouse.create_layers()
    jobs.seed_raw(warehouse, q.market_quotes(spark, odd_dir), q.price_points(spark, odd_dir))
    landed = os.path.join(odd_dir, "landed_responses.parquet")
    day = ["--warehouse", root, "--as-of", "2026-10-31", "--run-ts", "2026-10-31T09:00:00Z"]
    run(spark, _parser().parse_args(["refresh-day", "--landed", landed, *day]))
    run(spark, _parser().parse_args(["refresh-marts", *day, "--input-bytes", str(10**9)]))
    printed = capsys.readouterr().out
    cleaned = warehouse.read_days(CLEANED_MARKET_TABLE, "2026-10-31", "2026-10-31").count()
    assert f"cleaned market rows on 2026-10-31: {cleaned}" in printed
    assert all(f"{name}: " in printed for name in MARTS)
    assert warehouse.read(MARTS["market_overview"]).count() == 1
    assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
