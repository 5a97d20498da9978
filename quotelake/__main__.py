"""Run the lake's jobs from the command line, for example under spark-submit.

    python -m quotelake refresh-day    --landed PATH --warehouse PATH --as-of 2026-10-31 --run-ts 2026-10-31T09:00:00Z
    python -m quotelake rebuild-range  --warehouse PATH --start 2026-08-03 --end 2026-10-31 --as-of ... --run-ts ...
    python -m quotelake rebuild-history --warehouse PATH --start ... --end ... --run-ts ...
    python -m quotelake refresh-marts  --warehouse PATH --as-of ... --run-ts ...
    python -m quotelake stream-refresh --landing PATH --warehouse PATH --checkpoint PATH

The session comes from ``SparkSession.builder.getOrCreate()``, so the
cluster, ``spark.checkpoint.dir`` and other settings come from spark-submit.
``--input-bytes`` sizes shuffle partitions and scan splits for the run.
Every job prints a short summary of what it wrote.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .plans import jobs
from .plans.settings import apply_scale_settings
from .plans.warehouse import Warehouse
from .sources.landed import read_landed
from .streaming.landed import stream_refresh


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m quotelake", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)

    def command(name: str, help_text: str, *args: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(name, help=help_text)
        sub.add_argument("--warehouse", required=True, help="root folder of the warehouse tables")
        sub.add_argument("--input-bytes", type=int, default=None, help="about how many bytes the run reads")
        for arg in args:
            sub.add_argument(f"--{arg}", required=True)
        return sub

    command("refresh-day", "the daily job: load, promote the run day, rebuild the marts", "landed", "as-of", "run-ts")
    command("rebuild-range", "recompute cleaned market days from raw, then the marts", "start", "end", "as-of", "run-ts")
    command("rebuild-history", "recompute cleaned history days from raw history", "start", "end", "run-ts")
    command("refresh-marts", "rebuild the four marts from the cleaned tables", "as-of", "run-ts")
    command("stream-refresh", "load every file landed since the last run", "landing", "checkpoint")
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one parsed command against ``spark``."""
    if args.input_bytes is not None:
        apply_scale_settings(spark, args.input_bytes)
    else:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.create_layers()
    if args.command == "refresh-day":
        result = jobs.refresh_day(warehouse, read_landed(spark, args.landed), args.as_of, args.run_ts)
        print(f"cleaned market rows on {args.as_of}: {result.count()}")
    elif args.command == "rebuild-range":
        result = jobs.rebuild_range(warehouse, args.start, args.end, args.as_of, args.run_ts)
        print(f"cleaned market rows from {args.start} to {args.end}: {result.count()}")
    elif args.command == "rebuild-history":
        result = jobs.rebuild_history_range(warehouse, args.start, args.end, args.run_ts)
        print(f"cleaned history rows from {args.start} to {args.end}: {result.count()}")
    elif args.command == "refresh-marts":
        for name, rows in jobs.refresh_marts(warehouse, args.as_of, args.run_ts).collect():
            print(f"{name}: {rows} rows")
    elif args.command == "stream-refresh":
        stream_refresh(spark, args.landing, warehouse, args.checkpoint)
        print("landing folder processed up to its current files")


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    run(SparkSession.builder.getOrCreate(), args)


if __name__ == "__main__":
    main(sys.argv[1:])
