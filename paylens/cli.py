"""Command-line entry points for the scheduled jobs.

    python -m paylens.cli payer-dashboard --data DIR --out DIR [--as-of YYYY-MM-DD]
    python -m paylens.cli warehouse         --data DIR --out DIR [--as-of YYYY-MM-DD]
    python -m paylens.cli merchant-research --data DIR --out DIR [--start D] [--end D]

``--data`` is the folder of source tables (``<table>.parquet``), ``--out``
the shared folder the jobs write to. ``--as-of`` defaults to today.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from paylens.functions.dates import to_date
from paylens.plans import jobs
from paylens.plans.calendar import RESEARCH_END, RESEARCH_START
from paylens.plans.ingest import raw_sources
from paylens.sources.tables import Tables


def _session(name: str) -> SparkSession:
    return (
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paylens")
    commands = parser.add_subparsers(dest="command", required=True)
    daily_jobs = {
        "payer-dashboard": "refresh the active-payer cohort, then the payer dashboard",
        "warehouse": "load the raw order, ticket and appeal tables, then refresh cohort and dashboard from them",
    }
    for name, purpose in daily_jobs.items():
        job = commands.add_parser(name, help=purpose)
        job.add_argument("--data", required=True)
        job.add_argument("--out", required=True)
        job.add_argument("--as-of", default=dt.date.today().isoformat())
    research = commands.add_parser("merchant-research", help="daily merchant report, roll-up and rejected-ticket causes")
    research.add_argument("--data", required=True)
    research.add_argument("--out", required=True)
    research.add_argument("--start", default=RESEARCH_START.isoformat())
    research.add_argument("--end", default=RESEARCH_END.isoformat())
    args = parser.parse_args(argv)

    spark = _session(f"paylens-{args.command}")
    tables = Tables.from_folder(spark, args.data)
    if args.command == "payer-dashboard":
        rows = jobs.payer_dashboard_refresh(spark, tables, to_date(args.as_of, "as_of"), args.out)
    elif args.command == "warehouse":
        rows = jobs.warehouse_refresh(spark, raw_sources(spark, args.data), tables, args.as_of, args.out)
    else:
        rows = jobs.merchant_research_run(
            spark, tables, to_date(args.start, "start"), to_date(args.end, "end"), args.out
        )
    print(f"{args.command}: {rows.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
