"""Command line: run the shop jobs with spark-submit or ``python -m orderlens``.

    python -m orderlens build-warehouse --source /data/extract --out /data/warehouse
    python -m orderlens validate --source /data/extract --out /data/validation
    python -m orderlens snapshot-csv --source /data/extract --out /data/csv
    python -m orderlens report-set --warehouse /data/warehouse --out /data/reports \\
        --start 2026-01-01 --end 2026-06-30 --status Completed --status Shipped
    python -m orderlens generate --out /data/generated --customers 5000 --products 10000 --orders 5000
    python -m orderlens feed --feed /data/feed --state /data/feed-state

Each command prints the rows it reports (row counts, violations, ...).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from orderlens.plans import EXTRACT_DATE, build, generate, quality
from orderlens.sources.tables import ShopTables
from orderlens.streaming.feed import FeedPipeline, order_status_current


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)

    def command(name: str, help_text: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(name, help=help_text)
        sub.add_argument("--as-of", type=dt.date.fromisoformat, default=EXTRACT_DATE)
        return sub

    c = command("build-warehouse", "rebuild and publish the three warehouse tables")
    c.add_argument("--source", required=True)
    c.add_argument("--out", required=True)
    c = command("validate", "split raw tables into clean and quarantined rows")
    c.add_argument("--source", required=True)
    c.add_argument("--out", required=True)
    c = command("snapshot-csv", "snapshot the raw tables to CSV and verify them")
    c.add_argument("--source", required=True)
    c.add_argument("--out", required=True)
    c = command("report-set", "refresh every sales report in one run")
    c.add_argument("--source", help="raw extracts (when no --warehouse is given)")
    c.add_argument("--warehouse", help="root of a published warehouse")
    c.add_argument("--out", required=True)
    c.add_argument("--start", type=dt.date.fromisoformat)
    c.add_argument("--end", type=dt.date.fromisoformat)
    c.add_argument("--status", action="append", dest="statuses")
    c = command("generate", "generate, store and snapshot a shop dataset")
    c.add_argument("--out", required=True)
    c.add_argument("--customers", type=int, default=5000)
    c.add_argument("--products", type=int, default=10_000)
    c.add_argument("--orders", type=int, default=5000)
    c.add_argument("--seed", type=int, default=generate.DEFAULT_SEED)
    c = command("feed", "deduplicate the status feed and update per-order state")
    c.add_argument("--feed", required=True)
    c.add_argument("--state", required=True)
    c.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"orderlens {args.command}").getOrCreate()
    if args.command == "build-warehouse":
        result = build.build_warehouse(spark, ShopTables(spark, args.source), args.out, args.as_of)
    elif args.command == "validate":
        result = quality.validate_sources(spark, ShopTables(spark, args.source), args.out, args.as_of)
    elif args.command == "snapshot-csv":
        result = build.csv_snapshot(spark, ShopTables(spark, args.source), args.out)
    elif args.command == "report-set":
        if not args.source and not args.warehouse:
            raise SystemExit("report-set needs --source or --warehouse")
        shop = ShopTables(spark, args.source) if args.source else None
        result = build.sales_report_set(
            spark, shop, args.out, args.as_of, args.start, args.end, args.statuses, args.warehouse
        )
    elif args.command == "generate":
        result = generate.generate_dataset(
            spark, args.out, args.customers, args.products, args.orders, args.seed, args.as_of
        )
    else:
        pipeline = FeedPipeline(spark, args.feed, args.state, args.files_per_batch)
        pipeline.deduplicate()
        result = order_status_current(pipeline.order_state()).groupBy("status").count()
    for row in result.collect():
        print("\t".join("" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
