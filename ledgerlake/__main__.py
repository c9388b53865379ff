"""Command line: load a delivery, build the marts and close a month.

    python -m ledgerlake close --feeds FOLDER --warehouse FOLDER --month 2018-01 \
        [--export FOLDER] [--strict] [--csv]
    python -m ledgerlake marts --feeds FOLDER --out FOLDER [--from 2018-01-01] [--to 2018-03-31]

``close`` loads the six feeds (Parquet, or with ``--csv`` CSV files) into the warehouse, publishes the turnover and
balances of the month and the Form 101 report for it, and optionally exports
the report as CSV. The first month of a warehouse starts from the stated opening
balances, every later one from the stored balances of the month before. The
audit trail goes to the warehouse's ``audit_log`` table. ``marts`` writes the turnover and balance
marts of a date range as Parquet partitioned by day.
"""

from __future__ import annotations

import argparse
import datetime as dt

from ledgerlake.plans.context import Ledger
from ledgerlake.session import build_session
from ledgerlake.sources.feeds import CsvFeeds, Feeds
from ledgerlake.warehouse import publish
from ledgerlake.warehouse.audit import AuditLog
from ledgerlake.warehouse.loads import load_all
from ledgerlake.warehouse.store import Warehouse


def _close(spark, args) -> None:
    wh = Warehouse(spark, args.warehouse)
    audit = AuditLog(wh)
    wh.initialize()
    feeds = CsvFeeds(spark, args.feeds, dt.date.today()) if args.csv else Feeds(spark, args.feeds)
    load_all(wh, feeds, audit, strict=args.strict)
    publish.close_month(wh, audit, dt.date.fromisoformat(args.month + "-01"), args.export)


def _marts(spark, args) -> None:
    ledger = Ledger(spark, args.feeds, dt.date.fromisoformat(args.lo),
                    dt.date.fromisoformat(args.hi), share=True)
    ledger.turnover().write.mode("overwrite").partitionBy("on_date").parquet(
        f"{args.out}/turnover")
    ledger.balance_mart().write.mode("overwrite").partitionBy("on_date").parquet(
        f"{args.out}/balance")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlake")
    commands = parser.add_subparsers(dest="command", required=True)
    close = commands.add_parser("close", help="load feeds and close one month")
    close.add_argument("--feeds", required=True)
    close.add_argument("--warehouse", required=True)
    close.add_argument("--month", required=True, help="YYYY-MM")
    close.add_argument("--export")
    close.add_argument("--strict", action="store_true",
                       help="stop at the first feed that breaks a table rule")
    close.add_argument("--csv", action="store_true", help="the feeds are CSV files named after their table")
    build = commands.add_parser("marts", help="write the turnover and balance marts")
    build.add_argument("--feeds", required=True)
    build.add_argument("--out", required=True)
    build.add_argument("--from", dest="lo", default="2018-01-01")
    build.add_argument("--to", dest="hi", default="2018-03-31")
    args = parser.parse_args(argv)
    spark = build_session()
    {"close": _close, "marts": _marts}[args.command](spark, args)


if __name__ == "__main__":
    main()
