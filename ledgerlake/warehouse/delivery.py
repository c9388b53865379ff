"""Load a delivery of CSV files, setting aside the lines that break a table rule.

Each feed is split into good lines, which are loaded like any other feed, and bad ones, which are
kept in the ``set_aside_line`` table with their file, line number and rules. A line set aside takes
no part in the load, so an earlier good line with its key stands.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.quality import broken_rules
from ledgerlake.sources.feeds import CsvFeeds
from ledgerlake.warehouse.audit import AuditLog
from ledgerlake.warehouse.loads import TARGET, LoadFailed, Loader
from ledgerlake.warehouse.store import Warehouse

# Loads in their order, the feed that each takes, and the amount that controls what was stored.
FEED_OF = {"load_balances": "opening_balance", "load_accounts": "account_version", "load_currencies": "currency_version",
           "load_postings": "posting", "load_rates": "exchange_rate", "load_ledger": "ledger_account"}
CONTROL = {"opening_balance": "balance_out", "posting": "credit_amount", "exchange_rate": "reduced_cource"}
OUTCOME = "feed string, lines bigint, set_aside bigint, loaded bigint, control_total decimal(38,8)"


def _load_feed(wh: Warehouse, feeds: CsvFeeds, audit: AuditLog, load: str, strict: bool) -> tuple:
    feed, table = FEED_OF[load], TARGET[load]
    with audit.stage(load) as stage:
        lines = feeds.numbered(feed).withColumn("rules", broken_rules(feed, empty_is_null=True))
        bad = F.size("rules") > 0
        n_lines, n_bad = lines.agg(F.count(F.lit(1)), F.count_if(bad)).first()
        if n_bad:
            wh.append("set_aside_line", lines.where(bad).select(
                F.lit(audit.run_id).alias("run_id"), F.lit(feed).alias("feed"), "file", "line", "rules"))
            stage.note = f"{n_bad} of {n_lines} lines set aside"
            if strict:
                raise LoadFailed(f"{feed}: {stage.note}")
        good = SimpleNamespace(**{feed: lines.where(~bad).drop("rules", "file", "line")})
        stage.rows = getattr(Loader(wh, good, audit, strict=False), load)()
        total = wh.read(table).agg(F.sum(CONTROL[feed]).cast("decimal(38,8)")).first()[0] if feed in CONTROL else None
    return feed, n_lines, n_bad, stage.rows, total


def load_delivery(wh: Warehouse, feeds: CsvFeeds, audit: AuditLog, strict: bool = False) -> DataFrame:
    """Load all six feeds; one row per feed: lines delivered and set aside, rows stored, control total.

    The control total sums the stored balances, credit amounts or rates. A line with a wrong number of
    fields fails the delivery. A strict delivery stops at the first feed with a bad line, which isn't
    loaded; its bad lines are listed all the same.
    """
    outcome = [_load_feed(wh, feeds, audit, load, strict) for load in FEED_OF]
    return wh.spark.createDataFrame(outcome, OUTCOME)
