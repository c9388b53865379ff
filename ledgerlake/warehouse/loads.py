"""The six feed loads, written into warehouse tables with an audit trail.

Strict loads (the default) refuse bad input: the balance feed is one batch
and is not written when a line is rejected; account versions arrive in
batches (``load_date``) and the first batch holding a version that breaks a
table rule stops the load, with earlier batches kept; any other feed is not
written when one of its lines breaks a rule. Lenient loads drop lines that have
no valid date or version and carry on. Every write is keyed, so rerunning a load from the
start never duplicates or replaces what an earlier run stored.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.codes import ASSET, LIABILITY
from ledgerlake.operators import ingest, quality
from ledgerlake.operators.joins import ship_by_value
from ledgerlake.schemas import KEYS
from ledgerlake.sources.feeds import CsvFeeds, Feeds
from ledgerlake.warehouse.audit import AuditLog
from ledgerlake.warehouse.store import PARTITIONS, Warehouse

LOAD_ORDER = ("load_balances", "load_accounts", "load_currencies", "load_postings",
              "load_rates", "load_ledger")
TARGET = {"load_balances": "balance", "load_accounts": "account", "load_currencies": "currency",
          "load_postings": "posting", "load_rates": "rate", "load_ledger": "ledger"}


class LoadFailed(RuntimeError):
    """A feed broke a table rule; the batch was not written."""


# -- keyed writes ---------------------------------------------------------------

def upsert(warehouse: Warehouse, name: str, batch: DataFrame) -> None:
    """Insert new keys and overwrite every column of existing ones."""
    key = list(KEYS[name])
    stored = warehouse.read(name)
    if stored.isEmpty():
        warehouse.append(name, batch)
        return
    batch = batch.checkpoint()
    part = PARTITIONS[name]
    if part:
        touched = [r[0] for r in batch.select(part).distinct().collect()]
        kept = stored.where(F.col(part).isin(*touched)).join(batch.select(*key), key, "left_anti")
        warehouse.replace_slices(name, kept.unionByName(batch.select(*kept.columns)), touched)
    else:
        kept = stored.join(batch.select(*key), key, "left_anti")
        warehouse.overwrite(name, kept.unionByName(batch.select(*kept.columns)))


def insert_absent(warehouse: Warehouse, name: str, batch: DataFrame) -> int:
    """Append only the keys the table does not hold yet; stored rows win."""
    key, part = list(KEYS[name]), PARTITIONS[name]
    stored = warehouse.read(name).select(*key)
    if stored.isEmpty():
        return warehouse.append(name, batch)
    if part:
        batch = batch.checkpoint()
        touched = [r[0] for r in batch.select(part).distinct().collect()]
        stored = stored.where(F.col(part).isin(*touched))
    fresh = batch.join(stored, key, "left_anti")
    return warehouse.append(name, fresh)


# -- account batches ------------------------------------------------------------

_BATCH_SCHEMA = "account_rk bigint, failed_batch date"


def _replay_account(pdf):
    """First batch of one account whose versions break a rule once it is applied.

    Batches are applied in load_date order; after each, the account's
    versions are the latest line per start date; a version from the batch
    fails when its row rules fail or its interval overlaps another version
    that passes them.
    """
    import pandas as pd

    lines = pdf.sort_values(["load_date", "line_no"])
    for batch in sorted(lines["load_date"].unique()):
        upto = lines[lines["load_date"] <= batch]
        winners = upto.sort_values("line_no").groupby("data_actual_date").tail(1)
        fresh = winners["load_date"] == batch
        if (fresh & ~winners["row_ok"]).any():
            return pd.DataFrame({"account_rk": [pdf["account_rk"].iloc[0]],
                                 "failed_batch": [batch]})
        good = winners[winners["row_ok"]].sort_values("data_actual_date")
        starts = list(good["data_actual_date"])
        ends = list(good["data_actual_end_date"])
        from_batch = list(good["load_date"] == batch)
        overlapping = []
        reach = None
        for i, start in enumerate(starts):
            before = reach is not None and reach >= start
            after = i + 1 < len(starts) and starts[i + 1] <= ends[i]
            overlapping.append(before or after)
            reach = ends[i] if reach is None else max(reach, ends[i])
        if any(o and f for o, f in zip(overlapping, from_batch)):
            return pd.DataFrame({"account_rk": [pdf["account_rk"].iloc[0]],
                                 "failed_batch": [batch]})
    return pd.DataFrame({"account_rk": pd.Series([], dtype="int64"),
                         "failed_batch": pd.Series([], dtype="object")})


def first_failing_account_batch(feed: DataFrame) -> dt.date | None:
    """The earliest load_date whose batch holds a version breaking a table rule.

    Each account's lines (a handful of versions) are replayed batch by batch
    in one pandas group; only the minimum failing batch reaches the driver.
    """
    start, end = F.col("data_actual_date"), F.col("data_actual_end_date")
    row_ok = (end.isNotNull() & F.col("currency_code").isNotNull() & (end >= start)
              & F.coalesce(F.col("account_number").rlike(r"\A[0-9]{20}\z"), F.lit(False))
              & F.coalesce(F.col("char_type").isin(ASSET, LIABILITY), F.lit(False))
              & F.coalesce(F.col("currency_code").rlike(r"\A[0-9]{3}\z"), F.lit(False)))
    # Within one batch only the last line of a key can win, so each
    # (account, start, batch) is cut to that line before the per-account groups.
    lines = (feed.select("account_rk", "data_actual_date", "data_actual_end_date", "load_date",
                         "line_no", F.coalesce(row_ok, F.lit(False)).alias("row_ok"))
             .groupBy("account_rk", "data_actual_date", "load_date")
             .agg(F.max_by(F.struct("data_actual_end_date", "line_no", "row_ok"), "line_no")
                  .alias("w"))
             .select("account_rk", "data_actual_date", "w.data_actual_end_date", "load_date",
                     "w.line_no", "w.row_ok"))
    ship_by_value(sys.modules[__name__])
    failed = lines.groupBy("account_rk").applyInPandas(_replay_account, _BATCH_SCHEMA)
    return failed.agg(F.min("failed_batch")).first()[0]


# -- the loads --------------------------------------------------------------------

class Loader:
    """Runs the feed loads of one delivery into one warehouse."""

    def __init__(self, warehouse: Warehouse, feeds: Feeds | CsvFeeds, audit: AuditLog,
                 strict: bool = True):
        self.warehouse = warehouse
        self.feeds = feeds
        self.audit = audit
        self.strict = strict
        self.notes: dict[str, str] = {}

    def _checked(self, name: str) -> DataFrame:
        """The feed ``name``; a strict load refuses it if any line breaks a table rule."""
        feed = getattr(self.feeds, name)
        if self.strict:
            rules = quality.feed_rules(name, feed, F.lit(None)).select("rule").distinct().collect()
            if rules:
                raise LoadFailed(f"{name}: lines break the rules {', '.join(sorted(r[0] for r in rules))}")
        return feed

    def load_balances(self) -> int:
        feed = self.feeds.opening_balance
        rejected = ingest.rejected_balances(feed).select(
            F.lit(self.audit.run_id).alias("run_id"), F.lit("load_balances").alias("load_name"), "line_no")
        bad = self.warehouse.append("rejected_line", rejected)
        report = f"{bad} lines with an invalid date, listed in rejected_line"
        if bad and self.strict:
            raise LoadFailed(f"opening_balance: {report}")
        upsert(self.warehouse, "balance", ingest.load_balances(feed))
        self.notes["load_balances"] = report if bad else ""
        return self.warehouse.count("balance")

    def load_accounts(self) -> int:
        feed = self.feeds.account_version
        failed = first_failing_account_batch(feed) if self.strict else None
        lines = feed.where(F.col("load_date") < F.lit(failed)) if failed else feed
        versions = ingest.ok_accounts(ingest.load_accounts(lines))
        upsert(self.warehouse, "account", versions)
        if failed:
            raise LoadFailed(f"account_version: batch {failed} holds versions breaking table rules")
        return self.warehouse.count("account")

    def load_currencies(self) -> int:
        upsert(self.warehouse, "currency", ingest.load_currencies(self._checked("currency_version")))
        return self.warehouse.count("currency")

    def load_postings(self, until: dt.date | None = None) -> int:
        """Apply posting files up to ``until`` (all when None), in load_date order."""
        lines = self._checked("posting")
        if until is not None:
            lines = lines.where(F.col("load_date") <= F.lit(until))
        stored = self.warehouse.read("posting")
        if stored.isEmpty():
            rows = ingest.load_postings(lines)
        else:
            days = [r[0] for r in lines.select("oper_date").distinct().collect()]
            rows = ingest.absent_postings(lines, stored.where(F.col("oper_date").isin(days)))
        self.warehouse.append("posting", rows)
        return self.warehouse.count("posting")

    def load_rates(self) -> int:
        insert_absent(self.warehouse, "rate", ingest.load_rates(self._checked("exchange_rate")))
        return self.warehouse.count("rate")

    def load_ledger(self) -> int:
        upsert(self.warehouse, "ledger", ingest.load_ledger(self._checked("ledger_account")))
        return self.warehouse.count("ledger")

    def run(self, name: str) -> int:
        with self.audit.stage(name) as stage:
            stage.rows = getattr(self, name)()
            stage.note = self.notes.get(name, "")
        return stage.rows


def load_all(warehouse: Warehouse, feeds: Feeds | CsvFeeds, audit: AuditLog,
             strict: bool = True) -> list[tuple[str, str, int]]:
    """Run the six loads in order; stop at the first failure and re-raise it.

    Returns (load_name, status, rows_written) per load when every load
    succeeded; on failure the outcome is attached to the exception as
    ``outcome``.
    """
    loader = Loader(warehouse, feeds, audit, strict)
    outcome: list[tuple[str, str, int]] = []
    for name in LOAD_ORDER:
        try:
            rows = loader.run(name)
        except LoadFailed as exc:
            outcome.append((name, "failed", warehouse.count(TARGET[name])))
            done = {n for n, _, _ in outcome}
            outcome.extend((n, "skipped", 0) for n in LOAD_ORDER if n not in done)
            exc.outcome = outcome
            raise
        outcome.append((name, "ok", rows))
    return outcome
