"""End-to-end runs over a feed folder: loads, month close, refreshes and exports.

Each query writes into a fresh warehouse under the session's shared folder
(``spark.checkpoint.dir``) and returns what the run left behind, read back
from the written tables or files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans import load_queries, mart_queries, report_queries
from ledgerlake.plans.context import RANGE_HI, RANGE_LO
from ledgerlake.schemas import BALANCE_MART, FORM101
from ledgerlake.session import new_run_dir
from ledgerlake.sources import csv
from ledgerlake.sources.feeds import Feeds
from ledgerlake.warehouse import publish
from ledgerlake.warehouse.audit import AuditLog
from ledgerlake.warehouse.loads import LOAD_ORDER, TARGET, LoadFailed, Loader, load_all
from ledgerlake.warehouse.store import Warehouse

REPORT_DATE = dt.date(2018, 2, 1)
LATE_CUTOFF = dt.date(2018, 2, 15)
# The warehouse's tables under the names that the bank's database gives them.
DATABASE_NAMES = {
    "balance": "ft_balance_f", "posting": "ft_posting_f", "account": "md_account_d",
    "currency": "md_currency_d", "rate": "md_exchange_rate_d", "ledger": "md_ledger_account_s",
    "turnover": "dm_account_turnover_f", "balance_mart": "dm_account_balance_f", "form101": "dm_f101_round_f",
}
LOAD_OUTCOME_SCHEMA = "load_name string, status string, rows_written bigint"


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, purpose))


def run_load_all(spark: SparkSession, folder: str, wh: Warehouse,
                 strict: bool = True) -> list[tuple[str, str, int]]:
    """Run the six loads; a failure is logged and its outcome returned."""
    audit = AuditLog(wh)
    try:
        return load_all(wh, Feeds(spark, folder), audit, strict)
    except LoadFailed as exc:
        return exc.outcome


def load_all_query(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of each of the six loads on an empty warehouse, stopping at a failure."""
    wh = _warehouse(spark, "load-all")
    outcome = run_load_all(spark, folder, wh)
    return spark.createDataFrame(outcome, LOAD_OUTCOME_SCHEMA)


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The audit trail one full load leaves in the log table."""
    wh = _warehouse(spark, "audit")
    run_load_all(spark, folder, wh)
    return wh.read("audit_log")


def _lenient_load(spark: SparkSession, folder: str, wh: Warehouse, audit: AuditLog,
                  posting_until: dt.date | None = None) -> None:
    loader = Loader(wh, Feeds(spark, folder), audit, strict=False)
    for name in LOAD_ORDER:
        if name == "load_postings" and posting_until is not None:
            with audit.stage("load_postings (partial)") as stage:
                stage.rows = loader.load_postings(posting_until)
            return
        loader.run(name)


def _same_rows(got: DataFrame, want: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often, found in one pass over both."""
    both = got.withColumn("_n", F.lit(1)).unionByName(want.withColumn("_n", F.lit(-1)))
    return both.groupBy(*got.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0").isEmpty()


def load_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a load halfway through the posting files, rerun it, compare with one run."""
    feeds = Feeds(spark, folder)
    files = sorted(r[0] for r in feeds.posting.select("load_date").distinct().collect())
    halfway = files[len(files) // 2 - 1] if len(files) > 1 else None
    resumed = _warehouse(spark, "resumed")
    audit = AuditLog(resumed)
    _lenient_load(spark, folder, resumed, audit, posting_until=halfway)
    _lenient_load(spark, folder, resumed, audit)
    single = _warehouse(spark, "single")
    reference_audit = AuditLog(single)
    _lenient_load(spark, folder, single, reference_audit)
    rows = []
    for name in LOAD_ORDER:
        table = TARGET[name]
        got, want = resumed.read(table), single.read(table)
        rows.append((table, resumed.count(table), _same_rows(got, want)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, matches boolean")


def close_january(wh: Warehouse, feeds_folder: str, export: str, audit: AuditLog | None = None) -> None:
    """Load the feeds, build January's marts and report and export the report."""
    audit = audit or AuditLog(wh)
    with audit.stage("warehouse init"):
        wh.initialize()
    _lenient_load(wh.spark, feeds_folder, wh, audit)
    publish.close_month(wh, audit, RANGE_LO, export)


def month_close(spark: SparkSession, folder: str) -> DataFrame:
    """Close January 2018: load, build marts and report, export; the export read back."""
    wh = _warehouse(spark, "month-close")
    export = f"{wh.root}/export/form101"
    close_january(wh, folder, export)
    return csv.read_by_header(spark, export, FORM101)


class _StoppedAtBalances(Warehouse):
    """A warehouse on which the process is stopped just before a range of balances is stored."""

    def replace_slices(self, name: str, rows: DataFrame, values) -> int:
        if name == "balance_mart" and len(values) > 1:
            raise KeyboardInterrupt
        return super().replace_slices(name, rows, values)


def interrupted_close(spark: SparkSession, folder: str) -> DataFrame:
    """A drill: stop January's close while it builds balances, tell so from the log, and close again.

    One row per run: whether the log shows that it was interrupted, its last stage, and the rows that
    the turnover mart and the report table held right after it.
    """
    root, outcome = new_run_dir(spark, "interrupted-close"), []
    for run, kind in enumerate((_StoppedAtBalances, Warehouse), 1):
        wh = kind(spark, root)
        audit = AuditLog(wh)
        try:
            close_january(wh, folder, f"{root}/export/form101", audit)
        except KeyboardInterrupt:       # stands for the end of the process
            pass
        stage, over = audit.last_stage()
        outcome.append((run, "finished" if over else "interrupted", stage.split(" ")[0],
                        wh.count("turnover"), wh.count("form101")))
    return spark.createDataFrame(outcome, "run int, status string, last_stage string, turnover_rows bigint, report_rows bigint")


def warehouse_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Close January on a new warehouse, then reset it: rows of each table before and after."""
    wh = _warehouse(spark, "reset")
    close_january(wh, folder, f"{wh.root}/export/form101")
    before = {table: wh.count(table) for table in DATABASE_NAMES}
    audit = AuditLog(wh)
    with audit.stage("warehouse reset"):
        wh.reset()
    rows = [(name, before[table], wh.count(table)) for table, name in DATABASE_NAMES.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def close_quarter(wh: Warehouse, feeds_folder: str, audit: AuditLog) -> None:
    """Load the feeds and close January, February and March 2018 one after another."""
    with audit.stage("warehouse init"):
        wh.initialize()
    _lenient_load(wh.spark, feeds_folder, wh, audit)
    for month in (1, 2, 3):
        publish.close_month(wh, audit, dt.date(2018, month, 1), f"{wh.root}/export/form101-2018-{month:02}")


def quarter_close(spark: SparkSession, folder: str) -> DataFrame:
    """The report table after closing three months on one warehouse, each continuing from the last."""
    wh = _warehouse(spark, "quarter-close")
    close_quarter(wh, folder, AuditLog(wh))
    return wh.read("form101")


def _build_range(wh: Warehouse, audit: AuditLog, lo: dt.date, hi: dt.date) -> None:
    publish.build_seed(wh, audit, lo)
    publish.build_turnover(wh, audit, lo, hi)
    publish.build_balances(wh, audit, lo, hi)


def late_batch_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build marts from early files, load late files, refresh from the earliest touched day."""
    wh = _warehouse(spark, "late-refresh")
    audit = AuditLog(wh)
    feeds = Feeds(spark, folder)
    _lenient_load(spark, folder, wh, audit, posting_until=LATE_CUTOFF)
    for name in ("load_rates", "load_ledger"):
        Loader(wh, feeds, audit, strict=False).run(name)
    _build_range(wh, audit, RANGE_LO, RANGE_HI)
    late = feeds.posting.where(F.col("load_date") > F.lit(LATE_CUTOFF))
    earliest = late.agg(F.min("oper_date")).first()[0]
    Loader(wh, feeds, audit, strict=False).run("load_postings")
    if earliest is not None and earliest <= RANGE_HI:
        start = max(earliest, RANGE_LO)
        publish.build_turnover(wh, audit, start, RANGE_HI)
        publish.build_balances(wh, audit, start, RANGE_HI)
    return wh.read("balance_mart")


def _marts_warehouse(spark: SparkSession, folder: str, purpose: str):
    wh = _warehouse(spark, purpose)
    audit = AuditLog(wh)
    _lenient_load(spark, folder, wh, audit)
    _build_range(wh, audit, RANGE_LO, RANGE_HI)
    return wh, audit


def form101_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Report for February 1, then March 1, then February 1 again; the table after."""
    wh, audit = _marts_warehouse(spark, folder, "form101-rerun")
    for report_date in (dt.date(2018, 2, 1), dt.date(2018, 3, 1), dt.date(2018, 2, 1)):
        publish.build_form101(wh, audit, report_date)
    return wh.read("form101")


def form101_export(spark: SparkSession, folder: str) -> DataFrame:
    """January's report exported to one CSV file and read back by header."""
    wh, audit = _marts_warehouse(spark, folder, "form101-export")
    path = f"{wh.root}/export/form101"
    publish.build_form101(wh, audit, REPORT_DATE)
    publish.export_form101(wh, audit, path)
    return csv.read_by_header(spark, path, FORM101)


def form101_import(spark: SparkSession, folder: str) -> DataFrame:
    """The exported report imported into a new copy table."""
    wh, audit = _marts_warehouse(spark, folder, "form101-import")
    path = f"{wh.root}/export/form101"
    publish.build_form101(wh, audit, REPORT_DATE)
    publish.export_form101(wh, audit, path)
    publish.import_form101(wh, audit, path)
    return wh.read("form101_copy")


def balance_mart_export(spark: SparkSession, folder: str) -> DataFrame:
    """The whole balance mart exported as CSV files and read back by header."""
    wh, audit = _marts_warehouse(spark, folder, "balance-export")
    path = f"{wh.root}/export/balance_mart"
    publish.export_balance_mart(wh, audit, path)
    return csv.read_by_header(spark, path, BALANCE_MART)


def audit_failure(spark: SparkSession, folder: str) -> DataFrame:
    """A failing mart step keeps the stored rows, logs the error and re-raises.

    January's turnover is built, then written again from rows that fail in the
    middle of the write. Returns the run's audit events, the error among them.
    """
    wh = _warehouse(spark, "audit-failure")
    audit = AuditLog(wh)
    lo, hi = RANGE_LO, dt.date(2018, 1, 31)
    _lenient_load(spark, folder, wh, audit)
    publish.build_turnover(wh, audit, lo, hi)
    stored = wh.count("turnover")
    try:
        with audit.stage("turnover from failing rows"):
            failing = F.when(F.col("on_date") == F.lit(hi), F.raise_error(F.lit("broken row")))
            rows = wh.read("turnover").withColumn("credit_amount", failing.otherwise(F.col("credit_amount")))
            wh.replace_slices("turnover", rows, [lo, hi])
    except PySparkException:
        audit.event(f"turnover holds {wh.count('turnover')} of {stored} rows after the failure")
    return wh.read("audit_log")


# Oracles: each run must leave exactly what the direct queries compute.
MONTH_CLOSE_SQL = report_queries.FORM101_SQL
QUARTER_CLOSE_SQL = report_queries.FORM101_RANGE_SQL
FORM101_EXPORT_SQL = report_queries.FORM101_SQL
FORM101_IMPORT_SQL = report_queries.FORM101_SQL
FORM101_RERUN_SQL = ("SELECT * FROM (" + report_queries.FORM101_RANGE_SQL
                     + ") WHERE from_date < DATE '2018-03-01'")
LATE_BATCH_REFRESH_SQL = mart_queries.BALANCE_RANGE_SQL
BALANCE_MART_EXPORT_SQL = mart_queries.BALANCE_RANGE_SQL

LOAD_RESUME_SQL = (
    "SELECT 'balance' AS table_name, COUNT(*) AS row_count, true AS matches FROM ("
    + load_queries.LOAD_BALANCES_SQL + ") UNION ALL "
    "SELECT 'account', COUNT(*), true FROM (" + load_queries.LOAD_ACCOUNTS_SQL
    + ") WHERE status = 'ok' UNION ALL "
    "SELECT 'currency', COUNT(*), true FROM (" + load_queries.LOAD_CURRENCIES_SQL + ") UNION ALL "
    "SELECT 'posting', COUNT(*), true FROM (" + load_queries.LOAD_POSTINGS_SQL + ") UNION ALL "
    "SELECT 'rate', COUNT(*), true FROM (" + load_queries.LOAD_RATES_SQL + ") UNION ALL "
    "SELECT 'ledger', COUNT(*), true FROM (" + load_queries.LOAD_LEDGER_SQL + ")")

WAREHOUSE_RESET_SQL = " UNION ALL ".join(
    f"SELECT '{DATABASE_NAMES[table]}' AS table_name, COUNT(*) AS rows_before, 0 AS rows_after FROM ({rows}) WHERE {kept}"
    for table, rows, kept in (
        ("balance", load_queries.LOAD_BALANCES_SQL, "true"),
        ("posting", load_queries.LOAD_POSTINGS_SQL, "true"),
        ("account", load_queries.LOAD_ACCOUNTS_SQL, "status = 'ok'"),
        ("currency", load_queries.LOAD_CURRENCIES_SQL, "true"),
        ("rate", load_queries.LOAD_RATES_SQL, "true"),
        ("ledger", load_queries.LOAD_LEDGER_SQL, "true"),
        ("turnover", mart_queries.TURNOVER_RANGE_SQL, "on_date < DATE '2018-02-01'"),
        ("balance_mart", mart_queries.BALANCE_RANGE_SQL, "on_date < DATE '2018-02-01'"),
        ("form101", report_queries.FORM101_SQL, "true")))

INTERRUPTED_CLOSE_SQL = f"""
SELECT run, status, last_stage, turnover_rows, CASE run WHEN 1 THEN 0 ELSE report_rows END AS report_rows
FROM (VALUES (1, 'interrupted', 'balance_range'), (2, 'finished', 'form101_export')) runs(run, status, last_stage),
     (SELECT COUNT(*) AS turnover_rows FROM ({mart_queries.TURNOVER_RANGE_SQL}) WHERE on_date < DATE '2018-02-01'),
     (SELECT COUNT(*) AS report_rows FROM ({report_queries.FORM101_SQL}))
"""
