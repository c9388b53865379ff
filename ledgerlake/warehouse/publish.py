"""Build the marts and the report from warehouse tables and publish them.

Each step computes its slice (days or a report period) from the stored
tables, replaces exactly that slice and logs its start, end and row count.
A step that fails leaves the previous contents of its table in place (the
dynamic partition overwrite only commits a finished job), logs the error
and re-raises it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_bounds, reporting_period
from ledgerlake.operators import marts, report, temporal
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.schemas import FORM101
from ledgerlake.sources import csv
from ledgerlake.warehouse.audit import AuditLog
from ledgerlake.warehouse.store import Warehouse

DAY = dt.timedelta(days=1)


def _days(lo: dt.date, hi: dt.date) -> list[dt.date]:
    if hi < lo:
        raise ValueError(f"empty date range {lo} .. {hi}")
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def _rate_days(wh: Warehouse, lo: dt.date, hi: dt.date) -> DataFrame:
    return temporal.rate_lookup(wh.read("rate"), lo, hi)


def build_turnover(wh: Warehouse, audit: AuditLog, lo: dt.date, hi: dt.date) -> int:
    """Replace the turnover mart for every day of [lo, hi]; empty days are cleared."""
    with audit.stage(f"turnover_range {lo} .. {hi}") as stage:
        days = _days(lo, hi)
        rows = marts.turnover(wh.read("posting"), wh.read("account"), _rate_days(wh, lo, hi),
                              lo, hi)
        stage.rows = wh.replace_slices("turnover", rows, days)
    return stage.rows


def build_seed(wh: Warehouse, audit: AuditLog, lo: dt.date) -> int:
    """Replace the balance mart's seed day ``lo - 1`` with the converted opening balances."""
    with audit.stage(f"balance_seed {lo - DAY}") as stage:
        rows = marts.balance_seed(wh.read("balance"), _rate_days(wh, lo - DAY, lo - DAY), lo)
        stage.rows = wh.replace_slices("balance_mart", rows, [lo - DAY])
    return stage.rows


def open_balances(wh: Warehouse, audit: AuditLog, lo: dt.date) -> None:
    """Make sure that balances are stored for the day before ``lo``.

    Only the first range of a warehouse starts from the opening balances that the source states.
    Every later one continues from the balances stored for the day before it, which must be there.
    """
    first, last = wh.read("balance_mart").where(F.col("on_date") < F.lit(lo)).agg(
        F.min("on_date"), F.max("on_date")).first()
    if first is None or first == lo - DAY:
        build_seed(wh, audit, lo)
    elif last != lo - DAY:
        raise ValueError(f"balances are stored up to {last}; close the months before {lo} first")


def close_month(wh: Warehouse, audit: AuditLog, month: dt.date, export: str | None = None) -> None:
    """Build turnover, balances and Form 101 of the month that begins on ``month``, and export it.

    The first month of a warehouse starts from the opening balances, later ones from stored balances.
    """
    lo, hi = month_bounds(month)
    open_balances(wh, audit, lo)
    build_turnover(wh, audit, lo, hi)
    build_balances(wh, audit, lo, hi)
    build_form101(wh, audit, hi + DAY)
    if export:
        export_form101(wh, audit, export, lo)


def build_balances(wh: Warehouse, audit: AuditLog, lo: dt.date, hi: dt.date,
                   touched: DataFrame | None = None) -> int:
    """Replace balances of [lo, hi], rolled forward from the stored rows of ``lo - 1``.

    Movements come from the stored turnover mart, so the turnover of the
    range must be built first. With ``touched`` (distinct ``account_rk``), only these
    accounts are rolled forward; the stored rows of all others are taken over as they are.
    """
    with audit.stage(f"balance_range {lo} .. {hi}") as stage:
        days = _days(lo, hi)
        if touched is not None:
            touched = broadcast_if_small(touched)

        def read(name: str, first: dt.date, last: dt.date) -> DataFrame:
            return wh.read(name).where(F.col("on_date").between(F.lit(first), F.lit(last)))

        def affected(rows: DataFrame) -> DataFrame:
            return rows if touched is None else rows.join(touched, "account_rk", "left_semi")

        islands = temporal.account_islands(affected(wh.read("account")), lo, hi)
        moves = affected(read("turnover", lo, hi))
        previous = affected(read("balance_mart", lo - DAY, lo - DAY))
        rows = (marts.balance_detail(moves, islands, previous, _rate_days(wh, lo, hi), lo)
                .select(*marts.BALANCE_COLUMNS))
        if touched is not None:
            rows = rows.unionByName(read("balance_mart", lo, hi).join(touched, "account_rk", "left_anti"))
        stage.rows = wh.replace_slices("balance_mart", rows, days)
    return stage.rows


def build_form101(wh: Warehouse, audit: AuditLog, report_date: dt.date) -> int:
    """Replace the report period before ``report_date``; other periods are untouched."""
    lo, hi = reporting_period(report_date)
    with audit.stage(f"form101 {lo} .. {hi}") as stage:
        rows = report.form101(wh.read("account"), wh.read("ledger"), wh.read("balance_mart"),
                              wh.read("turnover"), lo, lo)
        stage.rows = wh.replace_slices("form101", rows, [lo])
    return stage.rows


def export_form101(wh: Warehouse, audit: AuditLog, path: str, month: dt.date | None = None) -> int:
    """Write the report of the month that begins on ``month``, or all reports, to one CSV file in folder ``path``."""
    with audit.stage(f"form101_export to {path}") as stage:
        rows = wh.read("form101")
        stage.rows = csv.export_csv(rows if month is None else rows.where(F.col("from_date") == F.lit(month)),
                                    path, single_file=True)
    return stage.rows


def import_form101(wh: Warehouse, audit: AuditLog, path: str, table: str = "form101_copy") -> int:
    """Append an exported report CSV to the copy table, creating it if absent."""
    with audit.stage(f"form101_import from {path}") as stage:
        wh.create(table)
        rows = csv.read_by_header(wh.spark, path, FORM101)
        stage.rows = wh.append(table, rows)
    return stage.rows


def export_balance_mart(wh: Warehouse, audit: AuditLog, path: str) -> int:
    """Write the whole balance mart as CSV files in folder ``path``."""
    with audit.stage(f"balance_mart_export to {path}") as stage:
        stage.rows = csv.export_csv(wh.read("balance_mart"), path)
    return stage.rows
