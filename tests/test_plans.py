"""Plan shape and output order of the mart and report queries."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.plans import analytics_queries
from ledgerlake.session import new_run_dir
from ledgerlake.sources.feeds import Feeds
from ledgerlake.warehouse import publish
from ledgerlake.warehouse.audit import AuditLog
from ledgerlake.warehouse.loads import Loader
from ledgerlake.warehouse.store import Warehouse

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class _PlansOfWrites(Warehouse):
    """A warehouse that keeps the plan by which each table was written last."""

    plans: dict[str, str] = {}

    def _by_partition(self, name, rows):
        written = super()._by_partition(name, rows)
        self.plans[name] = _plan(written)
        return written


def test_large_tables_are_stored_without_another_shuffle(spark, data_dir):
    wh = _PlansOfWrites(spark, new_run_dir(spark, "plans"))
    audit = AuditLog(wh)
    loader = Loader(wh, Feeds(spark, f"{data_dir}/sf0.001"), audit, strict=False)
    for name in ("load_balances", "load_accounts", "load_postings", "load_rates"):
        loader.run(name)
    publish.close_month(wh, audit, dt.date(2018, 1, 1))
    for table in ("posting", "turnover", "balance_mart"):
        assert "REBALANCE" not in wh.plans[table]
    assert wh.plans["posting"].count("Exchange") == 1
    loader.run("load_postings")
    assert wh.plans["posting"].count("Exchange") == 1


def test_statement_never_broadcasts_calendar_days(spark, data_dir):
    plan = _plan(analytics_queries.account_statement(spark, f"{data_dir}/sf0.001"))
    generated = [part for part in plan.split("BroadcastExchange")[1:] if "Generate explode(sequence" in part.split("Exchange")[0]]
    assert not generated


def _shuffles_above(plan: str, table: str) -> int:
    """Shuffles that the rows of ``table`` pass on their way to the top of the plan."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if "FileScan" in line and f"{table}.parquet" in line)
    depth, shuffles = len(lines[at]), 0
    for line in reversed(lines[:at + 1]):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth:
            depth, shuffles = indent, shuffles + line.lstrip(" :+-").startswith("Exchange")
    return shuffles


def test_identity_check_aggregates_without_sorting_the_days(spark, data_dir):
    plan = _plan(analytics_queries.balance_identity_check(spark, f"{data_dir}/sf0.001"))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_balances_carry_no_account_numbers(spark, data_dir):
    plan = _plan(analytics_queries.daily_position_by_currency(spark, f"{data_dir}/sf0.001"))
    rolled = plan.split("Exchange hashpartitioning(account_rk")[0]
    assert "Window" in rolled and "account_number" not in rolled
