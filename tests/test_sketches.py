"""Approximate statistics, clusters and forecasts against exact brute force."""

from __future__ import annotations

import collections

import duckdb
import pytest

from ledgerlake.plans import sketch_queries


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW posting AS SELECT * FROM '{data_dir}/sf0.01/posting.parquet'")
    return con


def test_active_accounts_within_five_percent(spark, data_dir, duck):
    got = {r.oper_date: r.approx_accounts for r in
           sketch_queries.approx_active_accounts(spark, f"{data_dir}/sf0.01").collect()}
    exact = dict(duck.sql("""
        SELECT oper_date, COUNT(DISTINCT a) FROM (
          SELECT oper_date, credit_account_rk a FROM posting
          UNION ALL SELECT oper_date, debet_account_rk FROM posting) GROUP BY 1""").fetchall())
    assert got.keys() == exact.keys()
    close = sum(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)


def test_quantiles_rank_within_one_percent(spark, data_dir, duck):
    rows = sketch_queries.approx_amount_quantiles(spark, f"{data_dir}/sf0.01").collect()
    for r in rows:
        values = sorted(v for (v,) in duck.sql(f"""
            SELECT credit_amount FROM posting WHERE credit_amount IS NOT NULL
              AND date_trunc('month', oper_date) = DATE '{r.month}'""").fetchall())
        n = len(values)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters(spark, data_dir, duck):
    total = duck.sql("SELECT COUNT(*) FROM posting").fetchall()[0][0]
    exact = dict(duck.sql("""
        SELECT a, COUNT(*) FROM (
          SELECT credit_account_rk a FROM posting
          UNION ALL SELECT debet_account_rk FROM posting
          WHERE debet_account_rk <> credit_account_rk) GROUP BY 1""").fetchall())
    got = {r.account_rk: r.est_lines for r in
           sketch_queries.approx_heavy_hitters(spark, f"{data_dir}/sf0.01").collect()}
    must = {a for a, n in exact.items() if n >= 0.01 * total}
    assert must <= got.keys()
    for account, estimate in got.items():
        assert exact[account] >= 0.009 * total
        assert abs(estimate - exact[account]) <= 0.001 * total


def test_components_match_union_find(spark, data_dir, duck):
    got = {r.account_rk: (r.component, r.size) for r in
           sketch_queries.account_flow_components(spark, f"{data_dir}/sf0.001").collect()}
    con = duckdb.connect()
    edges = con.sql(f"""SELECT credit_account_rk, debet_account_rk
                        FROM '{data_dir}/sf0.001/posting.parquet'""").fetchall()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    assert got == {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_forecast_one_row_per_account(spark, data_dir):
    rows = sketch_queries.balance_forecast(spark, f"{data_dir}/sf0.001").collect()
    accounts = [r.account_rk for r in rows]
    assert len(accounts) == len(set(accounts)) > 0
    assert all(r.forecast_balance is not None for r in rows)
