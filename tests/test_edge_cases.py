"""Edge cases of keys, validity, rates and files, on small invented rows."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.functions.dates import reporting_period
from ledgerlake.operators import ingest, marts, report, temporal
from ledgerlake.schemas import ACCOUNT, CURRENCY, FORM101
from ledgerlake.session import new_run_dir
from ledgerlake.sources import csv
from ledgerlake.sources.feeds import Feeds
from ledgerlake.warehouse import publish
from ledgerlake.warehouse.audit import AuditLog
from ledgerlake.warehouse.loads import LoadFailed, Loader
from ledgerlake.warehouse.store import Warehouse
from tests.helpers import d, feed, money

A, P = "А", "П"
LO, HI = d("2018-01-01"), d("2018-01-31")


def account(rk, start, end, kind=A, cur=34, code="643", number=None, line=1, load=None):
    return {"data_actual_date": d(start), "data_actual_end_date": d(end) if end else None,
            "account_rk": rk, "account_number": number or f"30102810{rk:012d}",
            "char_type": kind, "currency_rk": cur, "currency_code": code,
            "load_date": d(load or start), "line_no": line}


def posting(day, credit, debit, ca, da, load=None):
    return {"oper_date": d(day), "credit_account_rk": credit, "debet_account_rk": debit,
            "credit_amount": money(ca), "debet_amount": money(da), "load_date": d(load or day)}


def test_last_line_wins_with_null(spark):
    lines = feed(spark, "opening_balance", [
        {"on_date": "31.12.2017", "account_rk": 1, "currency_rk": 34, "balance_out": money(5),
         "line_no": 1},
        {"on_date": "2017-12-31", "account_rk": 1, "currency_rk": 34, "balance_out": None,
         "line_no": 2},
        {"on_date": "31.02.2018", "account_rk": 2, "currency_rk": 34, "balance_out": money(1),
         "line_no": 3},
        {"on_date": "", "account_rk": 3, "currency_rk": 34, "balance_out": money(1),
         "line_no": 4},
    ])
    assert [tuple(r) for r in ingest.load_balances(lines).collect()] == [
        (d("2017-12-31"), 1, 34, None)]
    assert sorted(r.line_no for r in ingest.rejected_balances(lines).collect()) == [3, 4]


def test_postings_summed_in_a_file_then_ignored(spark):
    lines = feed(spark, "posting", [
        posting("2018-01-05", 1, 2, 10, 10, load="2018-01-05"),
        posting("2018-01-05", 1, 2, 10, 10, load="2018-01-05"),
        posting("2018-01-05", 1, 2, 99, None, load="2018-01-07"),
        posting("2018-01-06", 1, 2, None, None, load="2018-01-06"),
    ])
    got = {(r.oper_date, r.credit_amount, r.debet_amount)
           for r in ingest.load_postings(lines).collect()}
    assert got == {(d("2018-01-05"), money(20), money(20)), (d("2018-01-06"), None, None)}


def test_rates_repeats_collapse_and_first_line_wins(spark):
    base = {"data_actual_date": d("2018-01-01"), "data_actual_end_date": d("2018-01-10"),
            "currency_rk": 35, "code_iso_num": "840"}
    lines = feed(spark, "exchange_rate", [
        dict(base, reduced_cource=money(50), line_no=1),
        dict(base, reduced_cource=money(50), line_no=2),
        dict(base, reduced_cource=money(70), line_no=3),
    ])
    assert [r.reduced_cource for r in ingest.load_rates(lines).collect()] == [money(50)]


def test_account_statuses(spark):
    lines = feed(spark, "account_version", [
        account(1, "2018-01-01", "2018-01-31", line=1),
        account(1, "2018-01-20", "2018-02-28", line=2),
        account(2, "2018-01-01", None, line=3),
        account(3, "2018-01-10", "2018-01-01", line=4),
        account(4, "2018-01-01", "2018-01-31", number="301028100000000000004", line=5),
        account(5, "2018-01-01", "2018-01-31", kind="A", line=6),
        account(6, "2018-01-01", "2018-01-31", kind=" П", line=7),
        account(7, "2018-01-01", "2018-01-31", code="36", line=8),
        account(8, "2018-01-01", "2018-01-31", code="036", line=9),
    ])
    got = {(r.account_rk, r.data_actual_date): r.status
           for r in ingest.load_accounts(lines).collect()}
    assert got == {
        (1, d("2018-01-01")): "overlap", (1, d("2018-01-20")): "overlap",
        (2, d("2018-01-01")): "null_field", (3, d("2018-01-10")): "bad_interval",
        (4, d("2018-01-01")): "bad_number", (5, d("2018-01-01")): "bad_type",
        (6, d("2018-01-01")): "bad_type", (7, d("2018-01-01")): "bad_code",
        (8, d("2018-01-01")): "ok"}


def _rates(spark, rows):
    return feed(spark, "exchange_rate", [
        {"data_actual_date": d(lo), "data_actual_end_date": d(hi) if hi else None,
         "currency_rk": cur, "reduced_cource": money(rate), "code_iso_num": "840", "line_no": i}
        for i, (lo, hi, cur, rate) in enumerate(rows)])


def test_interval_ends_both_match_and_open_rate_end(spark):
    accounts = ingest.ok_accounts(ingest.load_accounts(feed(spark, "account_version", [
        account(1, "2018-01-05", "2018-01-20", cur=35, code="840")])))
    lines = feed(spark, "posting", [posting("2018-01-05", 1, 9, 1, 1),
                                    posting("2018-01-20", 1, 9, 2, 2),
                                    posting("2018-01-21", 1, 9, 4, 4)])
    postings = ingest.load_postings(lines)
    rates = ingest.load_rates(_rates(spark, [("2018-01-01", None, 35, 10)]))
    corrected = marts.turnover(postings, accounts, temporal.rate_lookup(rates, LO, HI), LO, HI)
    assert {(r.on_date, r.credit_amount_rub) for r in corrected.collect()} == {
        (d("2018-01-05"), money(10)), (d("2018-01-20"), money(20))}
    written = marts.turnover_as_written(postings, accounts,
                                        temporal.rates_as_written(rates, LO, HI), LO, HI)
    assert {(r.on_date, r.credit_amount_rub) for r in written.collect()} == {
        (d("2018-01-05"), money(1)), (d("2018-01-20"), money(2))}


def test_gap_and_unknown_type_restart_from_zero(spark):
    lines = feed(spark, "account_version", [
        account(1, "2018-01-01", "2018-01-10", line=1),
        account(1, "2018-01-15", "2018-01-31", line=2),
        account(2, "2018-01-01", "2018-01-10", kind="A", line=3),
        account(2, "2018-01-11", "2018-01-31", line=4),
    ])
    keyed = ingest.load_accounts(lines)
    postings = ingest.load_postings(feed(spark, "posting", [
        posting("2018-01-05", 9, 1, 5, 5), posting("2018-01-16", 9, 1, 1, 1),
        posting("2018-01-05", 9, 2, 7, 7), posting("2018-01-12", 9, 2, 1, 1)]))
    seed = ingest.load_balances(feed(spark, "opening_balance", [
        {"on_date": "31.12.2017", "account_rk": 1, "currency_rk": 34,
         "balance_out": money(100), "line_no": 1},
        {"on_date": "31.12.2017", "account_rk": 2, "currency_rk": 34,
         "balance_out": money(100), "line_no": 2}]))
    rates = temporal.rate_lookup(ingest.load_rates(_rates(spark, [])), LO - dt.timedelta(1), HI)
    mart = marts.balances(postings, ingest.ok_accounts(keyed), seed, rates, LO, HI)
    got = {(r.account_rk, r.on_date): r.balance_out for r in mart.collect()}
    assert got[(1, d("2018-01-10"))] == money(105)
    assert (1, d("2018-01-12")) not in got
    assert got[(1, d("2018-01-15"))] == money(0)
    assert got[(1, d("2018-01-16"))] == money(1)
    assert got[(2, d("2018-01-12"))] == money(1)
    empty_rates = temporal.rates_as_written(ingest.load_rates(_rates(spark, [])), LO, HI)
    turnover = marts.turnover_as_written(postings, keyed, empty_rates, LO, HI)
    written = marts.balances_as_written(turnover, keyed, seed, empty_rates, LO, HI)
    rows = {(r.account_rk, r.on_date): r.balance_out for r in written.collect()}
    assert rows[(2, d("2018-01-10"))] is None
    assert rows[(2, d("2018-01-11"))] == money(0)


def test_reporting_period():
    assert reporting_period(d("2020-03-15")) == (d("2020-02-01"), d("2020-02-29"))
    assert reporting_period(d("2018-02-01")) == (d("2018-01-01"), d("2018-01-31"))


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, new_run_dir(spark, "test-warehouse"))


def test_empty_recomputation_clears_its_day(spark, warehouse):
    audit = AuditLog(warehouse)
    warehouse.append("account", spark.createDataFrame(
        [(LO, HI, 1, "30102810000000000001", A, 34, "643")], ACCOUNT))
    warehouse.append("posting", ingest.load_postings(feed(spark, "posting", [
        posting("2018-01-05", 1, 9, 5, 5)])))
    publish.build_turnover(warehouse, audit, LO, HI)
    assert warehouse.read("turnover").count() == 1
    empty = spark.createDataFrame([], warehouse.schema("posting"))
    warehouse.overwrite("posting", empty)
    publish.build_turnover(warehouse, audit, d("2018-01-05"), d("2018-01-05"))
    assert warehouse.read("turnover").count() == 0


def test_strict_account_load_stops_at_bad_batch(spark, tmp_path):
    folder = str(tmp_path)
    rows = [account(1, "2018-01-01", "2018-01-31", load="2018-01-01", line=1),
            account(2, "2018-01-01", "2018-01-31", load="2018-01-02", line=2,
                    number="301028100000000000002"),
            account(3, "2018-01-01", "2018-01-31", load="2018-01-03", line=3)]
    feed(spark, "account_version", rows).write.parquet(f"{folder}/account_version.parquet")
    wh = Warehouse(spark, new_run_dir(spark, "strict"))
    audit = AuditLog(wh)
    with pytest.raises(LoadFailed):
        Loader(wh, Feeds(spark, folder), audit).run("load_accounts")
    assert [r.account_rk for r in wh.read("account").collect()] == [1]
    events = wh.read("audit_log").orderBy("seq").collect()
    assert [r.log_data.split(":")[1].strip() for r in events] == ["started", "failed"]
    assert audit.last_stage() == ("load_accounts", True)


def test_csv_positional_keeps_text(spark, tmp_path):
    path = str(tmp_path / "accounts")
    (tmp_path / "accounts").mkdir()
    (tmp_path / "accounts" / "part.csv").write_text(
        "a;b;c;d;e;f;g\n"
        "2018-01-01;;1;NA;;34;036\n"
        "2018-01-01;2018-01-31;2;NULL;А;34;810\n", encoding="utf-8")
    got = [tuple(r) for r in csv.read_positional(spark, path, ACCOUNT).orderBy("account_rk")
           .collect()]
    assert got == [(LO, None, 1, "NA", "", 34, "036"), (LO, HI, 2, "NULL", A, 34, "810")]
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part.csv").write_text("a;b;c;d;e;f;g\n2018-01-01;x\n")
    with pytest.raises(Exception):
        csv.read_positional(spark, str(tmp_path / "bad"), ACCOUNT).collect()


def test_csv_cp866(spark, tmp_path):
    (tmp_path / "cur").mkdir()
    text = "rk;start;end;code;iso\n34;2018-01-01;;643;РУБ\n35;2008-01-01;2050-12-31;036;AUD\n"
    (tmp_path / "cur" / "part.csv").write_bytes(text.encode("cp866"))
    got = [tuple(r) for r in csv.read_cp866(spark, str(tmp_path / "cur"), CURRENCY)
           .orderBy("currency_rk").collect()]
    assert got == [(34, LO, None, "643", "РУБ"), (35, d("2008-01-01"), d("2050-12-31"), "036",
                                                   "AUD")]


def test_import_binds_by_name(spark, tmp_path, warehouse):
    audit = AuditLog(warehouse)
    (tmp_path / "rep").mkdir()
    (tmp_path / "rep" / "part.csv").write_text(
        "ledger_account;from_date;chapter;balance_in_rub\r\n30102;2018-01-01;;12.5\r\n")
    publish.import_form101(warehouse, audit, str(tmp_path / "rep"))
    publish.import_form101(warehouse, audit, str(tmp_path / "rep"))
    rows = warehouse.read("form101_copy").collect()
    assert len(rows) == 2
    assert rows[0].ledger_account == "30102" and rows[0].chapter is None
    assert rows[0].balance_in_rub == money(12.5) and rows[0].to_date is None
    (tmp_path / "unknown").mkdir()
    (tmp_path / "unknown" / "part.csv").write_text("ledger_account;surprise\r\n30102;1\r\n")
    with pytest.raises(ValueError):
        publish.import_form101(warehouse, audit, str(tmp_path / "unknown"))
    assert warehouse.read("form101_copy").count() == 2
    assert warehouse.schema("form101_copy") == FORM101


def test_export_round_trip_keeps_nulls_decimals_and_text(spark, tmp_path):
    rows = spark.createDataFrame(
        [(LO, HI, None, "30102", A) + tuple(money(0) if i % 2 == 0 else None for i in range(24))],
        FORM101)
    path = str(tmp_path / "export")
    assert csv.export_csv(rows, path, single_file=True) == 1
    files = [p for p in (tmp_path / "export").iterdir() if p.name.endswith(".csv")]
    assert len(files) == 1
    raw = files[0].read_bytes()
    assert b"\r\n" in raw and b"E-" not in raw and "А".encode() in raw
    back = csv.read_by_header(spark, path, FORM101).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in rows.collect()]


def test_only_accounts_with_disagreeing_versions_are_rolled_day_by_day(spark):
    """Accounts 1 and 2 have overlapping versions, of one sign and of two; account 3 changes its sign."""
    rows = [(1, "2018-01-01", "2018-01-05", 1), (1, "2018-01-04", "2018-01-09", 1),
            (2, "2018-01-01", "2018-01-05", 1), (2, "2018-01-05", "2018-01-09", None),
            (3, "2018-01-01", "2018-01-05", 1), (3, "2018-01-06", "2018-01-09", -1)]
    versions = spark.createDataFrame([(rk, d(first), d(first), d(last), sign) for rk, first, last, sign in rows],
                                     "account_rk bigint, version date, first date, last date, sign int")
    found = marts._disagreeing(versions).where("disagree").select("account_rk").distinct().collect()
    assert [r.account_rk for r in found] == [2]


def test_original_report_counts_copies_instead_of_making_them(spark):
    """Two rates a day double the rows of account 1 for 30 days; account 2 has no currency code. All invented."""
    versions = ingest.load_accounts(feed(spark, "account_version", [
        account(1, "2018-01-01", "2018-01-31", cur=35, code="840", line=1),
        dict(account(2, "2018-01-01", "2018-01-31", line=2), currency_code=None)]))
    seed = ingest.load_balances(feed(spark, "opening_balance", [
        {"on_date": "31.12.2017", "account_rk": rk, "currency_rk": 34, "balance_out": money(10 * rk), "line_no": rk}
        for rk in (1, 2)]))
    rates = temporal.rates_as_written(ingest.load_rates(_rates(spark, [
        ("2018-01-01", "2018-01-30", 35, 2), ("2017-12-31", "2018-01-30", 35, 3)])), LO - dt.timedelta(1), HI)
    turnover = marts.turnover_as_written(ingest.load_postings(feed(spark, "posting", [])), versions, rates, LO, HI)
    balances = marts.counted_balances_as_written(turnover, versions, seed, rates, LO, HI)
    ledger = ingest.load_ledger(feed(spark, "ledger_account", []))
    rows = report.form101_as_written(versions.where("account_rk = 1"), ledger, balances, turnover, LO, HI).collect()
    assert [(r.balance_in_total, r.balance_out_val, r.balance_out_rub) for r in rows] == [
        (money(10 * 2 ** 30), money(10 * 2 ** 30), money(0))]
    rows = report.form101_as_written(versions.where("account_rk = 2"), ledger, balances, turnover, LO, HI).collect()
    assert [(r.balance_out_total, r.balance_out_rub) for r in rows] == [(money(20), money(0))]
