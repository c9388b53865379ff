"""Closing several months on one warehouse, and the records that loads leave behind."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import lookups
from ledgerlake.schemas import FORM101
from ledgerlake.session import new_run_dir
from ledgerlake.sources import csv
from ledgerlake.sources.feeds import CsvFeeds
from ledgerlake.warehouse import publish
from ledgerlake.warehouse.audit import AuditLog
from ledgerlake.warehouse.loads import LoadFailed, Loader, load_all
from ledgerlake.warehouse.store import Warehouse


def same_rows(a, b) -> bool:
    columns = sorted(a.columns)
    return sorted(map(str, a.select(*columns).collect())) == sorted(map(str, b.select(*columns).collect()))


def test_a_month_cannot_skip_the_one_before(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-gap"))
    wh.initialize()
    publish.close_month(wh, AuditLog(wh), dt.date(2018, 1, 1))
    row = spark.createDataFrame([(dt.date(2018, 1, 5), 1)], "on_date date, account_rk long")
    missing = [F.lit(None).alias(c) for c in wh.schema("balance_mart").fieldNames() if c not in row.columns]
    wh.append("balance_mart", row.select("*", *missing))
    with pytest.raises(ValueError, match="first"):
        publish.close_month(wh, AuditLog(wh), dt.date(2018, 3, 1))


class OneFeed:
    """A delivery whose opening balances are made up for the test."""

    def __init__(self, opening_balance):
        self.opening_balance = opening_balance


def test_every_rejected_line_is_recorded(spark):
    feed = spark.range(1500).select(
        F.lit("31.02.2018").alias("on_date"), F.col("id").alias("account_rk"), F.lit(1).cast("long").alias("currency_rk"),
        F.lit(1).cast("decimal(23,8)").alias("balance_out"), F.col("id").alias("line_no"))
    wh = Warehouse(spark, new_run_dir(spark, "test-rejects"))
    Loader(wh, OneFeed(feed), AuditLog(wh), strict=False).run("load_balances")
    assert wh.read("rejected_line").select("line_no").distinct().count() == 1500


def test_log_numbers_go_on_after_a_flush(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-log"))
    audit = AuditLog(wh)
    for text in ("first", "second"):
        audit.event(text)
    assert sorted(r.seq for r in wh.read("audit_log").collect()) == [1, 2]


def test_large_lines_meet_the_threshold_before_rounding(spark):
    line = "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount decimal(23,8), " \
           "debet_amount decimal(23,8), load_date date"
    day = dt.date(2018, 1, 9)
    lines = spark.createDataFrame([(day, 1, 2, a, None, day) for a in (Decimal("599999.996"), Decimal(600_000))], line)
    rates = spark.createDataFrame([(day, 1, 1)], "oper_date date, account_rk long, rate int")
    assert lookups.large_lines(lines, rates, 600_000).count() == 1


def test_field_count_is_checked_whatever_is_selected(spark, tmp_path):
    names = [f.name for f in FORM101.fields]
    (tmp_path / "short.csv").write_text(";".join(names) + "\n" + ";".join("1" for _ in names[1:]) + "\n")
    read = csv.read_positional(spark, str(tmp_path), FORM101)
    for look in (read.count, read.select(names[0]).collect):
        with pytest.raises(Exception, match="(?i)malformed"):
            look()


# A small delivery, made up for the test.
DELIVERY = {
    "opening_balance": "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\n31.12.2017;1;34;100.5\n31.12.2017;1;34;7\n",
    "account_version": "A;B;C;D;E;F;G\n2018-01-01;2018-01-31;1;30102810000000000001;А;34;643\n",
    "currency_version": "A;B;C;D;E\n34;2018-01-01;;643;РУБ\n",
    "posting": "A;B;C;D;E\n09-01-2018;1;2;3.5;\n09-01-2018;1;2;1;2\n",
    "exchange_rate": "A;B;C;D;E\n2018-01-09;;35;60.5;840\n",
    "ledger_account": "CHAPTER;LEDGER_ACCOUNT;CHARACTERISTIC;START_DATE\nА;30102;А;2018-01-01\n",
}


def deliver(folder, **changes):
    for name, text in (DELIVERY | changes).items():
        (folder / f"{name}.csv").write_text(text, encoding="cp866" if name == "currency_version" else "utf-8")


def test_csv_delivery_fills_all_tables(spark, tmp_path):
    deliver(tmp_path)
    wh = Warehouse(spark, new_run_dir(spark, "test-csv"))
    outcome = load_all(wh, CsvFeeds(spark, str(tmp_path), dt.date(2018, 1, 31)), AuditLog(wh))
    assert [(status, rows) for _, status, rows in outcome] == [("ok", 1)] * 6
    assert wh.read("balance").first().balance_out == 7
    assert wh.read("currency").first().code_iso_char == "РУБ"
    posting = wh.read("posting").first()
    assert (posting.oper_date, posting.credit_amount, posting.debet_amount) == (dt.date(2018, 1, 9), Decimal("4.5"), 2)
    assert wh.read("ledger").first().ledger_account == 30102


@pytest.mark.parametrize("name, line, load", [
    ("exchange_rate", ";;35;60.5;840\n", "load_rates"), ("ledger_account", "А;30102;?;2018-01-01\n", "load_ledger"),
    ("posting", "2018-01-09;;2;1;1\n", "load_postings")])
def test_strict_load_refuses_a_bad_line(spark, tmp_path, name, line, load):
    deliver(tmp_path, **{name: DELIVERY[name] + line})
    wh = Warehouse(spark, new_run_dir(spark, "test-strict"))
    with pytest.raises(LoadFailed, match=name):
        Loader(wh, CsvFeeds(spark, str(tmp_path), dt.date(2018, 1, 31)), AuditLog(wh)).run(load)


@pytest.mark.parametrize("name, column", [("turnover", "credit_amount"), ("rate", "reduced_cource")])
def test_failed_write_keeps_the_stored_rows(spark, name, column):
    wh = Warehouse(spark, new_run_dir(spark, "test-failure"))
    day = dt.date(2018, 1, 9)
    schema = wh.schema(name)
    wh.append(name, spark.createDataFrame([(day, *[None] * (len(schema.fields) - 1))], schema))
    broken = wh.read(name).withColumn(column, F.raise_error(F.lit("broken row")))
    with pytest.raises(Exception, match="broken row"):
        if name == "turnover":
            wh.replace_slices(name, broken, [day])
        else:
            wh.overwrite(name, broken)
    assert wh.count(name) == 1
