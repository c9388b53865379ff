"""CSV deliveries, their line numbers and bad lines, and the reset of a warehouse."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from ledgerlake.plans import pipeline_queries
from ledgerlake.schemas import CURRENCY, LEDGER
from ledgerlake.session import new_run_dir
from ledgerlake.sources import csv
from ledgerlake.sources.feeds import CsvFeeds
from ledgerlake.warehouse.audit import AuditLog
from ledgerlake.warehouse.delivery import load_delivery
from ledgerlake.warehouse.loads import LoadFailed
from ledgerlake.warehouse.store import SCHEMAS, Warehouse

DAY = dt.date(2018, 1, 1)
# A made-up delivery. Account 1 comes again with an empty type, account 3 with a number that is too long.
FILES = {
    "opening_balance.csv": "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\n31.12.2017;1;34;5.5\n31.12.2017;1;34;7\n"
                           "32.12.2017;1;34;9\n;2;34;1\n",
    "account_version.csv": "A;B;C;D;E;F;G\n"
                           "2018-01-01;2018-01-31;1;30102810000000000001;А;34;643\n"
                           "2018-01-01;2018-01-31;1;30102810000000000001;;34;643\n"
                           "2018-01-01;2018-01-31;3;301028100000000000011;П;34;643\n",
    "currency_version.csv": "A;B;C;D;E\n34;2018-01-01;;036;РУБ\n",
    "posting.csv/2018-01-05/a.csv": "OPER_DATE;C;D;CA;DA\n2018-01-04;1;3;10;10\n2018-01-04;1;3;1;\n",
    "posting.csv/2018-01-06/a.csv": "OPER_DATE;C;D;CA;DA\n2018-01-04;1;3;99;99\n;1;3;5;5\n2018-01-05;1;3;2;2\n",
    "exchange_rate.csv": "A;B;C;D;E\n2018-01-01;;47;60.5;036\n2018-01-01;;47;61;036\n2018-01-02;2018-01-01;47;61;036\n",
    "ledger_account.csv": "START_DATE;ledger_account;CHARACTERISTIC;CHAPTER\n2018-01-01;30102;;  А \n2018-01-01;30102;П; Б\n",
}


def _delivery(tmp_path, **changed: str) -> str:
    for name, text in FILES.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(changed.get(name.split(".")[0], text).encode("cp866" if "currency" in name else "utf-8"))
    return str(tmp_path)


def _warehouse(spark) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, "delivery"))


def test_bad_lines_are_set_aside_and_earlier_good_ones_stand(spark, tmp_path):
    wh = _warehouse(spark)
    rows = load_delivery(wh, CsvFeeds(spark, _delivery(tmp_path), DAY), AuditLog(wh)).collect()
    assert [tuple(r) for r in rows] == [
        ("opening_balance", 4, 2, 1, Decimal(7)), ("account_version", 3, 2, 1, None), ("currency_version", 1, 0, 1, None),
        ("posting", 5, 1, 2, Decimal(13)), ("exchange_rate", 3, 1, 1, Decimal("60.5")), ("ledger_account", 2, 0, 1, None)]
    aside = {(r.feed, r.file.split("/")[-2], r.line, *r.rules) for r in wh.read("set_aside_line").collect()}
    folder = tmp_path.name
    assert aside == {
        ("opening_balance", folder, 3, "bad_date"), ("opening_balance", folder, 4, "required"),
        ("account_version", folder, 2, "required"), ("account_version", folder, 3, "too_long"),
        ("posting", "2018-01-06", 2, "required"), ("exchange_rate", folder, 3, "bad_interval")}
    assert wh.read("account").first().char_type == "А"
    assert (wh.read("ledger").first().chapter, wh.read("ledger").first().characteristic) == (" Б", "П")
    assert wh.read("currency").first().currency_code == "036"


def test_strict_delivery_stops_before_the_first_feed_with_a_bad_line(spark, tmp_path):
    wh, good = _warehouse(spark), "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\n31.12.2017;1;34;5.5\n"
    audit = AuditLog(wh)
    with pytest.raises(LoadFailed, match="account_version"):
        load_delivery(wh, CsvFeeds(spark, _delivery(tmp_path, opening_balance=good), DAY), audit, strict=True)
    assert (wh.count("balance"), wh.count("account"), wh.count("set_aside_line")) == (1, 0, 2)
    assert audit.last_stage() == ("load_accounts", True)


def test_line_numbers_go_on_over_splits_and_files(spark, tmp_path):
    for name, lines in (("b", range(700, 1000)), ("a", range(700)), ("c", range(1000, 1003))):
        (tmp_path / f"{name}.csv").write_text("X\n" + "".join(f"{i}\n" for i in lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")
    try:
        scan = csv.read_positional(spark, str(tmp_path), StructType([CURRENCY["currency_rk"]]), places=True)
        rows = csv.number_lines(scan).collect()
        assert scan.rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 1003 and all(r.line_no == r.currency_rk + 1 for r in rows)
    assert all(r.line == r.currency_rk + 1 - {"a": 0, "b": 700, "c": 1000}[r.file[-5]] for r in rows)


@pytest.mark.parametrize("read, schema, header", [
    (csv.read_positional, CURRENCY, "A;B;C;D;E"), (csv.read_cp866, CURRENCY, "A;B;C;D;E"),
    (lambda *a: csv.read_by_header(*a, line_sep=None), LEDGER, "CHAPTER;LEDGER_ACCOUNT;START_DATE")])
def test_a_wrong_number_of_fields_fails_every_scan(spark, tmp_path, read, schema, header):
    path = tmp_path / "feed.csv"
    path.write_text(f"{header}\n{'1;' * header.count(';')}\n1;2\n")
    with pytest.raises(Exception, match="MALFORMED_CSV_RECORD"):
        read(spark, str(path), schema).select(schema.fieldNames()[0]).collect()


def test_reset_empties_used_and_partial_warehouses(spark, data_dir):
    wh, folder = _warehouse(spark), f"{data_dir}/sf0.001"
    pipeline_queries.close_january(wh, folder, f"{wh.root}/export/first")
    tables = list(pipeline_queries.DATABASE_NAMES)
    first, logged = {t: sorted(map(str, wh.read(t).collect())) for t in tables}, wh.count("audit_log")
    wh.reset()
    for name in tables:
        kept = spark.read.schema(SCHEMAS[name]).parquet(wh.path(name))
        assert first[name] and kept.count() == 0 and kept.schema == SCHEMAS[name]
    assert wh.count("audit_log") == logged
    pipeline_queries.close_january(wh, folder, f"{wh.root}/export/second")
    assert {t: sorted(map(str, wh.read(t).collect())) for t in tables} == first
    partial = _warehouse(spark)
    partial.create("posting")
    partial.reset()
    assert all(partial.exists(t) and partial.count(t) == 0 for t in tables)
