"""Schemas of the raw feeds and of the warehouse tables, with their keys."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerlake.functions.money import MONEY, RATE


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


# Raw feeds as delivered: each line carries its feed position (line_no) or
# the day of the file that delivered it (load_date).
FEEDS: dict[str, StructType] = {
    "posting": _schema(
        ("oper_date", DateType()), ("credit_account_rk", LongType()),
        ("debet_account_rk", LongType()), ("credit_amount", MONEY),
        ("debet_amount", MONEY), ("load_date", DateType())),
    "account_version": _schema(
        ("data_actual_date", DateType()), ("data_actual_end_date", DateType()),
        ("account_rk", LongType()), ("account_number", StringType()),
        ("char_type", StringType()), ("currency_rk", LongType()),
        ("currency_code", StringType()), ("load_date", DateType()), ("line_no", LongType())),
    "opening_balance": _schema(
        ("on_date", StringType()), ("account_rk", LongType()), ("currency_rk", LongType()),
        ("balance_out", MONEY), ("line_no", LongType())),
    "exchange_rate": _schema(
        ("data_actual_date", DateType()), ("data_actual_end_date", DateType()),
        ("currency_rk", LongType()), ("reduced_cource", RATE),
        ("code_iso_num", StringType()), ("line_no", LongType())),
    "currency_version": _schema(
        ("currency_rk", LongType()), ("data_actual_date", DateType()),
        ("data_actual_end_date", DateType()), ("currency_code", StringType()),
        ("code_iso_char", StringType()), ("line_no", LongType())),
    "ledger_account": _schema(
        ("chapter", StringType()), ("chapter_name", StringType()),
        ("section_number", IntegerType()), ("section_name", StringType()),
        ("subsection_name", StringType()), ("ledger1_account", IntegerType()),
        ("ledger1_account_name", StringType()), ("ledger_account", IntegerType()),
        ("ledger_account_name", StringType()), ("characteristic", StringType()),
        ("start_date", DateType()), ("end_date", DateType())),
}

# Detail tables of the warehouse.
BALANCE = _schema(("on_date", DateType()), ("account_rk", LongType()),
                  ("currency_rk", LongType()), ("balance_out", MONEY))
ACCOUNT = _schema(("data_actual_date", DateType()), ("data_actual_end_date", DateType()),
                  ("account_rk", LongType()), ("account_number", StringType()),
                  ("char_type", StringType()), ("currency_rk", LongType()),
                  ("currency_code", StringType()))
CURRENCY = _schema(("currency_rk", LongType()), ("data_actual_date", DateType()),
                   ("data_actual_end_date", DateType()), ("currency_code", StringType()),
                   ("code_iso_char", StringType()))
POSTING = _schema(("oper_date", DateType()), ("credit_account_rk", LongType()),
                  ("debet_account_rk", LongType()), ("credit_amount", MONEY),
                  ("debet_amount", MONEY))
RATE_TABLE = _schema(("data_actual_date", DateType()), ("data_actual_end_date", DateType()),
                     ("currency_rk", LongType()), ("reduced_cource", RATE),
                     ("code_iso_num", StringType()))
LEDGER = _schema(
    ("chapter", StringType()), ("chapter_name", StringType()),
    ("section_number", IntegerType()), ("section_name", StringType()),
    ("subsection_name", StringType()), ("ledger1_account", IntegerType()),
    ("ledger1_account_name", StringType()), ("ledger_account", IntegerType()),
    ("ledger_account_name", StringType()), ("characteristic", StringType()),
    ("is_resident", IntegerType()), ("is_reserve", IntegerType()),
    ("is_reserved", IntegerType()), ("is_loan", IntegerType()),
    ("is_reserved_assets", IntegerType()), ("is_overdue", IntegerType()),
    ("is_interest", IntegerType()), ("pair_account", StringType()),
    ("start_date", DateType()), ("end_date", DateType()),
    ("is_rub_only", IntegerType()), ("min_term", StringType()),
    ("min_term_measure", StringType()), ("max_term", StringType()),
    ("max_term_measure", StringType()), ("ledger_acc_full_name_translit", StringType()),
    ("is_revaluation", StringType()), ("is_correct", StringType()))

# Marts.
TURNOVER = _schema(("on_date", DateType()), ("account_rk", LongType()),
                   ("credit_amount", MONEY), ("credit_amount_rub", MONEY),
                   ("debet_amount", MONEY), ("debet_amount_rub", MONEY))
BALANCE_MART = _schema(("on_date", DateType()), ("account_rk", LongType()),
                       ("currency_rk", LongType()), ("balance_out", MONEY),
                       ("balance_out_rub", MONEY))

F101_MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
F101_PARTS = ("rub", "val", "total")
F101_COLUMNS = (
    ["from_date", "to_date", "chapter", "ledger_account", "characteristic"]
    + [name for m in F101_MEASURES for p in F101_PARTS for name in (f"{m}_{p}", f"r_{m}_{p}")])
FORM101 = StructType(
    [StructField("from_date", DateType()), StructField("to_date", DateType()),
     StructField("chapter", StringType()), StructField("ledger_account", StringType()),
     StructField("characteristic", StringType())]
    + [StructField(name, MONEY) for name in F101_COLUMNS[5:]])

AUDIT_LOG = StructType([
    StructField("run_id", StringType(), False), StructField("seq", IntegerType(), False),
    StructField("log_data", StringType(), False),
    StructField("log_time", TimestampNTZType(), False)])

# Feed lines that a load set aside.
REJECTED_LINE = StructType([
    StructField("run_id", StringType(), False), StructField("load_name", StringType(), False),
    StructField("line_no", LongType(), False)])

# Lines of a CSV delivery that break table rules, with their place in the file they came in.
SET_ASIDE_LINE = StructType([
    StructField("run_id", StringType(), False), StructField("feed", StringType(), False),
    StructField("file", StringType(), False), StructField("line", LongType(), False),
    StructField("rules", ArrayType(StringType()), False)])

KEYS: dict[str, tuple[str, ...]] = {
    "balance": ("on_date", "account_rk"),
    "account": ("data_actual_date", "account_rk"),
    "currency": ("currency_rk", "data_actual_date"),
    "posting": ("oper_date", "credit_account_rk", "debet_account_rk"),
    "rate": ("data_actual_date", "currency_rk"),
    "ledger": ("ledger_account", "start_date"),
}

TABLES: dict[str, StructType] = {
    "balance": BALANCE, "account": ACCOUNT, "currency": CURRENCY,
    "posting": POSTING, "rate": RATE_TABLE, "ledger": LEDGER,
    "turnover": TURNOVER, "balance_mart": BALANCE_MART, "form101": FORM101,
}
