"""Feed loads: each returns the keyed table one delivery leaves behind.

These are the computations of the loads; writing them into a warehouse,
with batch validation and an audit trail, is done by
``ledgerlake.warehouse.loads``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.context import Ledger
from ledgerlake.plans.sql_views import (
    ACCOUNTS_CTE,
    BALANCES_CTE,
    LEDGER_CTE,
    POSTINGS_CTE,
    RATES_CTE,
    with_ctes,
)


def load_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Opening balances keyed by (date, account), the last line winning."""
    return Ledger(spark, folder).balances


LOAD_BALANCES_SQL = with_ctes(BALANCES_CTE) + " SELECT * FROM balances"


def load_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Account versions keyed by (start, account) with the first rule each breaks."""
    return Ledger(spark, folder).accounts.select(
        "data_actual_date", "data_actual_end_date", "account_rk", "account_number",
        "char_type", "currency_rk", "currency_code", "status")


LOAD_ACCOUNTS_SQL = with_ctes(ACCOUNTS_CTE) + """
SELECT data_actual_date, data_actual_end_date, account_rk, account_number, char_type,
       currency_rk, currency_code, status FROM accounts"""


def load_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Currency versions keyed by (currency, start), the last line winning."""
    return Ledger(spark, folder).currencies


LOAD_CURRENCIES_SQL = """
SELECT currency_rk, data_actual_date, data_actual_end_date, currency_code, code_iso_char
FROM (SELECT *, row_number() OVER (PARTITION BY currency_rk, data_actual_date
                                   ORDER BY line_no DESC) AS rn FROM currency_version)
WHERE rn = 1"""


def load_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Posting table: repeats within a file summed, keys of earlier files kept."""
    return Ledger(spark, folder).postings


LOAD_POSTINGS_SQL = with_ctes(POSTINGS_CTE) + " SELECT * FROM postings"


def load_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rate versions: exact repeats collapsed, the first line per key kept."""
    return Ledger(spark, folder).rates


LOAD_RATES_SQL = with_ctes(RATES_CTE) + " SELECT * FROM rates"


def load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The chart of accounts widened to its 28-column table."""
    return Ledger(spark, folder).ledger


LOAD_LEDGER_SQL = with_ctes(LEDGER_CTE) + """
SELECT chapter, chapter_name, section_number, section_name, subsection_name,
       ledger1_account, ledger1_account_name, ledger_account, ledger_account_name,
       characteristic, CAST(NULL AS INTEGER) AS is_resident,
       CAST(NULL AS INTEGER) AS is_reserve, CAST(NULL AS INTEGER) AS is_reserved,
       CAST(NULL AS INTEGER) AS is_loan, CAST(NULL AS INTEGER) AS is_reserved_assets,
       CAST(NULL AS INTEGER) AS is_overdue, CAST(NULL AS INTEGER) AS is_interest,
       CAST(NULL AS VARCHAR) AS pair_account, start_date, end_date,
       CAST(NULL AS INTEGER) AS is_rub_only, CAST(NULL AS VARCHAR) AS min_term,
       CAST(NULL AS VARCHAR) AS min_term_measure, CAST(NULL AS VARCHAR) AS max_term,
       CAST(NULL AS VARCHAR) AS max_term_measure,
       CAST(NULL AS VARCHAR) AS ledger_acc_full_name_translit,
       CAST(NULL AS VARCHAR) AS is_revaluation, CAST(NULL AS VARCHAR) AS is_correct
FROM ledger_rows"""
