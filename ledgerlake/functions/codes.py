"""Account codes: asset/liability types, currency class and ledger prefix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Account characteristic codes: Cyrillic capital A (asset, debits increase it)
# and Cyrillic capital Pe (liability, credits increase it).
ASSET = "А"
LIABILITY = "П"

# Currency codes booked as roubles: the current and the pre-1998 code.
ROUBLE_CODES = ("810", "643")


def sign_of(char_type: Column) -> Column:
    """+1 for assets, -1 for liabilities, NULL for anything else."""
    return F.when(char_type == ASSET, F.lit(1)).when(char_type == LIABILITY, F.lit(-1))


def is_rouble(currency_code: Column) -> Column:
    return currency_code.isin(*ROUBLE_CODES)


def ledger_prefix(account_number: Column) -> Column:
    """The five-digit ledger account an account number starts with, as text."""
    return F.substring(account_number, 1, 5)
