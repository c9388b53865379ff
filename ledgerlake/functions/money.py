"""Exact decimal money arithmetic.

Amounts are decimal(23,8) and rates decimal(14,8). Their product is an exact
decimal(38,16); results are rounded half-up back to 8 places only at the end,
so sums never depend on partition order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(23, 8)
RATE = DecimalType(14, 8)



def null_money() -> Column:
    return F.lit(None).cast(MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def round_money(value: Column) -> Column:
    """Round half-up to 8 places and store as money."""
    return F.round(value, 8).cast(MONEY)


def convert_to_rub(amount: Column, rate: Column) -> Column:
    """Amount in roubles: amount times the rate, or times 1 when there is no rate."""
    return round_money(amount.cast(MONEY) * F.coalesce(rate.cast(RATE), F.lit(1).cast(RATE)))


def zero_if_null(value: Column) -> Column:
    return F.coalesce(value.cast(MONEY), zero_money())


def money_sum(value: Column) -> Column:
    """SUM that stays money typed (NULL when every value is NULL)."""
    return F.sum(value).cast(MONEY)


def times(amount: Column, count: Column) -> Column:
    """The exact sum of ``count`` equal amounts."""
    return (amount.cast(MONEY) * count.cast(DecimalType(14, 0))).cast(MONEY)
