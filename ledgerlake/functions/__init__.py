"""Column expressions shared by the marts: money arithmetic, dates and codes."""

from ledgerlake.functions.codes import (
    ASSET,
    LIABILITY,
    ROUBLE_CODES,
    is_rouble,
    ledger_prefix,
    sign_of,
)
from ledgerlake.functions.dates import (
    month_bounds,
    parse_feed_date,
    reporting_period,
)
from ledgerlake.functions.money import (
    MONEY,
    RATE,
    convert_to_rub,
    money_sum,
    round_money,
    zero_if_null,
)

__all__ = [
    "ASSET", "LIABILITY", "ROUBLE_CODES", "is_rouble", "ledger_prefix", "sign_of",
    "month_bounds", "parse_feed_date", "reporting_period",
    "MONEY", "RATE", "convert_to_rub", "money_sum", "round_money", "zero_if_null",
]
