"""Point-in-time rate lookups for individual posting lines.

Lines are first reduced to their distinct (day, account) pairs, which
collapses a hot account to one row per day before any join; the pairs get
the rate of the account's ok version valid that day, and lines join back
on the equi-key (day, account), which spreads a hot account over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import RATE
from ledgerlake.operators.joins import broadcast_if_small


def account_day_rates(lines: DataFrame, accounts_ok: DataFrame, closure: DataFrame) -> DataFrame:
    """Per (oper_date, account_rk) named by a line: the rate of the ok version valid that day, or 1.

    ``valid`` tells whether there is such a version.
    """
    pairs = (lines.select("oper_date", F.explode(F.array("credit_account_rk", "debet_account_rk"))
                          .alias("account_rk"))
             .distinct())
    versions = accounts_ok.select(F.col("account_rk").alias("_acc"), "data_actual_date",
                                  "data_actual_end_date", "currency_rk")
    valued = pairs.join(versions, (pairs["account_rk"] == versions["_acc"])
                        & pairs["oper_date"].between(versions["data_actual_date"],
                                                     versions["data_actual_end_date"]), "left")
    rates = broadcast_if_small(closure.select(F.col("currency_rk").alias("_cur"), "valid_from",
                                              "valid_to", "reduced_cource"))
    dated = valued.join(rates, (valued["currency_rk"] == rates["_cur"])
                        & (valued["oper_date"] >= rates["valid_from"])
                        & (rates["valid_to"].isNull()
                           | (valued["oper_date"] <= rates["valid_to"])), "left")
    return dated.select("oper_date", "account_rk",
                        F.coalesce(F.col("reduced_cource"), F.lit(1).cast(RATE)).alias("rate"),
                        F.col("_acc").isNotNull().alias("valid"))


def with_side_rates(lines: DataFrame, rates: DataFrame, how: str = "left") -> DataFrame:
    """Add ``credit_rate`` and ``debet_rate`` to each line; an inner join drops lines without both."""
    credit = rates.select("oper_date", F.col("account_rk").alias("credit_account_rk"),
                          F.col("rate").alias("credit_rate"))
    debit = rates.select("oper_date", F.col("account_rk").alias("debet_account_rk"),
                         F.col("rate").alias("debet_rate"))
    return (lines.join(credit, ["oper_date", "credit_account_rk"], how)
            .join(debit, ["oper_date", "debet_account_rk"], how))


def possibly_large(lines: DataFrame, closure: DataFrame, threshold: int) -> DataFrame:
    """Lines that could reach ``threshold`` roubles if both sides had the highest of all rates.

    This leaves few lines to look up and drops none that is large at its own rates.
    """
    highest = closure.agg(F.greatest(F.max(F.abs("reduced_cource")), F.lit(1).cast(RATE))).scalar()
    return lines.where(F.greatest(F.abs("credit_amount"), F.abs("debet_amount")) * highest >= threshold)


def large_lines(lines: DataFrame, rates: DataFrame, threshold: int) -> DataFrame:
    """Lines whose larger side, in absolute roubles, reaches ``threshold``."""
    valued = with_side_rates(lines, rates)
    rub = F.greatest(F.abs(F.col("credit_amount") * F.col("credit_rate")),
                     F.abs(F.col("debet_amount") * F.col("debet_rate")))
    return (valued.withColumn("rub", rub).where(F.col("rub") >= threshold)
            .withColumn("rub", F.round("rub", 2).cast("decimal(38,2)"))
            .select("oper_date", "credit_account_rk", "debet_account_rk", "credit_amount",
                    "debet_amount", "load_date", "rub"))
