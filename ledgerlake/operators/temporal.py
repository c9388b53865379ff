"""Validity intervals: effective rate versions, day spines and version islands.

Point-in-time lookups over long ranges become equi-joins on
``(key, on_date)`` against a day spine, instead of range joins that
concentrate every row of one currency in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.joins import broadcast_if_small


def rate_validity_closure(rates: DataFrame) -> DataFrame:
    """Effective rate versions per currency, never overlapping.

    The effective end is the day before the next version's start, or the
    stated end when that is earlier (leaving a gap), or the stated end when
    there is no next version (NULL stays open).
    """
    w = Window.partitionBy("currency_rk").orderBy("data_actual_date")
    next_start = F.lead("data_actual_date").over(w)
    cut = F.date_sub(next_start, 1)
    valid_to = F.when(next_start.isNull(), F.col("data_actual_end_date")).otherwise(
        F.least(F.col("data_actual_end_date"), cut))
    return rates.select("currency_rk", F.col("data_actual_date").alias("valid_from"),
                        valid_to.alias("valid_to"), "reduced_cource")


def _expand_days(df: DataFrame, start: str, end: str, lo: dt.date, hi: dt.date,
                 open_end: bool = True) -> DataFrame:
    """Explode [start, end] clipped to [lo, hi] into one row per day (``on_date``)."""
    lo_c, hi_c = F.lit(lo), F.lit(hi)
    stop = F.coalesce(F.col(end), hi_c) if open_end else F.col(end)
    first = F.greatest(F.col(start), lo_c)
    last = F.least(stop, hi_c)
    return (df.where(first <= last)
            .withColumn("on_date", F.explode(F.sequence(first, last))))


def rate_daily_spine(closure: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """One rate per currency and calendar day in [lo, hi] where a version is valid."""
    return (_expand_days(closure, "valid_from", "valid_to", lo, hi)
            .select("currency_rk", "on_date", "reduced_cource"))


def rate_lookup(rates: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Rate per (currency_rk, on_date) for the corrected marts, broadcast when small.

    Its size is currencies x days, independent of the posting volume; the
    row count is checked before broadcasting and a shuffle join is used
    beyond the limit.
    """
    return broadcast_if_small(rate_daily_spine(rate_validity_closure(rates), lo, hi))


def rates_as_written(rates: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Rate rows per (currency_rk, on_date) under a BETWEEN with both ends stated.

    A NULL end never matches, and overlapping versions give several rows for
    one day, each producing its own copy of whatever joins to it.
    """
    stated = rates.where(F.col("data_actual_end_date").isNotNull())
    return (_expand_days(stated, "data_actual_date", "data_actual_end_date", lo, hi,
                         open_end=False)
            .select("currency_rk", "on_date", "reduced_cource"))


def account_islands(accounts: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Non-overlapping account versions clipped to [lo, hi], each with its island.

    An island is a maximal run of consecutive days covered by an account's
    versions; ``island`` is its first day. Balances roll forward within an
    island and restart from zero after a gap.
    """
    lo_c, hi_c = F.lit(lo), F.lit(hi)
    clipped = (accounts.where(F.col("account_rk").isNotNull())
               .withColumn("valid_from", F.greatest(F.col("data_actual_date"), lo_c))
               .withColumn("valid_to", F.least(F.col("data_actual_end_date"), hi_c))
               .where(F.col("valid_from") <= F.col("valid_to")))
    w = Window.partitionBy("account_rk").orderBy("valid_from")
    prev_to = F.lag("valid_to").over(w)
    starts = prev_to.isNull() | (F.col("valid_from") > F.date_add(prev_to, 1))
    island = F.max(F.when(starts, F.col("valid_from"))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return clipped.withColumn("island", island)


def account_day_spine(accounts: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """One row per (on_date, account_rk) inside a version, clipped to [lo, hi]."""
    return (_expand_days(accounts, "data_actual_date", "data_actual_end_date", lo, hi,
                         open_end=False)
            .select("on_date", "account_rk", "char_type", "currency_rk", "currency_code"))
