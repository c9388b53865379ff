"""Data-quality checks over feeds and loaded tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.functions.codes import ASSET, LIABILITY
from ledgerlake.functions.dates import parse_feed_date
from ledgerlake.schemas import FEEDS

# Required (NOT NULL) columns of each feed.
REQUIRED = {
    "posting": ("oper_date", "credit_account_rk", "debet_account_rk"),
    "account_version": ("data_actual_date", "data_actual_end_date", "account_rk",
                        "account_number", "char_type", "currency_rk", "currency_code"),
    "opening_balance": ("on_date", "account_rk"),
    "exchange_rate": ("data_actual_date", "currency_rk"),
    "currency_version": ("currency_rk", "data_actual_date"),
    "ledger_account": ("ledger_account", "start_date"),
}

# Interval columns (start, end) checked for an end before the start.
INTERVALS = {
    "account_version": ("data_actual_date", "data_actual_end_date"),
    "exchange_rate": ("data_actual_date", "data_actual_end_date"),
    "currency_version": ("data_actual_date", "data_actual_end_date"),
    "ledger_account": ("start_date", "end_date"),
}


def _not_a_type(c: Column) -> Column:
    """Whether a value isn't an account type; a missing one is the business of ``REQUIRED``."""
    return ~c.isin(ASSET, LIABILITY)


def broken_rules(name: str, empty_is_null: bool = False) -> Column:
    """The rules that a line of the feed breaks, as an array; an empty one for a good line.

    ``empty_is_null``: an empty text counts as missing, as in CSV files.
    """
    texts = {f.name for f in FEEDS[name].fields if isinstance(f.dataType, StringType)}
    value = lambda c: F.nullif(F.col(c), F.lit("")) if empty_is_null and c in texts else F.col(c)
    missing = F.lit(False)
    for column in REQUIRED[name]:
        missing |= value(column).isNull()
    checks: list[tuple[str, Column]] = [("required", missing)]
    if name == "opening_balance":
        checks.append(("bad_date", value("on_date").isNotNull() & parse_feed_date(F.col("on_date")).isNull()))
    if name == "account_version":
        checks.append(("too_long", F.length("account_number") > 20))
        checks.append(("bad_type", _not_a_type(value("char_type"))))
    if name == "ledger_account":
        checks.append(("bad_type", _not_a_type(value("characteristic"))))
    if name in INTERVALS:
        start, end = INTERVALS[name]
        checks.append(("bad_interval", F.col(end) < F.col(start)))
    return F.filter(F.array(*[F.when(test, F.lit(rule)) for rule, test in checks]), lambda x: x.isNotNull())


def feed_rules(name: str, feed: DataFrame, line: Column) -> DataFrame:
    """(feed, line, rule) for every rule a feed's lines break."""
    return (feed.select(F.lit(name).alias("feed"), line.cast("bigint").alias("line"),
                        F.explode(broken_rules(name)).alias("rule"))
            .distinct())


def binned_overlaps(versions: DataFrame, key: str, start: str, end: str,
                    horizon: dt.date) -> DataFrame:
    """Pairs of versions of one key whose intervals share a day.

    Open ends count up to ``horizon``. Each version is binned into the months
    it covers and matched only with versions starting in those months, so
    the self-join compares neighbours instead of every pair of a key.
    """
    stop = F.coalesce(F.col(end), F.lit(horizon))
    spans = versions.select(F.col(key).alias("entity_rk"), F.col(start).alias("first_start"),
                            stop.alias("first_end"))
    covering = spans.withColumn("bin", F.explode(F.sequence(
        F.trunc("first_start", "month"), F.trunc(F.greatest("first_start", "first_end"), "month"),
        F.expr("INTERVAL 1 MONTH"))))
    starting = spans.select("entity_rk", F.col("first_start").alias("second_start"),
                            F.col("first_end").alias("second_end"),
                            F.trunc("first_start", "month").alias("bin"))
    pairs = covering.join(starting, ["entity_rk", "bin"]).where(
        (F.col("second_start") > F.col("first_start"))
        & (F.col("second_start") <= F.col("first_end")))
    days = F.datediff(F.least("first_end", "second_end"), F.col("second_start")) + 1
    return pairs.select("entity_rk", "first_start", "second_start", days.cast("int")
                        .alias("overlap_days"))


def validity_gaps(versions: DataFrame) -> DataFrame:
    """Gaps between consecutive non-overlapping versions of each account."""
    w = Window.partitionBy("account_rk").orderBy("data_actual_date")
    nxt = F.lead("data_actual_date").over(w)
    return (versions.withColumn("_next", nxt)
            .where(F.col("_next") > F.date_add("data_actual_end_date", 1))
            .select("account_rk", F.date_add("data_actual_end_date", 1).alias("gap_start"),
                    F.date_sub("_next", 1).alias("gap_end"),
                    F.datediff("_next", "data_actual_end_date").cast("int").alias("days"))
            .withColumn("days", (F.col("days") - 1).cast("int")))


def posting_duplicates(lines: DataFrame, key: list[str]) -> DataFrame:
    """Keys with more than one line: counts of lines, files and exact repeats.

    Exact repeats collapse map-side in the first aggregation, so a key
    repeated many times never reaches one task as raw lines; the file and
    key levels aggregate those counts.
    """
    exact = (lines.groupBy(*key, "load_date", "credit_amount", "debet_amount")
             .agg(F.count(F.lit(1)).alias("copies")))
    files = exact.groupBy(*key, "load_date").agg(F.sum("copies").alias("lines"),
                                                 F.count(F.lit(1)).alias("distinct_lines"))
    return (files.groupBy(*key)
            .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("files"),
                 F.sum("distinct_lines").alias("distinct_lines"),
                 F.min("load_date").alias("first_load"),
                 F.min_by("lines", "load_date").alias("first_lines"))
            .where(F.col("lines") > 1)
            .select(*key, "lines", "files",
                    (F.col("lines") - F.col("distinct_lines")).alias("exact_repeats"),
                    "first_load",
                    (F.col("lines") - F.col("first_lines")).alias("ignored_lines")))
