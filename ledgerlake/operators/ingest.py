"""Key resolution and conformance of the raw feeds into keyed detail tables.

Each loader returns the rows its table holds after loading one delivery:

* balances, accounts, currencies: the last line per key wins, NULLs included;
* postings: amounts of one file are summed per key, and the first file that
  carried a key wins over later ones;
* rates: exact repeats collapse and the first line per key wins;
* ledger: the 12-column feed is widened to the 28-column table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.codes import ASSET, LIABILITY
from ledgerlake.functions.dates import parse_feed_date
from ledgerlake.functions.money import MONEY
from ledgerlake.schemas import KEYS, LEDGER

POSTING_KEY = list(KEYS["posting"])
# Each day's postings are dealt into this many parts, by credit account.
PARTS_PER_DAY = 4

# Account statuses, in the order the rules are checked.
ACCOUNT_RULES = ("null_field", "bad_interval", "bad_number", "bad_type", "bad_code", "overlap")


def last_line_per_key(df: DataFrame, key: list[str], order: str = "line_no",
                      latest: bool = True) -> DataFrame:
    """Keep one line per key: the largest (or smallest) ``order`` value wins."""
    ordering = F.col(order).desc() if latest else F.col(order).asc()
    w = Window.partitionBy(*key).orderBy(ordering)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


# -- balances -----------------------------------------------------------------

def parse_balances(feed: DataFrame) -> DataFrame:
    """Feed lines with their parsed date; ``on_date`` NULL marks a rejected line."""
    return feed.select(parse_feed_date(F.col("on_date")).alias("on_date"),
                       F.col("on_date").alias("on_date_text"), "account_rk", "currency_rk",
                       "balance_out", "line_no")


def rejected_balances(feed: DataFrame) -> DataFrame:
    """Balance lines whose date is empty, malformed or impossible."""
    return (parse_balances(feed).where(F.col("on_date").isNull())
            .select("line_no", F.col("on_date_text").alias("on_date"), "account_rk"))


def load_balances(feed: DataFrame) -> DataFrame:
    """One row per (date, account): the line with the largest line_no wins."""
    parsed = parse_balances(feed).where(F.col("on_date").isNotNull())
    return (last_line_per_key(parsed, ["on_date", "account_rk"])
            .select("on_date", "account_rk", "currency_rk", "balance_out"))


# -- accounts -----------------------------------------------------------------

def _row_rule() -> F.Column:
    start, end = F.col("data_actual_date"), F.col("data_actual_end_date")
    return (F.when(end.isNull() | F.col("currency_code").isNull(), F.lit("null_field"))
            .when(end < start, F.lit("bad_interval"))
            .when(~F.coalesce(F.col("account_number").rlike(r"\A[0-9]{20}\z"), F.lit(False)),
                  F.lit("bad_number"))
            .when(~F.coalesce(F.col("char_type").isin(ASSET, LIABILITY), F.lit(False)),
                  F.lit("bad_type"))
            .when(~F.col("currency_code").rlike(r"\A[0-9]{3}\z"), F.lit("bad_code")))


def load_accounts(feed: DataFrame) -> DataFrame:
    """Account versions keyed by (data_actual_date, account_rk) with a status.

    The last line per key wins (repeats of a key are cut to one per task
    before the shuffle). ``status`` is the first broken rule, checked in the
    order of ``ACCOUNT_RULES``, else ``'ok'``. Overlaps are searched among
    the versions of one account that pass the row rules, in one window per
    account over its keyed versions; both members of an overlapping pair
    are flagged.
    """
    winners = last_line_per_key(feed, ["data_actual_date", "account_rk"])
    ruled = winners.withColumn("_rule", _row_rule())
    candidate = F.col("_rule").isNull()
    ordered = Window.partitionBy("account_rk").orderBy("data_actual_date")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    after = ordered.rowsBetween(1, Window.unboundedFollowing)
    prev_end = F.max(F.when(candidate, F.col("data_actual_end_date"))).over(before)
    next_start = F.min(F.when(candidate, F.col("data_actual_date"))).over(after)
    overlaps = candidate & (F.coalesce(prev_end >= F.col("data_actual_date"), F.lit(False))
                            | F.coalesce(next_start <= F.col("data_actual_end_date"), F.lit(False)))
    return ruled.select(
        "data_actual_date", "data_actual_end_date", "account_rk", "account_number",
        "char_type", "currency_rk", "currency_code",
        F.coalesce(F.col("_rule"), F.when(overlaps, F.lit("overlap")), F.lit("ok")).alias("status"),
        "load_date", "line_no")


def ok_accounts(accounts: DataFrame) -> DataFrame:
    """Versions that pass every table rule; they never overlap per account."""
    return accounts.where(F.col("status") == "ok")


# -- currencies ---------------------------------------------------------------

def load_currencies(feed: DataFrame) -> DataFrame:
    return (last_line_per_key(feed, ["currency_rk", "data_actual_date"])
            .select("currency_rk", "data_actual_date", "data_actual_end_date",
                    "currency_code", "code_iso_char"))


# -- postings -----------------------------------------------------------------

PART = "_part"
PART_KEY = ["oper_date", PART, "credit_account_rk", "debet_account_rk"]


def _by_part_of_day(feed: DataFrame) -> DataFrame:
    """Lines shuffled so that a task holds whole parts of days: what is keyed by ``PART_KEY``, and the
    writing of day partitions, then needs no other shuffle."""
    part = F.pmod(F.hash("credit_account_rk"), F.lit(PARTS_PER_DAY))
    return feed.withColumn(PART, part).repartition("oper_date", PART)


def sums_per_file(feed: DataFrame) -> DataFrame:
    """Lines of one file (load_date) added per key; NULL only when all are NULL.

    Sums of parts of a file can be added again in the same way.
    """
    return (_by_part_of_day(feed).groupBy(*PART_KEY, "load_date")
            .agg(F.sum("credit_amount").cast(MONEY).alias("credit_amount"),
                 F.sum("debet_amount").cast(MONEY).alias("debet_amount")).drop(PART))


def consolidate_postings(feed: DataFrame) -> DataFrame:
    """Posting table after applying every file (load_date) in order.

    Lines of one file are added per key (NULL only when all are NULL); a key
    stored by an earlier file is never replaced. Lines are shuffled and sorted
    once: a key's sum up to its first line's file is the sum of that file alone.
    ``PART`` tells by which part of its day a row was dealt.
    """
    in_order = Window.partitionBy(*PART_KEY).orderBy("load_date")
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (_by_part_of_day(feed)
            .select(*PART_KEY, *[F.sum(c).over(so_far).cast(MONEY).alias(c) for c in ("credit_amount", "debet_amount")],
                    "load_date", F.row_number().over(in_order).alias("_pick"))
            .where("_pick = 1").select(*POSTING_KEY, "credit_amount", "debet_amount", "load_date", PART))


def load_postings(feed: DataFrame) -> DataFrame:
    return consolidate_postings(feed).select(*POSTING_KEY, "credit_amount", "debet_amount")


def absent_postings(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Loaded postings of ``feed`` whose key is not ``stored`` yet.

    Stored keys join the lines as if they came with a file before all others.
    """
    before_all = F.lit("0001-01-01").cast("date")
    lines = feed.unionByName(stored.select(*POSTING_KEY, before_all.alias("load_date")), allowMissingColumns=True)
    return (consolidate_postings(lines).where(F.col("load_date") > before_all)
            .select(*POSTING_KEY, "credit_amount", "debet_amount"))


# -- rates --------------------------------------------------------------------

def load_rates(feed: DataFrame) -> DataFrame:
    """Exact repeats count once; among different lines of a key the first wins."""
    return (last_line_per_key(feed, ["data_actual_date", "currency_rk"], latest=False)
            .select("data_actual_date", "data_actual_end_date", "currency_rk",
                    "reduced_cource", "code_iso_num"))


# -- ledger -------------------------------------------------------------------

def conform_columns(df: DataFrame, schema) -> DataFrame:
    """Bind columns by name to a table schema: missing ones become typed NULLs."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in schema.fields])


def load_ledger(feed: DataFrame) -> DataFrame:
    """Chart of accounts widened to 28 columns, one row per (ledger_account, start_date).

    The key's last line in the feed wins: the largest ``line_no``, or the last row of a feed that
    comes as one file without line numbers.
    """
    if "line_no" not in feed.columns:
        feed = feed.withColumn("line_no", F.monotonically_increasing_id())
    return conform_columns(last_line_per_key(feed, ["ledger_account", "start_date"]), LEDGER)
