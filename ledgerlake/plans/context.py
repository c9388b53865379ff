"""The standard tables and marts of one feed delivery, built lazily and shared.

A ``Ledger`` reads a folder holding the six feeds and exposes the loaded
detail tables and the corrected marts for a business date range. Nothing
is computed until a returned DataFrame is acted on.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import ingest, marts, temporal
from ledgerlake.session import shared_dir
from ledgerlake.sources.feeds import Feeds

# The business range the feeds cover: opening balances are stated on the
# day before RANGE_LO.
RANGE_LO = dt.date(2018, 1, 1)
RANGE_HI = dt.date(2018, 3, 31)
DAY = dt.timedelta(days=1)


class Ledger:
    """Loaded tables and marts of one feed folder.

    With ``share=True`` the version islands and the turnover detail are
    checkpointed to the shared folder the first time they are built, so a
    query that consumes the turnover and the balances (which are derived
    from it) computes the posting shuffles once instead of once per branch,
    and its lineage restarts from the checkpoint after a lost executor.
    """

    def __init__(self, spark: SparkSession, folder: str,
                 lo: dt.date = RANGE_LO, hi: dt.date = RANGE_HI, share: bool = False):
        self.spark = spark
        self.folder = folder
        self.feeds = Feeds(spark, folder)
        self.lo = lo
        self.hi = hi
        self.share = share
        self.known_on: dt.date | None = None
        self._memo: dict = {}

    def as_known_on(self, day: dt.date) -> Ledger:
        """The same ledger as it stood when only the files delivered up to ``day`` had arrived.

        Postings and account versions carry their day of delivery; the other feeds are whole. Both
        ledgers read one consolidation of the posting lines: a key's first file decides its amounts,
        so the earlier state is the keys whose first file had arrived.
        """
        if "consolidated" not in self.__dict__:
            shared_dir(self.spark)
            self.consolidated = self.consolidated.checkpoint()
        earlier = Ledger(self.spark, self.folder, self.lo, self.hi, self.share)
        earlier.known_on, earlier.consolidated = day, self.consolidated
        return earlier

    def _arrived(self, lines: DataFrame) -> DataFrame:
        return lines if self.known_on is None else lines.where(F.col("load_date") <= F.lit(self.known_on))

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.share:
            return df
        shared_dir(self.spark)
        return df.checkpoint(eager=True)

    # detail tables
    @cached_property
    def balances(self) -> DataFrame:
        return ingest.load_balances(self.feeds.opening_balance)

    @cached_property
    def accounts(self) -> DataFrame:
        return ingest.load_accounts(self._arrived(self.feeds.account_version))

    @cached_property
    def accounts_ok(self) -> DataFrame:
        return ingest.ok_accounts(self.accounts)

    @cached_property
    def consolidated(self) -> DataFrame:
        """The posting table with the day on which each key first arrived."""
        return ingest.consolidate_postings(self.feeds.posting)

    @cached_property
    def dealt_postings(self) -> DataFrame:
        """The posting table with the part of its day by which each row was dealt."""
        return self._arrived(self.consolidated).drop("load_date")

    @cached_property
    def postings(self) -> DataFrame:
        return self.dealt_postings.drop(ingest.PART)

    @cached_property
    def rates(self) -> DataFrame:
        return ingest.load_rates(self.feeds.exchange_rate)

    @cached_property
    def currencies(self) -> DataFrame:
        return ingest.load_currencies(self.feeds.currency_version)

    @cached_property
    def ledger(self) -> DataFrame:
        return ingest.load_ledger(self.feeds.ledger_account)

    # rates
    @cached_property
    def rate_closure(self) -> DataFrame:
        return temporal.rate_validity_closure(self.rates)

    def rate_days(self, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
        """Rate per currency and day from ``lo - 1`` to ``hi``, size-checked broadcast."""
        lo = lo or self.lo
        hi = hi or self.hi
        key = ("rate_days", lo, hi)
        if key not in self._memo:
            self._memo[key] = temporal.rate_lookup(self.rates, lo - DAY, hi)
        return self._memo[key]

    def islands(self, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
        lo, hi = lo or self.lo, hi or self.hi
        key = ("islands", lo, hi)
        if key not in self._memo:
            self._memo[key] = self._keep(temporal.account_islands(self.accounts_ok, lo, hi))
        return self._memo[key]

    # marts
    def turnover_detail(self, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
        """Turnover rows with the version they were valued with (island, type, currency)."""
        lo, hi = lo or self.lo, hi or self.hi
        key = ("turnover_detail", lo, hi)
        if key not in self._memo:
            self._memo[key] = self._keep(marts.turnover_detail(
                self.dealt_postings, self.islands(lo, hi), self.rate_days(lo, hi), lo, hi))
        return self._memo[key]

    def turnover(self, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
        return self.turnover_detail(lo, hi).select(*marts.TURNOVER_COLUMNS)

    def balance_detail(self, hi: dt.date | None = None) -> DataFrame:
        """Balance rows plus the account's type on the day."""
        hi = hi or self.hi
        key = ("balance_detail", hi)
        if key not in self._memo:
            islands, rate_days = self.islands(self.lo, hi), self.rate_days(self.lo, hi)
            if self.share:
                rows = marts.balance_detail(self.turnover_detail(self.lo, hi), islands,
                                            self.balances, rate_days, self.lo)
            else:
                seed = self.balances.where(F.col("on_date") == F.lit(self.lo - DAY))
                rows = marts.balances_from_legs(marts.legs_by_part(self.dealt_postings, self.lo, hi),
                                                islands, seed, rate_days, self.lo, attributes=())
            self._memo[key] = rows
        return self._memo[key]

    def mart_rows(self, hi: dt.date | None = None) -> DataFrame:
        """Balance rows and valued turnover rows of [lo, hi] from one plan (``kind`` tells)."""
        hi = hi or self.hi
        seed = self.balances.where(F.col("on_date") == F.lit(self.lo - DAY))
        return marts.balances_from_legs(marts.legs_by_part(self.dealt_postings, self.lo, hi),
                                        self.islands(self.lo, hi), seed,
                                        self.rate_days(self.lo, hi), self.lo, keep_moves=True,
                                        attributes=("currency_code",))

    def balance_mart(self, hi: dt.date | None = None) -> DataFrame:
        hi = hi or self.hi
        if self.share:
            return self.balance_detail(hi).select(*marts.BALANCE_COLUMNS)
        seed = self.balances.where(F.col("on_date") == F.lit(self.lo - DAY))
        rows = marts.balances_from_legs(marts.legs_by_part(self.dealt_postings, self.lo, hi),
                                        self.islands(self.lo, hi), seed,
                                        self.rate_days(self.lo, hi), self.lo, attributes=())
        return rows.select(*marts.BALANCE_COLUMNS)
