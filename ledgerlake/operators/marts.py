"""Daily turnover and balance marts.

Corrected semantics (the default):

* each posting gives a credit leg on its credit account and a debit leg on its
  debit account; a leg counts when its account has an ok version valid that
  day, and is converted at that version's currency rate (1 when none);
* a balance rolls forward from the previous day's balance, or from zero after
  a gap in validity, and is revalued daily at that day's rate.

Legs are summed per (day, account) before any account join, so a hot
correspondent account collapses to a few rows per day before they are shuffled,
and the range join only sees account-days. The day-by-day
balance loop becomes one running-sum window per validity island over the days
on which something changes; the days between are filled in last.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.codes import sign_of
from ledgerlake.functions.money import (
    MONEY,
    RATE,
    convert_to_rub,
    null_money,
    round_money,
    zero_if_null,
)
from ledgerlake.operators.ingest import PART
from ledgerlake.operators.joins import broadcast_if_small, ship_by_value
from ledgerlake.operators.temporal import account_islands

DAY = dt.timedelta(days=1)


def posting_legs(postings: DataFrame) -> DataFrame:
    """Every posting line as two rows: its credit leg and its debit leg."""
    legs = F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.lit("credit").alias("side"),
                 F.col("credit_amount").alias("amount")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.lit("debit").alias("side"),
                 F.col("debet_amount").alias("amount")))
    return postings.select("oper_date", "load_date", F.inline(legs))


def _sum_legs(legs: DataFrame, *key: str) -> DataFrame:
    return legs.groupBy(*key).agg(F.sum("credit_amount").cast(MONEY).alias("credit_amount"),
                                  F.sum("debet_amount").cast(MONEY).alias("debet_amount"))


def legs_by_part(postings: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Sums of credit legs and of debit legs, a few rows per (on_date, account_rk).

    Consolidated postings lie together by part of a day, so each part is summed where it lies,
    without a shuffle. Postings are scanned once; both legs come out of one ``inline``.
    """
    legs = F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"),
                 F.col("credit_amount"), null_money().alias("debet_amount")),
        F.struct(F.col("debet_account_rk").alias("account_rk"),
                 null_money().alias("credit_amount"), F.col("debet_amount")))
    part = [PART] if PART in postings.columns else []
    return _sum_legs(postings.where(F.col("oper_date").between(F.lit(lo), F.lit(hi)))
                     .select(F.col("oper_date").alias("on_date"), *part, F.inline(legs)),
                     "on_date", *part, "account_rk").drop(*part)


def daily_legs(postings: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Per (on_date, account_rk): sum of credit legs and sum of debit legs."""
    legs = legs_by_part(postings, lo, hi)
    if PART not in postings.columns:
        return legs
    # Dealt by account alone, the sums can meet the account's versions without another shuffle.
    return _sum_legs(legs.repartition("account_rk"), "on_date", "account_rk")


def _with_rate(df: DataFrame, rate_days: DataFrame) -> DataFrame:
    return df.join(rate_days, ["currency_rk", "on_date"], "left")


def turnover_detail(postings: DataFrame, islands: DataFrame, rate_days: DataFrame,
                    lo: dt.date, hi: dt.date) -> DataFrame:
    """Turnover rows with the version attributes they were valued with.

    ``islands`` are ok account versions clipped to the range
    (``account_islands``); ``rate_days`` is the rate per currency and day.
    """
    daily = daily_legs(postings, lo, hi)
    versions = islands.select(
        F.col("account_rk").alias("_acc"), "valid_from", "valid_to", "island",
        "char_type", "currency_rk", "currency_code", "account_number")
    valid = daily.join(
        versions, (daily["account_rk"] == versions["_acc"])
        & daily["on_date"].between(versions["valid_from"], versions["valid_to"]))
    return (_with_rate(valid, rate_days)
            .select("on_date", "account_rk", "credit_amount",
                    convert_to_rub(F.col("credit_amount"), F.col("reduced_cource"))
                    .alias("credit_amount_rub"),
                    "debet_amount",
                    convert_to_rub(F.col("debet_amount"), F.col("reduced_cource"))
                    .alias("debet_amount_rub"),
                    "island", "char_type", "currency_rk", "currency_code", "account_number"))


TURNOVER_COLUMNS = ["on_date", "account_rk", "credit_amount", "credit_amount_rub",
                    "debet_amount", "debet_amount_rub"]
BALANCE_COLUMNS = ["on_date", "account_rk", "currency_rk", "balance_out", "balance_out_rub"]


def turnover(postings: DataFrame, accounts_ok: DataFrame, rate_days: DataFrame,
             lo: dt.date, hi: dt.date) -> DataFrame:
    """Daily turnover mart over [lo, hi]; idle account-days have no row."""
    islands = account_islands(accounts_ok, lo, hi)
    return turnover_detail(postings, islands, rate_days, lo, hi).select(*TURNOVER_COLUMNS)


def balance_seed(balances: DataFrame, rate_days: DataFrame, lo: dt.date) -> DataFrame:
    """Opening balances dated ``lo - 1`` as mart rows, converted at their own currency."""
    seed_day = lo - DAY
    seed = balances.where(F.col("on_date") == F.lit(seed_day))
    return (_with_rate(seed, rate_days)
            .select("on_date", "account_rk", "currency_rk", "balance_out",
                    convert_to_rub(F.col("balance_out"), F.col("reduced_cource"))
                    .alias("balance_out_rub")))


def revalue(balances: DataFrame, rate_days: DataFrame) -> DataFrame:
    """Add ``balance_out_rub``: the balance at that day's rate of its currency.

    Columns beyond the mart's own are kept after the five mart columns.
    """
    extra = [c for c in balances.columns if c not in BALANCE_COLUMNS]
    return (_with_rate(balances, rate_days)
            .select(*BALANCE_COLUMNS[:4],
                    convert_to_rub(F.col("balance_out"), F.col("reduced_cource"))
                    .alias("balance_out_rub"), *extra))


def balance_detail(detail: DataFrame, islands: DataFrame, loaded_balances: DataFrame,
                   rate_days: DataFrame, lo: dt.date) -> DataFrame:
    """Balance rows with the account's type on each day (NULL on seed rows)."""
    seed = loaded_balances.where(F.col("on_date") == F.lit(lo - DAY))
    return balances_from_legs(detail, islands, seed, rate_days, lo, attributes=())


def balances(postings: DataFrame, accounts_ok: DataFrame, loaded_balances: DataFrame,
             rate_days: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Balance mart over [lo, hi] plus the seed day ``lo - 1``."""
    islands = account_islands(accounts_ok, lo, hi)
    detail = turnover_detail(postings, islands, rate_days, lo, hi)
    return balance_detail(detail, islands, loaded_balances, rate_days, lo).select(
        *BALANCE_COLUMNS)


def balance_day(previous: DataFrame, day_turnover: DataFrame, accounts_ok: DataFrame,
                rate_days: DataFrame, day: dt.date) -> DataFrame:
    """Closing balances of ``day`` from the stored rows of ``day - 1``.

    previous: balance mart rows (any dates; only ``day - 1`` is used).
    day_turnover: turnover mart rows (only ``day`` is used).
    """
    d = F.lit(day)
    valid = accounts_ok.where(d.between(F.col("data_actual_date"), F.col("data_actual_end_date")))
    prev = (previous.where(F.col("on_date") == F.lit(day - DAY))
            .select("account_rk", F.col("balance_out").alias("prev")))
    moves = (day_turnover.where(F.col("on_date") == d)
             .select("account_rk", "credit_amount", "debet_amount"))
    closing = (zero_if_null(F.col("prev"))
               + sign_of(F.col("char_type"))
               * (zero_if_null(F.col("debet_amount")) - zero_if_null(F.col("credit_amount"))))
    rows = (valid.join(prev, "account_rk", "left").join(moves, "account_rk", "left")
            .select(d.alias("on_date"), "account_rk", "currency_rk",
                    closing.cast(MONEY).alias("balance_out")))
    return revalue(rows, rate_days)


# -- parity mode: the arithmetic exactly as the original procedures run it ------

def turnover_as_written(postings: DataFrame, accounts: DataFrame, rates_written: DataFrame,
                        lo: dt.date, hi: dt.date) -> DataFrame:
    """Turnover as the original daily procedure computes it.

    Legs count only on versions that started in the day's month, so legs and versions
    meet by account and month; both legs are labelled with the credit account; matching
    versions and rate rows each give a copy of the leg. ``accounts`` are all keyed versions.
    """
    start = F.col("data_actual_date")
    versions = accounts.select(F.col("account_rk").alias("leg_account"), F.trunc(start, "month").alias("month"),
                               start.alias("valid_from"), F.col("data_actual_end_date").alias("valid_to"),
                               "currency_rk")
    legs = F.array(
        F.struct(F.col("credit_account_rk").alias("leg_account"), F.col("credit_amount").alias("credit"),
                 null_money().alias("debet")),
        F.struct(F.col("debet_account_rk").alias("leg_account"), null_money().alias("credit"),
                 F.col("debet_amount").alias("debet")))
    valid = (postings.where(F.col("oper_date").between(F.lit(lo), F.lit(hi)))
             .select(F.col("oper_date").alias("on_date"), F.trunc("oper_date", "month").alias("month"),
                     F.col("credit_account_rk").alias("account_rk"), F.inline(legs))
             .join(versions, ["leg_account", "month"])
             .where(F.col("on_date").between(F.col("valid_from"), F.col("valid_to"))))
    rate = F.coalesce(F.col("reduced_cource"), F.lit(1).cast(RATE))
    return (_with_rate(valid, broadcast_if_small(rates_written)).groupBy("on_date", "account_rk")
            .agg(F.sum("credit").cast(MONEY).alias("credit_amount"),
                 round_money(F.sum(F.col("credit") * rate)).alias("credit_amount_rub"),
                 F.sum("debet").cast(MONEY).alias("debet_amount"),
                 round_money(F.sum(F.col("debet") * rate)).alias("debet_amount_rub")))


_ROLL_SCHEMA = ("on_date date, account_rk bigint, balance_out decimal(23,8), "
                "reduced_cource decimal(14,8), weight bigint")


def _roll_account(pdf):
    """Day loop of one account under the original procedure's joins.

    Every row of day d-1 meets every version valid on d and every rate copy
    of that version, so equal rows are kept as (value, weight) pairs instead
    of being materialised.
    """
    import decimal

    import pandas as pd

    account = pdf["account_rk"].iloc[0]
    state: dict = {}
    seed_day = None
    moves: dict = {}
    days: dict = {}
    for row in pdf.itertuples(index=False):
        if row.kind == "seed":
            value = None if pd.isna(row.value) else row.value
            state[value] = state.get(value, 0) + 1
            seed_day = row.on_date
        elif row.kind == "move":
            moves[row.on_date] = (row.debet, row.credit)
        else:
            versions = days.setdefault(row.on_date, {})
            sign = None if pd.isna(row.sign) else int(row.sign)
            entry = versions.setdefault(row.version, (sign, []))
            entry[1].append(None if pd.isna(row.rate) else row.rate)
    zero = decimal.Decimal(0)
    out = []
    previous_day = seed_day
    for day in sorted(days):
        if previous_day is None or (day - previous_day).days != 1:
            state = {}
        debet, credit = moves.get(day, (None, None))
        debet = zero if debet is None or pd.isna(debet) else debet
        credit = zero if credit is None or pd.isna(credit) else credit
        prev = state or {None: 1}
        new_state: dict = {}
        for sign, rates in days[day].values():
            for value, weight in prev.items():
                if sign is None:
                    closing = None
                else:
                    closing = (zero if value is None else value) + sign * (debet - credit)
                for rate in rates:
                    out.append((day, account, closing, rate, weight))
                new_state[closing] = new_state.get(closing, 0) + weight * len(rates)
        state = new_state
        previous_day = day
    columns = ["on_date", "account_rk", "balance_out", "reduced_cource", "weight"]
    if not out:
        return pd.DataFrame({c: pd.Series([], dtype="int64" if c in ("account_rk", "weight")
                                          else "object") for c in columns})
    return pd.DataFrame(out, columns=columns)


def _disagreeing(versions: DataFrame) -> DataFrame:
    """Add ``disagree``: whether versions of the account with different signs share a day."""
    sign = F.coalesce(F.col("sign"), F.lit(0))
    before = (Window.partitionBy("account_rk").orderBy("first", "version")
              .rowsBetween(Window.unboundedPreceding, -1))
    clash = F.lit(False)
    for other in (-1, 0, 1):
        until = F.max(F.when(sign == other, F.col("last"))).over(before)
        clash = clash | ((sign != other) & F.coalesce(until >= F.col("first"), F.lit(False)))
    return (versions.withColumn("clash", clash)
            .withColumn("disagree", F.max("clash").over(Window.partitionBy("account_rk"))).drop("clash"))


def _roll_agreeing(versions: DataFrame, turnover_written: DataFrame, seed: DataFrame,
                   rates_written: DataFrame) -> DataFrame:
    """Daily balances, copies included, of accounts whose versions agree on the sign of each day.

    A day has as many copies as the day before times the day's own pairs of version and rate.
    """
    no_sign, no_long = F.lit(None).cast("int").alias("sign"), F.lit(None).cast("bigint").alias("currency_rk")
    moved = zero_if_null(F.col("debet_amount")) - zero_if_null(F.col("credit_amount"))
    rows = (versions.select("account_rk", F.lit(0).alias("ord"), F.lit("day").alias("kind"), "first", "last",
                            "sign", "currency_rk", null_money().alias("amount"))
            .unionByName(turnover_written.select(
                "account_rk", F.lit(1).alias("ord"), F.lit("move").alias("kind"), F.col("on_date").alias("first"),
                F.col("on_date").alias("last"), no_sign, no_long, moved.cast(MONEY).alias("amount")))
            .unionByName(seed.select(
                "account_rk", F.lit(0).alias("ord"), F.lit("seed").alias("kind"), F.col("on_date").alias("first"),
                F.col("on_date").alias("last"), no_sign, "currency_rk", F.col("balance_out").alias("amount"))))
    rates = broadcast_if_small(
        rates_written.groupBy("currency_rk", "on_date")
        .agg(F.collect_list(F.coalesce("reduced_cource", F.lit(1).cast(RATE))).alias("rates")))
    # Days are filled in after the shuffle on the account, which all windows share.
    days = (rows.repartition("account_rk").withColumn("on_date", F.explode(F.sequence("first", "last")))
            .drop("first", "last").join(rates, ["currency_rk", "on_date"], "left")
            .withColumn("rates", F.coalesce("rates", F.array(F.lit(1).cast(RATE))))
            .withColumn("day", F.unix_date("on_date")))
    in_order = Window.partitionBy("account_rk").orderBy("day", "ord")
    is_move, is_day = F.col("kind") == "move", F.col("kind") == "day"
    valid = (days.withColumn("before", F.lag(F.struct("kind", "day", "sign")).over(in_order))
             .where(~is_move | ((F.col("before.kind") == "day") & (F.col("before.day") == F.col("day"))))
             .withColumn("sign", F.when(is_move, F.col("before.sign")).otherwise(F.col("sign"))).drop("before"))
    earlier = Window.partitionBy("account_rk").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    previous = F.lag("day").over(in_order)
    marked = (valid.withColumn("previous", previous)
              .withColumn("unknown", F.max(F.when(is_day & F.col("sign").isNull(), F.col("day"))).over(earlier))
              .withColumn("pairs", F.sum(F.when(~is_move, F.size("rates")))
                          .over(Window.partitionBy("account_rk", "day")))
              .withColumn("island", F.max(F.when(F.col("previous").isNull() | (F.col("day") > F.col("previous") + 1),
                                                 F.col("day")))
                          .over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    opens_day = F.col("previous").isNull() | (F.col("previous") != F.col("day"))
    copies = F.product(F.when(opens_day, F.col("pairs"))).over(
        Window.partitionBy("account_rk", "island").orderBy("day").rangeBetween(Window.unboundedPreceding, -1))
    # After a day of unknown type the balance starts from zero again.
    running = F.sum(F.when(is_move, F.col("sign") * F.col("amount")).otherwise(F.col("amount")).cast(MONEY)).over(
        Window.partitionBy("account_rk", "island", "unknown").orderBy("day")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    rolled = (marked.withColumn("copies", F.coalesce(copies, F.lit(1)).cast("bigint"))
              .withColumn("balance_out", F.when(F.col("sign").isNotNull(), F.coalesce(running, F.lit(0))).cast(MONEY))
              .where(is_day))
    return (rolled.select("on_date", "account_rk", "balance_out", "copies", F.explode("rates").alias("rate"))
            .select("on_date", "account_rk", F.lit(None).cast("bigint").alias("currency_rk"), "balance_out",
                    convert_to_rub(F.col("balance_out"), F.col("rate")).alias("balance_out_rub"), "copies"))


def _copies_made(first, end):
    """Copies that the days from ``first`` to the one before ``end`` make of a balance, by their ``repeats``."""
    one = F.lit(1).cast("bigint")
    days = F.filter("repeats", lambda day: (day["on_date"] >= first) & (day["on_date"] < end))
    return F.coalesce(F.aggregate(days, one, lambda copies, day: copies * day["rates"]), one)


def _roll_plain(versions: DataFrame, turnover_written: DataFrame, seed: DataFrame,
                rates_written: DataFrame, lo: dt.date) -> DataFrame:
    """Daily balances, copies counted, of accounts with one version of known type a day.

    They move like corrected balances; only days with several rates multiply the rows of the days after them.
    """
    rates_written = broadcast_if_small(rates_written)
    repeats = broadcast_if_small(
        rates_written.groupBy("currency_rk", "on_date").agg(F.count(F.lit(1)).alias("rates")).where("rates > 1")
        .groupBy("currency_rk").agg(F.collect_list(F.struct("on_date", "rates")).alias("repeats")))
    # The seed's day counts like a version before the first one.
    spans = (versions.select("account_rk", "first", "last", "currency_rk", "char_type")
             .unionByName(seed.select("account_rk", F.col("on_date").alias("first"), F.col("on_date").alias("last"),
                                      "currency_rk"), allowMissingColumns=True)
             .join(repeats, "currency_rk", "left")
             .withColumn("made", _copies_made(F.col("first"), F.date_add("last", 1))))
    in_order = Window.partitionBy("account_rk").orderBy("first")
    previous = F.lag("last").over(in_order)
    starts = previous.isNull() | (F.col("first") > F.date_add(previous, 1))
    island = F.max(F.when(starts, F.col("first"))).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = F.product("made").over(Window.partitionBy("account_rk", "island").orderBy("first")
                                     .rowsBetween(Window.unboundedPreceding, -1))
    islands = (spans.withColumn("island", island).withColumn("earlier", F.coalesce(earlier, F.lit(1)).cast("bigint"))
               .where(F.col("first") >= F.lit(lo))
               .select("account_rk", F.col("first").alias("valid_from"), F.col("last").alias("valid_to"),
                       F.greatest("island", F.lit(lo)).alias("island"), "char_type", "currency_rk",
                       F.col("first").alias("since"), "earlier"))
    rows = balances_from_legs(turnover_written, islands, seed, rates_written, lo, attributes=("since", "earlier"))
    return (rows.where(F.col("on_date") >= F.lit(lo)).join(repeats, "currency_rk", "left")
            .select("on_date", "account_rk", F.lit(None).cast("bigint").alias("currency_rk"), "balance_out",
                    "balance_out_rub",
                    (F.col("earlier") * _copies_made(F.col("since"), F.col("on_date"))).alias("copies")))


def balances_as_written(turnover_written: DataFrame, accounts: DataFrame,
                        loaded_balances: DataFrame, rates_written: DataFrame,
                        lo: dt.date, hi: dt.date) -> DataFrame:
    """Balance mart as the original day-by-day procedure fills it, every copy a row."""
    counted = counted_balances_as_written(turnover_written, accounts, loaded_balances, rates_written, lo, hi)
    return (counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))))
            .select(*BALANCE_COLUMNS))


def counted_balances_as_written(turnover_written: DataFrame, accounts: DataFrame,
                                loaded_balances: DataFrame, rates_written: DataFrame,
                                lo: dt.date, hi: dt.date) -> DataFrame:
    """Balance mart of the original day-by-day procedure, equal rows counted in ``copies``.

    Every keyed version valid on a day gives rows (copies multiply across
    overlapping versions and rate rows), daily rows have NULL currency_rk,
    and an unknown account type makes that day's balance NULL. Most accounts have
    one version of known type a day and are rolled over their changes alone. The others are
    rolled over all their days: by windows, or in one pandas group per account if its
    overlapping versions disagree on the account type, so that its copies differ.
    ``loaded_balances`` has one row per account and day.
    """
    seed = loaded_balances.where(F.col("on_date") == F.lit(lo - DAY))
    seed_rows = _with_rate(seed, broadcast_if_small(rates_written))
    one = F.lit(1).cast("bigint").alias("copies")
    seed_out = seed_rows.select(
        "on_date", "account_rk", "currency_rk", "balance_out",
        convert_to_rub(F.col("balance_out"), F.col("reduced_cource")).alias("balance_out_rub"), one)
    first = F.greatest("data_actual_date", F.lit(lo))
    last = F.least("data_actual_end_date", F.lit(hi))
    before = (Window.partitionBy("account_rk").orderBy("first", "version")
              .rowsBetween(Window.unboundedPreceding, -1))
    shared_day = F.coalesce(F.max("last").over(before) >= F.col("first"), F.lit(False))
    versions = (_disagreeing(
        accounts.where(F.col("data_actual_end_date").isNotNull() & (first <= last))
        .select("account_rk", F.col("data_actual_date").alias("version"), "currency_rk", "char_type",
                sign_of(F.col("char_type")).alias("sign"), first.alias("first"), last.alias("last")))
        .withColumn("special", shared_day | F.col("sign").isNull())
        .withColumn("special", F.max("special").over(Window.partitionBy("account_rk"))))
    plain = _roll_plain(versions.where(~F.col("special")), turnover_written, seed, rates_written, lo)

    special = broadcast_if_small(versions.where("special").select("account_rk").distinct())
    moves = turnover_written.join(special, "account_rk", "left_semi")
    agreeing = _roll_agreeing(versions.where(F.col("special") & ~F.col("disagree")), moves,
                              seed.join(special, "account_rk", "left_semi"), rates_written)
    disagreeing = versions.where("disagree")
    names = disagreeing.select("account_rk").distinct()
    days = _with_rate(disagreeing.withColumn("on_date", F.explode(F.sequence("first", "last"))), rates_written)
    rows = (seed_rows.join(special, "account_rk", "left_semi")
            .select("account_rk", F.lit("seed").alias("kind"), "on_date", F.col("balance_out").alias("value"))
            .unionByName(moves.select("account_rk", F.lit("move").alias("kind"), "on_date",
                                      F.col("debet_amount").alias("debet"), F.col("credit_amount").alias("credit")),
                         allowMissingColumns=True)
            .join(names, "account_rk", "left_semi")
            .unionByName(days.select("account_rk", F.lit("version").alias("kind"), "on_date", "version", "sign",
                                     F.col("reduced_cource").alias("rate")), allowMissingColumns=True))
    ship_by_value(sys.modules[__name__])
    daily = rows.groupBy("account_rk").applyInPandas(_roll_account, _ROLL_SCHEMA).select(
        "on_date", "account_rk", F.lit(None).cast("bigint").alias("currency_rk"), "balance_out",
        convert_to_rub(F.col("balance_out"), F.col("reduced_cource")).alias("balance_out_rub"),
        F.col("weight").alias("copies"))
    return seed_out.unionByName(plain).unionByName(agreeing).unionByName(daily)


VERSION_ATTRIBUTES = ("char_type", "currency_rk", "currency_code", "account_number")


def balances_from_legs(daily: DataFrame, islands: DataFrame, seed: DataFrame,
                       rate_days: DataFrame, lo: dt.date, keep_moves: bool = False,
                       attributes: tuple[str, ...] = VERSION_ATTRIBUTES) -> DataFrame:
    """Balance rows (with the day's version attributes) straight from daily leg sums.

    A balance only changes with a movement and a row's attributes only with a
    new version, so just these and the seed are shuffled on the account. ``daily``
    may hold several rows per account and day. A first window carries the version
    valid on a movement's day onto it (movements on days without one are dropped);
    others sum the signed movements of the account, less what it had moved before
    the island. All of them read the rows in one order, so these are sorted once.
    Each row then becomes one row for every day until the next change:
    the many calendar days appear after all shuffles and sorts.

    With ``keep_moves`` the valid movement rows are returned too (``kind`` is
    ``'move'``), valued in roubles by the same rate join: they are exactly the
    turnover mart's rows, so a report can take balances and turnover from one
    plan. ``attributes`` are the version columns carried onto each row
    (``char_type`` and ``currency_rk`` are always needed); carrying fewer
    keeps the shuffled and sorted rows narrow.
    """
    attributes = tuple(dict.fromkeys(("char_type", "currency_rk") + tuple(attributes)))
    no_date = F.lit(None).cast("date")
    types = {f.name: f.dataType for f in islands.schema.fields}
    def blank(name: str):
        return F.lit(None).cast(types[name]).alias(name)

    # Balances alone need only what a day moved.
    amounts = ("amount", "credit", "debet") if keep_moves else ("amount",)
    moved = zero_if_null(F.col("debet_amount")) - zero_if_null(F.col("credit_amount"))
    moves = {"amount": null_money() if keep_moves else moved.cast(MONEY),
             "credit": F.col("credit_amount"), "debet": F.col("debet_amount")}
    version_rows = islands.select(
        "account_rk", F.col("valid_from").alias("on_date"), F.lit(0).alias("ord"),
        F.lit("day").alias("kind"), "island", F.col("valid_to").alias("until"), *attributes,
        *[null_money().alias(c) for c in amounts])
    move_rows = daily.select(
        "account_rk", "on_date", F.lit(1).alias("ord"), F.lit("move").alias("kind"),
        no_date.alias("island"), no_date.alias("until"), *[blank(a) for a in attributes],
        *[moves[c].alias(c) for c in amounts])
    seed_rows = seed.select(
        "account_rk", "on_date", F.lit(0).alias("ord"), F.lit("seed").alias("kind"),
        F.lit(lo).alias("island"), F.col("on_date").alias("until"),
        *[F.col("currency_rk") if a == "currency_rk" else blank(a) for a in attributes],
        F.col("balance_out").alias("amount"), *[null_money().alias(c) for c in amounts[1:]])
    rows = version_rows.unionByName(move_rows).unionByName(seed_rows)
    is_move, is_seed = F.col("kind") == "move", F.col("kind") == "seed"
    # A version starts (ord 0) before the movements of its first day (ord 1).
    in_order = Window.partitionBy("account_rk").orderBy("on_date", "ord")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = ("island", "until") + attributes
    version = F.last(F.when(F.col("kind") == "day", F.struct(*carried)), ignorenulls=True)
    marked = rows.withColumn("_version", version.over(so_far))
    if keep_moves:
        # A day's movements become one row, the last of them.
        same_day = in_order.rangeBetween(Window.currentRow, Window.currentRow)
        following = F.lead(F.struct("on_date", "ord")).over(in_order)
        marked = (marked.select(*[c for c in marked.columns if c not in amounts[1:]],
                                *[F.sum(c).over(same_day).cast(MONEY).alias(c) for c in amounts[1:]],
                                following.alias("_following"))
                  .where(~is_move | ~F.col("_following").eqNullSafe(F.struct("on_date", "ord")))
                  .withColumn("amount", F.when(is_move, zero_if_null(F.col("debet")) - zero_if_null(F.col("credit")))
                              .otherwise(F.col("amount")).cast(MONEY)))
    valid = marked.where(~is_move | (F.col("_version.until") >= F.col("on_date"))).select(
        "account_rk", "on_date", "ord", "kind", *amounts,
        *[F.when(is_move, F.col(f"_version.{c}")).otherwise(F.col(c)).alias(c) for c in carried])
    mv = zero_if_null(F.when(is_move, sign_of(F.col("char_type")) * F.col("amount")).otherwise(F.col("amount")))
    summed = valid.withColumn("mv", mv).select(
        "*", F.sum("mv").over(so_far).alias("total"), F.lag("island").over(in_order).alias("island_before"),
        F.lead(F.struct("island", "on_date")).over(in_order).alias("next"))
    opens = ~F.col("island").eqNullSafe(F.col("island_before"))
    before_island = F.last(F.when(opens, F.col("total") - F.col("mv")), ignorenulls=True).over(so_far)
    changes = summed.select(
        "*", F.when(is_seed, F.col("amount")).otherwise((F.col("total") - before_island).cast(MONEY)).alias("balance_out"),
        F.when(F.col("next.island") == F.col("island"), F.col("next.on_date")).alias("next_change"))
    # Of several changes on one day only the last one gives that day's balance.
    last = F.when(is_seed, F.col("until")).otherwise(
        F.least(F.col("until"), F.date_sub("next_change", 1)))
    no_days = F.array().cast("array<date>")
    days = F.when(last >= F.col("on_date"), F.sequence("on_date", last)).otherwise(no_days)
    rate = F.col("reduced_cource")
    names = [a for a in attributes if a != "currency_rk"]
    if not keep_moves:
        return revalue(changes.select(F.explode(days).alias("on_date"), "account_rk", "currency_rk",
                                      "balance_out", "island", *names), rate_days)
    # The movement itself comes first, as an entry without a day.
    entries = F.when(is_move, F.concat(F.array(no_date), days)).otherwise(days)
    expanded = changes.withColumn("day", F.explode(entries))
    itself = F.col("day").isNull()
    listed = expanded.select(
        F.when(itself | is_seed, F.col("kind")).otherwise(F.lit("day")).alias("kind"),
        F.coalesce("day", "on_date").alias("on_date"), "account_rk", "currency_rk",
        F.when(~itself, F.col("balance_out")).alias("balance_out"),
        F.when(itself, F.col("credit")).alias("credit"), F.when(itself, F.col("debet")).alias("debet"),
        "island", *names)
    return (_with_rate(listed, rate_days)
            .select("kind", "on_date", "account_rk", "currency_rk", "balance_out",
                    convert_to_rub(F.col("balance_out"), rate).alias("balance_out_rub"),
                    F.col("credit").alias("credit_amount"),
                    convert_to_rub(F.col("credit"), rate).alias("credit_amount_rub"),
                    F.col("debet").alias("debet_amount"),
                    convert_to_rub(F.col("debet"), rate).alias("debet_amount_rub"),
                    "island", *names))
