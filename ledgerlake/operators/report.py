"""Form 101: the monthly trial balance by ledger account.

For each reporting month, every account is taken once (its latest-starting
ok version overlapping the month) and mapped to its ledger account by the
first five digits of its number. Opening balance (the day before the month),
debit and credit turnover in the month and closing balance (the month's last
day) are summed in roubles for rouble accounts (``_rub``), foreign-currency
accounts (``_val``) and all accounts (``_total``).

Per-account figures of every month are gathered by one union and one
aggregation keyed by (month, account), so all months of a range share a
single shuffle; the ledger is a small, size-checked broadcast.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.codes import ASSET, LIABILITY, is_rouble, ledger_prefix, sign_of
from ledgerlake.functions.money import MONEY, null_money, times, zero_if_null
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.schemas import F101_COLUMNS, F101_MEASURES

_DAY = dt.timedelta(days=1)
# Measures of the report and the columns of an account's monthly figures that they sum.
_FIGURES = {"balance_in": "bal_in", "turn_deb": "deb", "turn_cre": "cre", "balance_out": "bal_out"}


def _months_overlapping(start: Column, end: Column, first: dt.date, last: dt.date) -> Column:
    """First days of the months in [first, last] that the interval touches."""
    lo = F.greatest(F.trunc(start, "month"), F.lit(first))
    hi = F.least(F.trunc(F.coalesce(end, F.lit(last)), "month"), F.lit(last))
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>"))


def ledger_by_month(ledger: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per (month, ledger_account): the ledger row with the latest start overlapping it."""
    months = ledger.select(
        F.explode(_months_overlapping(F.col("start_date"), F.col("end_date"), first, last))
        .alias("from_date"), "ledger_account", "start_date", "chapter")
    return (months.groupBy("from_date", "ledger_account")
            .agg(F.max_by("chapter", "start_date").alias("chapter")))


def _version_months(accounts_ok: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per (month, ok version) for the months each version overlaps."""
    return accounts_ok.select(
        F.explode(_months_overlapping(F.col("data_actual_date"), F.col("data_actual_end_date"),
                                      first, last)).alias("from_date"),
        "account_rk", F.col("data_actual_date").alias("vstart"),
        ledger_prefix(F.col("account_number")).cast("int").alias("prefix"),
        (F.col("char_type") == ASSET).alias("asset"),
        is_rouble(F.col("currency_code")).alias("rub"),
        null_money().alias("bal_in"), null_money().alias("bal_out"), null_money().alias("deb"),
        null_money().alias("cre"))


def _no_version() -> list:
    return [F.lit(None).cast("date").alias("vstart"), F.lit(None).cast("int").alias("prefix"),
            F.lit(None).cast("boolean").alias("asset"), F.lit(None).cast("boolean").alias("rub")]


def _by_account_month(versions: DataFrame, amounts: DataFrame, first: dt.date, last: dt.date,
                      figures: tuple[str, ...] = tuple(_FIGURES.values())) -> DataFrame:
    """Versions and amounts gathered per (month, account) by one aggregation."""
    rows = versions.unionByName(amounts, allowMissingColumns=True)
    return (rows.where(F.col("from_date").between(F.lit(first), F.lit(last)))
            .groupBy("from_date", "account_rk")
            .agg(F.max("vstart").alias("vstart"),
                 F.max_by("prefix", "vstart").alias("prefix"),
                 F.max_by("asset", "vstart").alias("asset"),
                 F.max_by("rub", "vstart").alias("rub"),
                 *[F.sum(c).alias(c) for c in figures])
            .where(F.col("vstart").isNotNull()))


def _account_month_figures(accounts_ok: DataFrame, balance_mart: DataFrame,
                           turnover_mart: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per (month, account): version attributes and the four rouble measures."""
    last_day = F.last_day(F.lit(last))
    month_ends = balance_mart.where(
        (F.col("on_date") == F.last_day("on_date"))
        & F.col("on_date").between(F.lit(first - _DAY), last_day))
    opening = month_ends.select(
        F.date_add("on_date", 1).alias("from_date"), "account_rk", *_no_version(),
        F.col("balance_out_rub").alias("bal_in"), null_money().alias("bal_out"),
        null_money().alias("deb"), null_money().alias("cre"))
    closing = month_ends.select(
        F.trunc("on_date", "month").alias("from_date"), "account_rk", *_no_version(),
        null_money().alias("bal_in"), F.col("balance_out_rub").alias("bal_out"),
        null_money().alias("deb"), null_money().alias("cre"))
    moves = turnover_mart.where(F.col("on_date").between(F.lit(first), last_day)).select(
        F.trunc("on_date", "month").alias("from_date"), "account_rk", *_no_version(),
        null_money().alias("bal_in"), null_money().alias("bal_out"),
        F.col("debet_amount_rub").alias("deb"), F.col("credit_amount_rub").alias("cre"))
    amounts = opening.unionByName(closing).unionByName(moves)
    return _by_account_month(_version_months(accounts_ok, first, last), amounts, first, last)


def _figures_from_rows(accounts_ok: DataFrame, rows: DataFrame, first: dt.date,
                       last: dt.date) -> DataFrame:
    """As ``_account_month_figures``, from combined balance and movement rows.

    ``rows`` is ``marts.balances_from_legs(..., keep_moves=True)``. Each row is
    read once: a month-end balance gives the closing figure of its month and
    the opening figure of the next, a movement its month's turnover.
    """
    zero_rows = F.array().cast(
        "array<struct<from_date:date,bal_in:decimal(23,8),bal_out:decimal(23,8),"
        "deb:decimal(23,8),cre:decimal(23,8)>>")
    blank = null_money()
    month_end = (F.col("kind") != "move") & (F.col("on_date") == F.last_day("on_date"))
    balance_entries = F.array(
        F.struct(F.trunc("on_date", "month").alias("from_date"), blank.alias("bal_in"),
                 F.col("balance_out_rub").alias("bal_out"), blank.alias("deb"),
                 blank.alias("cre")),
        F.struct(F.date_add("on_date", 1).alias("from_date"),
                 F.col("balance_out_rub").alias("bal_in"), blank.alias("bal_out"),
                 blank.alias("deb"), blank.alias("cre")))
    move_entries = F.array(
        F.struct(F.trunc("on_date", "month").alias("from_date"), blank.alias("bal_in"),
                 blank.alias("bal_out"), F.col("debet_amount_rub").alias("deb"),
                 F.col("credit_amount_rub").alias("cre")))
    entries = (F.when(F.col("kind") == "move", move_entries)
               .when(month_end, balance_entries).otherwise(zero_rows))
    amounts = (rows.select("account_rk", F.inline(entries))
               .select("from_date", "account_rk", *_no_version(), "bal_in", "bal_out", "deb",
                       "cre"))
    return _by_account_month(_version_months(accounts_ok, first, last), amounts, first, last)


def _measure_columns(parts: dict[str, Column], rub: Column) -> list[Column]:
    """rub / val / total sums of each measure, every one defaulting to 0."""
    zero = F.lit(0).cast(MONEY)
    out = []
    for measure in F101_MEASURES:
        value = F.coalesce(parts[measure], zero)
        for part, expr in (("rub", F.when(rub, value).otherwise(zero)),
                           ("val", F.when(rub, zero).otherwise(value)),
                           ("total", value)):
            out.append(F.sum(expr).cast(MONEY).alias(f"{measure}_{part}"))
    return out


def _finish(grouped: DataFrame) -> DataFrame:
    """Add typed NULL ``r_`` columns and put the 29 columns in order."""
    cols = []
    for name in F101_COLUMNS:
        if name.startswith("r_"):
            cols.append(null_money().alias(name))
        else:
            cols.append(F.col(name))
    return grouped.select(*cols)


def _on_lines(figures: DataFrame, ledger: DataFrame, first_month: dt.date, last_month: dt.date,
              names: dict[str, str] = _FIGURES) -> DataFrame:
    """Each account's monthly figures, renamed by ``names``, with the report line that it counts in."""
    ledgers = broadcast_if_small(ledger_by_month(ledger, first_month, last_month))
    joined = figures.join(ledgers, (figures["from_date"] == ledgers["from_date"])
                          & (figures["prefix"] == ledgers["ledger_account"]), "left")
    return joined.select(figures["from_date"], "account_rk",
                         F.lpad(F.col("prefix").cast("string"), 5, "0").alias("ledger_account"), "chapter",
                         F.when(F.col("asset"), F.lit(ASSET)).otherwise(F.lit(LIABILITY)).alias("characteristic"),
                         "rub", *[F.col(source).alias(name) for name, source in names.items()])


def _report(figures: DataFrame, ledger: DataFrame, first_month: dt.date,
            last_month: dt.date) -> DataFrame:
    grouped = (_on_lines(figures, ledger, first_month, last_month)
               .groupBy("from_date", "ledger_account", "chapter", "characteristic")
               .agg(*_measure_columns({m: F.col(m) for m in F101_MEASURES}, F.col("rub")))
               .withColumn("to_date", F.last_day("from_date")))
    return _finish(grouped)


def accounts_behind(accounts_ok: DataFrame, ledger: DataFrame, rows: DataFrame, first_month: dt.date,
                    last_month: dt.date) -> DataFrame:
    """The accounts that each line of the report sums up, with what each adds to it in roubles.

    ``is_foreign`` tells whether an account counts in the line's ``_val`` measures or in its ``_rub`` ones.
    """
    figures = _figures_from_rows(accounts_ok, rows, first_month, last_month)
    amount = lambda m: F.coalesce(F.col(m), F.lit(0)).cast(MONEY).alias(m)
    return _on_lines(figures, ledger, first_month, last_month).select(
        "from_date", "account_rk", "ledger_account", "chapter", "characteristic",
        (~F.col("rub")).alias("is_foreign"), *[amount(m) for m in F101_MEASURES])


def rollforward(accounts_ok: DataFrame, ledger: DataFrame, rows: DataFrame, first_month: dt.date,
                last_month: dt.date) -> DataFrame:
    """How each report line gets from last month's closing balance to this month's, in roubles.

    ``reclassified`` is what the line's accounts brought in beyond the line's last closing balance (NULL in
    the first month), ``dropped`` the balances of accounts on the last day before a gap in their validity,
    and ``revaluation`` the change that neither movements nor gaps explain. A line that only the month
    before had is listed with what it lost. ``rows`` are balance and movement rows
    (``marts.balances_from_legs(..., keep_moves=True)``), read once.
    """
    names = {c: c for c in ("balance_in", "movement", "dropped", "balance_out")}
    is_move = F.col("kind") == "move"
    tomorrow = Window.partitionBy("account_rk").orderBy(F.unix_date("on_date")).rangeBetween(1, 1)
    goes_on = F.coalesce(F.bool_or(~is_move).over(tomorrow), F.lit(False))
    next_day = F.date_add("on_date", 1)
    month_end = ~is_move & (F.day(next_day) == 1)
    balance = zero_if_null(F.col("balance_out_rub"))
    moved = (sign_of(F.col("char_type")) * (zero_if_null(F.col("debet_amount_rub"))
                                            - zero_if_null(F.col("credit_amount_rub"))))

    def entry(month: Column, name: str, value: Column) -> Column:
        return F.struct(month.alias("from_date"),
                        *[(value.cast(MONEY) if c == name else null_money()).alias(c) for c in names])

    entries = F.array_compact(F.array(
        F.when(is_move, entry(F.trunc("on_date", "month"), "movement", moved)),
        F.when(month_end, entry(F.trunc("on_date", "month"), "balance_out", balance)),
        F.when(month_end, entry(next_day, "balance_in", balance)),
        F.when(~is_move & ~F.col("goes_on"), entry(F.trunc(next_day, "month"), "dropped", balance))))
    amounts = rows.withColumn("goes_on", goes_on).select("account_rk", F.inline(entries))
    figures = _by_account_month(_version_months(accounts_ok, first_month, last_month), amounts,
                                first_month, last_month, tuple(names))
    line = ["ledger_account", "chapter", "characteristic"]
    zero = F.lit(0).cast(MONEY)
    lines = (_on_lines(figures, ledger, first_month, last_month, names).groupBy("from_date", *line)
             .agg(*[F.sum(zero_if_null(F.col(c))).cast(MONEY).alias(c) for c in names]))
    # Each line also tells the next month how it closed.
    both = lines.select(*line, F.inline(F.array(
        F.struct("from_date", *names, zero.alias("closed")),
        F.struct(F.add_months("from_date", 1).alias("from_date"), *[zero.alias(c) for c in names],
                 F.col("balance_out").alias("closed")))))
    sums = (both.where(F.col("from_date") <= F.lit(last_month)).groupBy("from_date", *line)
            .agg(*[F.sum(c).cast(MONEY).alias(c) for c in [*names, "closed"]]))
    return sums.select(
        "from_date", *line,
        F.when(F.col("from_date") > F.lit(first_month), F.col("balance_in") - F.col("closed"))
        .cast(MONEY).alias("reclassified"),
        "balance_in", "movement",
        (F.col("balance_out") - F.col("balance_in") - F.col("movement") + F.col("dropped"))
        .cast(MONEY).alias("revaluation"),
        "dropped", "balance_out")


def _side_by_side(reports: dict[str, DataFrame], measures: list[str]) -> DataFrame:
    """One row per line and measure with its value in each report; what a report lacks counts as 0."""
    zero = F.lit(0).cast(MONEY)
    line = ["ledger_account", "chapter", "characteristic"]

    def cells(name: str) -> DataFrame:
        return reports[name].select(*line, F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"),
                     *[(F.coalesce(F.col(m), zero) if n == name else zero).alias(n) for n in reports])
            for m in measures])))

    return (reduce(DataFrame.unionByName, map(cells, reports)).groupBy(*line, "measure")
            .agg(*[F.sum(n).cast(MONEY).alias(n) for n in reports]))


def changed_measures(before: DataFrame, after: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Totals that differ between two reports: one row per line and measure, with both values and ``diff``."""
    both = _side_by_side(dict(zip(names, (before, after))), [f"{m}_total" for m in F101_MEASURES])
    return both.withColumn("diff", (F.col(names[1]) - F.col(names[0])).cast(MONEY)).where("diff != 0")


def changeover(old: DataFrame, new: DataFrame, mixed: DataFrame) -> DataFrame:
    """Every figure that differs between the original report and the corrected one, with its causes.

    ``mixed`` is the corrected report over the original daily marts: its distance from the new value is due
    to the marts, the rest to the original report's own rules.
    """
    measures = [c for c in F101_COLUMNS if c.startswith(tuple(F101_MEASURES))]
    cells = _side_by_side({"old_value": old, "new_value": new, "mixed": mixed}, measures)
    return cells.where("old_value != new_value").select(
        "ledger_account", "chapter", "characteristic", "measure", "old_value", "new_value",
        (F.col("mixed") - F.col("new_value")).cast(MONEY).alias("by_marts"),
        (F.col("old_value") - F.col("mixed")).cast(MONEY).alias("by_report"))


def form101(accounts_ok: DataFrame, ledger: DataFrame, balance_mart: DataFrame,
            turnover_mart: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Form 101 rows for every month from ``first_month`` to ``last_month`` (first days)."""
    figures = _account_month_figures(accounts_ok, balance_mart, turnover_mart,
                                     first_month, last_month)
    return _report(figures, ledger, first_month, last_month)


def form101_from_rows(accounts_ok: DataFrame, ledger: DataFrame, rows: DataFrame,
                      first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Form 101 from combined balance and movement rows (one plan, read once)."""
    figures = _figures_from_rows(accounts_ok, rows, first_month, last_month)
    return _report(figures, ledger, first_month, last_month)


def form101_as_written(accounts: DataFrame, ledger: DataFrame, balance_mart: DataFrame,
                       turnover_mart: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Form 101 as the original report query computes it, for one period.

    The original joins every keyed version overlapping the period to every ledger row
    of its prefix, to its balance rows on ``lo - 1`` and ``hi`` and to each of
    its turnover rows, so balances repeat per turnover day. Here each account's rows are
    summed and counted first, and every sum is taken as often as the other rows repeat it.
    Foreign balances sum unconverted amounts and most measures keep NULL sums.
    ``balance_mart`` has its equal rows counted in ``copies``.
    """
    lo_c, hi_c = F.lit(lo), F.lit(hi)
    acc = accounts.where((F.col("data_actual_date") <= hi_c)
                         & (F.col("data_actual_end_date").isNull()
                            | (F.col("data_actual_end_date") >= lo_c)))
    acc = acc.select("account_rk", ledger_prefix(F.col("account_number")).alias("prefix"),
                     F.col("char_type").alias("characteristic"),
                     is_rouble(F.col("currency_code")).alias("rub"))
    led = ledger.select(F.col("ledger_account").alias("_ledger"), "chapter")
    opening = F.col("on_date") == F.lit(lo - _DAY)
    balances = balance_mart.where(opening | (F.col("on_date") == hi_c)).select(
        "account_rk", *[F.when(day, value).alias(f"{name}_{kind}")
                        for name, day in (("in", opening), ("out", ~opening))
                        for kind, value in (("val", times(F.col("balance_out"), F.col("copies"))),
                                            ("rub", times(F.col("balance_out_rub"), F.col("copies"))),
                                            ("rows", F.col("copies")))])
    turn = turnover_mart.where(F.col("on_date").between(lo_c, hi_c)).select(
        "account_rk", F.col("debet_amount_rub").alias("deb"), F.col("credit_amount_rub").alias("cre"),
        F.lit(1).cast("bigint").alias("turn_rows"))
    money, counts = ("in_val", "in_rub", "out_val", "out_rub", "deb", "cre"), ("in_rows", "out_rows", "turn_rows")
    sums = (balances.unionByName(turn, allowMissingColumns=True).groupBy("account_rk")
            .agg(*[F.sum(c).cast(MONEY).alias(c) for c in money], *[F.sum(c).alias(c) for c in counts]))
    joined = (acc.join(led, F.col("prefix").cast("int") == F.col("_ledger"), "left")
              .join(sums, "account_rk", "left"))
    zero = F.lit(0).cast(MONEY)
    rub = F.col("rub")
    # Without a row of its own kind a version is still joined once.
    n_in, n_out, n_turn = (F.coalesce(F.col(f"{c}_rows"), F.lit(1)) for c in ("in", "out", "turn"))

    def parts(value: Column, repeats: Column, foreign: Column | None = None) -> tuple[Column, ...]:
        """The rub, val and total parts of a measure."""
        value = times(value, repeats)
        foreign = value if foreign is None else times(foreign, repeats)
        return F.when(rub, value).otherwise(zero), F.when(rub, zero).otherwise(foreign), value

    measures = {
        "balance_in": parts(F.col("in_rub"), n_turn * n_out, F.col("in_val")),
        "turn_deb": (*parts(F.coalesce("deb", zero), n_in * n_out)[:2], times(F.col("deb"), n_in * n_out)),
        "turn_cre": parts(F.col("cre"), n_in * n_out),
        "balance_out": parts(F.col("out_rub"), n_in * n_turn, F.col("out_val")),
    }
    grouped = (joined.groupBy(F.col("prefix").alias("ledger_account"), "chapter", "characteristic")
               .agg(*[F.sum(expr).cast(MONEY).alias(f"{name}_{part}") for name, exprs in measures.items()
                      for part, expr in zip(("rub", "val", "total"), exprs)])
               .withColumn("from_date", lo_c).withColumn("to_date", hi_c))
    return _finish(grouped)
