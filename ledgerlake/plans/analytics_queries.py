"""Analytics over the marts: statements, positions, rankings and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.codes import ASSET, LIABILITY, is_rouble, ledger_prefix, sign_of
from ledgerlake.functions.money import MONEY, null_money, round_money, zero_if_null
from ledgerlake.operators import lookups
from ledgerlake.operators.statement import counted_legs, statement
from ledgerlake.plans.context import DAY, Ledger
from ledgerlake.plans.sql_views import MART_VIEWS

AS_OF_DAY = dt.date(2018, 3, 15)
MONTH_ENDS = (dt.date(2018, 1, 31), dt.date(2018, 2, 28), dt.date(2018, 3, 31))
RECONCILED_DAYS = (dt.date(2018, 1, 31), dt.date(2018, 2, 28))
LARGE_POSTING_RUB = 600_000
DORMANT_DAYS = 30
TOP_N = 10


def account_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Every counted leg per account in date order with the running balance after it."""
    ledger = Ledger(spark, folder)
    legs = counted_legs(ledger.postings, ledger.islands(), ledger.lo, ledger.hi)
    seed = ledger.balances.where(F.col("on_date") == F.lit(ledger.lo - DAY))
    return statement(legs, seed, ledger.lo)


ACCOUNT_STATEMENT_SQL = MART_VIEWS + """,
islands AS (
  SELECT s.account_rk, s.on_date,
         s.on_date - CAST(row_number() OVER (PARTITION BY s.account_rk ORDER BY s.on_date)
                          AS INTEGER) AS grp
  FROM spine s
), island_start AS (
  SELECT account_rk, on_date, MIN(on_date) OVER (PARTITION BY account_rk, grp) AS island
  FROM islands
), stmt_legs AS (
  SELECT p.oper_date, p.credit_account_rk AS account_rk, p.debet_account_rk AS counter_rk,
         'credit' AS side, 1 AS side_order, p.credit_amount AS amount
  FROM postings p
  UNION ALL
  SELECT p.oper_date, p.debet_account_rk, p.credit_account_rk, 'debit', 0, p.debet_amount
  FROM postings p
), counted AS (
  SELECT l.*, i.island, sp.char_type,
         CASE WHEN l.side = 'debit' THEN 1 ELSE -1 END
           * CASE WHEN sp.char_type = 'А' THEN 1 ELSE -1 END * COALESCE(l.amount, 0) AS mv
  FROM stmt_legs l
  JOIN spine sp ON sp.account_rk = l.account_rk AND sp.on_date = l.oper_date
  JOIN island_start i ON i.account_rk = l.account_rk AND i.on_date = l.oper_date
)
SELECT c.account_rk,
       row_number() OVER (PARTITION BY c.account_rk
                          ORDER BY c.oper_date, c.counter_rk, c.side_order) AS seq,
       c.oper_date, c.counter_rk, c.side, c.amount,
       CAST(COALESCE(CASE WHEN c.island = DATE '2018-01-01' THEN sd.balance_out END, 0)
            + SUM(c.mv) OVER (PARTITION BY c.account_rk, c.island
                              ORDER BY c.oper_date, c.counter_rk, c.side_order
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(23,8)) AS balance_after
FROM counted c LEFT JOIN seed sd ON sd.account_rk = c.account_rk
"""


def balance_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's latest balance on or before 2018-03-15 and how stale it is."""
    rows = Ledger(spark, folder).balance_mart(AS_OF_DAY)
    return (rows.where(F.col("on_date") <= F.lit(AS_OF_DAY))
            .groupBy("account_rk")
            .agg(F.max("on_date").alias("on_date"),
                 F.max_by("balance_out", "on_date").alias("balance_out"),
                 F.max_by("balance_out_rub", "on_date").alias("balance_out_rub"))
            .withColumn("stale_days", F.datediff(F.lit(AS_OF_DAY), F.col("on_date")))
            .select("account_rk", "on_date", "balance_out", "balance_out_rub", "stale_days"))


BALANCE_AS_OF_SQL = MART_VIEWS + """
SELECT account_rk, on_date, balance_out, balance_out_rub,
       CAST(DATE '2018-03-15' - on_date AS INTEGER) AS stale_days
FROM (SELECT *, row_number() OVER (PARTITION BY account_rk ORDER BY on_date DESC) AS rn
      FROM balance_mart WHERE on_date <= DATE '2018-03-15') WHERE rn = 1
"""


def month_end_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Closing balance of every account on each month end of the range."""
    return (Ledger(spark, folder).balance_mart()
            .where(F.col("on_date").isin(*MONTH_ENDS))
            .select("on_date", "account_rk", "balance_out", "balance_out_rub"))


MONTH_END_BALANCES_SQL = MART_VIEWS + """
SELECT on_date, account_rk, balance_out, balance_out_rub FROM balance_mart
WHERE on_date IN (DATE '2018-01-31', DATE '2018-02-28', DATE '2018-03-31')
"""


def average_daily_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean balance per account and month over the days the account was valid."""
    ledger = Ledger(spark, folder)
    return (ledger.balance_mart().where(F.col("on_date") >= F.lit(ledger.lo))
            .groupBy(F.trunc("on_date", "month").alias("month"), "account_rk")
            .agg(F.count(F.lit(1)).cast("int").alias("days"),
                 _mean("balance_out").alias("avg_balance"),
                 _mean("balance_out_rub").alias("avg_balance_rub")))


def _mean(name: str):
    """Exact decimal sum as a double divided by the count of non-NULL values."""
    return F.sum(name).cast("double") / F.count(name).cast("double")


AVERAGE_DAILY_BALANCE_SQL = MART_VIEWS + """
SELECT CAST(date_trunc('month', on_date) AS DATE) AS month, account_rk,
       CAST(COUNT(*) AS INTEGER) AS days,
       CAST(SUM(balance_out) AS DOUBLE) / CAST(COUNT(balance_out) AS DOUBLE) AS avg_balance,
       CAST(SUM(balance_out_rub) AS DOUBLE) / CAST(COUNT(balance_out_rub) AS DOUBLE)
         AS avg_balance_rub
FROM balance_mart WHERE on_date >= DATE '2018-01-01' GROUP BY ALL
"""


def _monthly_turnover(ledger: Ledger) -> DataFrame:
    return (ledger.turnover()
            .groupBy(F.trunc("on_date", "month").alias("month"), "account_rk")
            .agg(*[F.sum(c).cast(MONEY).alias(c) for c in
                   ("credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub")],
                 F.count(F.lit(1)).cast("int").alias("active_days")))


def monthly_turnover_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly debit and credit turnover per account, in account currency and roubles."""
    return _monthly_turnover(Ledger(spark, folder))


MONTHLY_TURNOVER_BY_ACCOUNT_SQL = MART_VIEWS + """
SELECT CAST(date_trunc('month', on_date) AS DATE) AS month, account_rk,
       CAST(SUM(credit_amount) AS DECIMAL(23,8)) AS credit_amount,
       CAST(SUM(credit_amount_rub) AS DECIMAL(23,8)) AS credit_amount_rub,
       CAST(SUM(debet_amount) AS DECIMAL(23,8)) AS debet_amount,
       CAST(SUM(debet_amount_rub) AS DECIMAL(23,8)) AS debet_amount_rub,
       CAST(COUNT(*) AS INTEGER) AS active_days
FROM turnover GROUP BY ALL
"""


def turnover_by_ledger_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rouble turnover per ledger prefix and currency class."""
    detail = Ledger(spark, folder).turnover_detail()
    return (detail.groupBy(F.trunc("on_date", "month").alias("month"),
                           ledger_prefix(F.col("account_number")).alias("prefix"),
                           is_rouble(F.col("currency_code")).alias("rub"))
            .agg(F.sum(zero_if_null(F.col("debet_amount_rub"))).cast(MONEY).alias("debit_rub"),
                 F.sum(zero_if_null(F.col("credit_amount_rub"))).cast(MONEY).alias("credit_rub")))


TURNOVER_BY_LEDGER_MONTH_SQL = MART_VIEWS + """
SELECT CAST(date_trunc('month', t.on_date) AS DATE) AS month,
       substr(a.account_number, 1, 5) AS prefix, a.currency_code IN ('810', '643') AS rub,
       CAST(SUM(COALESCE(t.debet_amount_rub, 0)) AS DECIMAL(23,8)) AS debit_rub,
       CAST(SUM(COALESCE(t.credit_amount_rub, 0)) AS DECIMAL(23,8)) AS credit_rub
FROM turnover t JOIN ok_accounts a ON a.account_rk = t.account_rk
 AND t.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
GROUP BY ALL
"""


def daily_position_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rouble value of asset minus liability balances per currency."""
    ledger = Ledger(spark, folder)
    rows = ledger.balance_detail().where(F.col("on_date") >= F.lit(ledger.lo))
    value = zero_if_null(F.col("balance_out_rub"))
    zero = F.lit(0).cast(MONEY)
    out = (rows.groupBy("on_date", "currency_rk")
           .agg(F.sum(F.when(F.col("char_type") == ASSET, value).otherwise(zero))
                .cast(MONEY).alias("assets_rub"),
                F.sum(F.when(F.col("char_type") == LIABILITY, value).otherwise(zero))
                .cast(MONEY).alias("liabilities_rub"),
                F.count(F.lit(1)).alias("accounts")))
    return out.select("on_date", "currency_rk", "assets_rub", "liabilities_rub",
                      (F.col("assets_rub") - F.col("liabilities_rub")).cast(MONEY)
                      .alias("net_rub"), "accounts")


DAILY_POSITION_BY_CURRENCY_SQL = MART_VIEWS + """
SELECT b.on_date, b.currency_rk,
       CAST(SUM(CASE WHEN s.char_type = 'А' THEN COALESCE(b.balance_out_rub, 0) ELSE 0 END)
            AS DECIMAL(23,8)) AS assets_rub,
       CAST(SUM(CASE WHEN s.char_type = 'П' THEN COALESCE(b.balance_out_rub, 0) ELSE 0 END)
            AS DECIMAL(23,8)) AS liabilities_rub,
       CAST(SUM(CASE WHEN s.char_type = 'А' THEN COALESCE(b.balance_out_rub, 0) ELSE 0 END)
            - SUM(CASE WHEN s.char_type = 'П' THEN COALESCE(b.balance_out_rub, 0) ELSE 0 END)
            AS DECIMAL(23,8)) AS net_rub,
       COUNT(*) AS accounts
FROM balance_mart b JOIN spine s ON s.account_rk = b.account_rk AND s.on_date = b.on_date
WHERE b.on_date >= DATE '2018-01-01' GROUP BY ALL
"""


def fx_revaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Change in rouble balance of foreign accounts not explained by that day's movement.

    Balance and movement rows come from one plan; within each account, ordered
    by day with the movement before the day's balance, the previous balance
    row and the same day's movement are read from the preceding rows.
    """
    ledger = Ledger(spark, folder)
    rows = ledger.mart_rows()
    order = F.when(F.col("kind") == "seed", 0).when(F.col("kind") == "move", 1).otherwise(2)
    before = (Window.partitionBy("account_rk").orderBy("on_date", "_order")
              .rowsBetween(Window.unboundedPreceding, -1))
    is_move = F.col("kind") == "move"
    prev_balance = F.last(F.when(~is_move, F.struct("on_date", "balance_out_rub")), True)
    last_move = F.last(F.when(is_move, F.struct("on_date", "debet_amount_rub",
                                                  "credit_amount_rub")), True)
    marked = (rows.withColumn("_order", order)
              .withColumn("_prev", prev_balance.over(before))
              .withColumn("_move", last_move.over(before)))
    same_day = F.col("_move.on_date") == F.col("on_date")
    deb = F.when(same_day, F.col("_move.debet_amount_rub"))
    cre = F.when(same_day, F.col("_move.credit_amount_rub"))
    reval = (F.col("balance_out_rub") - F.col("_prev.balance_out_rub")
             - sign_of(F.col("char_type")) * (zero_if_null(deb) - zero_if_null(cre)))
    return (marked.where((F.col("kind") == "day") & (F.col("on_date") >= F.lit(ledger.lo))
                         & ~is_rouble(F.col("currency_code"))
                         & (F.col("_prev.on_date") == F.date_sub("on_date", 1))
                         & F.col("balance_out_rub").isNotNull()
                         & F.col("_prev.balance_out_rub").isNotNull())
            .select("on_date", "account_rk", round_money(reval).alias("reval")))


FX_REVALUATION_SQL = MART_VIEWS + """
SELECT b.on_date, b.account_rk,
       CAST(ROUND(b.balance_out_rub - p.balance_out_rub
                  - CASE WHEN s.char_type = 'А' THEN 1 ELSE -1 END
                    * (COALESCE(t.debet_amount_rub, 0) - COALESCE(t.credit_amount_rub, 0)), 8)
            AS DECIMAL(23,8)) AS reval
FROM balance_mart b
JOIN spine s ON s.account_rk = b.account_rk AND s.on_date = b.on_date
JOIN ok_accounts a ON a.account_rk = b.account_rk
 AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
JOIN balance_mart p ON p.account_rk = b.account_rk AND p.on_date = b.on_date - 1
LEFT JOIN turnover t ON t.account_rk = b.account_rk AND t.on_date = b.on_date
WHERE b.on_date >= DATE '2018-01-01' AND a.currency_code NOT IN ('810', '643')
  AND b.balance_out_rub IS NOT NULL AND p.balance_out_rub IS NOT NULL
"""


def dormant_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts valid at the end of the range with no turnover for 30 days or more.

    Last activity and the closing balance are one aggregation per account
    over the combined balance and movement rows.
    """
    ledger = Ledger(spark, folder)
    end = F.lit(ledger.hi)
    rows = ledger.mart_rows()
    per_account = rows.groupBy("account_rk").agg(
        F.max(F.when(F.col("kind") == "move", F.col("on_date"))).alias("last_active"),
        F.max(F.when((F.col("kind") == "day") & (F.col("on_date") == end), True))
        .alias("valid_at_end"),
        F.max_by(F.col("balance_out"),
                 F.when((F.col("kind") == "day") & (F.col("on_date") == end), 1)
                 .otherwise(0)).alias("closing"))
    idle = F.datediff(end, F.coalesce(F.col("last_active"), F.lit(ledger.lo - DAY)))
    return (per_account.where(F.col("valid_at_end"))
            .withColumn("idle_days", idle)
            .where(F.col("idle_days") >= DORMANT_DAYS)
            .select("account_rk", "last_active", "idle_days",
                    F.col("closing").alias("balance_out")))


DORMANT_ACCOUNTS_SQL = MART_VIEWS + """
SELECT a.account_rk, l.last_active,
       CAST(DATE '2018-03-31' - COALESCE(l.last_active, DATE '2017-12-31') AS INTEGER)
         AS idle_days, b.balance_out
FROM ok_accounts a
LEFT JOIN (SELECT account_rk, MAX(on_date) AS last_active FROM turnover GROUP BY 1) l
  ON l.account_rk = a.account_rk
LEFT JOIN balance_mart b ON b.account_rk = a.account_rk AND b.on_date = DATE '2018-03-31'
WHERE DATE '2018-03-31' BETWEEN a.data_actual_date AND a.data_actual_end_date
  AND DATE '2018-03-31' - COALESCE(l.last_active, DATE '2017-12-31') >= 30
"""


def negative_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Negative account-days and their position within each run of negative days."""
    ledger = Ledger(spark, folder)
    rows = ledger.balance_mart().where((F.col("on_date") >= F.lit(ledger.lo))
                                       & (F.col("balance_out") < 0))
    w = Window.partitionBy("account_rk").orderBy("on_date")
    grouped = rows.withColumn("run", F.date_sub("on_date", F.row_number().over(w)))
    run_w = Window.partitionBy("account_rk", "run").orderBy("on_date")
    return grouped.select("on_date", "account_rk", "balance_out", "balance_out_rub",
                          F.row_number().over(run_w).cast("int").alias("run_day"))


NEGATIVE_BALANCES_SQL = MART_VIEWS + """
SELECT on_date, account_rk, balance_out, balance_out_rub,
       CAST(row_number() OVER (PARTITION BY account_rk, grp ORDER BY on_date) AS INTEGER)
         AS run_day
FROM (SELECT *, on_date - CAST(row_number() OVER (PARTITION BY account_rk ORDER BY on_date)
                               AS INTEGER) AS grp
      FROM balance_mart WHERE on_date >= DATE '2018-01-01' AND balance_out < 0)
"""


def large_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Posting lines whose larger side is worth at least 600,000 roubles."""
    ledger = Ledger(spark, folder)
    lines = lookups.possibly_large(ledger.feeds.posting, ledger.rate_closure, LARGE_POSTING_RUB)
    rates = lookups.account_day_rates(lines, ledger.accounts_ok, ledger.rate_closure)
    return lookups.large_lines(lines, rates, LARGE_POSTING_RUB)


_POSTING_RATE = """
line_rates AS (
  SELECT DISTINCT p.oper_date, p.account_rk, COALESCE(r.reduced_cource, 1) AS rate
  FROM (SELECT oper_date, credit_account_rk AS account_rk FROM posting
        UNION SELECT oper_date, debet_account_rk FROM posting) p
  LEFT JOIN ok_accounts a ON a.account_rk = p.account_rk
   AND p.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
  LEFT JOIN closure r ON r.currency_rk = a.currency_rk AND p.oper_date >= r.valid_from
   AND (r.valid_to IS NULL OR p.oper_date <= r.valid_to)
)"""

LARGE_POSTINGS_SQL = MART_VIEWS + "," + _POSTING_RATE + """
SELECT * FROM (
  SELECT p.*, CAST(ROUND(greatest(COALESCE(abs(p.credit_amount * rc.rate), 0),
                                  COALESCE(abs(p.debet_amount * rd.rate), 0)), 2)
                   AS DECIMAL(38,2)) AS rub
  FROM posting p
  JOIN line_rates rc ON rc.oper_date = p.oper_date AND rc.account_rk = p.credit_account_rk
  JOIN line_rates rd ON rd.oper_date = p.oper_date AND rd.account_rk = p.debet_account_rk)
WHERE rub >= 600000
"""


def top_accounts_by_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """The ten accounts with the largest rouble turnover in each month.

    ``row_number() <= 10`` lets Spark insert a partial per-group limit before
    the shuffle, so each month's ranking receives a bounded number of rows.
    """
    monthly = _monthly_turnover(Ledger(spark, folder))
    total = (zero_if_null(F.col("debet_amount_rub")) + zero_if_null(F.col("credit_amount_rub")))
    w = Window.partitionBy("month").orderBy(F.col("total_rub").desc(), F.col("account_rk"))
    return (monthly.withColumn("total_rub", total.cast(MONEY))
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= TOP_N)
            .select("month", F.col("rank").cast("int"), "account_rk", "total_rub"))


TOP_ACCOUNTS_BY_TURNOVER_SQL = MART_VIEWS + """
SELECT month, CAST(rnk AS INTEGER) AS rank, account_rk, total_rub FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_rub DESC, account_rk) AS rnk
  FROM (SELECT CAST(date_trunc('month', on_date) AS DATE) AS month, account_rk,
               CAST(COALESCE(SUM(debet_amount_rub), 0) + COALESCE(SUM(credit_amount_rub), 0)
                    AS DECIMAL(23,8)) AS total_rub
        FROM turnover GROUP BY ALL))
WHERE rnk <= 10
"""


def account_pair_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Money moved between each ordered pair of accounts per month."""
    postings = Ledger(spark, folder).postings
    return (postings.groupBy(F.trunc("oper_date", "month").alias("month"),
                             "credit_account_rk", "debet_account_rk")
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.sum("credit_amount").cast(MONEY).alias("credit_amount"),
                 F.sum("debet_amount").cast(MONEY).alias("debet_amount")))


ACCOUNT_PAIR_FLOWS_SQL = MART_VIEWS + """
SELECT CAST(date_trunc('month', oper_date) AS DATE) AS month, credit_account_rk,
       debet_account_rk, COUNT(*) AS postings,
       CAST(SUM(credit_amount) AS DECIMAL(23,8)) AS credit_amount,
       CAST(SUM(debet_amount) AS DECIMAL(23,8)) AS debet_amount
FROM postings GROUP BY ALL
"""


def account_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Share of posting lines naming each account."""
    lines = Ledger(spark, folder).feeds.posting
    total = lines.select(F.count(F.lit(1))).scalar()
    named = lines.select("oper_date", F.explode(F.array_distinct(
        F.array("credit_account_rk", "debet_account_rk"))).alias("account_rk"))
    return (named.groupBy("account_rk")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("oper_date").alias("first_day"),
                 F.max("oper_date").alias("last_day"))
            .select("account_rk", "lines", (F.col("lines") / total).alias("share"),
                    "first_day", "last_day"))


ACCOUNT_ACTIVITY_PROFILE_SQL = """
SELECT account_rk, COUNT(*) AS lines,
       COUNT(*) / (SELECT COUNT(*) FROM posting) AS share,
       MIN(oper_date) AS first_day, MAX(oper_date) AS last_day
FROM (SELECT oper_date, credit_account_rk AS account_rk FROM posting
      UNION ALL
      SELECT oper_date, debet_account_rk FROM posting
      WHERE debet_account_rk <> credit_account_rk)
GROUP BY account_rk
"""


def _reconciled(stated: DataFrame, computed: DataFrame) -> DataFrame:
    """Stated balances beside the computed ones of the same day and account, and how they compare."""
    joined = (stated.select("on_date", "account_rk", F.col("balance_out").alias("stated"))
              .join(computed.select("on_date", "account_rk", F.col("balance_out").alias("computed"),
                                    F.lit(True).alias("_found")), ["on_date", "account_rk"], "left"))
    diff = (F.col("stated") - F.col("computed")).cast(MONEY)
    status = (F.when(F.col("_found").isNull(), "missing").when(diff.isNull(), "unknown")
              .when(diff == 0, "match").otherwise("differs"))
    return joined.select("on_date", "account_rk", "stated", "computed", diff.alias("diff"),
                         status.alias("status"))


def balance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Balances stated by the source at month ends against the computed mart."""
    ledger, days = Ledger(spark, folder), F.col("on_date").isin(*RECONCILED_DAYS)
    return _reconciled(ledger.balances.where(days), ledger.balance_mart(max(RECONCILED_DAYS)).where(days))


def balance_reconciliation_range(spark: SparkSession, folder: str) -> DataFrame:
    """Balances stated for any month end against the computed mart, its first day included."""
    ledger, month_end = Ledger(spark, folder), F.col("on_date") == F.last_day("on_date")
    return _reconciled(ledger.balances.where(month_end), ledger.balance_mart().where(month_end))


BALANCE_RECONCILIATION_SQL = MART_VIEWS + """
SELECT s.on_date, s.account_rk, s.balance_out AS stated, c.balance_out AS computed,
       CAST(s.balance_out - c.balance_out AS DECIMAL(23,8)) AS diff,
       CASE WHEN c.account_rk IS NULL THEN 'missing'
            WHEN s.balance_out IS NULL THEN 'unknown'
            WHEN s.balance_out - c.balance_out = 0 THEN 'match' ELSE 'differs' END AS status
FROM balances s
LEFT JOIN balance_mart c ON c.on_date = s.on_date AND c.account_rk = s.account_rk
WHERE s.on_date IN (DATE '2018-01-31', DATE '2018-02-28')
"""


BALANCE_RECONCILIATION_RANGE_SQL = MART_VIEWS + """
SELECT s.on_date, s.account_rk, s.balance_out AS stated, c.balance_out AS computed,
       CAST(s.balance_out - c.balance_out AS DECIMAL(23,8)) AS diff,
       CASE WHEN c.account_rk IS NULL THEN 'missing'
            WHEN s.balance_out IS NULL OR c.balance_out IS NULL THEN 'unknown'
            WHEN s.balance_out = c.balance_out THEN 'match' ELSE 'differs' END AS status
FROM balances s
LEFT JOIN balance_mart c ON c.on_date = s.on_date AND c.account_rk = s.account_rk
WHERE s.on_date = last_day(s.on_date)
"""


def balance_identity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Opening plus signed turnover equals closing, per account and fully covered month.

    One pass over the combined balance and movement rows: each day row
    counts towards its month (days, type, closing balance), each month-end
    balance opens the next month, each movement adds to its month's net.
    Account types are compared by their sign: numbers are aggregated without
    sorting the rows first.
    """
    ledger = Ledger(spark, folder)
    rows = ledger.mart_rows()
    month = F.trunc("on_date", "month")
    none = F.lit(None)
    entry = "struct<month:date,day:int,sign:int,on_date:date,balance:decimal(23,8)," \
            "opening:decimal(23,8),opens:boolean,net:decimal(23,8)>"

    def item(month_col, day, sign, on_date, balance, opening, opens, net):
        return F.struct(month_col.alias("month"), day.alias("day"), sign.alias("sign"),
                        on_date.alias("on_date"), balance.alias("balance"),
                        opening.alias("opening"), opens.alias("opens"), net.alias("net"))

    no_money = null_money()
    as_day = item(month, F.lit(1), sign_of(F.col("char_type")).cast("int"), F.col("on_date"), F.col("balance_out"),
                  no_money, F.lit(None).cast("boolean"), no_money)
    as_opening = item(F.date_add("on_date", 1), F.lit(0), none.cast("int"),
                      none.cast("date"), no_money, F.col("balance_out"), F.lit(True), no_money)
    as_move = item(month, F.lit(0), none.cast("int"), none.cast("date"), no_money, no_money,
                   F.lit(None).cast("boolean"),
                   (zero_if_null(F.col("debet_amount")) - zero_if_null(F.col("credit_amount")))
                   .cast(MONEY))
    month_end = F.col("on_date") == F.last_day("on_date")
    kind = F.col("kind")
    entries = (F.when(kind == "move", F.array(as_move))
               .when((kind == "day") & month_end, F.array(as_day, as_opening))
               .when(kind == "day", F.array(as_day))
               .when(month_end, F.array(as_opening))
               .otherwise(F.array().cast(f"array<{entry}>")))
    per_month = (rows.select("account_rk", F.inline(entries))
                 .where(F.col("month") >= F.lit(ledger.lo))
                 .groupBy("month", "account_rk")
                 .agg(F.sum("day").alias("days"), F.min("sign").alias("least_sign"),
                      F.max("sign").alias("sign"),
                      F.max_by("balance", "on_date").alias("closing"),
                      F.max("opening").alias("opening"), F.max("opens").alias("opens"),
                      F.sum("net").alias("net")))
    covered = per_month.where((F.col("days") == F.dayofmonth(F.last_day("month")))
                              & F.col("opens") & (F.col("least_sign") == F.col("sign")))
    movement = (F.col("sign") * zero_if_null(F.col("net"))).cast(MONEY)
    return covered.select(
        "month", "account_rk", "opening", movement.alias("movement"), "closing",
        (zero_if_null(F.col("opening")) + movement == F.col("closing")).alias("holds"))


BALANCE_IDENTITY_CHECK_SQL = MART_VIEWS + """,
month_rows AS (
  SELECT CAST(date_trunc('month', b.on_date) AS DATE) AS month, b.account_rk,
         COUNT(*) AS days, COUNT(DISTINCT s.char_type) AS types,
         arg_max(s.char_type, b.on_date) AS char_type, arg_max(b.balance_out, b.on_date) AS closing
  FROM balance_mart b JOIN spine s ON s.account_rk = b.account_rk AND s.on_date = b.on_date
  WHERE b.on_date >= DATE '2018-01-01' GROUP BY ALL
)
SELECT m.month, m.account_rk, o.balance_out AS opening,
       CAST(CASE WHEN m.char_type = 'А' THEN 1 ELSE -1 END
            * COALESCE((SELECT SUM(COALESCE(t.debet_amount, 0) - COALESCE(t.credit_amount, 0))
                        FROM turnover t WHERE t.account_rk = m.account_rk
                          AND date_trunc('month', t.on_date) = m.month), 0)
            AS DECIMAL(23,8)) AS movement,
       m.closing,
       COALESCE(o.balance_out, 0)
         + CAST(CASE WHEN m.char_type = 'А' THEN 1 ELSE -1 END
            * COALESCE((SELECT SUM(COALESCE(t.debet_amount, 0) - COALESCE(t.credit_amount, 0))
                        FROM turnover t WHERE t.account_rk = m.account_rk
                          AND date_trunc('month', t.on_date) = m.month), 0)
            AS DECIMAL(23,8)) = m.closing AS holds
FROM month_rows m
JOIN balance_mart o ON o.account_rk = m.account_rk AND o.on_date = m.month - 1
WHERE m.days = day(last_day(m.month)) AND m.types = 1
"""


def turnover_by_currency_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rouble debit and credit turnover per account currency, with active accounts."""
    detail = Ledger(spark, folder).turnover_detail()
    return (detail.groupBy("on_date", "currency_rk")
            .agg(F.sum(zero_if_null(F.col("debet_amount_rub"))).cast(MONEY).alias("debit_rub"),
                 F.sum(zero_if_null(F.col("credit_amount_rub"))).cast(MONEY).alias("credit_rub"),
                 F.count(F.lit(1)).alias("accounts")))


TURNOVER_BY_CURRENCY_DAY_SQL = MART_VIEWS + """
SELECT t.on_date, a.currency_rk,
       CAST(SUM(COALESCE(t.debet_amount_rub, 0)) AS DECIMAL(23,8)) AS debit_rub,
       CAST(SUM(COALESCE(t.credit_amount_rub, 0)) AS DECIMAL(23,8)) AS credit_rub,
       COUNT(*) AS accounts
FROM turnover t JOIN ok_accounts a ON a.account_rk = t.account_rk
 AND t.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
GROUP BY ALL
"""


def account_type_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which an account's next ok version changes its type or currency."""
    versions = Ledger(spark, folder).accounts_ok
    w = Window.partitionBy("account_rk").orderBy("data_actual_date")
    nxt = versions.select(
        "account_rk", "char_type", "currency_code",
        F.lead("data_actual_date").over(w).alias("change_date"),
        F.lead("char_type").over(w).alias("new_char_type"),
        F.lead("currency_code").over(w).alias("new_currency_code"))
    return (nxt.where(F.col("change_date").isNotNull()
                      & ((F.col("char_type") != F.col("new_char_type"))
                         | (F.col("currency_code") != F.col("new_currency_code"))))
            .select("account_rk", "change_date", F.col("char_type").alias("old_char_type"),
                    "new_char_type", F.col("currency_code").alias("old_currency_code"),
                    "new_currency_code"))


ACCOUNT_TYPE_CHANGES_SQL = MART_VIEWS + """
SELECT account_rk, change_date, char_type AS old_char_type, new_char_type,
       currency_code AS old_currency_code, new_currency_code
FROM (SELECT *, lead(data_actual_date) OVER w AS change_date,
             lead(char_type) OVER w AS new_char_type,
             lead(currency_code) OVER w AS new_currency_code
      FROM ok_accounts WINDOW w AS (PARTITION BY account_rk ORDER BY data_actual_date))
WHERE change_date IS NOT NULL
  AND (char_type <> new_char_type OR currency_code <> new_currency_code)
"""
