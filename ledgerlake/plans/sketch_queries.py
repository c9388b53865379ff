"""Approximate statistics, account clusters and balance forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.money import MONEY
from ledgerlake.operators.graph import connected_components
from ledgerlake.plans.context import Ledger
from ledgerlake.session import shared_dir

DISTINCT_RSD = 0.02
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
FORECAST_DAY = dt.date(2018, 4, 30)


def approx_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct accounts per posting day (HyperLogLog++ sketches)."""
    lines = Ledger(spark, folder).feeds.posting
    named = lines.select("oper_date", F.explode(F.array("credit_account_rk", "debet_account_rk"))
                         .alias("account_rk"))
    return named.groupBy("oper_date").agg(
        F.approx_count_distinct("account_rk", DISTINCT_RSD).alias("approx_accounts"))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of credit amounts per month."""
    lines = Ledger(spark, folder).feeds.posting.where(F.col("credit_amount").isNotNull())
    q = F.percentile_approx("credit_amount", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    return (lines.groupBy(F.trunc("oper_date", "month").alias("month"))
            .agg(q.alias("q"))
            .select("month", *[F.col("q")[i].cast(MONEY).alias(name)
                               for i, name in enumerate(("p25", "p50", "p75", "p99"))]))


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts named by at least 1% of posting lines, counted over all lines.

    Counts are summed in each task before the shuffle, so an account sends one row per task.
    """
    lines = Ledger(spark, folder).feeds.posting
    named = lines.select(F.explode(F.array_distinct(
        F.array("credit_account_rk", "debet_account_rk"))).alias("account_rk"))
    counts = named.groupBy("account_rk").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.where(F.col("est_lines") >= HEAVY_SHARE * lines.count())


def account_flow_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of accounts connected by postings, labelled by their smallest account."""
    shared_dir(spark)
    lines = Ledger(spark, folder).feeds.posting
    edges = lines.select(F.col("credit_account_rk").alias("a"),
                         F.col("debet_account_rk").alias("b"))
    nodes = (lines.select(F.explode(F.array("credit_account_rk", "debet_account_rk"))
                          .alias("node")).distinct())
    return connected_components(nodes, edges).withColumnRenamed("node", "account_rk")


ACCOUNT_FLOW_COMPONENTS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT credit_account_rk AS a, debet_account_rk AS b FROM posting
  UNION SELECT DISTINCT debet_account_rk, credit_account_rk FROM posting
), walk(node, reach) AS (
  SELECT a, a FROM edges
  UNION
  SELECT w.node, e.b FROM walk w JOIN edges e ON e.a = w.reach
), labels AS (SELECT node, MIN(reach) AS component FROM walk GROUP BY node)
SELECT node AS account_rk, component, COUNT(*) OVER (PARTITION BY component) AS size
FROM labels
"""


def balance_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Closing balance of each account on 2018-04-30 from a linear trend of its daily history.

    The trend is a least-squares line through the account's daily balances
    of the range (``regr_slope`` / ``regr_intercept``, one aggregation);
    accounts with a single day keep their last balance.
    """
    ledger = Ledger(spark, folder)
    rows = (ledger.balance_mart().where(F.col("on_date") >= F.lit(ledger.lo))
            .where(F.col("balance_out").isNotNull())
            .withColumn("t", F.datediff("on_date", F.lit(ledger.lo)).cast("double"))
            .withColumn("y", F.col("balance_out").cast("double")))
    fit = rows.groupBy("account_rk").agg(
        F.count(F.lit(1)).alias("days"), F.max("on_date").alias("last_date"),
        F.max_by("balance_out", "on_date").alias("last_balance"),
        F.regr_slope("y", "t").alias("slope"), F.regr_intercept("y", "t").alias("intercept"))
    horizon = float((FORECAST_DAY - ledger.lo).days)
    trend = F.col("intercept") + F.col("slope") * F.lit(horizon)
    forecast = F.when(F.col("slope").isNull(), F.col("last_balance").cast("double")).otherwise(trend)
    return fit.select("account_rk", "days", "last_date", "last_balance",
                      F.lit(FORECAST_DAY).alias("forecast_date"),
                      F.round(forecast, 2).cast("decimal(23,2)").alias("forecast_balance"))
