"""Hot keys: a posting key repeated thousands of times and a hot account's statement.

The rows are invented for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlake.operators import ingest, marts, temporal
from tests.helpers import d, feed, money

LO, HI = d("2018-01-01"), d("2018-01-31")


def test_repeated_key_is_summed_once_per_file(spark):
    hot = [{"oper_date": d("2018-01-03"), "credit_account_rk": 1, "debet_account_rk": 2,
            "credit_amount": money("0.01"), "debet_amount": money("0.02"),
            "load_date": d("2018-01-03")}] * 5000
    late = [dict(hot[0], credit_amount=money(1), load_date=d("2018-01-09"))] * 10
    other = [{"oper_date": d("2018-01-04"), "credit_account_rk": 3, "debet_account_rk": 2,
              "credit_amount": money(i), "debet_amount": None, "load_date": d("2018-01-04")}
             for i in range(100)]
    rows = {(r.credit_account_rk, r.oper_date): (r.credit_amount, r.debet_amount)
            for r in ingest.load_postings(feed(spark, "posting", hot + late + other)).collect()}
    assert rows[(1, d("2018-01-03"))] == (money(50), money(100))
    assert rows[(3, d("2018-01-04"))] == (money(sum(range(100))), None)


def test_parts_of_a_day_are_one_movement(spark):
    accounts = feed(spark, "account_version", [
        {"data_actual_date": start, "data_actual_end_date": end, "account_rk": 1, "account_number": "30102810" + "0" * 12,
         "char_type": "А", "currency_rk": 34, "currency_code": "643", "load_date": LO, "line_no": n}
        for n, (start, end) in enumerate([(LO, d("2018-01-03")), (d("2018-01-05"), d("2018-01-06"))])])
    islands = temporal.account_islands(ingest.ok_accounts(ingest.load_accounts(accounts)), LO, HI)
    parts = spark.createDataFrame(
        [(d(f"2018-01-0{day}"), 1, money(credit), money(debet)) for day, credit, debet in
         [(2, None, 5), (2, None, 6), (2, 1, None), (4, None, 100), (5, None, 2), (5, None, 3)]],
        "on_date date, account_rk bigint, credit_amount decimal(23,8), debet_amount decimal(23,8)")
    seed = spark.createDataFrame([(d("2017-12-31"), 1, 34, money(7))],
                                 "on_date date, account_rk bigint, currency_rk bigint, balance_out decimal(23,8)")
    rates = spark.createDataFrame([], "currency_rk bigint, on_date date, reduced_cource decimal(14,8)")
    rows = marts.balances_from_legs(parts, islands, seed, rates, LO, keep_moves=True).collect()
    assert sorted((r.on_date.day, r.credit_amount, r.debet_amount) for r in rows if r.kind == "move") == [
        (2, money(1), money(11)), (5, None, money(5))]
    balances = [(1, money(7)), (2, money(17)), (3, money(17)), (5, money(5)), (6, money(5)), (31, money(7))]
    assert sorted((r.on_date.day, r.balance_out) for r in rows if r.kind != "move") == balances
    plain = marts.balances_from_legs(parts, islands, seed, rates, LO).collect()
    assert sorted((r.on_date.day, r.balance_out) for r in plain) == balances
