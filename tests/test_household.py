"""Household reports on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.operators import household, rates, tagging, transfers
from ledgerline.plans import household as reports

from .conftest import data_dir

D = dt.date


@pytest.fixture(scope="module")
def quotes(spark):
    # One EUR costs 10 CZK, and 20 CZK from March on.
    rows = [(dt.datetime(2020, 1, 1), "EUR", "CZK", Decimal(10)), (dt.datetime(2020, 3, 1), "EUR", "CZK", Decimal(20))]
    return spark.createDataFrame(rows, "date timestamp_ntz, asset string, quote string, rate decimal(18,8)")


def test_balances_fill_months_without_transactions(spark, quotes):
    rows = [("cs", None, "CZK", dt.datetime(2020, 1, 5), Decimal(100)), ("cs", None, "CZK", dt.datetime(2020, 3, 5), Decimal(-40)),
            ("cs", "1", "XXX", dt.datetime(2020, 4, 5), Decimal(7))]
    tx = spark.createDataFrame(rows, "source string, account string, currency string, date_time timestamp_ntz, amount decimal(18,2)")
    got = {(r.account, r.month_end): (float(r.balance), r.eur_balance) for r in household.month_end_balances(tx, quotes).collect()}
    assert got == {(None, D(2020, 1, 31)): (100, 10), (None, D(2020, 2, 29)): (100, 10), (None, D(2020, 3, 31)): (60, 3),
                   (None, D(2020, 4, 30)): (60, 3), ("1", D(2020, 4, 30)): (7, None)}


def test_trend_compares_with_the_same_month_a_year_earlier(spark):
    rows = [(" Shop", D(2020, 2, 1), -5.0), ("shop", D(2021, 2, 9), -8.0), ("shop", D(2021, 3, 9), -1.0), (None, D(2021, 3, 9), -1.0)]
    got = household.merchant_spend_trend(spark.createDataFrame(rows, "operation string, day date, eur_amount double")).collect()
    assert {(r.op_key, r.month, r.spend, r.year_ago, r.change) for r in got} == {
        ("shop", D(2020, 2, 1), 5, None, None), ("shop", D(2021, 2, 1), 8, 5, 3), ("shop", D(2021, 3, 1), 1, None, None)}


def test_budgets_without_spending_are_listed(spark, quotes):
    monthly = spark.createDataFrame([(D(2020, 2, 1), "FOOD", 12.0), (D(2020, 3, 1), "FUN", 1.0)], "month date, category string, spend double")
    budgets = spark.createDataFrame([("FOOD", Decimal(100), "CZK")], "category string, amount decimal(18,2), currency string")
    got = {(r.month.month, r.category): (r.spend, r.budget_eur, r.overrun) for r in household.budget_overruns(monthly, budgets, quotes).collect()}
    assert got == {(2, "FOOD"): (12, 10, 2), (3, "FOOD"): (0, 5, 0), (3, "FUN"): (1, None, None)}


def test_runs_of_missing_months(spark):
    rows = [("pb", "1", D(2020, 1, 3)), ("pb", "1", D(2020, 4, 3)), ("cs", "2", D(2020, 6, 30)), ("cs", "2", D(2020, 6, 1))]
    got = household.missing_statements(spark.createDataFrame(rows, "source string, account string, day date")).collect()
    assert {tuple(r) for r in got} == {("pb", "1", D(2020, 2, 1), D(2020, 3, 1), 2), ("pb", "1", D(2020, 5, 1), D(2020, 6, 1), 2)}


def test_feed_fills_missing_quotes_once(spark, quotes):
    feed = spark.createDataFrame([("20200301", "EUR", Decimal(30), True), ("20200301", "CZK", Decimal("1.2"), True), ("bad", "EUR", Decimal(1), True),
                                  ("20200302", "EUR", Decimal(31), False), ("20200301", None, Decimal(3), True)],
                                 "feed_date string, asset string, rate decimal(18,8), latest boolean")
    full = rates.complete_quotes(quotes, feed)
    added = {(r.asset, r.quote): float(r.rate) for r in full.where("origin = 'feed'").collect()}
    assert added == {("EUR", "EUR"): 1, ("EUR", "UAH"): 30, ("CZK", "CZK"): 1, ("CZK", "UAH"): 1.2, ("CZK", "EUR"): 0.04,
                     ("UAH", "UAH"): 1, ("UAH", "EUR"): 0.03333333, ("UAH", "CZK"): 0.83333333}
    assert rates.complete_quotes(full.drop("origin"), feed).where("origin = 'feed'").isEmpty()


def test_monthly_transfer_repeated_for_years(spark):
    rows = []
    for i in range(240):
        day = dt.datetime(2000 + i // 12, i % 12 + 1, 10)
        rows += [(f"o{i}", day, "A", "B", Decimal(-5), None), (f"i{i}", day + dt.timedelta(days=i % 5), "B", "A", Decimal(5), None)]
    cs = spark.createDataFrame(rows, "id string, date_time timestamp_ntz, account string, partner_account string, amount decimal(18,2), currency string")
    got = {(r.out_id, r.in_id) for r in transfers.internal_transfer_pairs(cs).collect()}
    assert got == {(f"o{i}", f"i{i}") for i in range(240) if i % 5 <= 3}


def test_changed_rules(spark):
    rules = spark.createDataFrame([(1, "pb", "EQ", "a", "X"), (2, "cs", "EQ", "a", "X")],
                                  "rule_id long, provider string, func string, pattern string, tag string")
    got = tagging.change_rules(rules, [("pb", "CONTAINS", "b", ["Y", "Z"])], [("pb", "a")]).collect()
    assert {(r.provider, r.pattern, r.tag) for r in got} == {("cs", "a", "X"), ("pb", "b", "Y"), ("pb", "b", "Z")}


def test_reports_keep_their_laws(spark):
    tables = data_dir("odd")
    assert reports.restated_months_report(spark, tables, D(2100, 1, 1)).isEmpty()
    assert reports.rule_change_preview(spark, tables, [], []).isEmpty()
    flow = reports.household_cash_flow(spark, tables).collect()
    assert flow and all(abs(r.saved - (r.income - r.spend)) < 1e-9 for r in flow)
