"""Late rates, exchange cost and cash: small tables made up for the tests, and laws on the odd tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import household, rates
from ledgerline.plans import household as reports
from ledgerline.plans import ledger, refresh
from ledgerline.sources import feeds
from ledgerline.sources.feeds import decode_rate_feed
from ledgerline.sources.tables import read_table

from .conftest import data_dir

QUOTE = "date timestamp_ntz, asset string, quote string, rate decimal(18,8)"


def converted_rows(df):
    columns = ["src_file", "line_no", *[f"{a.lower()}_amount" for a in rates.ASSETS]]
    return {tuple(r)[:2]: tuple(r)[2:] for r in df.select(*columns).collect()}


def test_only_days_with_another_rate_are_revalued(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    quotes = [(day(1), "EUR", "UAH", Decimal(40)), (day(9), "EUR", "UAH", Decimal(50))]
    before = spark.createDataFrame(quotes, QUOTE)
    after = spark.createDataFrame(quotes + [(day(4), "EUR", "UAH", Decimal(44)), (day(4), "EUR", "CZK", Decimal(25))], QUOTE)
    tx = spark.createDataFrame([("f", n, day(n).date(), "UAH" if n < 12 else "CZK", Decimal(-440)) for n in (1, 4, 7, 9, 11, 12)] +
                               [("g", 1, day(4).date(), None, Decimal(1))],
                               "src_file string, line_no int, day date, currency string, amount decimal(18,2)")
    targets = refresh.new_targets(spark, "revalued")
    refresh.save_converted(tx, before, targets)
    files = set(spark.table(targets.table("converted")).inputFiles())
    found = refresh.revalue_converted(spark, targets, before, after)
    assert {(r.line_no, r.asset, r.rate_before and int(r.rate_before), int(r.rate_after), r.amount_after) for r in found.collect()} == {
        (4, "EUR", 40, 44, -10.0), (7, "EUR", 40, 44, -10.0), (12, "EUR", None, 25, -17.6)}
    assert converted_rows(spark.table(targets.table("converted"))) == converted_rows(rates.convert_amounts(tx, after))
    replaced = {f.split("day=")[1][:10] for f in files - set(spark.table(targets.table("converted")).inputFiles())}
    assert replaced == {"2024-01-04", "2024-01-07", "2024-01-12"}


def test_corrected_amounts_equal_a_rebuild(spark):
    tables = data_dir("odd")
    found = reports.revalue_after_late_rates(spark, tables)
    assert found.columns == ["src_file", "line_no", "asset", "rate_before", "rate_after", "amount_before", "amount_after"]
    quotes, feed = read_table(spark, tables, "fx_quotes"), read_table(spark, tables, "rate_feed")
    tx = ledger.with_day(ledger.union_sources(spark, tables, ids=False))
    on_time = feed.where("feed_date NOT BETWEEN '20230301' AND '20230331'")
    before, after = (converted_rows(rates.convert_amounts(tx, rates.complete_quotes(quotes, decode_rate_feed(f)))) for f in (on_time, feed))
    wanted = {(*key, asset): (old, new) for key in before for asset, old, new in zip(rates.ASSETS, before[key], after[key]) if old != new}
    got = {(r.src_file, r.line_no, r.asset): (r.amount_before, r.amount_after) for r in found.collect()}
    # A rate may change where the amount is 0.
    assert {k: v for k, v in got.items() if v[0] != v[1]} == wanted and len(wanted) > 0


def test_exchange_cost(spark):
    texts = [("- 4 400,00 - 100,00 EUR", -4400), ("-4 500,00  100,00 EUR", -4500), ("- 300,00 - 1 000,50 PLN", -300), ("- 50,00", -50),
             ("- 4 400,00 - 100,00 EUR", 4400), ("- 4 400,00 - 100.00 EUR", -4400), ("- 4 400,00 - 100,00 eur", -4400), (None, -1)]
    tx = spark.createDataFrame([(dt.date(2024, 1, 5), Decimal(a), t) for t, a in texts], "date date, amount decimal(18,2), amount_orig string")
    quotes = spark.createDataFrame([(dt.datetime(2024, 1, 1), "EUR", "UAH", Decimal(42)), (dt.datetime(2024, 1, 1), "EUR", "CZK", Decimal(1))], QUOTE)
    got = {r.currency: tuple(r)[2:] for r in household.card_exchange_cost(tx, quotes).collect()}
    assert got == {"EUR": (2, Decimal(200), Decimal(8900), 8400.0, 500.0, 0), "PLN": (0, Decimal(0), Decimal(0), 0.0, 0.0, 1)}


def test_cash_that_nobody_wrote_down(spark):
    rows = [(dt.date(2024, 1, 3), -100.0, False), (dt.date(2024, 1, 9), 20.0, False), (dt.date(2024, 1, 9), -50.0, True),
            (dt.date(2024, 3, 1), -40.0, True), (dt.date(2024, 3, 1), None, True)]
    got = [tuple(r)[1:] for r in household.cash_gap(spark.createDataFrame(rows, "day date, eur_amount double, noted boolean")).orderBy("month").collect()]
    assert got == [(80.0, 50.0, 30.0, 0), (0.0, 40.0, -10.0, 1)]


def test_cash_reconciliation_adds_up(spark):
    tables = data_dir("odd")
    months = reports.cash_reconciliation(spark, tables).orderBy("month").collect()
    tagged = ledger.tagged_transactions(spark, tables, ("pb", "alfa", "cs"), ids=False).where("category = 'CASH'")
    drawn = ledger.converted_transactions(spark, tables, tagged).agg(F.sum("eur_amount")).first()[0]
    assert abs(sum(m.drawn for m in months) + drawn) < 1e-6 * abs(drawn) and any(m.noted for m in months)
    assert abs(months[-1].unexplained - sum(m.drawn - m.noted for m in months)) < 1e-6 * abs(drawn)


def test_numbers_follow_the_order_of_far_apart_fetches(spark):
    keys = [3, 1, 10 ** 15, 7, 5, 9, 2]
    df = spark.createDataFrame([(k, p) for k in keys for p in range(k % 4 + 1)], "fetch_id long, position int")
    for bounds in ([], [2, 7, 7, 10 ** 15], [3]):
        got = sorted((r.fetch_id, r.position, r.n) for r in feeds.number_in_order(df, "fetch_id", "position", bounds).collect())
        assert [n for *_, n in got] == list(range(1, df.count() + 1))
