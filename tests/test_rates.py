"""Rate calendar and lookups against a brute-force lookup over built quotes."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from ledgerline.operators import rates

D = dt.date


def _quotes(spark):
    rows = [
        (dt.datetime(2021, 3, 1), "EUR", "UAH", Decimal("30")),
        (dt.datetime(2021, 3, 1, 15), "EUR", "UAH", Decimal("31")),     # same day, afternoon
        (dt.datetime(2021, 3, 3), "EUR", "UAH", Decimal("32")),
        (dt.datetime(2021, 3, 3), "EUR", "UAH", Decimal("33")),         # two midnight quotes
        (dt.datetime(2021, 3, 5), "EUR", "UAH", Decimal("0")),          # unusable
        (dt.datetime(2021, 3, 6), "EUR", "UAH", None),                  # unusable
        (dt.datetime(2021, 3, 7, 15), "EUR", "UAH", Decimal("34")),     # afternoon only
        (dt.datetime(2021, 3, 2), "EUR", "EUR", Decimal("1")),
        (dt.datetime(2021, 3, 4), "USD", "UAH", Decimal("-2")),         # unusable
        (dt.datetime(2021, 3, 9), "USD", "CZK", Decimal("22")),         # latest day of the table
    ]
    return spark.createDataFrame(rows, "date timestamp_ntz, asset string, quote string, rate decimal(18,8)")


def _brute(rows, asset, quote, day):
    usable = [r for r in rows if r[3] is not None and r[3] > 0 and r[1] == asset and r[2] == quote]
    exact = [r[3] for r in usable if r[0] == dt.datetime.combine(day, dt.time())]
    if exact:
        return max(exact), True
    before = [r for r in usable if r[0].date() <= day]
    if not before:
        return None, False
    return max(before, key=lambda r: (r[0], r[3]))[3], False


def test_calendar_matches_brute_force(spark):
    fx = _quotes(spark)
    rows = [tuple(r) for r in fx.collect()]
    cal = {(r.asset, r.quote, r.day): (r.rate, r.is_exact) for r in rates.daily_rate_calendar(fx).collect()}
    assert max(d for (_, _, d) in cal) == D(2021, 3, 10), "calendar runs one day past the latest quote day"
    assert (("EUR", "UAH", D(2021, 2, 28)) not in cal), "no row before a pair's first usable quote"
    for (asset, quote, day), (rate, exact) in cal.items():
        assert (rate, exact) == _brute(rows, asset, quote, day), (asset, quote, day)
    assert not any(a == "USD" and q == "UAH" for (a, q, _) in cal), "a pair without usable quotes has no rows"


def test_lookups_and_conversion(spark):
    fx = _quotes(spark)
    rows = [tuple(r) for r in fx.collect()]
    rng = random.Random(1)
    days = [D(2021, 2, 27) + dt.timedelta(days=i) for i in range(20)]
    tx_rows = [(i, rng.choice(days), rng.choice(["UAH", "EUR", "PLN", None]), Decimal(rng.randint(-500, 500)))
               for i in range(200)]
    tx = spark.createDataFrame(tx_rows, "n int, day date, currency string, amount decimal(18,2)")
    exact = {r.n: r.rate for r in rates.rate_exact_lookup(tx, fx, "EUR").collect()}
    asof = {r.n: r.rate for r in rates.rate_asof_lookup(tx, fx, "EUR").collect()}
    conv = {r.n: r for r in rates.convert_amounts(tx, fx).collect()}
    assert len(exact) == len(asof) == len(conv) == 200
    for n, day, cur, amount in tx_rows:
        usable = [r for r in rows if r[3] is not None and r[3] > 0 and r[1] == "EUR" and r[2] == cur]
        want_exact = max([r[3] for r in usable if r[0] == dt.datetime.combine(day, dt.time())], default=None)
        before = [r for r in usable if r[0].date() <= day]
        want_asof = max(before, key=lambda r: (r[0], r[3]))[3] if before else None
        assert exact[n] == want_exact and asof[n] == want_asof, (n, day, cur)
        rate = want_exact if want_exact is not None else want_asof
        want = None if rate is None else float(amount) / float(rate)
        assert conv[n].eur_amount == want
        assert conv[n].btc_amount is None


def test_latest_rate_and_gaps(spark):
    fx = _quotes(spark)
    latest = {(r.asset, r.quote): (r.date, r.rate) for r in rates.latest_rate_per_pair(fx, "2021-03-06").collect()}
    assert latest[("EUR", "UAH")] == (dt.datetime(2021, 3, 3), Decimal("33"))
    gaps = {(r.asset, r.quote): r for r in rates.rate_gap_report(fx).collect()}
    g = gaps[("EUR", "UAH")]
    assert (g.first_day, g.last_day, g.quoted_days, g.missing_days, g.longest_gap) == \
        (D(2021, 3, 1), D(2021, 3, 7), 3, 4, 3)
    assert gaps[("EUR", "EUR")].longest_gap == 0
    rejected = {r.reason for r in rates.rejected_quotes(fx).collect()}
    assert rejected == {"null_rate", "non_positive_rate"}
