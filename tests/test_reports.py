"""Reports on built rows: brute-force checks, and error bounds for the approximate ones."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import reports
from ledgerline.schema import CANONICAL


def _tx(spark, n=3000, seed=2):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        month = rng.randint(0, 11)
        day = dt.datetime(2021, 1 + month, rng.randint(1, 28), 12)
        op = rng.choice(["Rent", "Gym", "Coffee  Shop", " coffee shop ", f"Shop {rng.randint(0, 300)}", None])
        amount = Decimal(rng.choice([-30, -30, -12, 45, -1000])) if op != "Rent" else Decimal("-500.00")
        rows.append((f"f{i % 9}.csv", i, f"id{i:05d}", day, rng.choice(["pb", "alfa"]), rng.choice(["1", "2"]),
                     op, amount, rng.choice(["UAH", None]), dt.datetime(2022, 1, 1) if i % 5 else day))
    return spark.createDataFrame(rows, "src_file string, line_no int, id string, date_time timestamp_ntz, "
                                       "source string, account string, operation string, amount decimal(18,2), "
                                       "currency string, loaded_at timestamp_ntz")


def test_running_balance_deals_rows_once(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as for tables too large to broadcast
    try:
        plan = reports.account_running_balance(_tx(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert plan.count("Exchange") == 4, "one for the rows, three for the day totals"


def test_recurring_payments_brute_force(spark):
    df = _tx(spark)
    got = {(r.source, r.account, r.operation, r.amount): (r.first_month, r.last_month, r.months, r.longest_run)
           for r in reports.recurring_payments(df).collect()}
    groups: dict[tuple, set] = {}
    for r in df.collect():
        if r.amount < 0:
            groups.setdefault((r.source, r.account, r.operation, r.amount), set()).add(
                (r.date_time.year, r.date_time.month))
    want = {}
    for key, months in groups.items():
        idx = sorted(y * 12 + m for y, m in months)
        best = run = 1
        for a, b in zip(idx, idx[1:]):
            run = run + 1 if b == a + 1 else 1
            best = max(best, run)
        if best >= 3:
            first, last = min(months), max(months)
            want[key] = (dt.date(*first, 1), dt.date(*last, 1), len(months), best)
    assert want and got == want


def test_unusual_amounts_brute_force(spark):
    rows = [("pb", "1", "Taxi", Decimal(v)) for v in ["-10", "-11", "-9", "-10", "-12", "-500", "-10"]]
    rows += [("pb", "1", "Flat", Decimal("-5"))] * 6 + [("pb", "1", "Few", Decimal("-1"))] * 3 + [
        ("pb", "1", "Few", Decimal("-900"))]
    df = spark.createDataFrame([(f"id{i}", *r) for i, r in enumerate(rows)],
                               "id string, source string, account string, operation string, amount decimal(18,2)")
    got = {r.id: (r.med, r.mad) for r in reports.unusual_amounts(df).collect()}
    xs = [10, 11, 9, 10, 12, 500, 10]
    med = statistics.median(xs)
    mad = statistics.median(abs(x - med) for x in xs)
    assert got == {"id5": (med, mad)}


def test_distinct_estimate_within_five_percent(spark):
    df = _tx(spark, n=6000)
    got = {(r.source, r.month): r.distinct_ops for r in reports.approx_distinct_operations(df).collect()}
    exact = df.where(F.col("operation").isNotNull()).groupBy(
        "source", F.trunc(F.col("date_time").cast("date"), "month").alias("m")).agg(
        F.countDistinct("operation").alias("n")).collect()
    for r in exact:
        assert abs(got[(r.source, r.m)] - r.n) <= 0.05 * r.n


def test_quantiles_rank_within_one_percent(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["FOOD", "HOME"]), -rng.lognormvariate(3, 1)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "category string, eur_amount double")
    for r in reports.approx_expense_quantiles(df).collect():
        xs = sorted(-a for c, a in rows if c == r.category)
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = xs.index(v) + 1
            assert abs(rank - math.ceil(q * n)) <= 0.01 * n


def test_frequent_operations_thresholds(spark):
    df = _tx(spark, n=4000)
    got = {r.op_key: r.est_count for r in reports.frequent_operations(df).collect()}
    keys = [(" ".join(r.operation.strip("  ").lower().split(" ")).replace("  ", " ") if r.operation else None)
            for r in df.collect()]
    counts: dict[str, int] = {}
    for k in keys:
        if k is not None:
            while "  " in k:
                k = k.replace("  ", " ")
            counts[k] = counts.get(k, 0) + 1
    n = len(keys)
    for k, c in counts.items():
        if c >= 0.001 * n:
            assert abs(got[k] - c) <= 0.0005 * n
        if c < 0.0005 * n:
            assert k not in got
    assert got["coffee shop"] == counts["coffee shop"]


def test_sample_is_reproducible_and_sized(spark):
    df = _tx(spark, n=6000).withColumn("tags", F.array()).withColumn("category", F.lit("OTHER"))
    first = {r.id for r in reports.sample_for_review(df).collect()}
    again = {r.id for r in reports.sample_for_review(df.repartition(5)).collect()}
    assert first == again
    n = df.count()
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    other_seed = {r.id for r in reports.sample_for_review(df, seed=99).collect()}
    assert other_seed != first


def test_running_balance_exact(spark):
    df = _tx(spark, n=500)
    got = {r.id: r.balance for r in reports.account_running_balance(df).collect()}
    acc: dict[tuple, Decimal] = {}
    for r in sorted(df.collect(), key=lambda r: (r.date_time, r.id)):
        key = (r.source, r.account, r.currency)
        acc[key] = acc.get(key, Decimal(0)) + r.amount
        assert got[r.id] == acc[key]


def test_late_arrivals(spark):
    df = _tx(spark, n=500)
    rows = {(r.source, r.month): r for r in reports.late_arrival_report(df).collect()}
    for (source, month), r in rows.items():
        part = [x for x in df.collect() if x.source == source and x.date_time.date().replace(day=1) == month]
        lags = [(x.loaded_at.date() - x.date_time.date()).days for x in part]
        assert (r.tx_count, r.max_lag_days, r.late_count) == (len(part), max(lags), sum(lag > 30 for lag in lags))


def test_running_balance_of_the_first_day_follows_the_clock(spark):
    rows = [{"src_file": "f", "line_no": n, "id": f"pb-{h}-1", "source": "pb", "account": "1", "currency": "UAH",
             "date_time": dt.datetime(1970, 1, 1, hour), "amount": Decimal(n)}
            for n, hour, h in ((1, 10, "aa"), (2, 9, "ff"), (3, 9, "bb"), (4, 0, "cc"))]
    got = reports.account_running_balance(spark.createDataFrame(rows, CANONICAL)).collect()
    assert {r.line_no: int(r.balance) for r in got} == {4: 4, 3: 7, 2: 9, 1: 10}
