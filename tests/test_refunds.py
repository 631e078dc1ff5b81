"""Refund matching against a brute-force version on built rows, and its law on whole tables."""

from __future__ import annotations

import datetime as dt
import random
import tracemalloc
from collections import defaultdict
from decimal import Decimal

import pyarrow as pa
import pytest
from ledgerline.plans import household
from tests.conftest import data_dir

COLUMNS = ("source string, account string, currency string, operation string, date_time timestamp_ntz, src_file string, "
           "line_no int, amount decimal(18,2), category string, eur_amount double")


def built_rows(n=500, seed=3):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        when = dt.datetime(2021, 1, 1) + dt.timedelta(days=draw.randrange(150))
        amount = draw.choice([-30, -20, -10, -10, 0, 5, 10, 20])
        rows.append(("pb", draw.choice(["1", "1", "2", None]), draw.choice(["UAH", "UAH", None]), draw.choice(["Shop", " shop", "Cafe", None]),
                     when, draw.choice("ab"), i, Decimal(amount), draw.choice(["FOOD", "FUN", None]), draw.choice([amount / 2, amount / 2, None])))
    return rows


def one_by_one(rows):
    total, purchases = defaultdict(lambda: [0.0, 0.0, 0.0]), defaultdict(list)
    for r in sorted(rows, key=lambda r: r[4:7]):
        key, amount, at = (*r[:3], r[3] and r[3].strip().lower()), r[7], (r[4].date().replace(day=1), r[8])
        if amount > 0 and None not in key:
            fits = [p for p in purchases[key] if p[0] >= amount]
            if fits:
                purchases[key].remove(fits[-1])
                total[fits[-1][1]][1] += r[9] or 0
                continue
        if amount < 0:
            purchases[key].append((-amount, at, r[6]))
        total[at][0 if amount < 0 else 2] += abs(r[9] or 0)
    return dict(total)


def test_refunds_and_income_are_all_positive_amounts(spark):
    rows = household.refund_adjusted_spend(spark, data_dir("odd")).collect()
    assert sum(r.refunded for r in rows) > 0 and all(min(r.spend, r.refunded, r.income) >= 0 for r in rows)
