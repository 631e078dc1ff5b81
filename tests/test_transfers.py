"""Transfer pairing and account groups against brute-force versions on built rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pyarrow as pa

from ledgerline.operators import transfers

ACCOUNTS = ["A/1", "B/1", "C/1", "D/1", "E/1"]


def _rows(seed=11, n=160):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        acc = rng.choice(ACCOUNTS[:4])
        partner = rng.choice(ACCOUNTS[:4] + ["X/9", None])
        amount = Decimal(rng.choice([-100, -50, 50, 100, -20]))
        day = dt.datetime(2021, 3, 1) + dt.timedelta(days=rng.randint(0, 20))
        rows.append((f"id{i:03d}", acc, partner, amount, rng.choice(["CZK", "CZK", "EUR"]), day))
    rows.append(("lonely", "E/1", None, Decimal("5"), "CZK", dt.datetime(2021, 3, 1)))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "id string, account string, partner_account string, amount decimal(18,2), "
                                       "currency string, date_time timestamp_ntz")


def _brute_pairs(rows):
    own = {r[1] for r in rows}
    outs = sorted([r for r in rows if r[3] < 0 and r[2] in own and r[2] != r[1]], key=lambda r: (r[5], r[0]))
    ins = sorted([r for r in rows if r[3] > 0 and r[2] in own and r[2] != r[1]], key=lambda r: (r[5], r[0]))
    used, pairs = set(), {}
    for o in outs:
        for i in ins:
            lag = (i[5].date() - o[5].date()).days
            if i[0] in used or i[1] != o[2] or i[2] != o[1] or i[3] != -o[3] or i[4] != o[4] or not 0 <= lag <= 3:
                continue
            used.add(i[0])
            pairs[o[0]] = (i[0], o[1], o[2], -o[3], o[4])
            break
    return pairs


def test_pairs_match_greedy_brute_force(spark):
    rows = _rows()
    got = {r.out_id: (r.in_id, r.from_account, r.to_account, r.amount, r.currency)
           for r in transfers.internal_transfer_pairs(_frame(spark, rows)).collect()}
    want = _brute_pairs(rows)
    assert want, "the built rows contain pairs"
    assert got == want


def test_repeated_transfer_pairs_like_brute_force(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):  # one amount between two accounts, many times a day, some without a currency
        acc, partner, sign = rng.choice([("A/1", "B/1", -1), ("B/1", "A/1", 1)])
        day = dt.datetime(2021, 3, 1) + dt.timedelta(days=rng.choice([0, 1, 2, 5, 6, 12]), minutes=rng.randint(0, 600))
        rows.append((f"id{i:03d}", acc, partner, Decimal(100 * sign), rng.choice(["CZK", "CZK", None]), day))
    got = {r.out_id: r.in_id for r in transfers.internal_transfer_pairs(_frame(spark, rows)).collect()}
    assert got == {o: i for o, (i, *_) in _brute_pairs(rows).items()}


def test_pairing_takes_days_not_legs():
    many = 10**12
    days = {"from_account": ["A/1"] * 3, "to_account": ["B/1"] * 3, "amount": [Decimal(5)] * 3,
            "currency": pa.array([None] * 3, pa.string()), "day": [1, 3, 9], "outs": [many, 5, 1], "ins": [7, many, 0]}
    whole = pa.RecordBatch.from_pydict(days)
    for batches in ([whole], [whole.slice(0, 1), whole.slice(1)]):  # a key may go on in the next batch
        got = pa.Table.from_batches(transfers.paired_ranges(iter(batches))).select(["day", "first", "in_day", "in_first", "n"])
        assert [list(r.values()) for r in got.to_pylist()] == [[1, 0, 1, 0, 7], [1, 7, 3, 0, many - 7], [3, 0, 3, many - 7, 5]]


def test_groups_match_union_find(spark):
    rows = _rows(seed=5, n=12)
    own = sorted({r[1] for r in rows})
    parent = {a: a for a in own}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a
    for r in rows:
        if r[2] in parent and r[2] != r[1]:
            ra, rb = find(r[1]), find(r[2])
            parent[max(ra, rb)] = min(ra, rb)
    members: dict[str, list[str]] = {}
    for a in own:
        members.setdefault(find(a), []).append(a)
    want = {a: (min(members[find(a)]), len(members[find(a)])) for a in own}
    got = {r.account: (r.group_id, r.group_size) for r in transfers.account_transfer_groups(_frame(spark, rows)).collect()}
    assert got == want
    assert got["E/1"] == ("E/1", 1)
