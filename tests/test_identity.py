"""Laws of transaction ids and of the duplicate-removal steps, on built rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import identity
from ledgerline.operators import normalize as nz
from ledgerline.schema import PB_FIELDS

LOADED = dt.datetime(2021, 4, 1)


def _pb_lines(spark, n_files=6, per_file=40, seed=3):
    rng = random.Random(seed)
    rows = []
    for f in range(n_files):
        for line in range(1, per_file + 1):
            text = rng.choice(["Coffee", "Bread", "Ticket"])
            amount = rng.choice(["-1,00", "-2,00"])
            rows.append((f"pb_{f:02d}.csv", line, LOADED, "05.03.2021", "12:30", "c", "0000****0042", text, amount,
                         "грн"))
    # Re-delivered copies of some lines.
    rows += [r for r in rows if r[1] % 7 == 0]
    schema = "src_file string, line_no int, loaded_at timestamp_ntz, " + ", ".join(f"{f} string" for f in PB_FIELDS)
    return spark.createDataFrame(rows, schema)


def _ids(lines):
    out = identity.assign_transaction_ids(identity.drop_repeated_lines(lines), "pb", PB_FIELDS)
    return {(r.src_file, r.line_no): r.id for r in out.collect()}


def test_ids_unique_and_repeatable(spark):
    lines = _pb_lines(spark)
    first = _ids(lines)
    assert len(first) == 6 * 40, "copies of one line count once"
    assert len(set(first.values())) == len(first), "identical lines get different ids"
    assert _ids(lines.repartition(7)) == first
    assert _ids(lines.orderBy(F.rand(5)).coalesce(2)) == first


def test_ids_count_earlier_identical_lines(spark):
    lines = _pb_lines(spark)
    ids = _ids(lines)
    local = lines.dropDuplicates(["src_file", "line_no"]).collect()
    seen: dict[tuple, int] = {}
    for r in sorted(local, key=lambda r: (r.src_file, r.line_no)):
        content = tuple(r[f] for f in PB_FIELDS)
        seen[content] = seen.get(content, 0) + 1
        assert ids[(r.src_file, r.line_no)].endswith(f"-{seen[content]}")


def test_numbering_moves_whole_lines_once(spark):
    ids = identity.assign_transaction_ids(_pb_lines(spark), "pb", PB_FIELDS)
    plan = ids._jdf.queryExecution().executedPlan().toString()
    # Repeated lines themselves, their positions, and the few counts that are joined back. Each of the
    # three reads of the lines (alone, repeated, positions) looks up the marks: hashes, maps, and their broadcast.
    assert plan.count("Exchange") == 3 + 3 * 3
    assert plan.count("Exchange hashpartitioning(_hash") == plan.count("Exchange hashpartitioning(_map") == 3
    alone, _ = identity.split_repeated(_pb_lines(spark), identity.content_key(PB_FIELDS)[0])
    plan = alone._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 3, "lines that occur once stay where they are read"


def test_repeated_deliveries_neither_stay_nor_count(spark):
    lines = _pb_lines(spark)
    again = lines.unionByName(lines).withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY"))
    out = identity.assign_transaction_ids(lines.unionByName(again), "pb", PB_FIELDS).collect()
    assert {(r.src_file, r.line_no): r.id for r in out} == _ids(lines)
    assert len(out) == 6 * 40 and {r.loaded_at for r in out} == {LOADED}, "the earliest delivery stays"


def test_same_content_in_two_sources_differs(spark):
    lines = _pb_lines(spark, n_files=1, per_file=3)
    a = identity.assign_transaction_ids(lines.distinct(), "pb", PB_FIELDS).select("id").collect()
    b = identity.assign_transaction_ids(lines.distinct(), "alfa", PB_FIELDS).select("id").collect()
    assert not {r.id for r in a} & {r.id for r in b}


def test_overlapping_exports_keep_largest_file_count(spark):
    # Group X: file A (earliest) has it once, file B twice -> keep 2 rows (A's one, then B's first).
    cols = "source string, account string, date_time timestamp_ntz, amount decimal(18,2), currency string, " \
           "operation string, src_file string, line_no int, loaded_at timestamp_ntz, id string"
    t = dt.datetime(2021, 3, 5)
    rows = [
        ("pb", "1", t, Decimal("-5"), "UAH", "X", "A", 1, dt.datetime(2021, 4, 1), "a1"),
        ("pb", "1", t, Decimal("-5"), "UAH", "X", "B", 3, dt.datetime(2021, 5, 1), "b3"),
        ("pb", "1", t, Decimal("-5"), "UAH", "X", "B", 4, dt.datetime(2021, 5, 1), "b4"),
        ("pb", "1", t, Decimal("-5"), "UAH", None, "A", 2, dt.datetime(2021, 4, 1), "a2"),
        ("pb", "1", t, Decimal("-5"), "UAH", None, "B", 5, dt.datetime(2021, 5, 1), "b5"),
    ]
    df = spark.createDataFrame(rows, cols)
    kept = sorted(r.id for r in identity.dedup_overlapping_exports(df).collect())
    assert kept == ["a1", "a2", "b3"]
    deliveries = df.unionByName(df).drop("id")
    assert kept == sorted(r.id for r in identity.dedup_overlapping_exports(df, deliveries).collect())


def test_dedup_by_id_is_idempotent(spark):
    lines = _pb_lines(spark)
    tx = nz.accepted(nz.normalize_statement(lines, nz.PB))
    once = identity.dedup_by_id(tx)
    assert once.count() == tx.count() == identity.dedup_by_id(once).count()


def test_only_rows_that_may_be_repeated_are_set_apart(spark):
    twice, same_mark = -5, -5 + identity.MARKS
    keys = [twice, twice, same_mark, 0, 7, identity.MARKS - 1]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key long, n int")
    alone, others = identity.split_repeated(rows, F.col("key"))
    assert sorted(r.n for r in alone.collect()) == [3, 4, 5]
    assert sorted(r.n for r in others.collect()) == [0, 1, 2]


def test_dedup_by_id_keeps_one_row_of_each_repeated_id(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4), (None, 5)], "id string, n int")
    assert sorted(str(r.id) for r in identity.dedup_by_id(rows).collect()) == ["None", "a", "b"]


def test_ids_move_as_bytes_to_rank_copies(spark):
    tx = nz.accepted(nz.normalize_statement(_pb_lines(spark), nz.PB), ["loaded_at"])
    kept = identity.dedup_overlapping_exports(tx)
    assert {r.id for r in kept.collect()} <= {r.id for r in tx.collect()}
    below_ranks = kept._jdf.queryExecution().optimizedPlan().toString().split("row_number()", 1)[1]
    assert "unhex" in below_ranks
