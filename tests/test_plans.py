"""Plan shapes: no Python evaluation, no shuffle of the transactions for tagging or
conversion, and broadcasts only of the small, counted sides."""

from __future__ import annotations

from ledgerline.operators import rates, tagging
from ledgerline.plans import ledger

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tagging_adds_no_exchange(spark):
    d = data_dir("odd")
    tx = ledger.union_sources(spark, d)
    before = _plan(tx).count("Exchange")
    tagged = tagging.pick_main_category(tagging.tag_by_source(tx, ledger.rules(spark, d)), ledger.categories(spark, d))
    plan = _plan(tagged)
    assert plan.count("Exchange") == before, "tagging must not shuffle the transactions"
    assert "Python" not in plan


def test_conversion_broadcasts_the_rate_side(spark):
    d = data_dir("odd")
    tx = ledger.with_day(ledger.union_sources(spark, d))
    converted = rates.convert_amounts(tx, spark.read.parquet(f"{d}/fx_quotes.parquet"))
    plan = _plan(converted)
    assert "BroadcastHashJoin" in plan and "Python" not in plan
    assert "SortMergeJoin" not in plan.split("BroadcastHashJoin")[0], "the transactions are not shuffled for rates"


def test_scan_prunes_columns(spark):
    d = data_dir("odd")
    plan = _plan(ledger.union_sources(spark, d).select("amount"))
    assert "ReadSchema: struct<src_file:string,line_no:int,loaded_at:timestamp_ntz,op_date" in plan
    assert "sheet_name" not in plan, "unused feed columns are not read"
