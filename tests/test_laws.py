"""Whole-pipeline laws on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.operators import normalize as nz
from ledgerline.operators import rates, tagging
from ledgerline.plans import ledger
from ledgerline.sources.tables import read_table

from .conftest import data_dir


def test_accepted_plus_rejected_equals_distinct_lines(spark):
    d = data_dir("odd")
    for source, table in ledger.STATEMENT_TABLES.items():
        parsed = ledger.parsed_source(spark, d, source)
        distinct = read_table(spark, d, table).select("src_file", "line_no").distinct().count()
        assert nz.accepted(parsed).count() + nz.rejected(parsed).count() == distinct, source
        assert parsed.select("src_file", "line_no").distinct().count() == distinct, source


def test_tagging_and_conversion_keep_rows(spark):
    d = data_dir("odd")
    tx = ledger.union_sources(spark, d)
    n = tx.count()
    tagged = tagging.pick_main_category(tagging.tag_by_source(tx, ledger.rules(spark, d)), ledger.categories(spark, d))
    converted = rates.convert_amounts(ledger.with_day(tagged), read_table(spark, d, "fx_quotes"))
    assert tagged.count() == converted.count() == n
    assert converted.select("id").distinct().count() == n
    assert converted.where(F.col("category").isNull() | F.col("tags").isNull()).count() == 0
