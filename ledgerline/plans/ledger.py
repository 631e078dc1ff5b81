"""Building blocks shared by the jobs: from input tables to parsed, canonical, tagged and
converted transactions.

Every function takes the session and the folder that holds the input tables,
and returns a lazy DataFrame; nothing runs until a job writes or collects.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import normalize as nz
from ledgerline.operators.rates import convert_amounts
from ledgerline.operators.tagging import pick_main_category, tag_by_source
from ledgerline.schema import CANONICAL_COLUMNS
from ledgerline.sources.feeds import prepare_sheet_records
from ledgerline.sources.rules import load_categories, load_rules
from ledgerline.sources.tables import read_table

STATEMENT_TABLES = {"pb": "pb_lines", "alfa": "alfa_lines", "cs": "cs_lines"}
ALL_SOURCES = ("pb", "alfa", "cs", "spreadsheets")


def parsed_source(spark: SparkSession, tables_dir: str, source: str, keep: list[str] | None = None,
                  ids: bool = True, repeats: bool = False) -> DataFrame:
    """Parsed lines (accepted and rejected) of one source; ``keep`` adds raw columns.

    ``ids=False``, here and below, leaves ``id`` null: ranking equal lines is the most
    costly step, and many reports don't need it. ``repeats`` then keeps repeated deliveries too.
    """
    if source == "spreadsheets":
        return nz.normalize_sheet_records(prepare_sheet_records(read_table(spark, tables_dir, "sheet_feed"), ids))
    dialect = nz.STATEMENT_DIALECTS[source]
    return nz.normalize_statement(read_table(spark, tables_dir, STATEMENT_TABLES[source]), dialect, keep, ids, repeats)


def parsed_lines(spark: SparkSession, tables_dir: str, sources=ALL_SOURCES, ids: bool = True,
                 repeats: bool = False) -> DataFrame:
    """Parsed lines of several sources in one frame (canonical + loaded_at + reject fields)."""
    frames = [parsed_source(spark, tables_dir, s, ids=ids, repeats=repeats) for s in sources]
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_sources(spark: SparkSession, tables_dir: str, sources=ALL_SOURCES,
                  extra: list[str] | None = None, ids: bool = True, repeats: bool = False) -> DataFrame:
    """Accepted canonical transactions of the given sources, as one set."""
    return nz.accepted(parsed_lines(spark, tables_dir, sources, ids, repeats), extra)


def reject_report(spark: SparkSession, tables_dir: str, sources=ALL_SOURCES) -> DataFrame:
    return nz.rejected(parsed_lines(spark, tables_dir, sources, ids=False))


def rules(spark: SparkSession, tables_dir: str, provider: str | None = None) -> DataFrame:
    return load_rules(read_table(spark, tables_dir, "matchers"), read_table(spark, tables_dir, "return_values"),
                      provider)


def categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_categories(read_table(spark, tables_dir, "category_tags"))


def tag_and_categorize(tx: DataFrame, rule_rows: DataFrame, category_rows: DataFrame) -> DataFrame:
    return pick_main_category(tag_by_source(tx, rule_rows), category_rows)


def tagged_transactions(spark: SparkSession, tables_dir: str, sources=ALL_SOURCES,
                        extra: list[str] | None = None, ids: bool = True) -> DataFrame:
    """Canonical transactions with tags (own source's rules) and main category."""
    tx = union_sources(spark, tables_dir, sources, extra, ids)
    return tag_and_categorize(tx, rules(spark, tables_dir), categories(spark, tables_dir))


def with_day(tx: DataFrame) -> DataFrame:
    return tx.withColumn("day", F.col("date_time").cast("date"))


def converted_transactions(spark: SparkSession, tables_dir: str, tx: DataFrame) -> DataFrame:
    """``tx`` plus ``day`` and the five converted amounts."""
    return convert_amounts(with_day(tx), read_table(spark, tables_dir, "fx_quotes"))


def canonical(df: DataFrame) -> DataFrame:
    return df.select(*CANONICAL_COLUMNS)
