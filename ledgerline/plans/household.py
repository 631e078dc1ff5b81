"""Runnable household reports: each takes the session and the folder of input tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import household, identity, rates, refunds, tagging, transfers
from ledgerline.operators import normalize as nz
from ledgerline.plans import ledger, refresh
from ledgerline.plans.jobs import monthly_spend_report
from ledgerline.session import ensure_checkpoint_dir
from ledgerline.sinks.tables import save_table
from ledgerline.sources.feeds import decode_rate_feed, prepare_sheet_records
from ledgerline.sources.tables import read_table

STATEMENTS = ("pb", "alfa", "cs")

# Rules tried out when the preview runs without its own: (provider, func, pattern, tags) and (provider, pattern).
ADDED_RULES = [("pb", "CONTAINS", "Hotel", ["TRAVEL"])]
WITHDRAWN_RULES = [("pb", "(?i)taxi")]


def month_end_balances_eur(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's running balance at every month end, revalued in EUR at that day's rate."""
    return household.month_end_balances(ledger.union_sources(spark, tables_dir, ids=False),
                                        read_table(spark, tables_dir, "fx_quotes"))


def merchant_spend_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EUR spend per operation and month, and its change against the same month a year earlier."""
    tx = ledger.union_sources(spark, tables_dir, ids=False)
    return household.merchant_spend_trend(ledger.converted_transactions(spark, tables_dir, tx))


def budget_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend per main category in EUR against the category's budget."""
    return household.budget_overruns(monthly_spend_report(spark, tables_dir), read_table(spark, tables_dir, "budgets"),
                                     read_table(spark, tables_dir, "fx_quotes"))


def missing_statements_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the months that no loaded statement covers.

    Lines without a date of their own and cards that cannot be told apart do not count.
    """
    parsed = ledger.parsed_lines(spark, tables_dir, STATEMENTS, ids=False)
    counted = parsed.where("reason IS NULL AND account IS NOT NULL AND raw_date IS NOT NULL "
                           "AND NOT (source = 'pb' AND account = 'UNKNOWN')")
    return household.missing_statements(counted.select("source", "account", F.col("date").alias("day")))


def household_cash_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly income, spending and savings in EUR.

    Late exports of current accounts count as further statements. Lines repeated in
    overlapping exports count once, and paired transfers between own accounts not at all.
    """
    current = read_table(spark, tables_dir, "cs_lines").unionByName(read_table(spark, tables_dir, "cs_history_lines"))
    cs = nz.accepted(nz.normalize_statement(current, nz.CS, ["partner_account"]), ["loaded_at", "partner_account"])
    others = ledger.union_sources(spark, tables_dir, ("pb", "alfa"), ["loaded_at"], ids=False)
    lines = nz.accepted(nz.normalize_statement(current, nz.CS, ids=False, repeats=True), ["loaded_at"]).unionByName(
        ledger.union_sources(spark, tables_dir, ("pb", "alfa"), ["loaded_at"], ids=False, repeats=True))
    ensure_checkpoint_dir(spark)
    kept = (identity.dedup_overlapping_exports(cs.unionByName(others, allowMissingColumns=True), lines)
            .select("id", "source", "account", "partner_account", "date_time", "amount", "currency").checkpoint())
    pairs = transfers.internal_transfer_pairs(kept.where("source = 'cs'"))
    legs = pairs.select(F.explode(F.array("out_id", "in_id")).alias("id"))
    sheets = ledger.union_sources(spark, tables_dir, ("spreadsheets",), ids=False)
    columns = ["date_time", "amount", "currency"]
    rows = kept.join(legs, "id", "left_anti").select(*columns).unionByName(sheets.select(*columns))
    return household.cash_flow(ledger.converted_transactions(spark, tables_dir, rows))


def refund_adjusted_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly EUR spend by category, with refunds set against their purchases instead of counted as later income.

    Late exports of cards count as further statements.
    """
    cards = read_table(spark, tables_dir, "pb_lines").unionByName(read_table(spark, tables_dir, "pb_history_lines"))
    rows = nz.accepted(nz.normalize_statement(cards, nz.PB, ids=False)).unionByName(
        ledger.union_sources(spark, tables_dir, ("alfa", "cs", "spreadsheets"), ids=False))
    tagged = ledger.tag_and_categorize(rows, ledger.rules(spark, tables_dir), ledger.categories(spark, tables_dir))
    return refunds.refund_adjusted_spend(ledger.converted_transactions(spark, tables_dir, tagged))


def restated_months_report(spark: SparkSession, tables_dir: str, published: dt.date = dt.date(2023, 6, 30)) -> DataFrame:
    """Which monthly figures published on a day have changed since, because statements arrived late."""
    until = F.date_add(F.lit(published), 1).cast("timestamp_ntz")
    columns = ["source", "operation", "date_time", "amount", "currency"]
    statements = ledger.union_sources(spark, tables_dir, STATEMENTS, ["loaded_at"], ids=False).select(
        *columns, (F.col("loaded_at") < until).alias("known_then"), F.lit(True).alias("known_now"))
    # A record may come in several fetches, so the fetches of then are read on their own.
    feed = read_table(spark, tables_dir, "sheet_feed")
    records = lambda fetches, then: nz.accepted(nz.normalize_sheet_records(prepare_sheet_records(fetches, numbered=False))).select(
        *columns, F.lit(then).alias("known_then"), F.lit(not then).alias("known_now"))
    rows = statements.unionByName(records(feed, False)).unionByName(records(feed.where(F.col("fetched_at") < until), True))
    tagged = ledger.tag_and_categorize(rows, ledger.rules(spark, tables_dir), ledger.categories(spark, tables_dir))
    return household.restated_months(ledger.converted_transactions(spark, tables_dir, tagged), published)


def rule_change_preview(spark: SparkSession, tables_dir: str, added=None, withdrawn=None) -> DataFrame:
    """Transactions that would get other tags or another category under changed rules.

    ``added`` lists (provider, func, pattern, tags), ``withdrawn`` (provider, pattern). The
    stored rules stay as they are.
    """
    added, withdrawn = ADDED_RULES if added is None else added, WITHDRAWN_RULES if withdrawn is None else withdrawn
    stored, categories = ledger.rules(spark, tables_dir), ledger.categories(spark, tables_dir)
    changed = tagging.change_rules(stored, added, withdrawn)
    tx = ledger.union_sources(spark, tables_dir, ids=False).select("src_file", "line_no", "source", "operation")
    before = ledger.tag_and_categorize(tx, stored, categories).withColumnsRenamed(
        {"tags": "tags_before", "category": "category_before"})
    both = ledger.tag_and_categorize(before, changed, categories).withColumnsRenamed(
        {"tags": "tags_after", "category": "category_after"})
    return both.where("tags_before <> tags_after OR category_before <> category_after").select(
        "src_file", "line_no", "source", "operation", "tags_before", "tags_after", "category_before", "category_after")


def complete_rates_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exchange-rate table with its gaps filled from the central bank's feed, written and read back."""
    completed = rates.complete_quotes(read_table(spark, tables_dir, "fx_quotes"),
                                      decode_rate_feed(read_table(spark, tables_dir, "rate_feed")))
    targets = refresh.new_targets(spark, "rates")
    save_table(completed, targets.table("completed"), targets.path("completed"))
    return spark.table(targets.table("completed"))


def card_exchange_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the bank's own exchange rate cost on foreign-currency payments, against the market rate of the day."""
    return household.card_exchange_cost(ledger.union_sources(spark, tables_dir, ("alfa",), ids=False), read_table(spark, tables_dir, "fx_quotes"))


def cash_reconciliation(spark: SparkSession, tables_dir: str, cash_sources: Sequence[str] = ("cash", "wallet")) -> DataFrame:
    """Cash drawn from the accounts against cash spending noted in the spreadsheet, month by month."""
    columns = ["date_time", "amount", "currency"]
    drawn = ledger.tagged_transactions(spark, tables_dir, STATEMENTS, ids=False).where("category = 'CASH'")
    records = prepare_sheet_records(read_table(spark, tables_dir, "sheet_feed"), numbered=False).where(F.col("source").isin(*cash_sources))
    noted = nz.accepted(nz.normalize_sheet_records(records))
    rows = drawn.select(*columns, F.lit(False).alias("noted")).unionByName(noted.select(*columns, F.lit(True).alias("noted")))
    return household.cash_gap(ledger.converted_transactions(spark, tables_dir, rows))


def revalue_after_late_rates(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2023, 3, 1),
                             last: dt.date = dt.date(2023, 3, 31)) -> DataFrame:
    """Correct the converted table after the central bank's rates for a span of days came late; returns the corrections."""
    quotes, feed = read_table(spark, tables_dir, "fx_quotes"), read_table(spark, tables_dir, "rate_feed")
    late = F.coalesce(F.try_to_date(F.col("feed_date"), "yyyyMMdd").between(F.lit(first), F.lit(last)), F.lit(False))
    ensure_checkpoint_dir(spark)
    before, after = (rates.complete_quotes(quotes, decode_rate_feed(f)).checkpoint() for f in (feed.where(~late), feed))
    targets = refresh.new_targets(spark, "revaluation")
    refresh.save_converted(ledger.with_day(ledger.union_sources(spark, tables_dir, ids=False)), before, targets)
    return refresh.revalue_converted(spark, targets, before, after)
