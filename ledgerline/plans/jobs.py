"""Runnable jobs: each takes the session and the folder of input tables and returns a
DataFrame. Jobs that write (exports, tables, serving loads) write below the session's
work root and return what they read back from their target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parsing import decimal_comma_to_point, strip_non_ascii, to_money
from ledgerline.operators import identity, mining, quality, reports, tagging, transfers
from ledgerline.operators import normalize as nz
from ledgerline.operators import rates as rt
from ledgerline.plans import ledger, refresh
from ledgerline.schema import CANONICAL, CANONICAL_COLUMNS, MONEY, to_canonical
from ledgerline.sinks.files import EXPORT_COMPRESSION, read_csv, write_csv
from ledgerline.sinks.tables import reload_table
from ledgerline.sinks.tagged_table import save_tagged_table
from ledgerline.sources import feeds
from ledgerline.sources.rules import load_categories, load_matchers
from ledgerline.sources.tables import read_table

# Parameters used when a job is run without its own.
DEFAULT_ASSET = "EUR"


# --- normalization -------------------------------------------------------------------------

def normalize_pb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card statement lines to canonical transactions (accepted lines)."""
    return nz.accepted(ledger.parsed_source(spark, tables_dir, "pb"))


def normalize_alfa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account statement lines to canonical transactions (accepted lines)."""
    return nz.accepted(ledger.parsed_source(spark, tables_dir, "alfa"))


def normalize_cs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-account statement lines to canonical transactions (accepted lines)."""
    return nz.accepted(ledger.parsed_source(spark, tables_dir, "cs"))


def decode_and_prepare_sheet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spreadsheet fetches to numbered expense records with negated amounts and keys."""
    prepared = feeds.prepare_sheet_records(read_table(spark, tables_dir, "sheet_feed"))
    return prepared.select("fetch_id", "position", "n", "id", "amount", "category", "source", "tags", "date",
                           "reportDate", "operation")


def unparseable_sheet_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spreadsheet fetches whose payload could not be decoded."""
    return feeds.unparseable_sheet_fetches(read_table(spark, tables_dir, "sheet_feed"))


def normalize_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared spreadsheet records to canonical transactions (accepted records)."""
    return nz.accepted(ledger.parsed_source(spark, tables_dir, "spreadsheets"))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four sources as one canonical transaction set."""
    return ledger.union_sources(spark, tables_dir)


def assign_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repeatable id of every distinct statement line, accepted or not."""
    frames = []
    for source, table in ledger.STATEMENT_TABLES.items():
        dialect = nz.STATEMENT_DIALECTS[source]
        ided = identity.assign_transaction_ids(read_table(spark, tables_dir, table), source, list(dialect.fields))
        frames.append(ided.select("src_file", "line_no", F.lit(source).alias("source"), "id"))
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def dedup_overlapping_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement transactions without the copies that overlapping later exports repeat."""
    tx = ledger.union_sources(spark, tables_dir, ("pb", "alfa", "cs"), extra=["loaded_at"])
    lines = ledger.union_sources(spark, tables_dir, ("pb", "alfa", "cs"), extra=["loaded_at"], ids=False, repeats=True)
    return to_canonical(identity.dedup_overlapping_exports(tx, lines))


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line or record that cannot become a transaction, with the reason."""
    return ledger.reject_report(spark, tables_dir)


def dedup_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One canonical transaction per id."""
    return identity.dedup_by_id(ledger.union_sources(spark, tables_dir), ledger.parsed_lines(spark, tables_dir))


# --- rates ---------------------------------------------------------------------------------

def clean_rate_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.clean_rate_quotes(read_table(spark, tables_dir, "fx_quotes"))


def rejected_rate_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.rejected_quotes(read_table(spark, tables_dir, "fx_quotes"))


def daily_rate_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.daily_rate_calendar(read_table(spark, tables_dir, "fx_quotes"))


def _tx_for_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = ledger.union_sources(spark, tables_dir)
    return tx.select("src_file", "line_no", "id", F.col("date_time").cast("date").alias("day"), "currency", "amount")


def rate_exact_lookup(spark: SparkSession, tables_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    return rt.rate_exact_lookup(_tx_for_rates(spark, tables_dir), read_table(spark, tables_dir, "fx_quotes"), asset)


def rate_asof_lookup(spark: SparkSession, tables_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    return rt.rate_asof_lookup(_tx_for_rates(spark, tables_dir), read_table(spark, tables_dir, "fx_quotes"), asset)


def convert_to_five_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.convert_amounts(_tx_for_rates(spark, tables_dir), read_table(spark, tables_dir, "fx_quotes"))


def latest_rate_per_pair(spark: SparkSession, tables_dir: str, day: str = "2023-06-30") -> DataFrame:
    return rt.latest_rate_per_pair(read_table(spark, tables_dir, "fx_quotes"), day)


def decode_rate_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.decode_rate_feed(read_table(spark, tables_dir, "rate_feed"))


def fill_missing_uah_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = _tx_for_rates(spark, tables_dir).withColumn("rate", F.lit(None).cast("decimal(18,8)"))
    return rt.fill_missing_uah_rate(tx, decode_rate_feed(spark, tables_dir))


def rate_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.rate_gap_report(read_table(spark, tables_dir, "fx_quotes"))


def rate_feed_vs_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.rate_feed_vs_quotes(decode_rate_feed(spark, tables_dir), read_table(spark, tables_dir, "fx_quotes"))


# --- rules and tagging ---------------------------------------------------------------------

def load_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.rules(spark, tables_dir)


def load_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_categories(read_table(spark, tables_dir, "category_tags"))


def tag_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tagging.tag_by_source(ledger.union_sources(spark, tables_dir), ledger.rules(spark, tables_dir))


def tag_by_pb_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tagging.tag_by_provider(ledger.union_sources(spark, tables_dir), ledger.rules(spark, tables_dir), "pb")


def pick_main_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.tagged_transactions(spark, tables_dir)


def tags_text_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = tagging.tag_by_source(ledger.union_sources(spark, tables_dir, ids=False), ledger.rules(spark, tables_dir))
    text = tagging.tags_to_text(F.col("tags"))
    return tagged.select("src_file", "line_no", text.alias("tags_text")).withColumn(
        "tags_back", tagging.text_to_tags(F.col("tags_text")))


def explode_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tagging.explode_tags(ledger.tagged_transactions(spark, tables_dir))


def filter_by_tags(spark: SparkSession, tables_dir: str, wanted=("FOOD", "promo")) -> DataFrame:
    tagged = ledger.tagged_transactions(spark, tables_dir)
    modes = [F.when(tagging.has_tags(F.col("tags"), list(wanted), mode), F.lit(mode)) for mode in ("any", "all")]
    return tagged.withColumn("mode", F.explode(F.array_compact(F.array(*modes))))


def tag_raw_pb_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card lines tagged straight from the raw statement by the pb rules."""
    lines = identity.drop_repeated_lines(read_table(spark, tables_dir, "pb_lines"))
    raw = lines.select("src_file", "line_no", F.col("description").alias("operation"),
                       F.trim("category_text").alias("raw_category"), F.col("op_date").alias("date"),
                       F.col("op_time").alias("time"), strip_non_ascii("amount_text").alias("amount_orig"))
    raw = raw.withColumn("amount_clean", decimal_comma_to_point(F.col("amount_orig"))).withColumn(
        "amount", to_money(F.col("amount_clean")))
    tagged = tagging.tag_by_provider(raw, ledger.rules(spark, tables_dir), "pb")
    return tagged.select("src_file", "line_no", F.lit("UNKNOWN").alias("category"),
                         tagging.tags_to_text(F.col("tags")).alias("tags"), "raw_category", "operation", "date",
                         "time", "amount_orig", "amount_clean", F.col("amount").cast(MONEY))


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = ledger.union_sources(spark, tables_dir, ids=False).select("source", "operation")
    return tagging.rule_hits(tx, load_matchers(read_table(spark, tables_dir, "matchers")))


def category_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = tagging.with_category_hits(ledger.tagged_transactions(spark, tables_dir), ledger.categories(spark, tables_dir))
    return tagged.where(F.size("hits") >= 2).select("id", "source", "operation", "hits",
                                                    F.col("category").alias("winner"))


# --- reports -------------------------------------------------------------------------------

def _tagged_converted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.converted_transactions(spark, tables_dir, ledger.tagged_transactions(spark, tables_dir, ids=False))


def monthly_spend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: spending per month and main category in EUR over all sources."""
    return reports.monthly_category_spend(_tagged_converted(spark, tables_dir), "eur_amount")


def monthly_category_spend(spark: SparkSession, tables_dir: str, asset: str = "USD") -> DataFrame:
    return reports.monthly_category_spend(_tagged_converted(spark, tables_dir), f"{asset.lower()}_amount")


def account_running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.account_running_balance(ledger.union_sources(spark, tables_dir))


def top_operations_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    conv = ledger.converted_transactions(spark, tables_dir, ledger.union_sources(spark, tables_dir, ids=False))
    return reports.top_operations_monthly(conv)


def untagged_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = tagging.tag_by_source(ledger.union_sources(spark, tables_dir, ids=False), ledger.rules(spark, tables_dir))
    return reports.untagged_operations(tagged)


def cross_source_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cross_source_duplicates(ledger.union_sources(spark, tables_dir, ("pb", "alfa", "cs"), ids=False))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = ledger.union_sources(spark, tables_dir, ("pb", "alfa", "cs"), extra=["loaded_at"], ids=False)
    return reports.late_arrival_report(tx)


def file_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = None
    for source, table in ledger.STATEMENT_TABLES.items():
        part = read_table(spark, tables_dir, table).select("src_file", "line_no", "loaded_at",
                                                           F.lit(source).alias("source"))
        raw = part if raw is None else raw.unionByName(part)
    parsed = ledger.parsed_lines(spark, tables_dir, ("pb", "alfa", "cs"), ids=False)
    return reports.file_load_summary(raw, parsed)


def recurring_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recurring_payments(ledger.union_sources(spark, tables_dir, ids=False))


def unusual_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unusual_amounts(ledger.union_sources(spark, tables_dir))


def bank_vs_rule_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bank_vs_rule_category(ledger.tagged_transactions(spark, tables_dir, ("pb",), ids=False))


def approx_distinct_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_operations(ledger.union_sources(spark, tables_dir, ids=False))


def approx_expense_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_expense_quantiles(_tagged_converted(spark, tables_dir))


def frequent_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.frequent_operations(ledger.union_sources(spark, tables_dir, ids=False))


def sample_for_rule_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sample_for_review(ledger.tagged_transactions(spark, tables_dir))


def canonical_columns() -> list[str]:
    return list(CANONICAL_COLUMNS)


# --- transfers, quality and learning ----------------------------------------------------------

def _cs_rows_with_partner(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = ledger.parsed_source(spark, tables_dir, "cs", keep=["partner_account"])
    return nz.accepted(parsed, extra=["partner_account"])


def internal_transfer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transfers.internal_transfer_pairs(_cs_rows_with_partner(spark, tables_dir))


def account_transfer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transfers.account_transfer_groups(_cs_rows_with_partner(spark, tables_dir))


def check_serving_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_serving_constraints(ledger.tagged_transactions(spark, tables_dir),
                                            read_table(spark, tables_dir, "tag_values"))


def suggest_contains_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.suggest_contains_rules(normalize_pb(spark, tables_dir))


def bank_category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.bank_category_classifier(normalize_pb(spark, tables_dir))


def monthly_spend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.monthly_spend_forecast(monthly_spend_report(spark, tables_dir).select("month", "category", "spend"))


# --- runs that write tables and exports ---------------------------------------------------------

def _tagged_table(spark: SparkSession, tables_dir: str):
    """Fresh targets holding the normalized and tagged tables of one run."""
    targets = refresh.new_targets(spark)
    rules, categories = refresh.frozen_rules(spark, tables_dir)
    normalized = refresh.ingest_normalized(spark, tables_dir, targets)
    tagged = tagging.pick_main_category(tagging.tag_by_source(normalized, rules), categories)
    save_tagged_table(tagged, targets.table("tagged"), targets.path("tagged"))
    return targets


def full_statement_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly run writing every target; returns the tagged table."""
    return refresh.full_statement_refresh(spark, tables_dir, refresh.new_targets(spark))


def read_normalized_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    targets = refresh.new_targets(spark)
    refresh.ingest_normalized(spark, tables_dir, targets)
    return refresh.read_normalized_table(spark, targets)


def read_tagged_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.read_tagged_table(spark, _tagged_table(spark, tables_dir))


def plain_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    targets = refresh.new_targets(spark, "export")
    write_csv(ledger.union_sources(spark, tables_dir), targets.path("plain_csv"), compression=EXPORT_COMPRESSION)
    return read_csv(spark, targets.path("plain_csv"), CANONICAL)


def tagged_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    targets = refresh.new_targets(spark, "export")
    tagged = tagging.tag_by_provider(ledger.union_sources(spark, tables_dir), ledger.rules(spark, tables_dir), "pb")
    write_csv(tagged.withColumn("tags", tagging.tags_to_text(F.col("tags"))), targets.path("export_tagged_csv"),
              partition_by=["source"], compression=EXPORT_COMPRESSION)
    return refresh.read_tagged_csv_export(spark, targets)


def _publish(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    targets = _tagged_table(spark, tables_dir)
    stored = refresh.read_tagged_table(spark, targets)
    rows = {"flat": refresh.serving_flat, "bridge": tagging.explode_tags, "array": refresh.serving_array}[kind](stored)
    return reload_table(rows, targets.table(f"serving_{kind}"), targets.path(f"serving_{kind}"))


def serving_flat_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, tables_dir, "flat")


def tag_bridge_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, tables_dir, "bridge")


def serving_array_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, tables_dir, "array")


def multicurrency_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.multicurrency_refresh(spark, tables_dir, _tagged_table(spark, tables_dir))


def sheet_archive_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = refresh.new_targets(spark, "archive").path("sheet_archive")
    archive = refresh.sheet_archive_dump(spark, tables_dir, path)
    return archive.select("amount", "category", "date", "id", "reportDate", "source", "tags", "operation")


def read_sheet_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = refresh.new_targets(spark, "archive").path("sheet_archive")
    refresh.sheet_archive_dump(spark, tables_dir, path)
    return refresh.read_sheet_archive(spark, path)


def load_monthly_statement_files(spark: SparkSession, tables_dir: str, source: str = "pb",
                                 month: str = "2022-03") -> DataFrame:
    targets = refresh.new_targets(spark)
    refresh.ingest_normalized(spark, tables_dir, targets)
    return refresh.load_monthly_statement_files(spark, tables_dir, targets, source, month)


def upsert_tagged_by_id(spark: SparkSession, tables_dir: str, source: str = "pb") -> DataFrame:
    """Merge a fresh tagging of one source's transactions (all pb rows by default) by id."""
    targets = _tagged_table(spark, tables_dir)
    batch = ledger.tagged_transactions(spark, tables_dir, (source,))
    return refresh.upsert_tagged_by_id(spark, targets, batch)


def category_classifier_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the bank-category classifier and the majority-class share."""
    return mining.holdout_accuracy(normalize_pb(spark, tables_dir))


def spend_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spend forecast replayed over the last year against actual and naive forecasts."""
    return mining.spend_forecast_backtest(monthly_spend_report(spark, tables_dir).select("month", "category", "spend"))
