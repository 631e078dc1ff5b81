"""Each job compared row by row with its DuckDB reference SQL over the same tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import jobs
from ledgerline.plans import reference_sql as ref

from .conftest import assert_same_rows, data_dir, duck_for

CASES = [
    ("normalize_pb", ref.NORMALIZED_PB),
    ("normalize_alfa", ref.NORMALIZED_ALFA),
    ("normalize_cs", ref.NORMALIZED_CS),
    ("normalize_sheet", ref.NORMALIZED_SHEET),
    ("union_sources", ref.UNION_OF_SOURCES),
    ("dedup_by_id", ref.DEDUP_BY_ID),
    ("reject_report", ref.REJECTED_LINES),
    ("assign_transaction_ids", ref.TRANSACTION_IDS),
    ("decode_and_prepare_sheet_records", ref.PREPARED_SHEET_RECORDS),
    ("tag_by_source", ref.TAGS_BY_SOURCE),
    ("tag_by_pb_rules", ref.TAGS_BY_PB_RULES),
    ("pick_main_category", ref.MAIN_CATEGORY),
    ("explode_tags", ref.TAG_BRIDGE),
    ("category_conflicts", ref.CATEGORY_CONFLICTS),
    ("load_rules", ref.LOADED_RULES),
    ("rule_hit_counts", ref.RULE_HITS),
    ("clean_rate_quotes", ref.CLEAN_QUOTES),
    ("daily_rate_calendar", ref.RATE_CALENDAR),
    ("rate_gap_report", ref.RATE_GAPS),
    ("latest_rate_per_pair", ref.LATEST_RATE_2023_06_30),
    ("decode_rate_feed", ref.DECODED_RATE_FEED),
    ("rate_exact_lookup", ref.EXACT_RATE_EUR),
    ("rate_asof_lookup", ref.ASOF_RATE_EUR),
    ("convert_to_five_currencies", ref.FIVE_CURRENCY_AMOUNTS),
    ("monthly_spend_report", ref.MONTHLY_SPEND_EUR),
    ("monthly_category_spend", ref.MONTHLY_SPEND_USD),
    ("account_running_balance", ref.RUNNING_BALANCE),
    ("untagged_operations", ref.UNTAGGED_OPERATIONS),
    ("cross_source_duplicates", ref.CROSS_FILE_COPIES),
    ("late_arrival_report", ref.LATE_ARRIVALS),
    ("bank_vs_rule_category", ref.BANK_VS_RULE_CATEGORY),
    ("top_operations_monthly", ref.TOP_OPERATIONS_MONTHLY),
]


CASES += [
    ("full_statement_refresh", ref.MAIN_CATEGORY),
    ("read_normalized_table", ref.UNION_OF_SOURCES),
    ("plain_csv_export", ref.UNION_OF_SOURCES),
    ("tagged_csv_export", ref.TAGGED_CSV_ROWS),
    ("serving_flat_publish", ref.SERVING_FLAT_ROWS),
    ("tag_bridge_publish", ref.TAG_BRIDGE),
    ("serving_array_publish", ref.SERVING_ARRAY_ROWS),
    ("multicurrency_refresh", ref.MULTICURRENCY_ROWS),
    ("sheet_archive_dump", ref.SHEET_ARCHIVE_ROWS),
    ("read_sheet_archive", ref.NORMALIZED_SHEET),
    ("load_monthly_statement_files", ref.PB_ROWS_AFTER_MONTH_LOAD),
    ("upsert_tagged_by_id", ref.MAIN_CATEGORY),
    ("tags_text_round_trip", ref.TAGS_TEXT_ROUND_TRIP),
    ("filter_by_tags", ref.FILTERED_BY_FOOD_PROMO),
    ("tag_raw_pb_rows", ref.RAW_PB_TAGGED),
    ("check_serving_constraints", ref.SERVING_CONSTRAINT_VIOLATIONS),
    ("file_load_summary", ref.FILE_LOAD_SUMMARY),
    ("recurring_payments", ref.RECURRING_PAYMENTS),
    ("unusual_amounts", ref.UNUSUAL_AMOUNTS),
    ("suggest_contains_rules", ref.SUGGESTED_CONTAINS_RULES),
    ("dedup_overlapping_exports", ref.OVERLAP_DEDUPED),
    ("fill_missing_uah_rate", ref.FEED_FILLED_RATES),
    ("rate_feed_vs_quotes", ref.FEED_VS_QUOTES),
    ("frequent_operations", ref.FREQUENT_OPERATIONS),
    ("account_transfer_groups", ref.ACCOUNT_GROUPS),
]


@pytest.fixture(scope="module")
def tables():
    # The odd table set: nulls, repeated rows and repeated keys in every table.
    d = data_dir("odd")
    return d, duck_for(d)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, tables, job, sql):
    tables_dir, con = tables
    df = getattr(jobs, job)(spark, tables_dir)
    assert_same_rows(df, con, sql)
