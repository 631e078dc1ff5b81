"""Sinks and the table-writing runs: round trips, partition pruning, partial rewrites."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import jobs, refresh
from ledgerline.schema import CANONICAL
from ledgerline.sinks.tables import gathered, reload_table, save_table

from .conftest import data_dir

NBSP = " "


def _canonical_rows(spark):
    texts = ['plain', 'with, comma', 'with "quote"', f'nbsp{NBSP}inside', 'line\nbreak', '', None, '  padded  ']
    rows = []
    for i, t in enumerate(texts):
        rows.append({"src_file": "f.csv", "line_no": i + 1, "id": f"pb-x-{i}", "date_time": dt.datetime(2021, 3, 5, 12, 30),
                     "account": "0042", "amount": Decimal("-1234.56"), "operation": t, "currency": "UAH",
                     "source": "pb", "date": dt.date(2021, 3, 5), "time": "12:30", "amount_orig": t,
                     "amount_clean": Decimal("1.00"), "amount_currency": Decimal("1.00"), "account_orig": t,
                     "raw_category": t})
    return spark.createDataFrame(rows, CANONICAL)


@pytest.mark.parametrize("export", [jobs.plain_csv_export, jobs.tagged_csv_export])
def test_exports_of_whole_tables_are_compressed(spark, export):
    files = export(spark, data_dir("odd")).inputFiles()
    assert files and all(f.endswith(".csv.gz") for f in files)


def test_archive_header_must_match(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="arch-"), "a")
    spark.createDataFrame([(1, "x")], "wrong int, columns string").write.option("header", True).csv(path)
    with pytest.raises(Exception):
        refresh.read_sheet_archive_records(spark, path).collect()


@pytest.fixture(scope="module")
def normalized_targets(spark):
    targets = refresh.new_targets(spark, "test")
    refresh.ingest_normalized(spark, data_dir("odd"), targets)
    return targets


def test_partition_pruning_and_leading_zeros(spark, normalized_targets):
    df = refresh.read_normalized_table(spark, normalized_targets).where(F.col("source") == "alfa")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(source" in plan and "(source#" in plan
    accounts = {r.account for r in df.select("account").distinct().collect()}
    assert any(a.startswith("0") for a in accounts if a), "account text keeps its leading zeros"


def test_parsed_lines_are_written_once(spark, normalized_targets):
    """Accepted lines go to the normalized table and rejected ones to the rejects table, with no copy of both between."""
    assert {"normalized", "rejects"} == {d for d in os.listdir(normalized_targets.root) if not d.startswith("staging_month")}
    assert spark.table(normalized_targets.table("rejects")).where("reason IS NULL").count() == 0


def test_month_load_replaces_only_touched_files(spark, normalized_targets):
    before = refresh.read_normalized_table(spark, normalized_targets)
    files_before = set(spark.table(normalized_targets.table("normalized")).inputFiles())
    other = sorted(map(tuple, before.where(F.col("source") != "pb").collect()))
    pb_before = before.where(F.col("source") == "pb").count()
    after = refresh.load_monthly_statement_files(spark, data_dir("odd"), normalized_targets, "pb", "2022-03")
    assert after.count() == pb_before
    now = refresh.read_normalized_table(spark, normalized_targets)
    assert sorted(map(tuple, now.where(F.col("source") != "pb").collect())) == other
    stored = spark.table(normalized_targets.table("normalized"))
    loaded = now.where("source = 'pb' AND date >= '2022-03-01' AND date < '2022-04-01'").select("src_file")
    groups = {r.file_group for r in stored.join(loaded, "src_file", "left_semi").select("file_group").distinct().collect()}
    replaced = files_before - set(stored.inputFiles())
    assert replaced and all("source=pb" in f and int(f.split("file_group=")[1].split("/")[0]) in groups for f in replaced)


def test_lines_stay_in_place_to_find_the_files_of_a_month(spark):
    days = {"a": (2, 3), "b": (3, 4), "c": (4, 5)}
    rows = [(f, i, dt.date(2022, m, 1)) for f, months in days.items() for i, m in enumerate(months)]
    found = refresh.files_of_month(spark.createDataFrame(rows, "src_file string, line_no int, date date"), "2022-03")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if the files' names were many
    try:
        assert sorted((r.src_file, r.line_no) for r in found.collect()) == [("a", 0), ("a", 1), ("b", 0), ("b", 1)]
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)


def test_reload_table_truncates(spark):
    name = "reload_check"
    path = os.path.join(tempfile.mkdtemp(prefix="reload-"), name)
    reload_table(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), name, path)
    out = reload_table(spark.createDataFrame([(3, "c")], "k int, v string"), name, path)
    assert [tuple(r) for r in out.collect()] == [(3, "c")]


def test_tables_are_stored_with_zstd(spark, tmp_path):
    rows = spark.range(3)
    save_table(rows, "zstd_saved", str(tmp_path / "saved"))
    reload_table(rows, "zstd_reloaded", str(tmp_path / "reloaded"))
    for name in ("saved", "reloaded"):
        files = [f.name for f in (tmp_path / name).rglob("part-*.parquet")]
        assert files and all(".zstd." in f for f in files)


def test_ids_are_moved_as_bytes_and_stay_as_they_are(spark):
    digest = "0f" * 32
    ids = [f"pb-{digest}-12", f"pb-{digest.upper()}-1", f"pb-{digest}-1-2", f"pb-{digest}", "7", "", None]
    rows = spark.createDataFrame([(i % 2, x) for i, x in enumerate(ids)], "part int, id string")
    moved = gathered(rows, ["part"])
    assert moved.columns == rows.columns
    assert sorted(map(repr, moved.collect())) == sorted(map(repr, rows.collect()))
    plan = moved._jdf.queryExecution().optimizedPlan().toString()
    assert "unhex" in plan.split("RebalancePartitions")[1], "ids are shortened before rows move"
