"""Batch runs that write tables: the nightly full refresh and the jobs built on its output.

A run writes every target whole. Lines are numbered and parsed straight into the
normalized table. The exports, the tagged table and the serving loads read it
back, so they agree. Rejected lines need no ids, so the rejects table is read
from the statements on its own, which moves only these few lines. Rules and the category list are read once per run and frozen with
a reliable ``checkpoint()``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType

from ledgerline.operators import normalize as nz
from ledgerline.operators import tagging
from ledgerline.operators.rates import ASSETS, changed_rates, convert_amounts, revaluations
from ledgerline.plans import ledger
from ledgerline.schema import CANONICAL, CANONICAL_COLUMNS, to_canonical, to_tagged
from ledgerline.session import ensure_checkpoint_dir, new_work_dir
from ledgerline.sinks import tagged_table
from ledgerline.sinks.files import EXPORT_COMPRESSION, read_csv, write_csv
from ledgerline.sinks.tables import COMPRESSION, overwrite_partitions, reload_table, save_table
from ledgerline.sources import feeds
from ledgerline.sources.tables import read_table


@dataclass(frozen=True)
class Targets:
    """Where one deployment's tables and exports live: a folder and a table-name prefix."""

    root: str
    prefix: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        return f"{self.prefix}_{name}"


def new_targets(spark: SparkSession, name: str = "ledger") -> Targets:
    """Fresh targets below the session's work root (used by one-off runs and checks)."""
    return Targets(new_work_dir(spark, name), f"{name}_{uuid.uuid4().hex[:8]}")


def serving_flat(tagged: DataFrame) -> DataFrame:
    return tagged.select("id", F.col("date_time").alias("transaction_date"), "amount", "currency",
                         F.col("operation").alias("description"), "category")


def serving_array(tagged: DataFrame) -> DataFrame:
    return tagged.select("id", F.col("date_time").alias("transaction_date"), "amount", "currency",
                         F.col("operation").alias("description"),
                         F.array_sort(F.array_distinct(F.coalesce("tags", F.array().cast("array<string>"))))
                         .alias("tags"), "category")


def frozen_rules(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Rules and categories read once for a run (checkpointed, so later reads agree)."""
    ensure_checkpoint_dir(spark)
    return ledger.rules(spark, tables_dir).checkpoint(), ledger.categories(spark, tables_dir).checkpoint()


#: Groups of statement files in a source's part of the normalized table; a load rewrites the groups of its files.
FILE_GROUPS = 64


def _by_file_group(rows: DataFrame) -> DataFrame:
    return to_canonical(rows).withColumn("file_group", (F.crc32(F.col("src_file").cast("binary")) % FILE_GROUPS).cast("int"))


def ingest_normalized(spark: SparkSession, tables_dir: str, targets: Targets,
                      sources=ledger.ALL_SOURCES) -> DataFrame:
    """Replace the normalized table (partitioned by source and group of files) and the
    rejects table. Returns the normalized table."""
    save_table(_by_file_group(ledger.union_sources(spark, tables_dir, sources)), targets.table("normalized"),
               targets.path("normalized"), partition_by=["source", "file_group"])
    save_table(ledger.reject_report(spark, tables_dir, sources), targets.table("rejects"), targets.path("rejects"))
    return read_normalized_table(spark, targets)


def read_normalized_table(spark: SparkSession, targets: Targets) -> DataFrame:
    """The normalized table through the catalog (partition column keeps its text)."""
    return spark.table(targets.table("normalized")).select(*CANONICAL_COLUMNS)


def read_tagged_table(spark: SparkSession, targets: Targets) -> DataFrame:
    return tagged_table.read_tagged_table(spark, targets.table("tagged"))


def full_statement_refresh(spark: SparkSession, tables_dir: str, targets: Targets,
                           single_file_csv: bool = False) -> DataFrame:
    """Nightly full run; returns the tagged table. Targets written (each replaced whole):
    normalized (by source), rejects, plain CSV, tagged CSV (by source), tagged (by account),
    serving flat table, tag bridge and serving array table."""
    rules, categories = frozen_rules(spark, tables_dir)
    normalized = ingest_normalized(spark, tables_dir, targets)
    write_csv(normalized, targets.path("export_plain_csv"), single_file=single_file_csv,
              compression="none" if single_file_csv else EXPORT_COMPRESSION)
    pb_tagged = tagging.tag_by_provider(normalized, rules, "pb")
    write_csv(pb_tagged.withColumn("tags", tagging.tags_to_text(F.col("tags"))), targets.path("export_tagged_csv"),
              partition_by=["source"], compression=EXPORT_COMPRESSION)
    tagged = to_tagged(tagging.pick_main_category(tagging.tag_by_source(normalized, rules), categories))
    tagged_table.save_tagged_table(tagged, targets.table("tagged"), targets.path("tagged"))
    stored = read_tagged_table(spark, targets)
    reload_table(serving_flat(stored), targets.table("serving_flat"), targets.path("serving_flat"))
    reload_table(tagging.explode_tags(stored), targets.table("serving_tags"), targets.path("serving_tags"))
    reload_table(serving_array(stored), targets.table("serving_array"), targets.path("serving_array"))
    return stored


def read_plain_csv_export(spark: SparkSession, targets: Targets) -> DataFrame:
    return read_csv(spark, targets.path("export_plain_csv"), CANONICAL)


def read_tagged_csv_export(spark: SparkSession, targets: Targets) -> DataFrame:
    schema = StructType(CANONICAL.fields + [StructField("tags", StringType())])
    file_schema = StructType([f for f in schema.fields if f.name != "source"])
    df = read_csv(spark, targets.path("export_tagged_csv"), file_schema)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def multicurrency_refresh(spark: SparkSession, tables_dir: str, targets: Targets) -> DataFrame:
    """Drop and recreate the converted table from the tagged table and the quotes."""
    tagged = read_tagged_table(spark, targets).withColumn("day", F.col("date_time").cast("date"))
    converted = convert_amounts(tagged, read_table(spark, tables_dir, "fx_quotes"))
    out = converted.select("id", F.col("day").alias("transaction_date"), "amount",
                           F.col("operation").alias("description"), "tags", "category", "currency",
                           "eur_amount", "usd_amount", "czk_amount", "uah_amount", "btc_amount")
    name = targets.table("multicurrency")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    save_table(out, name, targets.path("multicurrency"))
    return spark.table(name)


def save_converted(tx: DataFrame, fx_quotes: DataFrame, targets: Targets) -> None:
    """Write the converted amounts of transactions, a partition for each day."""
    amounts = [f"{asset.lower()}_amount" for asset in ASSETS]
    save_table(convert_amounts(tx, fx_quotes).select("src_file", "line_no", "amount", "currency", *amounts, "day"),
               targets.table("converted"), targets.path("converted"), partition_by=["day"])


def revalue_converted(spark: SparkSession, targets: Targets, before: DataFrame, after: DataFrame) -> DataFrame:
    """Correct the converted table after its quotes changed from ``before`` to ``after``.

    Only days on which a rate changed are read, and only those with a transaction in that
    currency are rewritten. Returns one row for each transaction and asset corrected.
    """
    name = targets.table("converted")
    changes, horizon = changed_rates(before, after)
    changes = changes.checkpoint()
    corrections = revaluations(spark.table(name), changes, horizon).select(
        "src_file", "line_no", "day", "asset", "rate_before", "rate_after", "amount_before", "amount_after").checkpoint()
    days = [r.day for r in corrections.select("day").distinct().collect()]
    if days:
        fixed = corrections.groupBy("src_file", "line_no").agg(F.map_from_entries(F.collect_list(F.struct("asset", "amount_after"))).alias("_new"))
        amounts = {f"{a.lower()}_amount": F.when(F.map_contains_key(F.coalesce("_new", F.create_map().cast("map<string,double>")), a), F.col("_new")[a])
                   .otherwise(F.col(f"{a.lower()}_amount")) for a in ASSETS}
        rows = spark.table(name).where(F.col("day").isin(days)).join(fixed, ["src_file", "line_no"], "left").withColumns(amounts).drop("_new")
        staged = targets.path(f"staging_revalued_{uuid.uuid4().hex[:8]}")
        rows.write.parquet(staged)
        overwrite_partitions(spark.read.schema(rows.schema).parquet(staged).hint("rebalance", F.col("day")), name)
    return corrections.drop("day")


def files_of_month(accepted: DataFrame, month: str) -> DataFrame:
    """All rows of the statement files that hold a line dated in ``month``.

    The names of these files, which are few beside their lines, go to every task, so that no line moves.
    """
    start = F.to_date(F.lit(f"{month}-01"))
    in_month = (F.col("date") >= start) & (F.col("date") < F.add_months(start, 1))
    files = accepted.where(in_month).select("src_file").distinct()
    return accepted.join(F.broadcast(files), on="src_file", how="left_semi")


def load_monthly_statement_files(spark: SparkSession, tables_dir: str, targets: Targets, source: str,
                                 month: str) -> DataFrame:
    """Re-ingest the statement files of ``source`` that hold a line dated in ``month``
    ('yyyy-MM'), replacing those files' rows in the normalized table and nothing else.

    The table is partitioned by source and group of files. Only groups that hold one of
    these files are read, staged with the new rows and overwritten; all others keep their
    files on disk. Returns the rows of the source after the load.
    """
    fresh = _by_file_group(files_of_month(nz.accepted(ledger.parsed_source(spark, tables_dir, source)), month))
    staged_path = targets.path(f"staging_month_{source}_{month}_{uuid.uuid4().hex[:6]}")
    fresh.write.parquet(f"{staged_path}/new", compression=COMPRESSION)
    fresh = spark.read.schema(fresh.schema).parquet(f"{staged_path}/new")
    groups = [r.file_group for r in fresh.select("file_group").distinct().collect()]
    name = targets.table("normalized")
    current = spark.table(name).where((F.col("source") == F.lit(source)) & F.col("file_group").isin(groups))
    kept = current.join(fresh.select("src_file").distinct(), on="src_file", how="left_anti")
    kept.unionByName(fresh).write.parquet(f"{staged_path}/all", compression=COMPRESSION)
    overwrite_partitions(spark.read.schema(current.schema).parquet(f"{staged_path}/all"), name)
    return read_normalized_table(spark, targets).where(F.col("source") == F.lit(source))


def upsert_tagged_by_id(spark: SparkSession, targets: Targets, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` (tagged rows) into the tagged table by id: batch rows replace rows
    with the same id, other rows stay, new ids are added. Returns the table."""
    tagged_table.upsert_by_id(spark, targets.table("tagged"), batch)
    return read_tagged_table(spark, targets)


# Spreadsheet archive: the prepared records plus their fetch and position, so that a
# later read can rebuild each record's source key.
ARCHIVE_SCHEMA = StructType([
    StructField("amount", DecimalType(18, 2)),
    StructField("category", StringType()),
    StructField("date", StringType()),
    StructField("id", StringType()),
    StructField("reportDate", StringType()),
    StructField("source", StringType()),
    StructField("tags", StringType()),
    StructField("operation", StringType()),
    StructField("fetch_id", LongType()),
    StructField("position", IntegerType()),
])


def sheet_archive_dump(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Decode and prepare the spreadsheet fetches and snapshot them as one headed CSV file
    at ``path`` (replaced whole); returns the archive read back."""
    prepared = feeds.prepare_sheet_records(read_table(spark, tables_dir, "sheet_feed"))
    write_csv(prepared.select(*ARCHIVE_SCHEMA.fieldNames()), path, single_file=True)
    return read_sheet_archive_records(spark, path)


def read_sheet_archive_records(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records; a header that differs from the archive layout fails the read."""
    return read_csv(spark, path, ARCHIVE_SCHEMA, check_header=True)


def read_sheet_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive normalized as the spreadsheet statement source (accepted records)."""
    records = read_sheet_archive_records(spark, path).select(
        "fetch_id", F.lit(None).cast("timestamp_ntz").alias("fetched_at"), "position", "id", "amount",
        F.col("amount").cast("string").alias("amount_text"), "category", "date", "operation")
    return nz.accepted(nz.normalize_sheet_records(records))
