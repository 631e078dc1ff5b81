"""Reports over canonical, tagged and converted transactions.

All of them are grouped aggregations or windows over keys with many distinct
values, so they partially aggregate inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.parsing import month_start, op_key
from ledgerline.operators.identity import value_keys
from ledgerline.schema import SUM_MONEY
from ledgerline.session import ensure_checkpoint_dir
from ledgerline.sinks.tables import staged


def monthly_category_spend(rows: DataFrame, amount_col: str) -> DataFrame:
    """Per (month, category): tx_count, spend (minus the sum of negative amounts), income
    (sum of positive amounts) and no_rate (rows whose converted amount is null).

    ``rows`` carries ``date_time`` (or ``day``), ``category`` and ``amount_col`` (double).
    """
    x = F.col(amount_col)
    day = F.col("day") if "day" in rows.columns else F.col("date_time").cast("date")
    return rows.groupBy(month_start(day).alias("month"), "category").agg(
        F.count(F.lit(1)).alias("tx_count"),
        (-F.coalesce(F.sum(F.when(x < 0, x)), F.lit(0.0))).alias("spend"),
        F.coalesce(F.sum(F.when(x > 0, x)), F.lit(0.0)).alias("income"),
        F.count(F.when(x.isNull(), 1)).alias("no_rate"),
    )


def account_running_balance(tx: DataFrame) -> DataFrame:
    """Per (source, account, currency), the running sum of amounts by (date_time, id).

    A two-level prefix sum, so that one busy account never lands in a single task: rows are
    summed inside their day by a window, and each day is offset by the total of the
    account's earlier days. Lines without a date all carry the first day of 1970; that day
    is split further by time and the start of the id's hash, which keeps the order.
    """
    key = ["source", "account", "currency"]
    rows = staged(tx.select("src_file", "line_no", "id", *key, "date_time", "amount"), "balance-rows")  # read twice below
    amount, day = F.col("amount").cast(SUM_MONEY), F.col("date_time").cast("date")
    undated = day == F.lit("1970-01-01").cast("date")
    start_of_hash = F.when(undated, F.substring(F.substring_index("id", "-", -2), 1, 2)).otherwise("")
    rows = rows.withColumn("_part", F.struct(F.when(undated, F.col("date_time")).otherwise(day).alias("from"), start_of_hash.alias("hash")))
    rows = rows.withColumns(value_keys([*key, "_part"]))  # the window and the join below share one exchange
    inside = Window.partitionBy("_g1", "_g2").orderBy("date_time", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*[f"_{k}" for k in key]).orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("_g1", "_g2", *[F.col(k).alias(f"_{k}") for k in key], F.col("_part").alias("_of")).agg(F.sum(amount).alias("_total"))
             .withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0).cast(SUM_MONEY)))
             .select("_g1", "_g2", "_offset"))
    summed = rows.withColumn("_inside", F.sum(amount).over(inside))
    joined = summed.join(parts, ["_g1", "_g2"])
    return joined.select("src_file", "line_no", "id", *key, "date_time", "amount",
                         (F.col("_offset") + F.col("_inside")).cast(SUM_MONEY).alias("balance"))


def top_operations_monthly(rows: DataFrame, top: int = 10) -> DataFrame:
    """Per month, the ``top`` operation keys by EUR spend (ties by op_key), ranked."""
    x = F.col("eur_amount")
    per_key = (rows.where(x < 0)
               .groupBy(month_start(F.col("day")).alias("month"), op_key("operation").alias("op_key"))
               .agg((-F.sum(x)).alias("spend"), F.count(F.lit(1)).alias("tx_count")))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("spend"), F.asc("op_key")))
    return per_key.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "month", F.col("rank").cast("int"), "op_key", "spend", "tx_count")


def untagged_operations(tagged: DataFrame) -> DataFrame:
    """(source, operation) of rows that no rule tagged: count, total amount, last seen."""
    return (tagged.where((F.size("tags") == 0) & F.col("operation").isNotNull())
            .groupBy("source", "operation").agg(
                F.count(F.lit(1)).alias("tx_count"),
                F.sum(F.col("amount").cast(SUM_MONEY)).cast(SUM_MONEY).alias("total_amount"),
                F.max("date_time").alias("last_seen")))


def cross_source_duplicates(tx: DataFrame) -> DataFrame:
    """Copy groups (equal source, account, date_time, amount, currency, operation) that
    span two or more files: the files, group size and largest per-file count."""
    key = ["source", "account", "date_time", "amount", "currency", "operation"]
    per_file = tx.groupBy(*key, "src_file").agg(F.count(F.lit(1)).alias("_n"))
    groups = per_file.groupBy(*key).agg(
        F.array_sort(F.collect_list("src_file")).alias("files"),
        F.sum("_n").alias("rows"), F.max("_n").alias("max_per_file"),
        F.count(F.lit(1)).alias("_files"))
    return groups.where(F.col("_files") >= 2).select(*key, "files", F.col("rows").cast("long"),
                                                     F.col("max_per_file").cast("long"))


def late_arrival_report(tx: DataFrame) -> DataFrame:
    """Per (source, operation month): row count, largest lag in days from operation day to
    arrival day, and rows more than 30 days late (``tx`` carries ``loaded_at``)."""
    lag = F.datediff(F.col("loaded_at").cast("date"), F.col("date_time").cast("date"))
    return (tx.withColumn("_lag", lag)
            .groupBy("source", month_start(F.col("date_time").cast("date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("tx_count"), F.max("_lag").cast("int").alias("max_lag_days"),
                 F.count(F.when(F.col("_lag") > 30, 1)).alias("late_count")))


def file_load_summary(raw_lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per statement file: arrival, distinct lines, repeated deliveries, accepted and rejected
    lines and the day range of accepted lines. ``raw_lines`` has src_file, line_no,
    loaded_at and source; ``parsed`` is the normalizer output."""
    per_line = raw_lines.groupBy("source", "src_file", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("loaded_at").alias("_loaded"))
    files = per_line.groupBy("src_file", "source").agg(
        F.min("_loaded").alias("loaded_at"), F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("_copies") - 1).cast("long").alias("repeated"))
    outcome = parsed.groupBy("src_file").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        F.min(F.when(F.col("reason").isNull(), F.col("date"))).alias("first_day"),
        F.max(F.when(F.col("reason").isNull(), F.col("date"))).alias("last_day"))
    return files.join(outcome, on="src_file", how="left").select(
        "src_file", "source", "loaded_at", "lines", "repeated",
        F.coalesce("accepted", F.lit(0)).alias("accepted"), F.coalesce("rejected", F.lit(0)).alias("rejected"),
        "first_day", "last_day")


def recurring_payments(tx: DataFrame, min_run: int = 3) -> DataFrame:
    """Expense groups (source, account, operation, amount) paid in at least ``min_run``
    consecutive calendar months: first and last month, months paid, longest run."""
    key = ["source", "account", "operation", "amount"]
    months = (tx.where(F.col("amount") < 0)
              .select(*key, month_start(F.col("date_time").cast("date")).alias("month")).distinct())
    idx = (F.year("month") * 12 + F.month("month"))
    w = Window.partitionBy(*key).orderBy("month")
    # Consecutive months share (month index - row number): the classic islands trick.
    runs = months.withColumn("_island", idx - F.row_number().over(w))
    run_len = runs.groupBy(*key, "_island").agg(F.count(F.lit(1)).alias("_len"),
                                                F.min("month").alias("_first"), F.max("month").alias("_last"))
    groups = run_len.groupBy(*key).agg(
        F.min("_first").alias("first_month"), F.max("_last").alias("last_month"),
        F.sum("_len").cast("long").alias("months"), F.max("_len").cast("long").alias("longest_run"))
    return groups.where(F.col("longest_run") >= min_run)


def _medians(counts: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    """The exact median of ``value`` in each group, from rows that stand for ``n`` equal values."""
    in_order = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumns({"_end": F.sum("n").over(in_order), "_all": F.sum("n").over(Window.partitionBy(*group))})
    holds = lambda place: (F.col("_end") > place) & (F.col("_end") - F.col("n") <= place)
    middle = [F.max(F.when(holds(F.floor((F.col("_all") - i) / 2)), F.col(value))) for i in (1, 0)]
    return placed.groupBy(*group).agg(((middle[0] + middle[1]) / 2).alias(out), F.max("_all").alias("_rows"))


def unusual_amounts(tx: DataFrame, min_rows: int = 5, factor: float = 10.0) -> DataFrame:
    """Expenses far above the usual size for their (source, account, operation): x above the
    group median plus ``factor`` median absolute deviations, for groups of ``min_rows`` or more.

    Both medians come from a table of how often each amount occurs in a group.
    """
    key = ["source", "account", "operation"]
    same = lambda a, b: [a[k].eqNullSafe(b[f"_{k}"]) for k in key]
    named = lambda df: df.withColumnsRenamed({k: f"_{k}" for k in key})
    expenses = staged(tx.where(F.col("amount") < 0).select("id", *key, "amount"), "expenses")  # read twice below
    counts = (expenses.groupBy(*key, "amount").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("x", -F.col("amount").cast("double")))
    usual = named(_medians(counts, key, "x", "med").where(F.col("_rows") >= min_rows).drop("_rows"))
    off = (counts.join(usual, same(counts, usual)).select(*key, "med", "n", F.abs(F.col("x") - F.col("med")).alias("off")))
    limits = named(_medians(off, [*key, "med"], "off", "mad").where("mad > 0").drop("_rows"))
    return (expenses.join(limits, same(expenses, limits))
            .where(-F.col("amount").cast("double") > F.col("med") + factor * F.col("mad"))
            .select("id", *key, "amount", "med", "mad"))


def bank_vs_rule_category(tagged: DataFrame) -> DataFrame:
    """Cross-count of the bank's own category against the rule-based main category."""
    return tagged.groupBy("raw_category", "category").agg(F.count(F.lit(1)).alias("tx_count"))


def approx_distinct_operations(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct operation texts per (source, month)."""
    return (tx.where(F.col("operation").isNotNull())
            .groupBy("source", month_start(F.col("date_time").cast("date")).alias("month"))
            .agg(F.approx_count_distinct("operation", rsd).alias("distinct_ops")))


def approx_expense_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category: n and approximate 50th, 90th and 99th percentile of EUR expense size."""
    x = -F.col("eur_amount")
    q = F.percentile_approx(x, [0.5, 0.9, 0.99], accuracy)
    agg = rows.where(F.col("eur_amount") < 0).groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def frequent_operations(tx: DataFrame, share: float = 0.001) -> DataFrame:
    """Operation keys making up at least ``share`` of all rows, with their counts.

    One partially aggregated count per key (null operations under a null key) is
    checkpointed; the row total is the sum of those counts, so the transactions are
    read once. The counts are exact.
    """
    ensure_checkpoint_dir(tx.sparkSession)
    counts = tx.groupBy(op_key("operation").alias("op_key")).agg(F.count(F.lit(1)).alias("est_count")).checkpoint()
    total = counts.agg(F.sum("est_count").alias("n")).first().n or 0
    return counts.where(F.col("op_key").isNotNull() & (F.col("est_count") >= F.lit(total * share)))


def sample_for_review(tagged: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Rows kept independently with probability ``fraction``, decided by a hash of id and
    seed only, so reruns keep the same rows whatever the partitioning."""
    u = (F.xxhash64(F.col("id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53))
    return tagged.where(u < fraction).select("id", "source", "operation", "tags", "category")
