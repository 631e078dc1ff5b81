"""Decoders for the JSON feeds: spreadsheet expense fetches and central-bank rate fetches.

Both feeds store one HTTP response per row. ``from_json`` decodes a payload into
an array of structs and ``posexplode`` turns it into rows that keep their array
position, all inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerline.schema import MONEY, RATE

#: Ranges of fetches that are numbered on their own.
NUMBERING_BLOCKS = 256

# One spreadsheet expense record. Amount stays text here so rejects can show it as given.
SHEET_RECORD = StructType([
    StructField("id", LongType()),
    StructField("amount", StringType()),
    StructField("category", StringType()),
    StructField("source", StringType()),
    StructField("tags", StringType()),
    StructField("date", StringType()),
    StructField("reportDate", StringType()),
])

# One central-bank quote: rate is UAH per unit of the currency ``cc``.
RATE_FEED_ITEM = StructType([
    StructField("r030", StringType()),
    StructField("txt", StringType()),
    StructField("rate", StringType()),
    StructField("cc", StringType()),
    StructField("exchangedate", StringType()),
])


def _array_payload(payload: str) -> Column:
    """The payload if its outermost JSON value is an array, else null.

    The JSON parser would take a single object for an array of one.
    """
    return F.when(F.col(payload).rlike(r"^\s*\["), F.col(payload))


def _decoded_fetches(sheet_feed: DataFrame) -> DataFrame:
    return sheet_feed.withColumn("_records", F.from_json(_array_payload("payload"), ArrayType(SHEET_RECORD)))


def unparseable_sheet_fetches(sheet_feed: DataFrame) -> DataFrame:
    """Fetches whose payload is not a JSON array of records; they yield no records."""
    return (_decoded_fetches(sheet_feed).where(F.col("_records").isNull())
            .select("fetch_id", "fetched_at", "sheet_name", F.lit("unparseable_payload").alias("reason")))


def explode_sheet_records(sheet_feed: DataFrame) -> DataFrame:
    """Every record of every fetch with its array position (0-based)."""
    decoded = _decoded_fetches(sheet_feed).where(F.col("_records").isNotNull())
    return decoded.select("fetch_id", "fetched_at", F.posexplode("_records").alias("position", "r")).select(
        "fetch_id", "fetched_at", F.col("position").cast("int").alias("position"),
        F.col("r.id").alias("record_id"), F.col("r.amount").alias("amount_text"),
        "r.category", "r.source", "r.tags", "r.date", "r.reportDate",
    )


def first_occurrences(records: DataFrame) -> DataFrame:
    """Keep each record id once, at its earliest (fetch_id, position); null ids all stay.

    The earliest location per id is a partially aggregated ``min``, and rows are
    matched back on their unique location, so a record id repeated in very many
    fetches never gathers in one task.
    """
    winners = (records.where(F.col("record_id").isNotNull())
               .groupBy("record_id").agg(F.min(F.struct("fetch_id", "position")).alias("w"))
               .select(F.col("w.fetch_id").alias("fetch_id"), F.col("w.position").alias("position")))
    kept_ids = records.join(winners, on=["fetch_id", "position"], how="left_semi")
    return kept_ids.unionByName(records.where(F.col("record_id").isNull()))


def number_in_order(df: DataFrame, chunk: str, order: str, bounds: Sequence[int], out: str = "n") -> DataFrame:
    """Number rows 1..N in (chunk, order) order without a single global sort.

    Rows are ranked inside their chunk (a fetch), and each chunk is offset by the
    sizes of earlier chunks. The chunk sizes are summed in two levels: chunks fall
    into the ranges between ``bounds``; block totals are ordered globally (one row a
    block) and chunks only within their block. Quantiles make good bounds.
    """
    in_chunk = df.withColumn("_in", F.row_number().over(Window.partitionBy(chunk).orderBy(order)))
    sizes = df.groupBy(chunk).agg(F.count(F.lit(1)).alias("_size"))
    bounds = sorted(set(bounds)) or [0]
    after = F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound <= F.col(chunk))
    sizes = sizes.withColumn("_blk", F.size(after))
    block_totals = sizes.groupBy("_blk").agg(F.sum("_size").alias("_blk_size"))
    block_offsets = block_totals.select("_blk", F.coalesce(F.sum("_blk_size").over(
        Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_blk_off"))
    inside = F.coalesce(F.sum("_size").over(
        Window.partitionBy("_blk").orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.withColumn("_inside", inside).join(block_offsets, on="_blk").select(
        chunk, (F.col("_blk_off") + F.col("_inside")).alias("_offset"))
    return in_chunk.join(offsets, on=chunk).withColumn(out, (F.col("_offset") + F.col("_in")).cast("long")).drop(
        "_in", "_offset")


def prepare_sheet_records(sheet_feed: DataFrame, numbered: bool = True) -> DataFrame:
    """Counted spreadsheet records, numbered, with negated amounts, ids and operation keys.

    Columns: fetch_id, fetched_at, position, n, id, amount, amount_text, category,
    source, tags, date, reportDate, operation. ``n`` and ``id`` are null unless ``numbered``.
    """
    counted = first_occurrences(explode_sheet_records(sheet_feed))
    if numbered:
        # Quantiles as stored ids: one far-off id then does not put all others into one block.
        shares = [i / NUMBERING_BLOCKS for i in range(1, NUMBERING_BLOCKS)]
        bounds = sheet_feed.agg(F.percentile_approx("fetch_id", shares, 10 * NUMBERING_BLOCKS)).first()[0]
        counted = number_in_order(counted, "fetch_id", "position", bounds or [])
    else:
        counted = counted.withColumn("n", F.lit(None).cast("long"))
    return counted.select(
        "fetch_id", "fetched_at", "position", "n",
        F.concat(F.lit("spreadsheets-"), F.col("n").cast("string")).alias("id"),
        (-F.col("amount_text").try_cast(MONEY)).cast(MONEY).alias("amount"),
        "amount_text", "category", "source", "tags", "date", "reportDate",
        F.concat_ws(":", "source", "category").alias("operation"),
    )


def decode_rate_feed(rate_feed: DataFrame) -> DataFrame:
    """Central-bank fetches to UAH rate rows; ``latest`` marks the last fetch of a day and currency."""
    items = (rate_feed.withColumn("_items", F.from_json(_array_payload("payload"), ArrayType(RATE_FEED_ITEM)))
             .select("fetch_id", "fetched_at", "feed_date", F.explode("_items").alias("i")))
    rows = items.select(
        "fetch_id", "fetched_at", "feed_date",
        F.col("i.cc").alias("asset"), F.lit("UAH").alias("quote"),
        F.col("i.r030").try_cast("int").alias("code"), F.col("i.txt").alias("name"),
        F.col("i.rate").try_cast(RATE).alias("rate"),
        F.try_to_date(F.col("i.exchangedate"), "d.M.yyyy").alias("exchange_day"),
    )
    stamp = F.struct("fetched_at", "fetch_id")
    last = F.max(stamp).over(Window.partitionBy("feed_date", "asset"))
    return rows.withColumn("latest", stamp == last).drop("fetched_at")
