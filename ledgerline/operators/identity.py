"""Row identity: repeatable transaction ids, and removal of repeated or overlapping rows.

Ids are ``<source>-<content hash>-<occurrence>``: the hash covers the line's raw
fields, and the occurrence counts earlier lines (by file, then line number)
with exactly the same raw fields. Two identical purchases on one statement are
both real and keep distinct ids, and rerunning or repartitioning the input
gives the same ids.

Few rows are repeated. Hashes alone tell which may be, and only those rows are moved
and compared; all others stay in the task that reads them.

Ranks inside a group are computed per statement file first and then shifted
by the counts of the group's earlier files. A group that is very common (the
same fee line in every monthly file, say) is therefore spread over one task
per file, and only a one-row-per-file summary is ranked across files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_FIELD_SEP = chr(31)
_NULL_MARK = chr(30)


def _joined(fields: list[str]) -> Column:
    parts = [F.coalesce(F.col(f).cast("string"), F.lit(_NULL_MARK)) for f in fields]
    return F.concat_ws(_FIELD_SEP, *parts)


def content_hash(fields: list[str]) -> Column:
    """SHA-256 (hex) over the raw fields joined by U+001F, null written as U+001E."""
    return F.sha2(_joined(fields), 256)


def content_key(fields: list[str]) -> list[Column]:
    """A compact 128-bit grouping key of the same joined text: two seeded 64-bit hashes.

    Grouping and sorting on two longs is much cheaper than on the 64-character
    digest; equal content always gets equal keys. The seed comes first: hashed after the
    text, it could not part two texts with the same hash.
    """
    text = _joined(fields)
    return [F.xxhash64(F.lit(1), text), F.xxhash64(F.lit(2), text)]


def drop_repeated_lines(lines: DataFrame) -> DataFrame:
    """One row per (src_file, line_no): re-delivered lines are whole-row copies.

    ``distinct`` is a hash aggregate with map-side partial aggregation, so a line
    delivered many times collapses inside each task before the shuffle.
    """
    return lines.distinct()


def value_keys(columns: list[str]) -> dict[str, Column]:
    """Two seeded 64-bit hashes of the columns' values, nulls included; never null themselves.

    Joins and windows on such keys share one exchange. Null-safe comparison of the columns would ask for another.
    """
    values = [v for c in columns for v in (F.isnull(c), F.col(c))]
    return {"_g1": F.xxhash64(F.lit(1), *values), "_g2": F.xxhash64(F.lit(2), *values)}


#: Bits that mark repeated keys. They take 16 MB of a task's memory at most; a fuller map only moves more rows.
MARKS, MARKS_A_ROW = 1 << 27, 1 << 15


def split_repeated(rows: DataFrame, key: Column, counted: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key``, a 64-bit hash, no other row has; and all others.

    Rows with a hash or mark in common by chance are among the others too, so these need an exact comparison.
    ``counted`` are the rows of ``rows`` from a cheaper source, as in ``rank_in_group``.
    """
    hashed = (rows if counted is None else counted).select(key.alias("_hash"))
    mark = F.pmod("_hash", F.lit(MARKS))
    repeated = hashed.groupBy("_hash").count().where("count > 1").select(
        F.floor(mark / MARKS_A_ROW).alias("_map"), (mark % MARKS_A_ROW).alias("_bit"))
    maps = repeated.repartition("_map").groupBy("_map").agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    own = F.pmod(key, F.lit(MARKS))
    looked_up = rows.withColumns({"_map": F.floor(own / MARKS_A_ROW), "_bit": (own % MARKS_A_ROW).cast("int")}).join(
        F.broadcast(maps), "_map", "left")
    byte = F.ascii(F.decode(F.substring("_marks", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1)), "ISO-8859-1"))
    marked = F.coalesce(F.getbit(byte, F.col("_bit") % 8) == 1, F.lit(False))
    return tuple(looked_up.where(side).drop("_map", "_bit", "_marks") for side in (~marked, marked))


def _chunk_key(columns: list[str]) -> Column:
    return F.xxhash64(*[v for c in columns for v in (F.isnull(c), F.col(c))])


_RANKED_BY = ["_g1", "_g2", "_chunk"]


def _chunk_offsets(rows: DataFrame, chunk: list[str], order: list[str], max_chunk_col: str | None = None) -> DataFrame:
    """For groups held by several chunks: how many rows each chunk's earlier ones hold.

    ``rows`` may repeat; rows equal in group, chunk and ``order`` count once. Only these
    columns move, in one exchange.
    """
    placed = rows.select(*_RANKED_BY, *chunk, *order).repartition("_g1", "_g2").distinct()
    by_group = Window.partitionBy("_g1", "_g2")
    before = by_group.orderBy(*chunk).rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*_RANKED_BY, *chunk).agg(F.count(F.lit(1)).alias("_chunk_rows")).withColumns({
        "_offset": F.coalesce(F.sum("_chunk_rows").over(before), F.lit(0)),
        "_chunks": F.count(F.lit(1)).over(by_group),
    })
    if max_chunk_col:
        sizes = sizes.withColumn(max_chunk_col, F.max("_chunk_rows").over(by_group))
    return sizes.where(F.col("_chunks") > 1).drop("_chunk_rows", "_chunks", *chunk)


def rank_in_group(df: DataFrame, group: list[str], chunk: list[str], order: list[str],
                  rank_col: str = "_rank", max_chunk_col: str | None = None, rows: DataFrame | None = None) -> DataFrame:
    """1-based rank of each row among rows equal in ``group`` (nulls equal), ordered by
    ``chunk`` columns, then ``order`` columns.

    Rows are ranked inside each (group, chunk) by a window, and offset by the row
    counts of the group's earlier chunks. Only groups spread over several chunks need
    an offset, so only their counts are joined back; every other row keeps offset 0.
    With ``max_chunk_col`` the group's largest chunk size is attached too (null for a
    group held by one chunk, whose rows all rank within it).

    ``rows`` are the rows of ``df`` from a cheaper source, to count them without computing
    ``df`` twice; they may repeat.
    """
    keys = value_keys(group) | {"_chunk": _chunk_key(chunk)}
    ranked = df.withColumns(keys).withColumn("_in_chunk", F.row_number().over(Window.partitionBy(*_RANKED_BY).orderBy(*order)))
    offsets = _chunk_offsets((df if rows is None else rows).withColumns(keys), chunk, order, max_chunk_col)
    joined = ranked.join(offsets, _RANKED_BY, "left")
    return joined.withColumn(rank_col, F.coalesce("_offset", F.lit(0)) + F.col("_in_chunk")).drop(*_RANKED_BY, "_in_chunk", "_offset")


def assign_transaction_ids(lines: DataFrame, source: str, fields: list[str]) -> DataFrame:
    """Statement lines with their ``id``, each (src_file, line_no) once: its earliest delivery.

    Deliveries of a line have the same content and file. Lines whose content may recur are therefore
    dealt by these once, which serves to drop repeated deliveries and to count equal lines.
    """
    key1, key2 = content_key(fields)
    alone, repeated = split_repeated(lines, key1)
    keyed = repeated.withColumns({"_g1": key1, "_g2": key2, "_chunk": _chunk_key(["src_file"])})
    equal = Window.partitionBy(*_RANKED_BY).orderBy("line_no", "loaded_at")
    line = F.struct("line_no")
    once = keyed.withColumn("_previous", F.lag(line).over(equal)).where(~line.eqNullSafe(F.col("_previous")))
    ranked = once.withColumn("_in_chunk", F.row_number().over(equal)).drop("_previous")
    joined = ranked.join(_chunk_offsets(keyed, ["src_file"], ["line_no"]), _RANKED_BY, "left")
    occurrence = F.coalesce("_offset", F.lit(0)) + F.col("_in_chunk")
    numbered = joined.withColumn("_occurrence", occurrence).drop(*_RANKED_BY, "_in_chunk", "_offset")
    ident = F.concat(F.lit(f"{source}-"), content_hash(fields), F.lit("-"), F.col("_occurrence").cast("string"))
    return alone.withColumn("_occurrence", F.lit(1).cast("long")).unionByName(numbered).withColumn("id", ident).drop("_occurrence")


def content_of_id(ident: Column) -> Column:
    """The content hash inside a statement line's id."""
    return F.substring_index(F.substring_index(ident, "-", 2), "-", -1)


_LINE_ID = "^[a-z]+-[0-9a-f]{64}-[0-9]+$"


def with_short_ids(rows: DataFrame, move: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``move(rows)``, for a step that moves whole rows and neither reads nor changes their ``id``.

    Meanwhile the content hash of a statement line's id is held as bytes, which take half the
    space of its digits. Other ids stay as they are.
    """
    if "id" not in rows.columns or not isinstance(rows.schema["id"].dataType, StringType):
        return move(rows)
    piece = lambda n: F.substring_index("id", "-", n)
    digest = F.when(F.col("id").rlike(_LINE_ID), F.unhex(content_of_id(F.col("id"))))
    rest = F.when(F.col("_digest").isNull(), F.col("id")).otherwise(F.concat_ws("-", piece(1), piece(-1)))
    moved = move(rows.withColumn("_digest", digest).withColumn("id", rest))
    whole = F.when(F.col("_digest").isNull(), F.col("id")).otherwise(
        F.concat_ws("-", piece(1), F.lower(F.hex("_digest")), piece(-1)))
    return moved.withColumn("id", whole).drop("_digest")


def number_equal_lines(lines: DataFrame) -> DataFrame:
    """Add the ids that ``assign_transaction_ids`` gives to lines which carry ``source`` and their ``_content`` hash."""
    ranked = rank_in_group(lines, ["source", "_content"], ["src_file"], ["line_no"], rank_col="_occurrence")
    return ranked.withColumn("id", F.concat_ws("-", "source", "_content", F.col("_occurrence").cast("string"))).drop("_occurrence")


def dedup_by_id(tx: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """One row per id. With content-derived ids nothing is lost; the step guards merges.

    ``lines`` have all ids of ``tx`` as often, from a cheaper source.
    """
    alone, repeated = split_repeated(tx, F.xxhash64("id"), lines)
    return alone.unionByName(repeated.dropDuplicates(["id"]))


COPY_KEY = ["source", "account", "date_time", "amount", "currency", "operation"]


def dedup_overlapping_exports(tx: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Drop rows that reappear in a later, overlapping export of the same source.

    ``tx`` carries canonical columns plus ``loaded_at``. Rows equal in
    ``COPY_KEY`` are copies. Every copy inside one file is real, so a group keeps
    as many rows as its largest per-file count, taken from the earliest-arrived
    files (loaded_at, then src_file), lines in order. ``lines`` are the same rows without
    ids, repeated deliveries included: counting those spares a second run of what made ``tx``.
    """
    ranked = with_short_ids(tx, lambda short: rank_in_group(
        short, COPY_KEY, ["loaded_at", "src_file"], ["line_no"], rank_col="_copy_rank", max_chunk_col="_keep",
        rows=short if lines is None else lines))
    keep = F.col("_keep").isNull() | (F.col("_copy_rank") <= F.col("_keep"))
    return ranked.where(keep).drop("_copy_rank", "_keep")
