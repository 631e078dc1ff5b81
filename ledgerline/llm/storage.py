"""Intermediate tables and gapless numbering shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir

#: Into how many parts a group is split for numbering, so that no task holds a whole group.
NUMBERING_PARTS = 1024


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder shared by the cluster and read it back.

    This cuts lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_by(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """As ``materialize``, with the rows dealt into files by ``keys``, so that later joins on them don't move ``df`` again.

    The files belong to a catalog table of a new name, since only the catalog records how rows are dealt.
    """
    spark = df.sparkSession
    path, parts = new_work_dir(spark, name), int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = path.rsplit("/", 1)[1].replace("-", "_")
    (df.repartition(parts, *keys).write.option("compression", "zstd").option("path", path)
     .bucketBy(parts, *keys).sortBy(*keys).saveAsTable(table))
    return spark.table(table)


def numbered(df: DataFrame, by: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each ``by`` group from 0 without gaps, as column ``name``.

    A group is split by a hash of its order columns; parts are numbered on their own and
    shifted by the number of rows in earlier parts, so a group holding most of the table
    is still numbered by many tasks. Rows equal in all order columns share a part.
    """
    parted = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_PARTS)).cast("int"))
    return _shifted(parted, part_offsets(parted, by), by, order, name)


def part_offsets(parted: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows of earlier parts of the same group, for each group and part."""
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return (parted.groupBy(*by, "_part").count()
            .select(*by, "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset")))


def _shifted(parted: DataFrame, offsets: DataFrame, by: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    within = Window.partitionBy(*by, "_part").orderBy(*order)
    return (parted.withColumn("_local", F.row_number().over(within) - 1)
            .join(offsets, [*by, "_part"])
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))


def text_key(text: Column) -> Column:
    """Identifies a text: its SHA-256 digest; a null text counts as an empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row, however often it is used."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), 0)
