"""Catalog tables and serving loads.

* ``save_table`` replaces an external, partitioned catalog table at a path.
* ``reload_table`` empties an existing table and loads new rows into it
  (``insertInto`` with overwrite): the table's definition stays, its rows are
  replaced in one job.
* ``publish_jdbc`` is the same truncate-and-reload for a database table over
  JDBC, with batched inserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.identity import with_short_ids
from ledgerline.session import new_work_dir

#: Half of a stored transaction is its id, which is hexadecimal text; zstd stores that in half the space.
COMPRESSION = "zstd"


def staged(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written aside as Parquet, for results that are read more than once or replace what they are made from.

    Takes less than half the disk of a ``checkpoint()``, which stores rows uncompressed.
    """
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def gathered(rows: DataFrame, by: list[str]) -> DataFrame:
    """``rows`` with those equal in ``by`` brought together."""
    return with_short_ids(rows, lambda short: short.hint("rebalance", *map(F.col, by)))


def save_table(df: DataFrame, name: str, path: str, partition_by: list[str] | None = None,
               fmt: str = "parquet") -> None:
    """Create or replace the external table ``name`` stored at ``path``.

    Rows of a partition are brought together first, so that it has one file, or a few if it is large.
    """
    if partition_by:
        df = gathered(df, partition_by)
    writer = df.write.mode("overwrite").format(fmt).options(path=path, compression=COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def overwrite_partitions(rows: DataFrame, name: str) -> None:
    """Replace only the partitions of table ``name`` that ``rows`` fill.

    ``insertInto`` takes the overwrite mode from the session, so dynamic mode is set
    for this write and the previous value restored after it.
    """
    spark = rows.sparkSession
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting, "static")
    spark.conf.set(setting, "dynamic")
    try:
        rows.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(setting, before)
    spark.catalog.refreshTable(name)


def reload_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Truncate-and-reload ``name`` with ``df`` (created at ``path`` on first use)."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        df.limit(0).write.format("parquet").options(path=path, compression=COMPRESSION).saveAsTable(name)
    df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    return spark.table(name)


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10_000, isolation: str = "NONE") -> None:
    """Empty a database table and load ``df`` into it over JDBC in batches.

    ``truncate`` keeps the table's definition (indexes, grants) instead of dropping it.
    """
    (df.write.mode("overwrite")
     .option("truncate", "true")
     .option("batchsize", str(batch_size))
     .option("isolationLevel", isolation)
     .jdbc(url, table, properties=properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None, column: str | None = None,
              bounds: tuple[int, int] | None = None, parts: int = 32) -> DataFrame:
    """Read a database table (for instance the transactions a report starts from).

    With a numeric ``column`` and its ``bounds``, ``parts`` tasks each read a range of it;
    values outside the bounds are read too.
    """
    if column is None or bounds is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=column, lowerBound=bounds[0], upperBound=bounds[1], numPartitions=parts,
                           properties=properties or {})
