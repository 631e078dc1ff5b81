"""Merging tagged rows by id, feeds that are not arrays, and long category lists."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from ledgerline.operators import tagging
from ledgerline.schema import TAGGED
from ledgerline.sources import feeds


def _tagged(spark, rows):
    return spark.createDataFrame([{"id": i, "account": a, "operation": o} for i, a, o in rows], TAGGED)


def test_payloads_that_are_not_arrays_yield_no_records(spark):
    # Payloads made up for the test: an error object, plain text, and a good fetch.
    fetched = dt.datetime(2024, 1, 1)
    feed = spark.createDataFrame([(1, fetched, "s", '{"error":"timeout"}'), (2, fetched, "s", "oops"),
                                  (3, fetched, "s", ' [{"id": 7, "amount": 5}]')],
                                 "fetch_id long, fetched_at timestamp, sheet_name string, payload string")
    assert [(r.fetch_id, r.n) for r in feeds.prepare_sheet_records(feed).collect()] == [(3, 1)]
    assert sorted(r.fetch_id for r in feeds.unparseable_sheet_fetches(feed).collect()) == [1, 2]


def test_category_list_of_any_length(spark):
    cats = spark.createDataFrame([(i, f"c{i}", i == 1) for i in range(1, 2502)], "priority int, tag string, exclusive boolean")
    rows = spark.createDataFrame([(["c2501", "x"],), (["c1", "c2400"],), (["c1"],), ([],)], "tags array<string>")
    assert [r.category for r in tagging.pick_main_category(rows, cats).collect()] == ["c2501", "c2400", "c1", "OTHER"]


def _lines(spark, rows):
    """Tagged card lines without ids; equal operations stand for equal content."""
    return spark.createDataFrame([{"src_file": f, "line_no": n, "account": a, "operation": o, "source": "pb"} for f, n, a, o in rows],
                                 TAGGED).withColumn("_content", F.sha2("operation", 256))
