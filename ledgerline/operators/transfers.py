"""Transfers between own current accounts: pairing the two legs, and grouping accounts.

Pairing is a greedy assignment in time order. Which legs pair depends only on their days, so
the pass over the days of a (from, to, amount, currency) key works on the number of legs of
each day. Days come sorted, many keys to an Arrow batch, and a task remembers open legs of the
last few days only. It gives ranges of legs, numbered within their day, which are joined to
the legs in Spark.

Account groups are connected components of the transfer graph, found by label
propagation with DataFrame joins: every account repeatedly takes the smallest
label among itself and its neighbours until nothing changes. Lineage is cut
with ``checkpoint()`` every few rounds.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from ledgerline.session import ensure_checkpoint_dir

PAIR_SCHEMA = StructType([
    StructField("out_id", StringType()),
    StructField("in_id", StringType()),
    StructField("from_account", StringType()),
    StructField("to_account", StringType()),
    StructField("amount", DecimalType(18, 2)),
    StructField("currency", StringType()),
])
MAX_LAG_DAYS = 3
KEYS = ["from_account", "to_account", "amount", "currency"]
RANGE = ["day", "first", "in_day", "in_first", "n"]


def paired_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Greedy pairing from the numbers of outgoing and incoming legs (``outs``, ``ins``) by key and day, in this order.

    In each row, ``n`` outgoing legs of ``day`` from number ``first`` on pair with as many
    incoming legs of ``in_day`` from number ``in_first`` on.
    """
    current, waiting = None, deque()  # outgoing legs without a partner: day, first, number
    for batch in batches:
        rows = []
        for *key, day, outs, ins in zip(*(batch[c].to_pylist() for c in [*KEYS, "day", "outs", "ins"])):
            if key != current:
                current = key
                waiting.clear()
            if outs:
                waiting.append((day, 0, outs))
            used = 0
            while waiting and used < ins:
                out_day, first, left = waiting.popleft()
                if out_day < day - MAX_LAG_DAYS:
                    continue
                n = min(left, ins - used)
                rows.append((*key, out_day, first, day, used, n))
                used += n
                if n < left:
                    waiting.appendleft((out_day, first + n, left - n))
            while waiting and waiting[0][0] <= day - MAX_LAG_DAYS:
                waiting.popleft()
        columns = list(zip(*rows)) or [()] * len(KEYS + RANGE)
        types = [batch.schema.field(k).type for k in KEYS] + [pa.int64()] * len(RANGE)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*KEYS, *RANGE])


def internal_transfer_pairs(cs_rows: DataFrame) -> DataFrame:
    """Pair each outgoing transfer to another own account with the earliest unpaired
    incoming leg on that account (same amount and currency, naming the sender, 0 to 3
    days later). ``amount`` is the amount moved (positive). ``cs_rows`` are canonical
    current-account rows plus ``partner_account``."""
    ensure_checkpoint_dir(cs_rows.sparkSession)
    cs_rows = cs_rows.select("id", "date_time", "account", "partner_account", "amount", "currency").checkpoint()
    own = cs_rows.where(F.col("account").isNotNull()).select(F.col("account").alias("_own")).distinct()
    day_no = F.datediff(F.col("date_time").cast("date"), F.lit("1970-01-01").cast("date"))
    outs = (cs_rows.where((F.col("amount") < 0) & (F.col("partner_account") != F.col("account")))
            .join(own, on=F.col("partner_account") == F.col("_own"), how="left_semi")
            .select("id", "date_time", day_no.alias("day"), F.col("account").alias("from_account"),
                    F.col("partner_account").alias("to_account"), (-F.col("amount")).alias("amount"), "currency",
                    F.lit("out").alias("leg")))
    ins = (cs_rows.where((F.col("amount") > 0) & (F.col("partner_account") != F.col("account")))
           .join(own, on=F.col("partner_account") == F.col("_own"), how="left_semi")
           .select("id", "date_time", day_no.alias("day"), F.col("partner_account").alias("from_account"),
                   F.col("account").alias("to_account"), "amount", "currency", F.lit("in").alias("leg")))
    in_day = Window.partitionBy(*KEYS, "day", "leg").orderBy("date_time", "id")
    legs = outs.unionByName(ins).where("day IS NOT NULL").withColumn("number", F.row_number().over(in_day) - 1)
    days = legs.groupBy(*KEYS, "day").agg(F.count(F.when(F.col("leg") == "out", 1)).alias("outs"),
                                          F.count(F.when(F.col("leg") == "in", 1)).alias("ins"))
    key = Window.partitionBy(*KEYS)
    days = (days.withColumn("_pairs", F.least(F.sum("outs").over(key), F.sum("ins").over(key)))
            .where("_pairs > 0").drop("_pairs"))  # most keys have legs on one side only
    schema = StructType([*(legs.schema[k] for k in KEYS), *(StructField(c, LongType()) for c in RANGE)])
    ranges = days.repartition(*KEYS).sortWithinPartitions(*KEYS, "day").mapInArrow(paired_ranges, schema)

    def same_key(a: str, b: str) -> Column:
        return reduce(and_, (F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in KEYS))

    number = F.col("o.number") - F.col("r.first")
    paired = (legs.where("leg = 'out'").alias("o")
              .join(ranges.alias("r"), same_key("o", "r") & (F.col("o.day") == F.col("r.day"))
                    & (number >= 0) & (number < F.col("r.n")))
              .select("o.id", *(f"o.{k}" for k in KEYS), "r.in_day", (F.col("r.in_first") + number).alias("in_number")))
    return (paired.alias("p")
            .join(legs.where("leg = 'in'").alias("i"), same_key("p", "i") & (F.col("p.in_day") == F.col("i.day"))
                  & (F.col("p.in_number") == F.col("i.number")))
            .select(F.col("p.id").alias("out_id"), F.col("i.id").alias("in_id"),
                    *(F.col(f"p.{k}").cast(PAIR_SCHEMA[k].dataType).alias(k) for k in KEYS)))


def _components(edges: DataFrame, nodes: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """(node, label) where label is the smallest node text in the node's component."""
    ensure_checkpoint_dir(edges.sparkSession)
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).checkpoint()
    rounds = 0
    while True:
        offers = both.join(labels, on=both["b"] == labels["node"]).select(F.col("a").alias("node"), "label")
        best = offers.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        changed = best.join(labels.withColumnRenamed("label", "_old"), on="node").where(
            F.col("label") != F.col("_old")).limit(1).count()
        rounds += 1
        labels = best.checkpoint() if rounds % checkpoint_every == 0 else best
        if changed == 0:
            return labels


def account_transfer_groups(cs_rows: DataFrame) -> DataFrame:
    """Own accounts grouped by transfers between them, directly or through chains:
    account, group_id (smallest account text in the group), group_size."""
    nodes = cs_rows.where(F.col("account").isNotNull()).select(F.col("account").alias("node")).distinct()
    edges = (cs_rows.where(F.col("partner_account").isNotNull() & (F.col("partner_account") != F.col("account")))
             .select(F.col("account").alias("a"), F.col("partner_account").alias("b"))
             .join(nodes, on=F.col("b") == F.col("node"), how="left_semi").distinct())
    labels = _components(edges, nodes)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, on="label").select(F.col("node").alias("account"), F.col("label").alias("group_id"),
                                                 "group_size")
