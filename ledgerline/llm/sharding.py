"""Balanced label propagation: put linked documents into one shard, with equal counts.

Documents of one group (here: with equal texts) are linked. Each starts in a shard drawn
from a hash. In every round a group votes: the others move to a shard that holds many of its
members, into free places or in exchange for members of other groups. Documents without
links fill what is left, so that shard sizes differ by one document at most.

Members of a group in the same shard are alike, so the rounds work on counts by group and
shard, not on documents. A group larger than a shard fills several one after the other.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import NUMBERING_PARTS, materialize, numbered, part_offsets

#: Rounds without a possible move after which none is expected.
IDLE_ROUNDS = 4


def _room(spark, quotas: list[int], cells: DataFrame) -> tuple[DataFrame, list[int]]:
    """Free places by shard, as a table and a list: one number for each shard."""
    held = {r.shard: r.n for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    free = [q - held.get(s, 0) for s, q in enumerate(quotas)]
    return spark.createDataFrame(list(enumerate(free)), "shard int, free long"), free


def exchanges(asked: np.ndarray, free: list[int]) -> np.ndarray:
    """How many of the moves ``asked`` for, from shard (row) to shard (column), can be made.

    Moves in a ring leave all counts as they are; the shortest ring is a swap of two shards.
    Other moves take free places, and leave one behind for the next.
    """
    left, made, free = asked.copy(), np.zeros_like(asked), list(free)
    for start in range(len(left)):
        path = [start]
        while path:
            ahead = np.flatnonzero(left[path[-1]])
            back = [t for t in ahead if t in path]
            if back:
                ring = path[path.index(back[0]):]
                steps = ring, [*ring[1:], ring[0]]
                n = left[steps].min()
                left[steps] -= n
                made[steps] += n
                path = path[:path.index(back[0]) + 1]
            elif len(ahead):
                path.append(ahead[0])
            else:
                left[:, path.pop()] = 0  # no ring leads through here
    left, moved = asked - made, True
    while moved:
        moved = False
        for s, t in np.argwhere(left):
            n = min(left[s, t], free[t])
            if n > 0:
                left[s, t] -= n
                made[s, t] += n
                free[s], free[t], moved = free[s] + n, free[t] - n, True
    return made


def propagate(cells: DataFrame, quotas: list[int]) -> DataFrame:
    """Bring group members together until no exchange between shards does so any more.

    ``cells`` has the members ``n`` of each group (``link``) in each ``shard``. In each round
    a group names one shard, and its members in shards with fewer of them ask to move there.
    Ties go to shards with free places and are else broken anew each time, so that groups left
    over find others to change places with. Every move lowers the number of separated pairs,
    so the rounds come to an end.
    """
    spark, turn, idle = cells.sparkSession, 0, 0
    while idle < IDLE_ROUNDS:
        _, free = _room(spark, quotas, cells)
        room = F.get(F.array(*[F.lit(n).cast("long") for n in free]), F.col("shard"))
        weight = F.struct("n", F.signum(room).alias("room"), F.xxhash64("link", "shard", F.lit(turn)).alias("tie"), "shard")
        # Every other round names shards with free places only, as the first choice may have nothing to give.
        votes = cells.where(room > 0 if turn % 2 else F.lit(True)).groupBy("link").agg(F.max(weight).alias("best"))
        asking = (cells.join(votes, "link").where(weight < F.col("best"))
                  .select("link", "shard", "n", F.col("best.shard").alias("target"),
                          F.pmod(F.xxhash64("link"), F.lit(NUMBERING_PARTS)).cast("int").alias("_part")))
        asking = materialize(asking, "shard-asking")
        asked = np.zeros((len(quotas), len(quotas)), "int64")
        for row in asking.groupBy("shard", "target").agg(F.sum("n").alias("n")).collect():
            asked[row.shard, row.target] = row.n
        if not asked.any() and turn % 2 == 0:
            break  # all groups are together
        made = exchanges(asked, free)
        turn, idle = turn + 1, 0 if made.any() else idle + 1
        if not made.any():
            continue
        granted = spark.createDataFrame([(int(s), int(t), int(made[s, t])) for s, t in np.argwhere(made)],
                                        "shard int, target int, granted long")
        # Places are given out by parts of the asking groups first, then within each part.
        earlier = Window.partitionBy("shard", "target").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        before = (asking.groupBy("shard", "target", "_part").agg(F.sum("n").alias("n"))
                  .select("shard", "target", "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
        within = Window.partitionBy("shard", "target", "_part").orderBy("link").rowsBetween(Window.unboundedPreceding, -1)
        moves = (asking.withColumn("ahead", F.coalesce(F.sum("n").over(within), F.lit(0)))
                 .join(before, ["shard", "target", "_part"]).join(F.broadcast(granted), ["shard", "target"])
                 .withColumn("moved", F.least("n", F.col("granted") - F.col("before") - F.col("ahead")))
                 .where("moved > 0").select("link", "shard", "target", "moved"))
        moves = materialize(moves, "shard-moves")
        changes = (cells.select("link", "shard", "n")
                   .unionByName(moves.select("link", "shard", (-F.col("moved")).alias("n")))
                   .unionByName(moves.select("link", F.col("target").alias("shard"), F.col("moved").alias("n"))))
        cells = materialize(changes.groupBy("link", "shard").agg(F.sum("n").alias("n")).where("n > 0"), "shard-cells")
    return cells


def assign_shards(docs: DataFrame, n_shards: int, link: str, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot`` (its place there, from 0 without gaps) to every row.

    Rows with the same ``link`` belong together (a null link: to none). Counts of the
    shards differ by one at most. ``order`` tells rows apart; rows equal in all of it are
    alike, and both are placed. An empty table gives an empty result. Columns named
    ``shard`` or ``slot`` are replaced; others may have any name. ``docs`` is read several
    times and should be stored.
    """
    docs = docs.drop("shard", "slot")
    plain = {c: f"column_{i}" for i, c in enumerate(docs.columns)}
    placed = _placed(docs.toDF(*plain.values()), n_shards, plain[link], [plain[c] for c in order])
    return placed.select(*[F.col(p).alias(c) for c, p in plain.items()], "shard", "slot")


def _placed(docs: DataFrame, n_shards: int, link: str, order: list[str]) -> DataFrame:
    spark = docs.sparkSession
    total = docs.count()
    quotas = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    start = F.pmod(F.xxhash64(*order), F.lit(n_shards)).cast("int")
    linked = (docs.where(F.col(link).isNotNull()).groupBy(F.col(link).alias("link"), start.alias("shard"))
              .agg(F.count("*").alias("n")))
    groups = linked.groupBy("link").agg(F.sum("n").alias("size")).where("size > 1")
    cells = propagate(materialize(linked.join(groups, "link").select("link", "shard", "n"), "shard-cells"), quotas)

    # A group's members are numbered, and each shard takes a range of the numbers.
    ranges = (cells.groupBy("link").agg(F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("cells"))
              .select("link", F.col("cells.shard").alias("shards"), F.transform(
                  "cells", lambda _, i: F.aggregate(F.slice("cells", 1, i + 1), F.lit(0).cast("long"),
                                                    lambda a, c: a + c["n"])).alias("ends")))
    parted = docs.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_PARTS)).cast("int"))
    offsets = (part_offsets(parted.where(F.col(link).isNotNull()), [link])
               .join(ranges.withColumnRenamed("link", link), link))
    number = F.col("_offset") + F.row_number().over(Window.partitionBy(link, "_part").orderBy(*order)) - 1
    placed = (parted.join(offsets, [link, "_part"], "left").withColumn("_number", number)
              .withColumn("shard", F.get("shards", F.size(F.filter("ends", lambda e: e <= F.col("_number")))))
              .select(*docs.columns, "shard"))
    placed = materialize(placed, "shard-members")
    alone = placed.where("shard IS NULL").drop("shard")
    placed = materialize(numbered(placed.where("shard IS NOT NULL"), ["shard"], order, "slot"), "shard-slots")

    # Documents without links, and those above a quota, take the free places in turn.
    _, free = _room(spark, quotas, placed.groupBy("shard").agg(F.count("*").alias("n")))
    places, at = [], 0
    for shard, n in enumerate(free):
        if n > 0:
            places.append((at, at + n, shard, quotas[shard] - n))
            at += n
    quota = F.get(F.array(*[F.lit(q).cast("long") for q in quotas]), F.col("shard"))
    stays = F.col("slot") < quota
    rest = alone.unionByName(placed.where(~stays).drop("shard", "slot")).withColumn("_all", F.lit(0))
    rest = numbered(rest, ["_all"], order, "_turn")
    shard, slot = F.lit(None).cast("int"), F.lit(None).cast("long")
    for first, end, s, taken in places:
        here = (F.col("_turn") >= first) & (F.col("_turn") < end)
        shard, slot = F.when(here, F.lit(s)).otherwise(shard), F.when(here, F.col("_turn") - first + taken).otherwise(slot)
    rest = rest.withColumns({"shard": shard, "slot": slot}).drop("_all", "_turn")
    return placed.where(stays).unionByName(rest)
