"""Group documents that are near copies of each other, by order min-hashing.

A text is seen as its runs of five words, each labelled with how often it occurred before,
so that every labelled run is unique. A sketch has several samples: the few runs that come
first in a random order, put back in text order. Texts with a small edit distance agree in
many samples, while the same words in another order do not. Documents that agree in a
sample are candidates; an alignment of their runs decides.

Most copies are found by comparing them with one leader for each sample. What that leaves
apart is looked up by rare runs: texts that are similar enough have one of their rarest runs
in common, so no similar pair among the candidates is missed.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.bloom import BloomFilter
from ledgerline.llm.components import connected_components
from ledgerline.llm.hashed_words import hashed_words, mix
from ledgerline.llm.storage import materialize, text_key

#: Words in a run, and the least share of aligned runs among all runs of two near copies.
RUN, SIMILARITY = 5, 0.8
#: Samples of a sketch and runs in each. Copies at the least similarity agree in one sample
#: with a probability of about 0.8 ** 5, so about 1 in 3,000 such pairs agree in none. Texts
#: that only have a passage in common rarely agree in any.
SAMPLES, SAMPLE_RUNS = 20, 5
SALTS = np.random.default_rng(11).integers(1, 2**63, SAMPLES, dtype="uint64") | np.uint64(1)
PLACES = np.random.default_rng(13).integers(1, 2**63, RUN, dtype="uint64") | np.uint64(1)

#: What one task compares with each other at most: texts, and their bytes together. Their runs
#: take up to four times these bytes. Common runs are counted so many at a time.
GROUP_TEXTS, GROUP_BYTES, COUNTED_RUNS = 256, 8 << 20, 1 << 14

#: Bounds on numbers of runs give way by this much, so that rounding excludes no pair.
ROUNDING = 1e-6


def labelled_runs(words: np.ndarray) -> np.ndarray:
    """Hashes of a text's runs in order, each with its number among equal ones; all distinct."""
    n = max(1, len(words) - RUN + 1) if len(words) else 0
    runs = np.zeros(n, "uint64")
    for i in range(min(RUN, len(words))):
        runs += words[i:i + n] * PLACES[i]
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if n else np.empty(0, bool)
    if not first.all():
        at = np.arange(n)
        runs[order] += (at - np.maximum.accumulate(np.where(first, at, 0))).astype("uint64") * SALTS[0]
    return mix(runs)


def sketch(runs: np.ndarray) -> np.ndarray:
    """One number for each sample, equal for texts whose sampled runs and their order are."""
    if len(runs) > SAMPLE_RUNS:
        chosen = np.argpartition(runs * SALTS[:, None], SAMPLE_RUNS - 1, axis=1)[:, :SAMPLE_RUNS]
        picked = runs[np.sort(chosen, axis=1)]
    else:
        picked = np.broadcast_to(runs, (SAMPLES, len(runs)))
    total = SALTS.copy()  # tells the samples apart
    for column in picked.T:
        total = mix(total * PLACES[0] + column)
    return total


def aligned(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence of two texts' labelled runs.

    Only runs within the band that similar texts can reach are matched. As runs are unique,
    the alignment is the longest increasing sequence of their places in the other text.
    """
    order = np.argsort(b)
    at = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    place = order[at]
    band = (len(a) + len(b)) * (1 - SIMILARITY) / (1 + SIMILARITY) + 1
    place = place[(b[place] == a) & (np.abs(place - np.arange(len(a))) <= band)]
    if (np.diff(place) > 0).all():
        return len(place)
    tails: list[int] = []
    for p in place.tolist():
        i = bisect_left(tails, p)
        tails[i:i + 1] = [p]
    return len(tails)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Aligned runs as a share of all runs of both texts; 1 for two texts without words."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return 0.0
    common = aligned(a, b)
    return common / (len(a) + len(b) - common)


def sketches_of(texts: pa.Array) -> pa.Array:
    return pa.array((sketch(labelled_runs(w)).view("int64") for part in hashed_words(texts) for w in part.each()),
                    pa.list_(pa.int64()))


def runs_of(texts: pa.Array) -> pa.Array:
    return pa.array((labelled_runs(w).tobytes() for part in hashed_words(texts) for w in part.each()), pa.binary())


def listed(runs: pa.Array) -> pa.Array:
    return pa.array((np.frombuffer(x.as_buffer(), "int64") for x in runs), pa.list_(pa.int64()))


def similarities_of(a: pa.Array, b: pa.Array) -> pa.Array:
    load = lambda x: np.frombuffer(x.as_buffer(), "uint64")
    return pa.array((similarity(load(x), load(y)) for x, y in zip(a, b)), pa.float64())


def _verified(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """``pairs`` (leader, node) with their similarity."""
    compare = F.arrow_udf(similarities_of, "double")
    return (pairs.join(runs.select(F.col("node"), F.col("runs").alias("own")), "node")
            .join(runs.select(F.col("node").alias("leader"), "runs"), "leader")
            .select("leader", "node", compare("runs", "own").alias("similarity")))


def links_within(group: pa.Table) -> pa.Table:
    """Links (a, b) that connect all similar texts of a small group (node, runs).

    Counting the runs that two texts have in common, in any order, rules out most pairs;
    the others are aligned unless links found before connect them.
    """
    runs = [np.frombuffer(x.as_buffer(), "uint64") for x in group["runs"]]
    lengths = np.array([len(r) for r in runs])
    owner = np.repeat(np.arange(len(runs)), lengths)
    _, column, held = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    owner, column = owner[held[column] > 1], (np.cumsum(held > 1) - 1)[column[held[column] > 1]]
    common = np.zeros((len(runs), len(runs)), "float32")
    for first in range(0, int((held > 1).sum()), COUNTED_RUNS):
        here = (column >= first) & (column < first + COUNTED_RUNS)
        has = np.zeros((len(runs), COUNTED_RUNS), "float32")
        has[owner[here], column[here] - first] = 1
        common += has @ has.T
    possible = np.triu(common >= SIMILARITY * (lengths[:, None] + lengths - common), 1)
    part, found = np.arange(len(runs)), []
    for i, j in np.argwhere(possible):
        if part[i] != part[j] and similarity(runs[i], runs[j]) >= SIMILARITY:
            part[part == part[j]] = part[i]
            found.append((i, j))
    a, b = np.array(found, "int64").reshape(-1, 2).T
    return pa.table({"a": group["node"].take(pa.array(a)), "b": group["node"].take(pa.array(b))})


def _linked_in_tasks(members: DataFrame, groups: DataFrame, runs: DataFrame) -> DataFrame:
    """Links within the small ``groups`` of ``members``; groups of the same texts are compared once."""
    once = groups.groupBy("members", "size").agg(F.min("bucket").alias("bucket")).select("bucket")
    node = members.schema["node"].dataType.simpleString()
    return (members.select("bucket", "node").join(once, "bucket").join(runs, "node")
            .groupBy("bucket").applyInArrow(links_within, f"a {node}, b {node}"))


def links_between(sketches: DataFrame, runs: DataFrame) -> DataFrame:
    """Links (a, b) between similar texts, from their sketches (node, bytes, samples).

    Texts that agree in a sample share a bucket. Each bucket has a leader, the member that
    meets most others in all of its buckets, and the other members are compared with it.
    Those that are similar are connected, so a bucket of near copies takes as many
    comparisons as it has members. If the rest is small, one task compares its members with
    each other. Last, all texts still apart are compared if their rarest runs allow it: those
    of large rests, and those of any rest with the texts similar to a leader.
    """
    spread = sketches.select("node", "bytes", F.posexplode("samples").alias("at", "sample"))
    buckets = spread.select("node", "bytes", F.xxhash64("at", "sample").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(buckets.join(sizes, "bucket"), "near-members")
    central = members.groupBy("node").agg(F.sum("size").alias("meets"))
    leaders = (members.join(central, "node").groupBy("bucket")
               .agg(F.max_by("node", F.struct("meets", -F.col("node"))).alias("leader")))
    led = materialize(members.join(leaders, "bucket").where("node <> leader")
                      .select("bucket", "node", "bytes", "leader"), "near-led")
    found = materialize(_verified(led.select("leader", "node").distinct(), runs), "near-pairs")
    similar = found.where(F.col("similarity") >= SIMILARITY).select("leader", "node")

    rest = materialize(led.join(similar, ["leader", "node"], "left_anti").drop("leader"), "near-rest")
    small = rest.groupBy("bucket").agg(
        F.count("*").alias("size"), F.sum("bytes").alias("bytes"), F.bit_xor(F.xxhash64("node")).alias("members")).where(
        (F.col("size") > 1) & (F.col("size") <= GROUP_TEXTS) & (F.col("bytes") <= GROUP_BYTES))
    links = similar.toDF("a", "b").unionByName(materialize(_linked_in_tasks(rest, small, runs), "near-linked"))
    return links.unionByName(links_across(links, runs))


def rarest_runs(runs: DataFrame) -> DataFrame:
    """Rows (node, size, run, at): the runs that a text must share one of with any similar text.

    A text's runs are put in order, those held by the fewest texts first; ``at`` is a run's
    place there and ``size`` the number of runs. Two texts that first agree at some place have
    nothing in common before it, so beyond a share of ``1 - SIMILARITY`` it is too late.
    Runs that no other text has take places but are left out.
    """
    each = runs.select("node", F.explode(F.arrow_udf(listed, "array<bigint>")("runs")).alias("run"))
    held = each.groupBy("run").agg(F.count("*").alias("held")).where("held > 1")
    shared = each.join(held, "run").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("held", "run"))).alias("shared"))
    sizes = runs.select("node", (F.octet_length("runs") / 8).cast("int").alias("size"))
    own = F.col("size") - F.size("shared")
    reach = F.floor(F.col("size") * (1 - SIMILARITY) + ROUNDING).cast("int") + 1
    return (shared.join(sizes, "node").where(own < reach)
            .select("node", "size", own.alias("own"), F.posexplode(F.slice("shared", 1, reach - own)).alias("at", "held"))
            .select("node", "size", "held.run", (F.col("own") + F.col("at")).alias("at")))


def links_across(links: DataFrame, runs: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar texts which ``links`` leave in different parts.

    One link connects two parts, so their most promising pair is compared first, and the
    others only if that fails.
    """
    rare = rarest_runs(runs).join(connected_components(links), "node", "left").withColumn("part", F.coalesce("component", "node"))
    rare = materialize(rare.drop("component"), "near-rare")
    apart = rare.groupBy("run").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most")
    rare = rare.join(apart.select("run"), "run")
    a, b = (rare.select("run", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "size", "at", "part")]) for side in "ab")
    reachable = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))
    least = (F.col("size_a") + F.col("size_b")) * (SIMILARITY / (1 + SIMILARITY)) - ROUNDING
    pairs = materialize(a.join(b, "run").where((F.col("part_a") < F.col("part_b")) & (reachable >= least))
                        .groupBy("part_a", "part_b", F.col("node_a").alias("leader"), F.col("node_b").alias("node"))
                        .agg(F.count("*").alias("common")), "near-apart")
    best = pairs.groupBy("part_a", "part_b").agg(F.max_by(F.struct("leader", "node"), F.struct("common", "leader", "node")).alias("best"))
    first = materialize(_verified(best.select("best.*"), runs), "near-first")
    joined = pairs.join(first.where(F.col("similarity") >= SIMILARITY), ["leader", "node"]).select("part_a", "part_b")
    others = (pairs.join(joined, ["part_a", "part_b"], "left_anti").join(first, ["leader", "node"], "left_anti")
              .select("leader", "node"))
    found = first.unionByName(materialize(_verified(others, runs), "near-others"))
    return found.where(F.col("similarity") >= SIMILARITY).select(F.col("leader").alias("a"), F.col("node").alias("b"))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (``key``, ``class_id``) for every row of ``docs``; near copies share a class.

    A class is named by its least ``key``. Texts without words are copies of each other.
    Rows with a null key are in the class of an equal text that has one, else in none (null).
    """
    make = F.arrow_udf(sketches_of, "array<bigint>")
    texts = materialize(docs.select(F.col(key).alias("doc"), text_key(F.col(text)).alias("text_key"),
                                    F.coalesce(F.octet_length(text), F.lit(0)).alias("bytes"), make(text).alias("samples")), "near-texts")
    nodes = materialize(texts.groupBy("text_key").agg(F.min("doc").alias("node")), "near-nodes")
    sketches = materialize(nodes.join(texts, "text_key").where("doc = node").select("node", "bytes", "samples")
                           .dropDuplicates(["node"]), "near-sketches")
    buckets = sketches.select("node", F.posexplode("samples").alias("at", "sample"))
    shared = buckets.groupBy("at", "sample").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    involved = materialize(buckets.join(shared, ["at", "sample"], "left_semi").select("node").distinct(), "near-involved")
    # The filter keeps most other texts out of the shuffle before the join.
    runs = materialize(docs.where(BloomFilter(involved, "node").may_hold(F.col(key)))
                       .select(F.col(key).alias("node"), F.arrow_udf(runs_of, "binary")(text).alias("runs"))
                       .join(involved, "node", "left_semi"), "near-runs")
    classes = connected_components(links_between(sketches, runs))
    return (texts.join(nodes, "text_key").join(classes, "node", "left")
            .select(F.col("doc").alias(key), F.coalesce("component", "node").alias("class_id")))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, the one with the least ``key``; its columns as they are.

    Of rows with equal keys one stays. Rows with a null key and a text of their own stay.
    """
    classes = near_duplicate_classes(docs, key, text)
    others = classes.where(F.col(key) != F.col("class_id")).select(key).distinct()
    repeated = classes.groupBy(key).count().where("count > 1").select(key)
    kept = docs.join(others, key, "left_anti")
    return kept.join(repeated, key, "left_anti").unionByName(kept.join(repeated, key, "left_semi").dropDuplicates([key]))
