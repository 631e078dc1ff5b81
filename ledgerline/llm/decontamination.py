"""Find benchmark passages in documents by winnowing.

Both sides are fingerprinted: of the hashes of ``k`` consecutive words, the least in every
window of ``w`` neighbours is kept. Two texts that share ``w + k - 1`` words in a row share
a window and so its fingerprint; no such passage is missed, while only about two in
``w + 1`` positions are compared. Documents and benchmark items are joined on fingerprints,
and each hit is extended to the passages around it, which must equal an item's word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.bloom import BloomFilter
from ledgerline.llm.storage import ascii_lower, let, materialize, text_key

#: Consecutive words that make a leak, and words in a fingerprint.
PASSAGE, GRAM = 10, 5
#: Between words: every ASCII character but letters and digits.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased words; none for a null text."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BREAKS), "")


def fingerprints(words: Column, passage: int) -> Column:
    """Structs (hash, first, last): passages ``first`` to ``last`` of a text, counted by their
    first word from 0, share the least hash. None for texts shorter than a passage."""
    gram = min(GRAM, passage)
    near = passage - gram + 1

    def runs(least: Column, changes: Column) -> Column:
        return F.transform(changes, lambda i, n: F.struct(
            F.get(least, i).alias("hash"), i.alias("first"),
            (F.coalesce(F.get(changes, n + 1), F.size(least)) - 1).alias("last")))

    def of_least(least: Column) -> Column:
        changes = F.filter(F.sequence(F.lit(0), F.size(least) - 1),
                           lambda i: (i == 0) | (F.get(least, i) != F.get(least, i - 1)))
        return let(changes, lambda c: runs(least, c))

    def of_grams(grams: Column) -> Column:
        least = lambda i: F.least(*[F.get(grams, i + k) for k in range(near)]) if near > 1 else F.get(grams, i)
        return let(F.transform(F.sequence(F.lit(0), F.size(grams) - near), lambda i: least(i)), of_least)

    grams = F.transform(F.sequence(F.lit(0), F.size(words) - gram),
                        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(gram)]))
    return F.when(F.size(words) >= passage, let(grams, of_grams))


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Per text: ``key`` (see ``text_key``), ``n_words``, ``n_hit`` and ``items``.

    A leak is a passage of ten words of an item (``item_id``, ``text``), or a shorter item
    as a whole, found in the document. ``n_hit`` counts the document's words inside leaks,
    ``items`` lists the distinct items found. Equal texts give one row. Null and empty
    texts, on either side, have no words and no leaks.
    """
    items = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = materialize(items.withColumn("passage", F.least(F.size("words"), F.lit(PASSAGE))), "leak-items")
    # Ten lengths at most: items shorter than a passage are searched for as a whole.
    sizes = sorted(r.passage for r in items.select("passage").distinct().collect())
    listed = {n: items.where(F.col("passage") == n).select(F.explode(fingerprints(F.col("words"), n)).alias("print"))
              .select("print.hash").distinct() for n in sizes}

    # One pass over the texts keeps the fingerprints that may be listed; a join makes sure.
    words = docs.select(text_key(F.col(text)).alias("key"), words_of(F.col(text)).alias("words"))
    possible = {n: BloomFilter(listed[n], "hash") for n in sizes}
    texts = materialize(words.select("key", F.size("words").cast("long").alias("n_words"), *[
        F.filter(fingerprints(F.col("words"), n), lambda p: possible[n].may_hold(p["hash"])).alias(f"prints_{n}")
        for n in sizes]), "leak-texts")
    hits = [texts.select("key", F.explode(f"prints_{n}").alias("print")).join(listed[n], F.col("print.hash") == F.col("hash"))
            .select("key", F.lit(n).alias("size"), "print.first", "print.last") for n in sizes]
    none = texts.limit(0).select("key", F.lit(0).alias("at"), F.lit(0).alias("size"), F.lit("").alias("item_id"))
    found = _extended(docs, text, reduce(DataFrame.unionByName, hits), items) if sizes else none

    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["size"] - 1))))
    leaks = (found.groupBy("key").agg(F.collect_set(F.struct("at", "size")).alias("spans"),
                                      F.collect_set(F.col("item_id").cast("string")).alias("items"))
             .select("key", F.size(covered).cast("long").alias("n_hit"), F.array_sort("items").alias("items")))
    return texts.groupBy("key").agg(F.max("n_words").alias("n_words")).join(leaks, "key", "left")


def _extended(docs: DataFrame, text: str, hits: DataFrame, items: DataFrame) -> DataFrame:
    """Rows (key, at, size, item_id) for the passages at ``hits`` that equal one of an item."""
    hits = materialize(hits.groupBy("key").agg(F.collect_set(F.struct("size", "first", "last")).alias("hits")), "leak-hits")
    keyed = docs.select(text_key(F.col(text)).alias("key"), F.col(text).alias("text"))
    near = (keyed.where(BloomFilter(hits, "key").may_hold(F.col("key"))).join(hits, "key")
            .select("key", words_of(F.col("text")).alias("words"), F.explode("hits").alias("hit"))
            .select("key", "hit.size", F.explode(F.transform(
                F.sequence("hit.first", "hit.last"), lambda i: F.struct(
                    i.alias("at"), F.array_join(F.slice("words", i + 1, F.col("hit.size")), " ").alias("passage")))).alias("near"))
            .select("key", "size", "near.*"))
    wanted = (items.withColumnRenamed("passage", "size")
              .select("item_id", "size", F.explode(F.transform(
                  F.sequence(F.lit(1), F.size("words") - F.col("size") + 1),
                  lambda i: F.array_join(F.slice("words", i, F.col("size")), " "))).alias("passage")).distinct())
    return near.join(wanted, ["size", "passage"]).select("key", "at", "size", "item_id")


def judge_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``contaminated`` to each document.

    Every row stays, repeated ones too. Columns of ``docs`` with these names are replaced.
    """
    leaks = find_leaks(docs, items, text).withColumnRenamed("key", "_key")
    kept = [c for c in docs.columns if c not in ("n_words", "n_hit", "items", "contaminated", "_key")]
    return (docs.select(*kept, text_key(F.col(text)).alias("_key")).join(leaks, "_key").drop("_key")
            .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0).cast("long")),
                          "items": F.coalesce("items", F.array().cast("array<string>"))})
            .withColumn("contaminated", F.col("n_hit") > 0))


def drop_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents without a leak, with their columns as they are."""
    leaks = find_leaks(docs, items, text).where("n_hit > 0").select(F.col("key").alias("_key"))
    return docs.withColumn("_key", text_key(F.col(text))).join(leaks, "_key", "left_anti").select(*docs.columns)
