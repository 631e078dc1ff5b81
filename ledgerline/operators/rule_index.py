"""Find the rules that match an operation without testing every rule on every operation.

For rule sets too large to compile into one expression. Each text rule is filed under one
run of three characters that any match must contain, the one fewest operations have. An
operation only meets the rules filed under its own runs, and those are tested exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir

RUN = 3
#: Parts of a regular expression that a match need not contain as written: escapes, character
#: classes, and characters with a quantifier that allows none.
_LOOSE_PARTS = (r"\\.", r"\[\]?[^\]]*\]", r"(?s).\{[^}]*\}|.[?*]")
#: Alternatives, flags, quoting, nested classes, and escapes of more than one character: no run is sought.
_UNCLEAR = r"\||\(\?|\[[^\]]*\[|\\[^dDsSwWbB\W]"
_GROUP_DEPTH = 5


def required_text(pattern: Column) -> Column:
    """The longest text that every match of a regular expression contains; '' if none is sure."""
    rest = pattern
    for part in _LOOSE_PARTS[:2]:
        rest = F.regexp_replace(rest, part, "\n")
    for _ in range(_GROUP_DEPTH):  # a group may be optional, so its text is not sure
        rest = F.regexp_replace(rest, r"\([^()]*\)", "\n")
    rest = F.regexp_replace(rest, _LOOSE_PARTS[2], "\n")
    pieces = F.transform(F.split(rest, r"[\n.^$+?*{}\]]"), lambda p: F.struct(F.length(p).alias("n"), p.alias("text")))
    return F.when(pattern.rlike(_UNCLEAR) | rest.rlike(r"[()]"), "").otherwise(F.array_max(pieces)["text"])


def _runs(text: Column) -> Column:
    """The distinct runs of ``RUN`` characters in a text."""
    starts = F.when(F.length(text) >= RUN, F.sequence(F.lit(1), F.length(text) - RUN + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(RUN))))


def matching_rules(operations: DataFrame, rules: DataFrame) -> DataFrame:
    """Every rule that matches an operation of its provider, as columns of both.

    ``operations`` are distinct (provider, operation) rows; ``rules`` have provider, func,
    pattern and any other columns. Both are read several times and should be stored.
    """
    exact = operations.join(rules.where("func = 'EQ'").withColumn("operation", F.col("pattern")), ["provider", "operation"])
    text = F.when(F.col("func") == "CONTAINS", F.col("pattern")).otherwise(required_text(F.col("pattern")))
    patterns = rules.where("func <> 'EQ'").select("provider", "func", "pattern").distinct().withColumn("runs", _runs(text))
    by_run = patterns.select("*", F.explode("runs").alias("run"))
    found = operations.select("provider", "operation", F.explode(_runs(F.col("operation"))).alias("run")).join(
        by_run.select("provider", "run").distinct(), ["provider", "run"], "left_semi")
    counts = found.groupBy("provider", "run").agg(F.count("*").alias("n"))
    # A run that no operation has drops out here; a pattern which lost one can't match, and testing shows it.
    filed = by_run.join(counts, ["provider", "run"]).groupBy("provider", "func", "pattern").agg(F.min(F.struct("n", "run"))["run"].alias("run"))
    candidates = found.join(filed, ["provider", "run"]).drop("run").unionByName(
        operations.join(patterns.where(F.size("runs") == 0).select("provider", "func", "pattern"), "provider"))
    matches = F.when(F.col("func") == "CONTAINS", F.col("operation").contains(F.col("pattern"))).otherwise(
        F.regexp_like("operation", "pattern"))
    return exact.select("provider", "operation", *[c for c in rules.columns if c != "provider"]).unionByName(
        candidates.where(matches).join(rules, ["provider", "func", "pattern"]))


def tags_by_index(tx: DataFrame, rules: DataFrame, provider: Column) -> DataFrame:
    """Add the ``tags`` of the rules that ``provider`` (a column of ``tx``, or a constant) has for each operation.

    Tags are distinct and sorted; an operation without a match has none.
    """
    ensure_checkpoint_dir(tx.sparkSession)
    rules = rules.select("provider", "func", "pattern", "tag").distinct().checkpoint()
    tx = tx.withColumn("_provider", provider)
    operations = tx.where("operation IS NOT NULL").select(F.col("_provider").alias("provider"), "operation").distinct().checkpoint()
    tags = matching_rules(operations, rules).groupBy(F.col("provider").alias("_of"), F.col("operation").alias("_text")).agg(
        F.array_sort(F.collect_set("tag")).alias("tags"))
    joined = tx.join(tags, (F.col("_provider") == F.col("_of")) & (F.col("operation") == F.col("_text")), "left")
    return joined.withColumn("tags", F.coalesce("tags", F.array().cast("array<string>"))).drop("_provider", "_of", "_text")
