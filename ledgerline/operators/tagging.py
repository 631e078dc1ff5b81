"""Rule-based tagging and main-category choice.

Rules come from tables: (rule_id, provider, func, pattern, tag), where func is
``EQ`` (operation equals pattern), ``CONTAINS`` (pattern occurs in operation) or
``REGEX`` (the pattern matches somewhere in operation). Matching is
case-sensitive and a null operation matches nothing.

Plan shape, chosen for large transaction tables and small rule tables:

* The rule table is measured once. Up to ``COMPILED_RULE_LIMIT`` rules it is
  read to the driver and compiled into one column expression: per provider, one
  condition per tag, OR-ing the tag's ``EQ`` patterns (an ``IN`` list, which
  Catalyst turns into a hash-set lookup), ``contains`` and ``rlike`` with
  constant patterns. The tags of a row are the tags whose condition holds,
  listed in code-point order, so the array is built once, already distinct and
  sorted. The expression runs inside whole-stage code generation, each regular
  expression is compiled once per task, and no join or shuffle is needed.
* Larger rule sets are looked up for each distinct operation in an index of character
  runs (see ``rule_index``), and the tags found are joined to the rows.
* Streams cannot be read twice. There, ``EQ`` rules of a large set are an equi-join on
  (source, operation), broadcast under ``BROADCAST_RULE_LIMIT`` rules, and the other
  rules one broadcast array per provider, applied with a higher-order ``filter``.
* The category list is a constant array in priority order; its first element among a
  row's tags is the category, whatever the list's length.

No step shuffles the transactions by source, so a source that holds most rows
does not gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ledgerline.operators.rule_index import matching_rules, tags_by_index
from ledgerline.session import ensure_checkpoint_dir

COMPILED_RULE_LIMIT = 5_000
BROADCAST_RULE_LIMIT = 500_000
NO_RULES_TAG = "OTHER"
NO_CATEGORY = "OTHER"


def _empty_tags() -> Column:
    return F.array().cast(ArrayType(StringType()))


def _lit_tags(tags: list[str]) -> Column:
    return F.array(*[F.lit(t) for t in sorted(set(tags))])


def _match(func: str, operation: Column, pattern: str) -> Column:
    if func == "EQ":
        return operation == F.lit(pattern)
    if func == "CONTAINS":
        return operation.contains(F.lit(pattern))
    if func == "REGEX":
        return operation.rlike(pattern)
    raise ValueError(f"unknown rule function {func!r}")


def _check_funcs(funcs) -> None:
    bad = sorted({f for f in funcs if f not in ("EQ", "CONTAINS", "REGEX")}, key=str)
    if bad:
        raise ValueError(f"unknown rule functions: {bad}")


def _eq_side(rules: DataFrame, by_source: bool, n_eq: int) -> DataFrame:
    """EQ rules grouped by (provider, pattern) into their tags, broadcast when few enough."""
    keys = (["provider"] if by_source else []) + ["pattern"]
    eq = rules.where(F.col("func") == "EQ").groupBy(*keys).agg(F.collect_set("tag").alias("_eq_tags"))
    return F.broadcast(eq) if n_eq <= BROADCAST_RULE_LIMIT else eq


def _join_eq(tx: DataFrame, rules: DataFrame, by_source: bool, n_eq: int) -> DataFrame:
    """Left-join the EQ rules' tags as ``_eq_tags`` (null when nothing equals)."""
    if n_eq == 0:
        return tx.withColumn("_eq_tags", F.lit(None).cast(ArrayType(StringType())))
    side = _eq_side(rules, by_source, n_eq)
    cond = tx["operation"] == side["pattern"]
    if by_source:
        cond = cond & (tx["source"] == side["provider"])
    joined = tx.join(side, on=cond, how="left")
    return joined.drop("pattern", "provider") if by_source else joined.drop("pattern")


def compiled_tags(rule_rows, operation: Column) -> Column:
    """Array of the distinct tags, in code-point order, whose rules match ``operation``.

    ``rule_rows`` are (func, pattern, tag) rows of one provider.
    """
    by_tag: dict[str, dict[str, list[str]]] = {}
    for r in rule_rows:
        by_tag.setdefault(r.tag, {"EQ": [], "CONTAINS": [], "REGEX": []})[r.func].append(r.pattern)
    elements = []
    for tag in sorted(by_tag):
        kinds = by_tag[tag]
        conds = []
        if kinds["EQ"]:
            conds.append(operation.isin(*sorted(set(kinds["EQ"]))))
        conds += [operation.contains(F.lit(p)) for p in sorted(set(kinds["CONTAINS"]))]
        conds += [operation.rlike(p) for p in sorted(set(kinds["REGEX"]))]
        cond = conds[0]
        for c in conds[1:]:
            cond = cond | c
        elements.append(F.when(cond, F.lit(tag)))
    if not elements:
        return _empty_tags()
    # array_compact is a lambda function, so Spark compiles this projection on its own,
    # outside whole-stage code generation, where the generated code of the many rule
    # conditions is split into small methods that the JIT compiles. Measured faster than
    # one whole-stage method holding every condition.
    return F.array_compact(F.array(*elements))


def _array_pattern_tags(tx: DataFrame, rules: DataFrame, by_source: bool) -> DataFrame:
    """Large rule sets: each provider's CONTAINS/REGEX rules as one broadcast array column."""
    arrays = (rules.where(F.col("func") != "EQ")
              .groupBy("provider", "func", "pattern").agg(F.collect_set("tag").alias("tags"))
              .groupBy("provider").agg(F.collect_list(F.struct("func", "pattern", "tags")).alias("_rules")))
    side = F.broadcast(arrays)
    key = F.col("source") if by_source else F.lit(None).cast("string")
    probe = tx.withColumn("_provider_key", key) if by_source else tx.withColumn(
        "_provider_key", F.lit(None).cast("string"))
    if not by_source:
        side = F.broadcast(arrays.withColumn("provider", F.lit(None).cast("string")).groupBy("provider").agg(
            F.flatten(F.collect_list("_rules")).alias("_rules")))
    joined = probe.join(side, on=probe["_provider_key"].eqNullSafe(side["provider"]), how="left").drop(
        "provider", "_provider_key")
    op = F.col("operation")
    empty = F.array().cast("array<struct<func:string,pattern:string,tags:array<string>>>")
    hits = F.filter(F.coalesce(F.col("_rules"), empty),
                    lambda r: F.coalesce(
                        F.when(r["func"] == "CONTAINS", op.contains(r["pattern"]))
                        .when(r["func"] == "REGEX", F.regexp_like(op, r["pattern"])), F.lit(False)))
    return joined.withColumn("_pat_tags", F.flatten(F.transform(hits, lambda r: r["tags"]))).drop("_rules")


def _apply_rules(tx: DataFrame, rules: DataFrame, by_source: bool) -> DataFrame:
    """Tag ``tx`` with ``rules``; the rule table is measured once and, when small, read once."""
    stats = rules.agg(F.count(F.lit(1)).alias("n"),
                      F.count(F.when(F.col("func") == "EQ", 1)).alias("n_eq"),
                      F.collect_set("func").alias("funcs")).first()
    _check_funcs(stats.funcs)
    op = F.col("operation")
    if stats.n <= COMPILED_RULE_LIMIT:
        rule_rows = rules.select("provider", "func", "pattern", "tag").collect()
        per_provider: dict[str, list] = {}
        for r in rule_rows:
            per_provider.setdefault(r.provider, []).append(r)
        if not by_source:
            return tx.withColumn("tags", compiled_tags(rule_rows, op))
        tags: Column = F.array(F.lit(NO_RULES_TAG))
        for provider in sorted(per_provider, reverse=True):
            tags = F.when(F.col("source") == F.lit(provider), compiled_tags(per_provider[provider], op)).otherwise(tags)
        return tx.withColumn("tags", tags)
    providers = sorted(r.provider for r in rules.select("provider").distinct().collect())
    if not tx.isStreaming:
        if not by_source:
            return tags_by_index(tx, rules, F.lit(providers[0]))
        tagged = tags_by_index(tx, rules, F.col("source"))
        return tagged.withColumn("tags", F.when(F.col("source").isin(*providers), F.col("tags")).otherwise(F.array(F.lit(NO_RULES_TAG))))
    with_eq = _join_eq(tx, rules, by_source, stats.n_eq)
    with_pat = _array_pattern_tags(with_eq, rules, by_source)
    tags = F.array_sort(F.array_distinct(F.concat(F.coalesce(F.col("_eq_tags"), _empty_tags()),
                                                  F.col("_pat_tags"))))
    if by_source:
        tags = F.when(F.col("source").isin(*providers), tags).otherwise(F.array(F.lit(NO_RULES_TAG)))
    return with_pat.withColumn("tags", tags).drop("_eq_tags", "_pat_tags")


def tag_by_source(tx: DataFrame, rules: DataFrame) -> DataFrame:
    """Tags from the rules of each row's own source; a source with no rules gets ['OTHER'].

    ``rules`` is the output of ``load_rules``. Tags are distinct and sorted by code point.
    """
    return _apply_rules(tx, rules, by_source=True)


def tag_by_provider(tx: DataFrame, rules: DataFrame, provider: str = "pb") -> DataFrame:
    """Tags from one provider's rules on every row, whatever its source; no fallback tag."""
    return _apply_rules(tx, rules.where(F.col("provider") == F.lit(provider)), by_source=False)


def _category_list(categories: DataFrame) -> list[tuple[int, str, bool]]:
    rows = categories.orderBy("priority").collect()
    return [(r.priority, r.tag, bool(r.exclusive)) for r in rows]


def _present(tags: Column, cats: list[str]) -> Column:
    """The categories found among the tags, in the order of ``cats``, however many those are."""
    return F.array_intersect(F.array(*map(F.lit, cats)).cast(ArrayType(StringType())), tags)


def main_category(tags: Column, category_list: list[tuple[int, str, bool]]) -> Column:
    """First non-exclusive category among the tags, else the first category, else 'OTHER'.

    An exclusive category only wins when every category found is exclusive.
    """
    ordered = [t for _, t, _ in category_list]
    ordinary = [t for _, t, excl in category_list if not excl]
    return F.coalesce(F.get(_present(tags, ordinary), 0), F.get(_present(tags, ordered), 0), F.lit(NO_CATEGORY))


def category_hits(tags: Column, category_list: list[tuple[int, str, bool]]) -> Column:
    """The list categories found among the tags, in priority order."""
    return _present(tags, [t for _, t, _ in category_list])


def pick_main_category(tagged: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category`` from the ordered category list (``load_categories`` output)."""
    return tagged.withColumn("category", main_category(F.col("tags"), _category_list(categories)))


def with_category_hits(tagged: DataFrame, categories: DataFrame, out: str = "hits") -> DataFrame:
    return tagged.withColumn(out, category_hits(F.col("tags"), _category_list(categories)))


def tags_to_text(tags: Column) -> Column:
    """Tags joined by ',' in array order; no tags give ''."""
    return F.array_join(tags, ",")


def text_to_tags(text: Column) -> Column:
    """Comma-joined tags split back; '' gives an empty array."""
    return F.when(text == F.lit(""), _empty_tags()).otherwise(F.split(text, ",", -1))


def explode_tags(tagged: DataFrame) -> DataFrame:
    """One (transaction_id, value) row per tag; a row without tags gives none."""
    return tagged.select(F.col("id").alias("transaction_id"), F.explode(F.array_distinct("tags")).alias("value"))


def has_tags(tags: Column, wanted: list[str], mode: str) -> Column:
    """Whether ``tags`` share any element with ``wanted`` (mode 'any') or hold all of it ('all')."""
    want = F.array(*[F.lit(t) for t in wanted]).cast(ArrayType(StringType()))
    if mode == "any":
        cond = F.arrays_overlap(tags, want) if wanted else F.lit(False)
    elif mode == "all":
        cond = F.lit(True)
        for t in wanted:
            cond = cond & F.array_contains(tags, F.lit(t))
    else:
        raise ValueError(f"mode must be 'any' or 'all', not {mode!r}")
    return F.coalesce(cond, F.lit(False))


def filter_by_tags(tagged: DataFrame, wanted: list[str], mode: str) -> DataFrame:
    """Rows whose tags satisfy ``has_tags``."""
    return tagged.where(has_tags(F.col("tags"), wanted, mode))


def change_rules(rules: DataFrame, added: list[tuple[str, str, str, list[str]]], withdrawn: list[tuple[str, str]]) -> DataFrame:
    """``rules`` without the ``withdrawn`` (provider, pattern) and with the ``added`` (provider, func, pattern, tags)."""
    for provider, pattern in withdrawn:
        rules = rules.where(~((F.col("provider") == F.lit(provider)) & (F.col("pattern") == F.lit(pattern))))
    rows = [(-n, provider, func, pattern, tag) for n, (provider, func, pattern, tags) in enumerate(added, 1) for tag in tags]
    return rules.unionByName(rules.sparkSession.createDataFrame(
        rows, "rule_id long, provider string, func string, pattern string, tag string"))


def rule_hits(tx: DataFrame, matchers: DataFrame) -> DataFrame:
    """Per rule (``load_matchers`` output, with or without tags), how many rows of its
    provider's source it matches.

    Equal operations are counted first. A few rules then become one column each of an
    aggregation over those counts; many are looked up for each operation instead.
    """
    stats = matchers.agg(F.count("*").alias("n"), F.collect_set("func").alias("funcs")).first()
    _check_funcs(stats.funcs)
    counted = tx.groupBy("source", "operation").agg(F.count(F.lit(1)).alias("n"))
    if not stats.n:
        return matchers.select("rule_id", "provider", F.lit(0).cast("long").alias("hits"))
    if stats.n <= COMPILED_RULE_LIMIT:
        hits = _block_hits(counted, matchers.orderBy("rule_id").collect())
    else:
        ensure_checkpoint_dir(tx.sparkSession)
        counted = counted.where("operation IS NOT NULL").withColumnRenamed("source", "provider").checkpoint()
        hits = matching_rules(counted.drop("n"), matchers.checkpoint()).join(counted, ["provider", "operation"]).groupBy("rule_id").agg(
            F.sum("n").alias("hits"))
    return matchers.select("rule_id", "provider").join(hits, on="rule_id", how="left").select(
        "rule_id", "provider", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"))


def _block_hits(counted: DataFrame, rules: list) -> DataFrame:
    op = F.col("operation")
    sums = [F.sum(F.when((F.col("source") == F.lit(r.provider)) & _match(r.func, op, r.pattern), F.col("n")).otherwise(0))
            .cast("long").alias(f"r{i}") for i, r in enumerate(rules)]
    stacked = F.explode(F.array(*[F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"),
                                           F.coalesce(F.col(f"r{i}"), F.lit(0)).alias("hits"))
                                  for i, r in enumerate(rules)])).alias("s")
    return counted.agg(*sums).select(stacked).select("s.rule_id", "s.hits")
