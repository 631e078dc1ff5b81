"""Tagging rules and the ordered category list, read from their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCH_FUNCS = ("EQ", "CONTAINS", "REGEX")


def load_rules(matchers: DataFrame, return_values: DataFrame, provider: str | None = None) -> DataFrame:
    """One row per distinct (rule_id, tag): rule_id, provider, func (null read as EQ), pattern, tag."""
    rules = matchers.select(
        F.col("id").alias("rule_id"), "provider",
        F.coalesce(F.col("func"), F.lit("EQ")).alias("func"), "pattern",
    )
    if provider is not None:
        rules = rules.where(F.col("provider") == F.lit(provider))
    tags = return_values.select(F.col("matcher_id").alias("rule_id"), F.col("value").alias("tag"))
    return rules.join(tags, on="rule_id").dropDuplicates(["rule_id", "tag"]).select(
        F.col("rule_id").cast("long"), "provider", "func", "pattern", "tag")


def load_matchers(matchers: DataFrame, provider: str | None = None) -> DataFrame:
    """Every rule, with or without tags: rule_id, provider, func, pattern."""
    rules = matchers.select(F.col("id").cast("long").alias("rule_id"), "provider",
                            F.coalesce(F.col("func"), F.lit("EQ")).alias("func"), "pattern")
    if provider is not None:
        rules = rules.where(F.col("provider") == F.lit(provider))
    return rules


def load_categories(category_tags: DataFrame) -> DataFrame:
    """The ordered category list: priority (1 first), tag, exclusive."""
    return category_tags.select(F.col("priority").cast("int"), "tag", F.col("exclusive").cast("boolean"))
