"""Judge URLs by a list of host and path rules, through a blocked Bloom filter.

A rule ``example.com/en/`` fits URLs of that host and of all its subdomains whose path
starts with ``/en/``. For each URL the rules that could fit it are spelled out (every
domain suffix with every rule length of its path). A Bloom filter of the listed rules,
split into 64-bit blocks so that one key touches a single number, passes the few that may
be listed; an exact hash join with the list removes its false positives.

Where no rule fits a URL as it is written, its canonical form is looked up too, so that a
port, a user name or an encoded letter doesn't get a page past the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.bloom import BloomFilter
from ledgerline.llm.storage import ascii_lower

AUTHORITY_AND_PATH = "://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end; empty without one."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, AUTHORITY_AND_PATH, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, AUTHORITY_AND_PATH, 2), F.lit(""))


def canonical_host(host: Column) -> Column:
    """The host without user name, port and final dots."""
    return F.regexp_replace(F.regexp_replace(host, "^.*@", ""), r"\.*(:[0-9]*)?$", "")


def canonical_path(path: Column) -> Column:
    """The path decoded, without empty and ``.`` steps; as it is if it can't be decoded."""
    decoded = F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)
    return F.regexp_replace(F.concat(F.when(decoded.startswith("/"), "").otherwise("/"), decoded), r"/(\.?/)+", "/")


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``canonical_rule`` to each row of ``urls``.

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest fitting rule decides
    (on equal length the one with the longer host; ``block`` before ``allow`` if a rule is
    listed with both). Without one, ``rule`` is null, and the rule that fits the canonical
    form decides, given as ``canonical_rule``; if there is none, the verdict is ``default``. Rules
    with a null host or path are ignored. A null URL, or one without ``://``, has an empty
    host and path, which no listed host fits. Repeated rows stay. Columns of ``urls`` that
    have the names of the new ones are replaced by them.
    """
    listed = (rules.where("host IS NOT NULL AND path IS NOT NULL")
              .groupBy(F.concat("host", "path").alias("key"), F.length("host").alias("host_length"))
              .agg(F.max("verdict").alias("verdict")))
    # One number for each distinct length of a rule's path, however many rules there are.
    lengths = [r.n for r in rules.where("path IS NOT NULL").select(F.length("path").alias("n")).distinct().collect()]
    bloom = BloomFilter(listed, "key")

    placed = (urls.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
              .drop("rule", "verdict", "canonical_rule"))
    none = F.array().cast("array<string>")

    def keys(host: Column, path: Column) -> Column:
        labels = F.split(host, r"\.")
        suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                               lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
        of_length = lambda n: F.when(F.length(path) >= n, F.transform(
            suffixes, lambda suffix: F.concat(suffix, F.substring(path, 1, n)))).otherwise(none)
        return F.filter(F.flatten(F.array(none, *map(of_length, lengths))), bloom.may_hold)

    pairs = placed.select("host", "path").distinct().withColumns({
        "_host": canonical_host(F.col("host")), "_path": canonical_path(F.col("path"))})
    changed = (F.col("host") != "") & ((F.col("host") != F.col("_host")) | (F.col("path") != F.col("_path")))
    marked = lambda found, written: F.transform(found, lambda key: F.struct(key.alias("key"), F.lit(written).alias("written")))
    possible = pairs.select("host", "path", F.inline(F.concat(
        marked(keys(F.col("host"), F.col("path")), True),
        marked(F.when(changed, keys(F.col("_host"), F.col("_path"))).otherwise(none), False))))
    best = (possible.join(listed, "key").groupBy("host", "path")
            .agg(F.max_by(F.struct(F.col("key").alias("rule"), "verdict", "written"),
                          F.struct("written", F.length("key"), "host_length")).alias("_best")))
    rule, written = F.col("_best.rule"), F.col("_best.written")
    return (placed.join(best, ["host", "path"], "left")
            .select(*[placed[c] for c in placed.columns], F.when(written, rule).alias("rule"),
                    F.coalesce("_best.verdict", F.lit(default)).alias("verdict"), F.when(~written, rule).alias("canonical_rule")))
