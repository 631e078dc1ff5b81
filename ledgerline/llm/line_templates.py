"""Drop lines whose template recurs across documents.

Lines are parsed into a template tree of fixed depth: first by their number of tokens,
then by their leading tokens, where tokens with digits count as variable. Lines that differ
in such tokens only share a template, like "Page 3 of 10" and "Page 4 of 10".

Below that, a leaf learns from all of its different lines which tokens are usual at each
place; the others are further variable fields. So "Posted by Ann Lee on 3 May in News" and
"Posted by Bob Ray on 9 June in News" share a template. Sentences of running text may also
agree but for a few words, so a template with learned fields needs many documents before
it counts as recurring.

What a leaf learns is one small row: at most ``1 / USUAL[0]`` tokens are usual at a place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.quality_rules import BLANK_RUN, BLANKS
from ledgerline.llm.storage import let, materialize

#: Leading tokens that a template fixes, and tokens a line needs to have variable fields.
DEPTH, LEAST_TOKENS = 2, 4
#: Lines of fewer characters are often equal by chance and need to be in so many documents.
SHORT, SHORT_DOCUMENTS = 12, 3
#: Shares of a leaf's lines from which on a token is usual at its place, each giving a template
#: of its own: names that recur are fields too. Usual tokens that a learned template needs,
#: and documents with different lines of that template.
USUAL, LEAST_USUAL, FIELD_DOCUMENTS = (0.02, 0.1, 0.3, 0.6, 1.0), 5, 10
#: A token with a digit; possessive, so that long tokens take linear time.
VARIABLE_TOKEN, FIELD = r"(?<!\S)[^\s0-9]*+[0-9]\S*", "<*>"


def parse_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each line that is not blank, as (doc, body, at, template, short, leaf, masked).

    ``body`` tells texts with equal keys apart. A template needs fixed tokens for half of its
    length. Lines with fewer, such as rows of numbers, and lines of few tokens are known by
    their exact text. ``leaf`` and ``masked`` are null where no fields can be learned.
    """
    lines = (docs.where(F.col(key).isNotNull() & F.col(text).isNotNull())
             .select(F.col(key).alias("doc"), F.xxhash64(text).alias("body"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
             .select("doc", "body", "at", F.btrim("line", F.lit(BLANKS)).alias("plain")).where("plain != ''"))
    has_digit = F.col("plain").rlike("[0-9]")
    tokens = (lines.withColumn("masked", F.when(has_digit, F.regexp_replace("plain", VARIABLE_TOKEN, FIELD)).otherwise(F.col("plain")))
              .withColumn("tokens", F.split("masked", BLANK_RUN)))
    n = F.size("tokens")
    fixed = F.when(has_digit, F.size(F.array_remove("tokens", FIELD))).otherwise(n)
    general = (n >= LEAST_TOKENS) & (2 * fixed >= n)
    learns = general & (fixed >= LEAST_USUAL) & (n > LEAST_USUAL)
    return tokens.select(
        "doc", "body", "at", F.when(general, F.xxhash64(n, "tokens")).otherwise(F.xxhash64("plain")).alias("template"),
        (F.length("plain") < SHORT).alias("short"),
        F.when(learns, F.xxhash64(n, F.slice("tokens", 1, DEPTH))).alias("leaf"), F.when(learns, F.col("masked")).alias("masked"))


def learn_fields(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """Rows (template, first): templates that are one but for learned fields, and the first document with any of them.

    Each template stands for all of its lines, so copies don't outvote others.
    """
    leaves = (templates.where("leaf IS NOT NULL").groupBy("leaf").agg(F.count("*").alias("lines"))
              .where(F.col("lines") >= FIELD_DOCUMENTS))
    sample = templates.join(leaves, "leaf").select("template", "first", "one", "lines")
    different = materialize(
        lines.where("leaf IS NOT NULL").withColumn("one", F.xxhash64("doc", "body", "at")).join(sample, ["template", "one"])
        .select("template", "first", "leaf", "lines", F.split("masked", BLANK_RUN).alias("tokens")), "line-different")
    held = (different.select("leaf", "lines", F.posexplode("tokens").alias("place", "token")).where(F.col("token") != FIELD)
            .groupBy("leaf", F.xxhash64("place", "token").alias("token")).agg(F.count("*").alias("held"), F.first("lines").alias("lines"))
            .where((F.col("held") >= FIELD_DOCUMENTS) & (F.col("held") >= USUAL[0] * F.col("lines"))))
    usual = held.groupBy("leaf").agg(*[
        F.collect_list(F.when(F.col("held") >= share * F.col("lines"), F.col("token"))).alias(f"usual{i}") for i, share in enumerate(USUAL)])
    placed = (different.join(usual, "leaf")
              .withColumn("placed", F.transform("tokens", lambda token, place: F.xxhash64(place, token))))

    def template(i: int) -> Column:
        return let(F.array_intersect("placed", f"usual{i}"), lambda fixed: F.when(
            (F.size(fixed) >= LEAST_USUAL) & (2 * F.size(fixed) > F.size("tokens")), F.xxhash64("leaf", fixed)))

    learned = materialize(placed.select("template", "first", F.explode(F.array_distinct(F.array_compact(
        F.array(*[template(i) for i in range(len(USUAL))])))).alias("learned")), "line-learned")
    recurring = (learned.select("learned", "first").distinct().groupBy("learned")
                 .agg(F.count("*").alias("documents"), F.min("first").alias("first"))
                 .where(F.col("documents") >= FIELD_DOCUMENTS).select("learned", "first"))
    return learned.select("template", "learned").join(recurring, "learned").groupBy("template").agg(F.min("first").alias("first"))


def recurring_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (doc, body, dropped): positions of the lines whose template an earlier document has."""
    lines = materialize(parse_lines(docs, key, text), "line-templates")
    templates = materialize(lines.groupBy("template").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last"), F.min("leaf").alias("leaf"), F.first("short").alias("short"),
        F.min(F.xxhash64("doc", "body", "at")).alias("one")), "line-groups")
    common = (lines.where("short").select("template", "doc").distinct().groupBy("template")
              .agg(F.min("doc").alias("first"), F.count("*").alias("documents"))
              .where(F.col("documents") >= SHORT_DOCUMENTS).select("template", "first"))
    recurring = (templates.where("first < last AND NOT short").select("template", "first")
                 .unionByName(common).unionByName(learn_fields(lines, templates))
                 .groupBy("template").agg(F.min("first").alias("first")))
    return (lines.select("template", "doc", "body", "at").join(recurring, "template").where("doc > first")
            .groupBy("doc", "body").agg(F.sort_array(F.collect_set("at")).alias("dropped")))


def drop_recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", report: bool = True) -> DataFrame:
    """Remove lines whose template an earlier document (by ``key``) has already.

    The first document with a template keeps its lines, so nothing is lost altogether.
    Very short lines go only if several documents share them, and lines that agree but
    for words only if many do.

    With ``report``, adds ``n_lines`` and ``dropped_lines`` (positions from 0 in the given
    text); columns with these names are replaced. Without it, the columns are those of ``docs``.
    Every row stays; a text may become empty. Null texts stay null. Rows with a null key keep
    all lines and do not count for others. Rows with equal keys are one document, so a line
    that only they share stays; each of their texts loses its own lines only.
    """
    found = recurring_lines(docs, key, text).select(
        F.col("doc").alias("_line_doc"), F.col("body").alias("_line_body"), F.col("dropped").alias("_line_dropped"))
    dropped = F.coalesce("_line_dropped", F.array().cast("array<int>"))

    def without(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    split = F.split(docs[text], "\n")
    columns = {c: docs[c] for c in docs.columns}
    columns[text] = F.when(F.size(dropped) == 0, docs[text]).otherwise(let(split, without))
    if report:
        columns.pop("n_lines", None), columns.pop("dropped_lines", None)
        columns |= {"n_lines": F.when(docs[text].isNull(), 0).otherwise(F.size(split)), "dropped_lines": dropped}
    same = (docs[key] == F.col("_line_doc")) & (F.xxhash64(docs[text]) == F.col("_line_body"))
    return docs.join(found, same, "left").select(*[value.alias(name) for name, value in columns.items()])
