"""The corpus operators applied to stored tables: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import judge_leaks
from ledgerline.llm.language_model import score_texts
from ledgerline.llm.line_templates import drop_recurring_lines
from ledgerline.llm.near_duplicates import near_duplicate_classes
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.personal_data import mark_personal_data, spans_text
from ledgerline.llm.quality_rules import apply_quality_rules
from ledgerline.llm.repeated_text import cut_repeated_text
from ledgerline.llm.sharding import assign_shards
from ledgerline.llm.storage import materialize, text_key
from ledgerline.llm.token_alignment import align_tokens, rate_links
from ledgerline.llm.toxicity import ToxicityChain, learn_toxicity
from ledgerline.llm.url_lists import judge_urls
from ledgerline.sources.tables import read_table

SHARDS = 24
SEQUENCE_TOKENS = 4096
#: Toxic documents missed cost more than clean ones lost, so less than even odds reject.
TOXIC = 0.35
TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: Bytes that a passage needs to count as repeated.
REPEATED_BYTES = 400

URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text freed of lines whose template an earlier document has."""
    docs = read_table(spark, tables_dir, "documents")
    return drop_recurring_lines(docs).select("doc_id", "n_lines", "dropped_lines", "text")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place there; equal texts go together, counts stay even."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = materialize(read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        text_key(F.col("text")).alias("text_key")), "shard-documents")
    placed = assign_shards(docs, SHARDS, "text_key", ["doc_id", "text_key"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of its words, of those inside benchmark passages, and the items found."""
    judged = judge_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return judged.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    judged = apply_quality_rules(read_table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"), "broken_rules")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host and path, the rule that decides on it, and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in the training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(), capacity=SEQUENCE_TOKENS)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind and all spans."""
    found = mark_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = ["email", "ip", "card", "phone"]
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    counts = [of_kind(kind).alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(spans_text(
        F.filter("spans", lambda s: s["kind"].isin(base))).cast("binary"), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"))


def toxicity_chain(spark: SparkSession, docs: DataFrame, tables_dir: str) -> ToxicityChain:
    """Models of low quality and, knowing that, toxicity, learned from the labelled documents."""
    labels = read_table(spark, tables_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return learn_toxicity(docs, labels, ["low_quality", "toxic"])


def toxicity_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's category probabilities and whether it is rejected as toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity_chain(spark, docs, tables_dir).score(docs)
    return scored.select("doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= TOXIC).alias("rejected"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of near copies it belongs to."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability by word counts and by the language model.

    One document in five, drawn by the checksum of its id, is held out of training.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, ~F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how usual the links between them are."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    stored = materialize(aligned.withColumn("groups", digest), "aligned-tokens")
    return rate_links(stored).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                     F.col("groups").alias("groups_sha256"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur anywhere else."""
    cut = cut_repeated_text(read_table(spark, tables_dir, "documents").select("doc_id", "text"), REPEATED_BYTES)
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
