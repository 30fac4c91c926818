"""The operators of this package applied to whole tables with production settings.

Each query takes ``(spark, source_root)`` and returns a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm import (contamination, manifest, mixing, near_copies, page_text, quality, shards,
                            site_lines, stream_dedup, token_alignment, token_blocks, token_counts, url_rules)
from loadwright.llm.wordpieces import tokenizer_path
from loadwright.session import read_table, shared_dir

VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
END_ID = 1


def document_token_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context."""
    counts = token_counts.token_counts(read_table(spark, source_root, "documents"),
                                       tokenizer_path(VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_token_blocks(spark: SparkSession, source_root: str) -> DataFrame:
    """Where each document's ids lie in the written token blocks, read back from them."""
    path = f"{shared_dir(spark)}/token-blocks-{uuid.uuid4().hex}"
    token_blocks.write_token_blocks(read_table(spark, source_root, "documents"), path,
                                    tokenizer_path(VOCABULARY), END_ID)
    return token_blocks.read_token_index(spark, path)


def exact_document_copies(spark: SparkSession, source_root: str) -> DataFrame:
    """For every document, which copy of its text stays and how many copies there are."""
    folder = f"{shared_dir(spark)}/stream-dedup-{uuid.uuid4().hex}"
    documents = read_table(spark, source_root, "documents")
    # As a pattern, the path may name one file as well as a folder of files.
    stream = spark.readStream.schema(documents.schema).parquet(
        f"{source_root}/{{documents}}.parquet")
    stream_dedup.update_digests(stream, folder)
    return stream_dedup.exact_copies(documents, stream_dedup.read_digests(spark, folder))


def documents_without_site_lines(spark: SparkSession, source_root: str) -> DataFrame:
    """Every document without the lines that its source repeats over its documents."""
    return site_lines.drop_site_lines(read_table(spark, source_root, "documents"),
                                      "doc_id", "source", "text")


#: Hosts and path prefixes whose pages may or may not be used.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def page_url_verdicts(spark: SparkSession, source_root: str) -> DataFrame:
    """Whether each page may be used, by the longest rule that fits its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, source_root, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, source_root: str) -> DataFrame:
    """How many words a training mix takes of each document, in training order."""
    plan = mixing.mixing_plan(read_table(spark, source_root, "documents"))
    return plan.withColumn("position", F.try_element_at("positions", F.lit(1))).select(
        "doc_id", "size", "source_size", "target", "taken", "position").orderBy("position", "doc_id")


def page_main_text(spark: SparkSession, source_root: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, source_root, "pages")
    return page_text.main_text(pages).select("page_id", "url", "text",
                                             F.char_length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, source_root: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    found = contamination.contained_items(
        read_table(spark, source_root, "documents").select("doc_id", "text"),
        read_table(spark, source_root, "benchmark"))
    # explode() would have the optimizer filter on the matches first, and so compute them twice.
    pairs = found.select("doc_id", F.explode_outer("matches").alias("match"))
    return pairs.where("match IS NOT NULL").select(
        "doc_id", F.col("match.item").alias("item_id"), "match.shared", "match.containment")


#: A document stays if it reaches the best grade with at least this probability.
KEEP_PROBABILITY = 0.5


def document_grades(labels: DataFrame) -> DataFrame:
    """Graded ratings of labelled documents: 0 toxic, 1 junk, 2 good.

    Toxic is the lowest grade, so that more insults never make a text look better.
    """
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(
        F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))


def document_quality(spark: SparkSession, source_root: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to train on."""
    documents = read_table(spark, source_root, "documents").select("doc_id", "text")
    model = quality.fit_grades(documents, document_grades(read_table(spark, source_root, "labels")))
    return documents.select("doc_id", quality.graded(model, F.col("text")).alias("g")).select(
        "doc_id", "g.expected_grade", "g.top_probability",
        (F.col("g.top_probability") >= KEEP_PROBABILITY).alias("kept"))


def near_document_copies(spark: SparkSession, source_root: str) -> DataFrame:
    """The component of near copies that each document belongs to, and whether it stays."""
    return near_copies.near_copies(read_table(spark, source_root, "documents"))


SHARDS = 24


def document_shards(spark: SparkSession, source_root: str) -> DataFrame:
    """The shard and slot of every document; shards are near equal in bytes.

    Length and language are the same for equal texts, so these stay together.
    """
    documents = read_table(spark, source_root, "documents")
    placed = shards.shard_documents(documents, {
        "length": F.log1p(F.char_length("text")), "lang": shards.category(F.col("lang"))}, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"


def document_token_alignment(spark: SparkSession, source_root: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how common their links are."""
    pieces = tokenizer_path(PIECE_VOCABULARY)
    aligned = token_alignment.align_tokens(read_table(spark, source_root, "documents"),
                                           tokenizer_path(BYTE_VOCABULARY), pieces)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    rated = token_alignment.rate_links(aligned.withColumn("groups_sha256", digest),
                                       token_alignment.vocabulary_size(pieces))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        "groups_sha256", "n_overlaps")


CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def document_manifest(spark: SparkSession, source_root: str) -> DataFrame:
    """The Merkle proof of every document, tried out on texts of which a third have lost their capitals."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaf = manifest.row_hash(fields)
    lowered = manifest.row_hash([*fields[:-1], F.translate("text", CAPITALS, CAPITALS.lower())])
    rows = read_table(spark, source_root, "documents").select(
        "doc_id", "lang", leaf.alias("leaf"), F.when(tampered, lowered).otherwise(leaf).alias("found"))
    proven = manifest.merkle_proofs(rows, "lang", "doc_id", "leaf")
    return proven.select("doc_id", "leaf", "subroot", "root", manifest.proof_hash(F.col("path")).alias("proof_sha256"),
                         manifest.fold(F.col("found"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
