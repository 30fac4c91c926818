"""From raw documents to the token blocks of a training run, in five stages.

Each stage takes the documents that the one before it kept and returns what
goes on, with the same columns; the last one returns where each document's ids lie.
:func:`run` writes every stage's result to shared storage and reads it back, so
that a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm import contamination, mixing, near_copies, quality, queries, token_blocks
from loadwright.llm.wordpieces import tokenizer_path
from loadwright.session import read_table, shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and toxic documents by their graded quality."""
    model = quality.fit_grades(docs, queries.document_grades(read_table(spark, sf_dir, "labels")))
    good = quality.graded(model, F.col("text"))["top_probability"] >= queries.KEEP_PROBABILITY
    return docs.where(good)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    found = contamination.contained_items(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("matches") == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and order documents so that every source meets its target weight."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the ids of all documents in training order, the row order of the files read."""
    path = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    token_blocks.write_token_blocks(
        docs, path, tokenizer_path(queries.VOCABULARY), queries.END_ID,
        order=[F.col("_metadata.file_name"), F.col("_metadata.row_index")])
    return token_blocks.read_token_index(spark, path)


STAGES = [("quality classifier", keep_good),
          ("near-duplicate removal", drop_near_copies),
          ("benchmark decontamination", drop_contaminated),
          ("source mixing", mix_sources),
          ("token blocks", write_tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
