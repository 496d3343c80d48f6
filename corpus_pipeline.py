"""From raw documents to packed training sequences, in five steps.

Each stage takes what the one before it kept; all but the last return documents with the
columns they came with. ``run`` writes each stage's result before the next one starts, so
a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import decontamination, language_id, near_duplicates, packing, substring_dedup
from earshot.session import new_workspace


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without language: null texts and those without a single letter.

    Documents need neither ids nor labels: if no language can be learned, each text with a
    letter stays.
    """
    parser = language_id.learn(docs)
    if not parser.languages:
        return docs.filter(language_id.has_letter("text"))
    found = docs.select(F.struct("*").alias("row"), language_id.language_of(parser, "text").alias("found"))
    return found.filter("found.lang <> 'und'").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80% equal shingles of five words.

    It is the one with the smallest id, or any if all lack one. Ids may be missing or
    repeat: each row counts as a document.
    """
    path = new_workspace(spark, "numbered-documents")
    docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")).write.parquet(path)
    rows = spark.read.parquet(path)
    key = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("id"), "number")
    groups = near_duplicates.near_duplicates(rows.select(key.alias("key"), "row.text"), id_col="key", width=5, percent=80)
    kept = groups.filter("key.number = component_id.number").select("key.number")
    return rows.join(kept, "number", "left_semi").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words and more that repeat; documents of nothing else go."""
    name = "repeated passages"
    cut = substring_dedup.remove_repeated_passages(docs, output=name)
    removed, kept = F.col(f"`{name}`.n_removed"), F.col(f"`{name}`.kept")
    cut = cut.filter((removed == 0) | (removed < F.col(f"`{name}`.n_words")))
    cut = cut.withColumn("text", F.when(removed > 0, kept).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(removed > 0, F.length("text")).otherwise(F.col("n_chars"))
                             .cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is text of benchmark items."""
    name = "benchmark text"
    marked = decontamination.mark_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), output=name)
    return marked.filter(~decontamination.is_contaminated(F.col(f"`{name}`"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces, with their ids, in sequences of 1024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    folder = new_workspace(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
