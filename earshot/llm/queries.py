"""The operators with their production settings over a folder of tables.

Each function takes ``(spark, data_dir)``, runs one operator over its whole table and
returns one row per document, page, conversation or result, with digests in place of
long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import (
    decontamination, language_id, near_duplicates, packing, recurrent_lm, substring_dedup, suffix_dedup,
    token_alignment, url_filter, vector_search, web_archive,
)
from earshot.session import new_workspace


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once strings of 400 bytes that repeat are cut."""
    made = suffix_dedup.remove_repeated_bytes(_table(spark, data_dir, "documents").select("doc_id", "text"))
    cut = F.col("without_repeats")
    return made.select("doc_id", cut.n_bytes.alias("n_bytes"), cut.n_removed.alias("n_removed"),
                       cut.n_spans.alias("n_spans"), F.sha2(cut.kept, 256).alias("kept_sha256"))


def _single_spaced(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 35 words that repeat are cut."""
    made = substring_dedup.remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    cut = F.col("without_repeats")
    return made.select("doc_id", cut.n_words.alias("n_words"), cut.n_removed.alias("n_removed"),
                       F.sha2(_single_spaced(cut.kept), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled documents that are not
    held out: those whose id's CRC-32 is no multiple of five."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    parser = language_id.learn(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(parser, "text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.mark_benchmark_text(docs, _table(spark, data_dir, "benchmark"))
    marked = F.col("benchmark_text")
    return found.select(
        "doc_id", marked.n_words.alias("n_words"), marked.n_hit.alias("n_hit"),
        F.size(marked["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(marked["items"], ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(marked).alias("contaminated"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.pack(_table(spark, data_dir, "documents").select("doc_id", "text"),
                        os.path.join(folder, "byte_bpe_50k.json"))


#: Verdict, host and path beginning.
URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by 90% equal sets of three-word shingles."""
    return near_duplicates.near_duplicates(
        _table(spark, data_dir, "documents").select("doc_id", "text"), width=3, percent=90)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, make them seekable and report what they hold."""
    folder = new_workspace(spark, "archives")
    web_archive.write_archives(_table(spark, data_dir, "pages").select("page_id", "url", "html"), f"{folder}/whole")
    web_archive.normalise_archives(spark, f"{folder}/whole", f"{folder}/records")
    return web_archive.read_archives(spark, f"{folder}/records").select(
        web_archive.page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        web_archive.page_of(F.col("refers_to")).alias("refers_to"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    return vector_search.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How each document's tokens line up under two tokenizers, and how usual its links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    made = token_alignment.align_tokens(
        _table(spark, data_dir, "documents").select("doc_id", "text"),
        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return made.drop("pairs", "times")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is, learned from those that are not held out: all whose id's
    CRC-32 does not leave 2 when divided by seven."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = recurrent_lm.score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
