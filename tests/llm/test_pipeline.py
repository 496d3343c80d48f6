"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from earshot.llm import language_id


def test_documents_without_own_id_are_kept(spark):
    rng = random.Random(6)
    # Made-up texts; the last is the second with one word more.
    one, two, three, four = (" ".join(f"w{rng.randrange(500)}" for _ in range(80)) for _ in range(4))
    near = f"{two} more"
    rows = [(None, one), (None, two), (7, three), (7, four), (7, near), (3, three), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(None, one), (7, near), (3, three), (7, four)]))


def test_language_stage_needs_no_ids_or_labels(spark):
    rng = random.Random(9)
    # Made-up texts that all begin with the same long header, each language with its own words.
    header = "shared licence header " * 50
    texts = [header + " ".join(f"{'xy'[i % 2]}{'aeiou'[rng.randrange(5)] * 3}" for _ in range(400)) for i in range(40)]
    texts += [None, "", "12 !? 34"]
    for doc_id, lang in [(None, "lang"), (7, "lang"), (None, None), (7, None)]:
        rows = [(doc_id, t, lang and f"{lang}{i % 2}", "s") for i, t in enumerate(texts)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, found string")
        kept = corpus_pipeline.keep_known_languages(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(r["text"] for r in kept.collect()) == sorted(texts[:40])
    labelled = spark.createDataFrame([(t, f"l{i % 2}") for i, t in enumerate(texts[:30])], "text string, lang string")
    parser = language_id.learn(labelled)
    later = spark.createDataFrame([(t, f"l{i % 2}") for i, t in enumerate(texts[:40])][30:], "text string, lang string")
    assert later.where(language_id.language_of(parser, "text")["lang"] == F.col("lang")).count() == 10


def test_passage_and_benchmark_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(10)
    one, two, passage, item = (" ".join(f"w{rng.randrange(5000)}" for _ in range(n)) for n in (90, 90, 60, 40))
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"{one} {passage}", 1), (2, f"{passage} {two}", 2), (None, item, 3), (4, "short text", 4)],
                                 "doc_id long, text string, n_chars int")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))
    assert {r["text"].strip() for r in cut.collect()} == {one, two, item, "short text"}
    assert cut.where("doc_id < 3 AND n_chars <> length(text) OR text = 'short text' AND n_chars <> 4").count() == 0
    clean = corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and {r["n_chars"] for r in clean.collect()} == {1, 2, 4}


def test_packed_sequences_hold_the_text(spark):
    docs = spark.createDataFrame([(1, "two words"), (2, "é 漢")], "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r["doc_id"]: tokenizer.decode(r["ids"][:-1]) for r in packed} == {1: "two words", 2: "é 漢"}
