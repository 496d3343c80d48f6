"""Languages, benchmark text, packing: held-out texts, brute force and round trips."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from earshot.llm import language_id, packing
from earshot.llm.arrays import text_slices
from earshot.llm.decontamination import mark_benchmark_text

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    # Made-up languages, each with syllables of its own.
    syllables = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["bal", "om", "it", "ur"], "cc": ["é", "ça", "lo", "ru"]}

    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(60))
    rows = [(i, lang, text(lang)) for i, lang in enumerate(list(syllables) * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    parser = language_id.learn(docs.filter("doc_id < 30"))
    odd = spark.createDataFrame([(100, None, None), (101, None, ""), (102, None, "12 !?"), (103, None, "漢 1")], docs.schema)
    found = {r["doc_id"]: r["found"] for r in docs.filter("doc_id >= 30").union(odd)
             .withColumn("found", language_id.language_of(parser, "text")).collect()}
    assert all(found[i]["lang"] == lang for i, lang, _ in rows[30:])
    assert [found[i]["lang"] for i in (100, 101, 102)] == ["und"] * 3 and found[103]["lang"] != "und"
    assert all(0 <= f["score"] <= 1 for f in found.values())
    nothing = language_id.learn(docs.limit(0))
    assert docs.select(language_id.language_of(nothing, "text").lang.alias("l")).distinct().collect()[0]["l"] == "und"


def test_benchmark_text(spark, docs, texts):
    def words(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    long = [t for t in texts if t and len(words(t)) > 60]
    items = [(1, " ".join(words(long[0])[5:40])), (2, "one TWO"), (3, None), (4, "..."), (10, " ".join(words(long[1])[:13])),
             (10, "漢字"), (11, "the"), (12, " ".join(words(long[2])[9:21]) + " nowhere")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(len(w) - min(13, len(w)) + 1) if w else ():
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    for block_bytes in (1 << 20, 200):
        for row in mark_benchmark_text(docs, benchmark, block_bytes=block_bytes).collect():
            w = words(texts[row["doc_id"]])
            hit, found = set(), set()
            for window, ids in windows.items():
                for i in range(len(w) - len(window) + 1):
                    if tuple(w[i:i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        found |= ids
            got = row["benchmark_text"]
            assert (got["n_words"], got["n_hit"], got["items"]) == (len(w), len(hit), sorted(found))
    empty = mark_benchmark_text(docs, benchmark.limit(0)).select("benchmark_text.n_hit").distinct().collect()
    assert [r[0] for r in empty] == [0]


def test_word_ids_equal_the_tokenizer():
    rng = random.Random(5)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    parts = [" ", " ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u3000", "\u0085", "\x1c", "a", "the", "é", "É", "Â", "9", ".",
             "'s", "漢", "😀", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(1500)]
    word_ids = packing.WordIds(open(VOCABULARY, encoding="utf-8").read())
    for part in text_slices(pa.array(texts), 5000):
        ids, bounds = word_ids.encode(part)
        for i in range(len(part)):
            assert ids[bounds[i]:bounds[i + 1]].tolist() == tokenizer.encode(
                texts[part.first + i], add_special_tokens=False).ids


def test_added_tokens_keep_their_ids():
    word_ids = packing.WordIds(open(VOCABULARY, encoding="utf-8").read())
    # Made-up texts; the third and fourth hold the token only when read as one.
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "<|endof", "text|>", "", None, "a"]
    (part,) = text_slices(pa.array(texts))
    ids, bounds = word_ids.encode(part)
    found = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    assert found[:2] == [[64, 220, 50256, 275], [50256, 50256]]
    assert 50256 not in found[2] + found[3] and found[4:] == [[], [], [64]]


def test_packing_holds_every_token_once(docs, no_docs, texts):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    rows = packing.pack(docs, VOCABULARY, capacity=128, with_ids=True, group_rows=50).collect()
    sequences, pieces = {}, {}
    for r in rows:
        assert zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] and len(r["ids"]) == r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["ids"]))
    for i, text in enumerate(texts):
        assert [t for _, ids in sorted(pieces[i]) for t in ids] == [*tokenizer.encode(text or "").ids, 0]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert packing.pack(no_docs, VOCABULARY).count() == 0


def test_documents_without_id_are_packed_each(spark):
    docs = spark.createDataFrame([(None, "one text")] * 300 + [(7, "one text")] * 300, "doc_id long, text string").repartition(2)
    rows = packing.pack(docs, VOCABULARY, capacity=64, group_rows=20).collect()
    places = {(r["sequence_id"], r["offset"]) for r in rows}
    assert len(rows) == len(places) == 600
    assert len({r["sequence_id"] for r in rows}) == -(-600 // (64 // rows[0]["length"]))


def test_patterns_use_every_length():
    histogram = {10: 3, 7: 5, 4: 9, 1: 2}
    used = dict.fromkeys(histogram, 0)
    for pattern, packs in packing.pack_lengths(histogram, 10):
        assert sum(pattern) <= 10
        for length in pattern:
            used[length] += packs
    assert used == histogram


def test_pieces_of_one_short_length_share_packs():
    assert sum(packs for _, packs in packing.pack_lengths({200: 100_000}, 1024)) == 20_000
    # 900 leaves room for one piece of 100; the other 95 need ten packs of ten.
    assert sum(packs for _, packs in packing.pack_lengths({900: 5, 100: 100}, 1024)) == 15
