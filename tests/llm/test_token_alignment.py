"""Aligned tokens equal a plain search of common ends, on ordinary and odd texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from earshot.llm import tallies
from earshot.llm import token_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST, SECOND = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def test_common_ends_of_random_offsets():
    rng = random.Random(3)
    for _ in range(500):
        last = rng.randrange(1, 80)
        density = rng.choice([0.1, 0.5, 0.9, 1.0])
        a, b = ([*sorted(x for x in range(1, last) if rng.random() < density), last] for _ in range(2))
        common = sorted(set(a) & set(b))
        assert ta.common_ends(a, b) == ([a.index(x) + 1 for x in common], [b.index(x) + 1 for x in common])


def plain_alignment(texts):
    """For each text: numbers of tokens, groups and links, the digest's input, and link counts."""
    first = Tokenizer.from_file(FIRST)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=SECOND)
    from earshot.llm.packing import _byte_of_letter
    letters = _byte_of_letter()
    rows = []
    for text in texts:
        if not text:
            rows.append((0, 0, 0, "", Counter()))
            continue
        a = first.encode(" " + text, add_special_tokens=False)
        b = second.encode(text)
        spelled_a = [bytes(letters[c] for c in t) for t in a.tokens]
        spelled_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                     for i, p in zip(b, map(second.id_to_piece, b))]
        if b"".join(spelled_a) != (" " + text).encode() or b"".join(spelled_b) != (" " + text).encode():
            rows.append((0, 0, 0, "", Counter()))
            continue
        groups, links, i, j = [], Counter(), 0, 0
        while i < len(a.ids):
            ga, gb, size = [], [], 0
            while not ga or size:
                if size <= 0:
                    ga.append(a.ids[i])
                    size += len(spelled_a[i])
                    i += 1
                else:
                    gb.append(b[j])
                    size -= len(spelled_b[j])
                    j += 1
            groups.append(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)))
            links.update((x, y) for x in ga for y in gb)
        rows.append((len(a.ids), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
    return rows


@pytest.mark.parametrize("largest", [1 << 20, 60, 0])
def test_equals_plain_alignment(spark, docs, texts, monkeypatch, largest):
    odd = [" two  spaces ", "<|endoftext|> and </s>", "a▁b", "é ﬁ  x", "漢字かな交じり文" * 30, "a" * 3000,
           "=" * 5000 + "\n" * 700, "tab\tand\r\nline", "😀 emoji 👨‍👩‍👧", "\x00 zero"]
    everything = [*texts, *odd]
    rows = [(i, t, "x") for i, t in enumerate(everything)]
    table = spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(3)
    monkeypatch.setattr(tallies.most_frequent, "__defaults__", (largest,))
    got = {r.doc_id: r for r in ta.align_tokens(table, FIRST, SECOND).collect()}
    want = plain_alignment(everything)
    counts = Counter(pair for row in want for pair in row[4])
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(highest.get(a, 0), n)
    assert len(got) == len(everything)
    for i, (n_a, n_b, n_groups, digest, links) in enumerate(want):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.groups_sha256) == (n_a, n_b, n_groups, digest), everything[i]
        assert r.n_links == links.total()
        assert r.count_sum == sum(n * counts[pair] for pair, n in links.items())
        assert r.n_best == sum(n for pair, n in links.items() if counts[pair] == highest[pair[0]])


def test_ids_may_be_missing_or_repeat(spark):
    table = spark.createDataFrame([(None, "one two"), (None, "one two"), (4, None), (4, "one")], "doc_id int, text string")
    rows = sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in ta.align_tokens(table, FIRST, SECOND).collect())
    assert rows == [(0, 2, 5), (0, 2, 5), (4, 0, 0), (4, 1, 3)]
    assert ta.align_tokens(table.limit(0), FIRST, SECOND).count() == 0
