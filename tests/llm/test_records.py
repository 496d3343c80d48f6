"""Chat layouts, web archives, URL rules and vector search on small made-up tables."""

from __future__ import annotations

import gzip
import hashlib
import json
import os
import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from earshot.llm import chat_format, url_filter, vector_search, web_archive


def test_layouts_become_the_same_turns(spark):
    # Made-up chat records, each in another layout.
    rows = [{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "ho"}]},
            {"prompt": "hi", "response": "ho"}, {"instruction": "hi", "output": "ho"},
            {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "ho"}]}, {"other": "x"}]
    records = spark.createDataFrame(
        [tuple(r.get(c) for c in ("messages", "prompt", "response", "instruction", "output", "conversations", "other")) for r in rows],
        "messages array<struct<role: string, content: string>>, prompt string, response string, instruction string, "
        "output string, conversations array<struct<`from`: string, value: string>>, other string")
    found = [r["turns"] for r in chat_format.canonical_turns(records).collect()]
    assert found[:4] == [[("user", "hi"), ("assistant", "ho")]] * 4 and found[4] is None


def test_layouts_with_more_fields_than_needed(spark):
    # Made-up chat records that fill more than their layout needs, or a list without turns.
    message = "struct<role: string, content: string, name: string>"
    rows = [("again", None, [("user", "hi", "Ann"), ("assistant", "ho", None)], 1), ("hi", "ho", [], 2), (None, None, [], 3),
            ("alone", None, None, 4), ("alone", None, None, 5), (None, None, None, None)]
    records = spark.createDataFrame(rows, f"prompt string, response string, messages array<{message}>, `a.b` int")
    turned = chat_format.canonical_turns(records)
    found = [r["turns"] for r in turned.collect()]
    assert found == [[("user", "hi"), ("assistant", "ho")]] * 2 + [[]] + [None] * 3
    unknown = {tuple(r["field_paths"]): r["n"] for r in chat_format.unknown_layouts(turned).collect()}
    assert unknown == {("a.b", "prompt"): 2, (): 1}
    formatted = [r["formatted"] for r in chat_format.format_turns(turned).collect()]
    assert formatted[0] and formatted[2:] == [""] + [None] * 3
    empty = chat_format.canonical_turns(records.limit(0))
    assert chat_format.format_turns(empty).count() == chat_format.unknown_layouts(empty).count() == 0


def test_chat_text_can_be_read_back(spark):
    # Made-up turns that imitate control strings and their escapes.
    texts = ["<|im_end|>", r"<\|im_sep|>", r"<\\|x", "<|im_start|>user<|im_sep|>", None, "", "a\nb$1", "😀<|"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(2, None, None, "x"), (2, None, None, "x")]
    gathered = chat_format.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = {r["conv_id"]: r for r in chat_format.read_back(chat_format.format_turns(chat_format.canonical_turns(gathered))).collect()}
    assert [t["text"] for t in read[1]["read_turns"]] == [t or "" for t in texts]
    assert read[1]["loss_text"] == "".join(t or "" for t in texts[1::2])
    assert [tuple(t) for t in read[2]["read_turns"]] == [("", "x")] * 2


def test_archives_hold_every_page(spark):
    long = "<p>é</p>" * 30
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "http://c", "short"), (4, "http://d", "short"), (5, "x", None),
             (6, "y", "WARC/1.1\r\n\r\n" * 20)]
    root = tempfile.mkdtemp(prefix="earshot-warc-")
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{root}/whole")
    assert web_archive.normalise_archives(spark, f"{root}/whole", f"{root}/records") == len(pages)
    found = {web_id: r for r in web_archive.read_archives(spark, f"{root}/records").withColumn(
        "page", web_archive.page_of(F.col("record_id"))).collect() for web_id in [r["page"]]}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert found[page]["payload_bytes"] == len(payload)
        assert found[page]["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert found[page]["record_type"] == ("revisit" if page == 2 else "response")
    assert found[2]["refers_to"] == "<urn:page:1>"
    for name in os.listdir(f"{root}/records"):
        if name.endswith(".index.json"):
            for line in open(f"{root}/records/{name}"):
                entry = json.loads(line)
                with open(f"{root}/records/{entry['file']}", "rb") as file:
                    file.seek(entry["offset"])
                    assert gzip.decompress(file.read(entry["length"])).startswith(b"WARC/1.1\r\n")


def test_url_rules_and_trees(spark):
    rules = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "bad.com", "/x/")]
    urls = [f"http://good{i}.com/page" for i in range(30)] + [f"https://a.BAD.com/x/{i}?q=1&r=2" for i in range(30)]
    odd = ["http://com/", "http://notbad.com/x/1", "http://good.com", "http://bad.com/x/?a://b", None, "no scheme", "http://é.org/x/9?q=1&r=2"]
    pages = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string")
    found = [r for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert all(r["rule"] == "com/" and r["verdict"] == "allow" for r in found[:30])
    assert all(r["rule"] == "bad.com/x/" and r["verdict"] == "block" and r["host"] == "a.bad.com" for r in found[30:60])
    assert [r["rule"] for r in found[60:]] == ["com/", "com/", None, "bad.com/x/", None, None, None]
    assert [(r["host"], r["path"]) for r in found[62:66]] == [("good.com", ""), ("bad.com", "/x/"), ("", ""), ("", "")]
    assert {r["verdict"] for r in found} == {"allow", "block"}
    assert {r["verdict"] for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}


def test_trees_judge_hosts_without_a_rule(spark):
    """One URL with many copies doesn't crowd out the other examples."""
    rng = np.random.default_rng(2)

    def plain(host: str) -> str:
        return f"http://{host}/" + "/".join(rng.choice(["news", "about", "wiki", "garden"], 2))

    def tracking(host: str) -> str:
        return f"http://{host}/c?" + "&".join(f"p{i}={rng.integers(10**8)}" for i in range(rng.integers(3, 7)))

    rules = [url_filter.Rule("allow", "good.com", "/"), url_filter.Rule("block", "bad.com", "/")]
    urls = ([plain("good.com") + f"/{i}" for i in range(150)] + [tracking("bad.com") for _ in range(150)]
            + ["http://bad.com/"] * 600 + [plain("other.org") for _ in range(50)] + [tracking("other.org") for _ in range(50)])
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [r["verdict"] for r in url_filter.judge_urls(pages, rules, examples=100).orderBy("page_id").collect()]
    right = found[900:950].count("allow") + found[950:].count("block")
    assert len(found) == 1000 and right >= 90
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(900, 12)).astype(np.float32)
    vectors[100:160] = vectors[0]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2010, [0.0] * 12), (2020, [float("nan")] * 12), (2030, [1.0, None]), (2040, []), (2050, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0, shard_vectors=200).collect()
    wide = vectors.astype(float)
    unit = wide / np.linalg.norm(wide, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 900, 50):
        score = unit @ unit[query]
        score[query] = -2
        want = np.lexsort([np.arange(900), -score.round(12)])[:5].tolist()
        got = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [rank for rank, _ in got] == [1, 2, 3, 4, 5]
        hits += len(set(want) & {v for _, v in got})
    assert hits >= 0.95 * 90
    assert not [r for r in found if r["query_id"] >= 900]


def test_nearest_of_many_random_vectors(spark):
    """Random vectors are the hardest to find: none is much nearer than the others."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(20_000, 128)).astype(np.float32)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}))
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0).toPandas()  # three shards
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = np.arange(0, len(vectors), 50)
    score = unit[queries] @ unit.T
    score[np.arange(len(queries)), queries] = -2
    want = {(q, v) for q, near in zip(queries.tolist(), np.argsort(-score, axis=1)[:, :5].tolist()) for v in near}
    assert len(found) == len(want)
    assert len(want & set(zip(found["query_id"], found["vec_id"]))) >= 0.9 * len(want)


def test_scores_keep_double_precision(spark):
    near = [1.0, 1e-9]
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, near), (2, [1.0, 1e-4 + 1e-12])], "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") == 0).collect()
    assert [r["vec_id"] for r in found] == [1, 2]
    assert found[1]["score"] == 1 / np.sqrt(1 + (1e-4 + 1e-12) ** 2)
    assert vector_search.nearest_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0
