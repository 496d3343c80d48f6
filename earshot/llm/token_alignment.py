"""Which tokens of two tokenizers stand for the same text, and which pairs do so most often.

Each text is encoded twice. Where a token of both ends at the same byte, the text so far is
covered by whole tokens of either, so these places cut both sequences into groups that stand
for the same bytes. To find them, the end offsets of both are compared at the current shift
between the two indices: as long as tokens match one to one, ever longer runs are
compared at once, and only where they don't is the next common end looked for step by step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.llm.arrays import BYTE_CODES, RunHashes, Texts, text_slices
from earshot.llm.packing import REMEMBERED, WordIds
from earshot.llm.tallies import find, most_frequent
from earshot.session import new_workspace

#: Groups with more links than this are first reduced to their different tokens.
LARGE_GROUP = 4096
#: Tokens in a row that must match one to one before longer runs are compared at once.
FEW = 4

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
ALIGNED = (T.StructType().add("n_a", "long").add("n_b", "long").add("n_groups", "long").add("n_links", "long")
           .add("groups_sha256", "string").add("pairs", T.ArrayType(T.LongType())).add("times", T.ArrayType(T.LongType())))


def common_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Up to where the groups of both sequences reach, given the increasing byte offsets at
    which their tokens end. Both must end at the same offset."""
    ends_a: list[int] = []
    ends_b: list[int] = []
    add_a, add_b = ends_a.append, ends_b.append
    i = j = alike = 0
    while i < len(a):
        x, y = a[i], b[j]
        alike = alike + 1 if x == y else 0
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        i += 1
        j += 1
        add_a(i)
        add_b(j)
        if alike == FEW:  # one to one: probe twice as far each time, then half as far
            alike, step, further = 0, FEW, True
            while step and i < len(a):
                if a[i:i + step] == b[j:j + step]:
                    reach = min(step, len(a) - i)
                    ends_a.extend(range(i + 1, i + reach + 1))
                    ends_b.extend(range(j + 1, j + reach + 1))
                    i, j = i + reach, j + reach
                else:
                    further = False
                step = step * 2 if further else step // 2
    return ends_a, ends_b


def _flat(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens back to back, where each starts, and how long it is."""
    sizes = np.array([len(t) for t in tokens], np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes


def _spell(flat: tuple[np.ndarray, np.ndarray, np.ndarray], ids: np.ndarray) -> np.ndarray:
    data, starts, sizes = flat
    size = sizes[ids]
    return data[np.repeat(starts[ids] - (np.cumsum(size) - size), size) + np.arange(size.sum())]


class PieceIds:
    """Ids of texts under a ``sentencepiece`` model. Each different word is encoded once.

    A word takes the spaces before it along. No piece of such a model goes on behind a space
    that follows something else, so words are encoded alike alone and within a text.
    """

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        self.model = model
        pieces = map(model.id_to_piece, range(model.get_piece_size()))
        self.by_word = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int64)

    def _learn(self, words: list[str], hashes: np.ndarray) -> None:
        # The model adds no space to an empty text, but a last space is one all the same.
        made = [ids or [self.model.piece_to_id("▁")] for ids in self.model.encode(words, num_threads=1)]
        size = np.fromiter(map(len, made), np.int64, len(made))
        at = np.searchsorted(self.hashes, hashes)
        first = np.cumsum(size) - size + len(self.ids)
        self.hashes, self.first, self.size = (
            np.insert(old, at, new) for old, new in ((self.hashes, hashes), (self.first, first), (self.size, size)))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(made), np.int64, size.sum())])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts that each begin with a space, which the model adds itself, and
        where each text's ids begin (one entry more)."""
        data = texts.data
        begin = np.zeros(len(data), bool)
        if self.by_word:
            begin[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        begin[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
        starts = np.flatnonzero(begin)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        hashes, one, word = np.unique(RunHashes(BYTE_CODES[data])(starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        new = ~find(self.hashes, hashes)[0]
        if new.any():
            text = data.tobytes()
            self._learn([text[i + 1:j].decode() for i, j in zip(starts[one[new]].tolist(), ends[one[new]].tolist())], hashes[new])
        at = np.searchsorted(self.hashes, hashes)
        first, size = self.first[at][word], self.size[at][word]
        before = np.cumsum(size) - size
        ids = self.ids[np.repeat(first - before, size) + np.arange(size.sum())]
        return ids, np.append(before, len(ids))[np.searchsorted(starts, texts.offsets)]


class Aligner:
    """Aligns texts. ``vocabulary`` is the first tokenizer's JSON file, ``pieces`` the
    second one's model."""

    def __init__(self, vocabulary: str, pieces: bytes):
        self.first = WordIds(vocabulary)
        model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.second, count = PieceIds(model), model.get_piece_size()
        spelled = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(map(model.id_to_piece, range(count)))]
        self.pieces = _flat(spelled)
        # Ids in decimal with what follows them: the next id of the group, or what comes after.
        self.marks = {end: _flat([f"{i}{end}".encode() for i in range(max(count, len(self.first.token_bytes)))])
                      for end in ",|;"}

    def align(self, column: pa.Array) -> Iterator[pa.RecordBatch]:
        """Align a column of texts that each begin with a space; others have no tokens."""
        for texts in text_slices(column):
            yield self._align(texts)

    def _align(self, texts: Texts) -> pa.RecordBatch:
        a, bounds_a = self.first._encode(texts)
        b, bounds_b = self.second.encode(texts)
        usable = self._spelled_alike(texts, b, bounds_b)
        a, bounds_a = _only(a, bounds_a, usable)
        b, bounds_b = _only(b, bounds_b, usable)

        ends_a, ends_b = np.cumsum(self.first.token_bytes[a]), np.cumsum(self.pieces[2][b])
        groups = [common_ends(ends_a[i:j].tolist(), ends_b[k:m].tolist()) for i, j, k, m in
                  zip(bounds_a[:-1], bounds_a[1:], bounds_b[:-1], bounds_b[1:])]
        n_groups = np.array([len(g[0]) for g in groups], np.int64)
        owner = np.repeat(np.arange(len(usable)), n_groups)
        to_a, to_b = (np.fromiter(chain.from_iterable(g[i] for g in groups), np.int64, len(owner)) + bounds[owner]
                      for i, bounds in enumerate((bounds_a, bounds_b)))
        size_a, size_b = np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)
        n_links = np.bincount(owner, size_a * size_b, len(usable)).astype(np.int64)
        pairs, times, bounds = self._links(a, b, to_a - size_a, to_b - size_b, size_a, size_b, owner, len(usable))
        digests = self._digests(a, b, size_a, size_b, np.concatenate([[0], np.cumsum(n_groups)]))
        lists = [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(v)) for v in (pairs, times)]
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, (np.diff(bounds_a), np.diff(bounds_b), n_groups, n_links)), pa.array(digests), *lists],
            ALIGNED.names)

    def _spelled_alike(self, texts: Texts, b: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Whether the second tokenizer's pieces join to each text again. The first one's
        always do, as it has a token for every byte."""
        spelled = _spell(self.pieces, b)
        at = np.concatenate([[0], np.cumsum(self.pieces[2][b])])[bounds]
        alike = (np.diff(at) == np.diff(texts.offsets)) & (np.diff(texts.offsets) > 1)
        if alike.all() and len(spelled) == len(texts.data):
            differs = np.concatenate([[0], np.cumsum(spelled != texts.data)])
            return np.diff(differs[texts.offsets]) == 0
        for i in np.flatnonzero(alike):
            alike[i] = np.array_equal(spelled[at[i]:at[i + 1]], texts.data[texts.offsets[i]:texts.offsets[i + 1]])
        return alike

    @staticmethod
    def _links(a, b, from_a, from_b, size_a, size_b, owner, count):
        """The different id pairs that each text links, with how often it does.

        A pair is one number: the first id, then the second in the lower 20 bits.
        """
        large = size_a * size_b > LARGE_GROUP
        links = np.where(large, 0, size_a * size_b)
        group = np.repeat(np.arange(len(links)), links)
        place = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
        width = size_b[group]
        keys = (a[from_a[group] + place // np.maximum(width, 1)].astype(np.int64) << 20) | b[from_b[group] + place % np.maximum(width, 1)]
        texts, times = owner[group], np.ones(len(group), np.int64)
        for g in np.flatnonzero(large):
            ids_a, n_a = np.unique(a[from_a[g]:from_a[g] + size_a[g]], return_counts=True)
            ids_b, n_b = np.unique(b[from_b[g]:from_b[g] + size_b[g]], return_counts=True)
            made = ((ids_a.astype(np.int64) << 20)[:, None] | ids_b).ravel()
            keys, times = np.concatenate([keys, made]), np.concatenate([times, np.outer(n_a, n_b).ravel()])
            texts = np.concatenate([texts, np.full(len(made), owner[g])])
        order = np.lexsort((keys, texts))
        keys, texts, times = keys[order], texts[order], times[order]
        new = np.flatnonzero((np.diff(keys, prepend=-1) != 0) | (np.diff(texts, prepend=-1) != 0))
        times = np.add.reduceat(times, new) if len(new) else times
        return keys[new], times, np.searchsorted(texts[new], np.arange(count + 1))

    def _digests(self, a, b, size_a, size_b, bounds) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        before = np.cumsum(size_a + size_b) - size_a - size_b
        place_a = np.repeat(before - (np.cumsum(size_a) - size_a), size_a) + np.arange(len(a))
        place_b = np.repeat(before + size_a - (np.cumsum(size_b) - size_b), size_b) + np.arange(len(b))
        ids, ends = np.empty(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int64)
        ids[place_a], ids[place_b] = a, b
        ends[before + size_a - 1], ends[before + size_a + size_b - 1] = 1, 2
        tables = [self.marks[end] for end in ",|;"]
        data = np.concatenate([t[0] for t in tables])
        first = np.cumsum([0] + [len(t[0]) for t in tables])
        starts = np.concatenate([t[1] + f for t, f in zip(tables, first)])
        written = ids + ends * len(tables[0][1])
        sizes = np.concatenate([t[2] for t in tables])
        text = _spell((data, starts, sizes), written)
        at = np.concatenate([[0], np.cumsum(sizes[written])])[np.append(before, len(ids))[bounds]].tolist()
        return [hashlib.sha256(text[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(at[:-1], at[1:])]


def _only(ids: np.ndarray, bounds: np.ndarray, usable: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of usable texts; the others keep none."""
    sizes = np.diff(bounds)
    return ids[np.repeat(usable, sizes)], np.concatenate([[0], np.cumsum(np.where(usable, sizes, 0))])


@lru_cache(maxsize=1)
def _aligner(vocabulary: str, pieces: bytes) -> Aligner:
    return Aligner(vocabulary, pieces)


def align_tokens(docs: DataFrame, tokenizer_path: str, pieces_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Align each text's tokens under two tokenizers and weigh the links by the whole corpus.

    ``tokenizer_path`` is a byte-level BPE vocabulary in the JSON format of ``tokenizers``,
    ``pieces_path`` a ``sentencepiece`` model; both are read on the driver. Special tokens
    in texts are plain text. A link is a pair of tokens of the same group; its count is the
    number of documents (rows) that link its two ids anywhere. Returns for each row its id,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose count is
    the highest of their first id), ``count_sum`` (over links), ``groups_sha256``, and the
    different ``pairs`` (first id shifted by 20 bits, plus the second) with their ``times``.
    Null and empty texts, and those that a tokenizer doesn't keep byte by byte, have no
    tokens: zeros and an empty string. Null and repeated ids do no harm: rows stay apart.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file, open(pieces_path, "rb") as model:
        files = spark.sparkContext.broadcast((file.read(), model.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            row = 0
            for made in aligner.align(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["id"].slice(row, len(made)), *made.columns], ["id", *ALIGNED.names])
                row += len(made)

    path = new_workspace(spark, "aligned-tokens")
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *ALIGNED])
    spaced = F.concat(F.lit(" "), F.nullif(F.col(text_col), F.lit("")))
    (docs.select(F.col(id_col).alias("id"), spaced.alias("text")).mapInArrow(align, schema)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/texts"))
    aligned = spark.read.parquet(f"{path}/texts")

    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
    counts.write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    # A row for each id of the first vocabulary at most.
    highest = counts.groupBy(F.shiftright("pair", 20).alias("first")).agg(F.max("docs").alias("highest"))
    counts = (counts.join(F.broadcast(highest), F.shiftright("pair", 20) == F.col("first"))
              .select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best")))
    return _weigh(aligned, counts, f"{path}/weighed").withColumnRenamed("id", id_col)


def _weigh(aligned: DataFrame, counts: DataFrame, path: str) -> DataFrame:
    """Add ``n_best`` and ``count_sum``: frequent pairs are looked up, the others joined."""
    spark = aligned.sparkSession
    frequent = most_frequent(counts, "docs")
    order = np.argsort(frequent["pair"])
    known = spark.sparkContext.broadcast(tuple(frequent[c][order] for c in ("pair", "docs", "best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs, best = known.value
        for batch in batches:
            bounds = np.asarray(batch["pairs"].offsets).astype(np.int64)
            low, high = bounds[0], bounds[-1]
            pairs, times = (np.asarray(batch[c].values)[low:high] for c in ("pairs", "times"))
            owner = np.repeat(np.arange(len(batch)), np.diff(bounds))
            found, at = find(keys, pairs)
            at, mine, n = at[found], owner[found], times[found]
            sums = [np.bincount(mine, n * value, len(batch)).astype(np.int64)
                    for value in ((best[at], docs[at]) if len(keys) else (n, n))]
            rest = np.concatenate([[0], np.cumsum(~found)])[bounds - low].astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(rest), pa.array(v[~found])) for v in (pairs, times)]
            yield pa.RecordBatch.from_arrays([batch["row"], *map(pa.array, sums), *lists],
                                             ["row", "n_best", "count_sum", "pairs", "times"])

    schema = (T.StructType().add("row", "long").add("n_best", "long").add("count_sum", "long")
              .add("pairs", T.ArrayType(T.LongType())).add("times", T.ArrayType(T.LongType())))
    aligned.select("row", "pairs", "times").mapInArrow(look_up, schema).write.parquet(path)
    looked = spark.read.parquet(path)
    rare = (looked.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select("row", "link.pairs", "link.times").join(counts, F.col("pairs") == F.col("pair"))
            .select("row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"),
                    (F.col("times") * F.col("docs")).alias("count_sum")))
    sums = (looked.select("row", "n_best", "count_sum").union(rare).groupBy("row")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return aligned.join(sums, "row").select("id", *COUNTS, "n_best", "count_sum", "groups_sha256", "pairs", "times")
