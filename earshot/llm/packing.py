"""Tokenizing documents and packing them into fixed-length training sequences.

Documents are cut into pieces of at most one sequence. Packing looks only at how many
pieces have each length: lengths are placed from the longest to the shortest, each into
the packs with most room, and what is kept is how often each pattern of lengths occurs.
Pieces then find their place by their rank among those of equal length.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.llm.arrays import BYTE_CODES, RunHashes, Texts, text_slices
from earshot.session import new_workspace

#: How byte-level BPE vocabularies of this family split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words whose ids a Python worker remembers.
REMEMBERED = 2_000_000


def _byte_of_letter() -> dict[str, int]:
    """Such vocabularies write visible Latin-1 characters as themselves and the other
    bytes, in order, as the characters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(other)}


class WordIds:
    """Token ids of texts, from a tokenizer's JSON file. Each different word is encoded once.

    Where a text holds one of the file's added tokens, such as ``<|endoftext|>``, that
    token's id stands, and the text before and after it is encoded apart.
    """

    def __init__(self, tokenizer_json: str):
        file = json.loads(tokenizer_json)
        model = file["model"]
        letters, vocab = _byte_of_letter(), model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merged = [vocab[a + b] for a, b in merges]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids do not follow the order of its merges")
        tokens = {*merged, *(vocab[c] for c in letters)}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if i in tokens}
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.token_bytes[i] = len(token)
        added = file.get("added_tokens") or []
        if any(token.get(option) for token in added for option in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on the text around them are not supported")
        self.added = {token["content"].encode(): token["id"] for token in added}
        # Of those that begin at one place, the longest counts.
        longest_first = sorted(self.added, key=len, reverse=True)
        self.find_added = re.compile(b"|".join(map(re.escape, longest_first))) if added else None
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0

    @staticmethod
    def _cuts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Where words begin that are split off in any case, and which begin with a space:
        before single spaces and around single line feeds between visible characters."""
        data = texts.data
        # Characters whose first byte is one of these may be white space.
        doubtful = (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
        doubtful[1:] |= doubtful[:-1].copy()
        doubtful[1:] |= doubtful[:-1].copy()
        visible = (data > 0x20) & ~doubtful
        alone = np.zeros(len(data), bool)
        alone[1:-1] = visible[:-2] & visible[2:]
        edges = texts.offsets[1:-1]
        alone[edges[edges < len(data)]] = False
        alone[edges[edges > 0] - 1] = False
        space, line = alone & (data == 0x20), alone & (data == 0x0A)
        begin = space | line
        begin[1:] |= line[:-1]
        begin[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
        starts = np.flatnonzero(begin)
        return starts, space[starts]

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               spaced: np.ndarray) -> None:
        """Remember new words. Those between single spaces are encoded as one long text."""
        def joined(which: np.ndarray) -> np.ndarray:
            return np.frombuffer(self.encoding.encode_to_numpy(b"".join(
                data[a:b].tobytes() for a, b in zip(starts[which], ends[which])).decode(errors="replace")), np.uint32)
        together, alone = np.flatnonzero(spaced), np.flatnonzero(~spaced)
        ids = joined(together)
        size = np.zeros(len(hashes), np.int64)
        ends_at = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum((ends - starts)[together])) + 1
        size[together] = np.diff(np.concatenate([[0], ends_at])) if len(together) else 0
        parts = [joined(np.array([i])) for i in alone]
        size[alone] = [len(p) for p in parts]
        order = np.concatenate([together, alone])
        ids = np.concatenate([ids, *parts]).astype(np.int32)
        first = np.empty(len(hashes), np.int64)
        first[order] = np.cumsum(size[order]) - size[order] + self.used
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.first, self.size = (
            np.insert(self.hashes, at, hashes), np.insert(self.first, at, first), np.insert(self.size, at, size))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's ids begin (one entry more)."""
        data = texts.data.tobytes()
        if not self.find_added or not self.find_added.search(data):
            return self._encode(texts)
        found = [match for low, high in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())
                 for match in self.find_added.finditer(data, low, high)]
        # Added tokens and what lies between them are encoded as texts of their own.
        starts = np.array([match.start() for match in found], np.int64)
        edges = np.sort(np.concatenate([texts.offsets, starts, np.array([match.end() for match in found], np.int64)]))
        ids, bounds = self._encode(Texts(texts.first, texts.data, edges))
        part = np.searchsorted(edges, starts, side="right") - 1
        keep = np.ones(len(ids), bool)
        for match, low, high in zip(found, bounds[part].tolist(), bounds[part + 1].tolist()):
            ids[low] = self.added[match.group()]
            keep[low + 1:high] = False
        kept = np.concatenate([[0], np.cumsum(keep)])
        return ids[keep], kept[bounds[np.searchsorted(edges, texts.offsets)]]

    def _encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        if len(self.hashes) > REMEMBERED:
            self._forget()
        starts, spaced = self._cuts(texts)
        # The text's end must be visible too for a word to stand among others.
        ends = np.append(starts[1:], len(texts.data))
        last = np.searchsorted(starts, texts.offsets[1:][np.diff(texts.offsets) > 0]) - 1
        spaced[last] = False
        hashes = RunHashes(BYTE_CODES[texts.data])(starts, ends)
        distinct, one, word = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        if new.any():
            take = one[new]
            self._learn(texts.data, distinct[new], starts[take], ends[take], spaced[take])
            at = np.searchsorted(self.hashes, distinct)
        first, size = self.first[at][word], self.size[at][word]
        before = np.cumsum(size) - size
        ids = self.ids[np.repeat(first - before, size) + np.arange(size.sum())]
        return ids, np.append(before, len(ids))[np.searchsorted(starts, texts.offsets)]


@lru_cache(maxsize=2)
def _word_ids(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


def _pieces(vocabulary, length: int, end_id: int, with_ids: bool):
    def cut(texts: Texts, word_ids: WordIds, row: pa.Array) -> pa.RecordBatch:
        ids, bounds = word_ids.encode(texts)
        n = np.diff(bounds) + 1
        every = np.full(len(ids) + len(n), end_id, "<u4")
        every[np.arange(len(ids)) + np.repeat(np.arange(len(n)), n - 1)] = ids
        begin = np.cumsum(n) - n
        count = -(-n // length)
        text = np.repeat(np.arange(len(n)), count)
        start = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * length
        size = np.minimum(n[text] - start, length)
        low = begin[text] + start
        crc = [zlib.crc32(every[a:a + k]) for a, k in zip(low.tolist(), size.tolist())]
        columns = [row.take(pa.array(text)), pa.array(start), pa.array(size), pa.array(crc, pa.int64()), pa.array(n[text])]
        if with_ids:
            columns.append(pa.ListArray.from_arrays(
                pa.array(np.append(np.cumsum(size) - size, size.sum()).astype(np.int32)), pa.array(every.astype(np.int32))))
        return pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = _word_ids(vocabulary.value)
        for batch in batches:
            for texts in text_slices(batch["text"]):
                yield cut(texts, word_ids, batch["id"].slice(texts.first, len(texts)))
    return run


def pack_lengths(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths that fit into ``capacity``, each with the number of its packs.

    From the longest length to the shortest, each goes to the shortest packs so far; only
    when it fits nowhere do new packs begin, as few as hold what is left of it.
    """
    by_room: dict[int, list[tuple[list[int], int]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max(by_room, default=0)
            if room < length:
                begun = -(-left // (capacity // length))
                by_room.setdefault(capacity - length, []).append(([length], begun))
                left -= begun
                continue
            pattern, packs = by_room[room].pop()
            used = min(packs, left)
            if packs > used:
                by_room[room].append((pattern, packs - used))
            if not by_room[room]:
                del by_room[room]
            by_room.setdefault(room - length, []).append(([*pattern, length], used))
            left -= used
    return [entry for room in sorted(by_room) for entry in by_room[room]]


def _places(histogram: dict[int, int], capacity: int):
    """A function from (length, rank among that length) to sequence and offset."""
    used: dict[int, int] = dict.fromkeys(histogram, 0)
    slots, sequence = [], 0
    for pattern, packs in pack_lengths(histogram, capacity):
        offset = 0
        for length in pattern:
            slots.append((length, used[length], sequence, offset))
            used[length] += packs
            offset += length
        sequence += packs
    lengths, ranks, sequences, offsets = np.array(sorted(slots), np.int64).reshape(-1, 4).T
    keys = (lengths << 48) + ranks

    def run(length: pa.Array, rank: pa.Array) -> pa.Array:
        rank = np.asarray(rank)
        slot = np.searchsorted(keys, (np.asarray(length).astype(np.int64) << 48) + rank, side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(sequences[slot] + rank - ranks[slot]), pa.array(offsets[slot])], ["sequence_id", "offset"])
    return run


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = 1024, end_id: int = 0, with_ids: bool = False, group_rows: int = 100_000) -> DataFrame:
    """Tokenize texts, end each with ``end_id`` and pack them into sequences.

    ``tokenizer_path`` is a byte-level BPE vocabulary in the JSON format of ``tokenizers``,
    read on the driver; its added tokens keep their ids where texts hold them. Returns a row
    for each piece: the document's id, ``start`` (its ids before the piece), ``length``,
    ``ids_crc32`` (of little-endian 32-bit ids), ``doc_tokens``, ``sequence_id`` and
    ``offset`` there, and with ``with_ids`` the ``ids``. Null and empty texts consist of
    ``end_id`` alone. Repeated rows are packed each.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType
    schema = (T.StructType().add("id", id_type).add("start", "long").add("length", "long")
              .add("ids_crc32", "long").add("doc_tokens", "long"))
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))
    path = new_workspace(spark, "pieces")
    docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _pieces(vocabulary, capacity, end_id, with_ids), schema).write.parquet(path)
    pieces = spark.read.schema(schema).parquet(path)

    # Ranks are counted within groups that one task can sort; the sizes of the groups before
    # give the rest. A piece's row in its file tells apart documents that share an id or have none.
    groups = pieces.count() // group_rows + 1
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("id", "start", "_metadata.row_index"), F.lit(groups)))
    so_far = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = grouped.groupBy("length", "group").count().select(
        "length", "group", F.coalesce(F.sum("count").over(so_far), F.lit(0)).alias("before"))
    histogram = {length: n for length, n in pieces.groupBy("length").count().collect()}
    within = Window.partitionBy("length", "group").orderBy("id", "start", "ids_crc32")
    ranked = (grouped.withColumn("rank", F.row_number().over(within) - 1)
              .join(before, ["length", "group"])
              .withColumn("rank", F.col("rank") + F.col("before")))
    place = F.arrow_udf(_places(histogram, capacity),
                        T.StructType().add("sequence_id", "long").add("offset", "long"))
    return (ranked.withColumn("place", place("length", "rank"))
            .select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
                    "place.sequence_id", "place.offset", *["ids"] * with_ids))
