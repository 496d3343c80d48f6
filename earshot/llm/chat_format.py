"""Turning chat data of different layouts into marked-up training text.

A layout is told by its fingerprint: the hash of the nested field paths that it needs and
a record fills. Each known fingerprint selects a declarative mapping to canonical turns;
records of unknown layouts are counted by what they fill. Turns are
then written between control strings; where a text contains such a string it is escaped,
so that the original turns can be read back from the output. Everything is built from
Spark's own functions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURNS = "array<struct<role: string, text: string>>"


def _turn(role: Column | str, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(F.coalesce(role.cast("string"), F.lit("")).alias("role"),
                    F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _messages(field: str, role: str, text: str) -> Callable[[], Column]:
    return lambda: F.transform(F.col(field), lambda m: _turn(m[role], m[text]))


def _instruction() -> Column:
    return F.array(_turn("user", F.concat_ws("\n\n", "instruction", "input")), _turn("assistant", F.col("output")))


#: Field paths to the turns they hold; where several layouts fit a record, the first is taken.
LAYOUTS: dict[tuple[str, ...], Callable[[], Column]] = {
    ("messages[].content", "messages[].role"): _messages("messages", "role", "content"),
    ("conversations[].from", "conversations[].value"): _messages("conversations", "from", "value"),
    ("prompt", "response"): lambda: F.array(_turn("user", F.col("prompt")), _turn("assistant", F.col("response"))),
    ("completion", "prompt"): lambda: F.array(_turn("user", F.col("prompt")), _turn("assistant", F.col("completion"))),
    ("input", "instruction", "output"): _instruction,
    ("instruction", "output"): lambda: F.array(_turn("user", F.col("instruction")), _turn("assistant", F.col("output"))),
}
#: Role names that mean the same.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """The paths of all leaves: ``a.b`` for nested fields, ``a[]`` for array elements."""
    if isinstance(kind, T.StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    return [path]


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _filled(schema: T.StructType, among: Iterable[str] | None = None) -> Column:
    """The sorted field paths, a line each, of the columns that hold a value or a list that
    is not empty; only those ``among`` some, if given."""
    found = []
    for field in schema:
        paths = [p for p in field_paths(field.dataType, field.name) if among is None or p in among]
        value = F.col("`" + field.name.replace("`", "``") + "`")
        there = value.isNotNull() & (F.size(value) > 0 if isinstance(field.dataType, T.ArrayType) else F.lit(True))
        if paths:
            found.append(F.when(there, F.array(*map(F.lit, paths))).otherwise(F.array().cast("array<string>")))
    return F.array_join(F.array_sort(F.concat(*found)), "\n") if found else F.lit("")


def canonical_turns(records: DataFrame, output: str = "turns") -> DataFrame:
    """Add each record's turns, an array of ``role`` and ``text``, as ``output``.

    One table may mix layouts, and records may fill more fields than their layout needs. A
    record whose lists of turns are all empty has no turns. Unknown layouts get null;
    ``unknown_layouts`` counts them. Null roles and texts become empty; roles of ``ROLES``
    get their usual name.
    """
    available = {p for f in records.schema for p in field_paths(f.dataType, f.name)}
    known = {paths: mapping for paths, mapping in LAYOUTS.items() if available.issuperset(paths)}
    lists = {path.split("[]")[0] for paths in known for path in paths if "[]" in path}
    turns = F.lit(None).cast(TURNS)
    for name in lists:
        turns = F.when(F.size(name) == 0, F.array().cast(TURNS)).otherwise(turns)
    for paths, mapping in reversed(known.items()):
        turns = F.when(F.sha2(_filled(records.schema, paths), 256) == fingerprint(paths), mapping()).otherwise(turns)
    usual = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return records.withColumn(output, F.transform(turns, lambda t: F.struct(
        F.coalesce(usual[t["role"]], t["role"]).alias("role"), t["text"].alias("text"))))


def unknown_layouts(records: DataFrame, turns_col: str = "turns") -> DataFrame:
    """What records without turns fill, and how many do: ``fingerprint, field_paths, n``.

    ``records`` is what ``canonical_turns`` returned. A new layout can be mapped from the
    paths that stand here.
    """
    fields = T.StructType([f for f in records.schema if f.name != turns_col])
    return (records.filter(F.col(turns_col).isNull()).select(_filled(fields).alias("paths"))
            .groupBy("paths").agg(F.count("*").alias("n"))
            .select(F.sha2("paths", 256).alias("fingerprint"),
                    F.filter(F.split("paths", "\n"), lambda p: p != "").alias("field_paths"), "n"))


def gather_turns(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One record with ``messages`` for each conversation that is stored as a row per turn.

    Rows are taken by turn, ties by role and text; repeated rows stay. A conversation
    becomes one training example, so its rows come together in one task.
    """
    entry = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("content"))
    return rows.groupBy(id_col).agg(F.transform(
        F.array_sort(F.collect_list(entry)),
        lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"))).alias("messages"))


def escape(text: Column) -> Column:
    """Add a backslash between ``<`` and ``|``, also where some stand there already, so that
    no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_turns(records: DataFrame, turns_col: str = "turns") -> DataFrame:
    """Add ``formatted``, the marked-up text, and ``loss_mask``: for each turn its ``length``
    in ``formatted`` and where in it the text to learn starts (``loss_start``, from 1) and
    how long it is (``loss_length``; 0 for all but assistants). Null turns, as of unknown
    layouts, give null for both."""
    def parts(t: Column) -> tuple[Column, Column]:
        return F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE)), escape(t["text"])

    def write(t: Column) -> Column:
        head, text = parts(t)
        return F.concat(head, text, F.lit(END))

    def mask(t: Column) -> Column:
        head, text = parts(t)
        return F.struct(F.length(write(t)).alias("length"), (F.length(head) + 1).alias("loss_start"),
                        F.when(t["role"] == "assistant", F.length(text)).otherwise(0).alias("loss_length"))

    turns = F.col(turns_col)
    return records.withColumns({"formatted": F.array_join(F.transform(turns, write), ""),
                                "loss_mask": F.transform(turns, mask)})


def read_back(formatted: DataFrame) -> DataFrame:
    """Add what ``formatted`` and ``loss_mask`` say: ``read_turns`` and ``loss_text``, all
    text to learn in order."""
    pieces = F.filter(F.split("formatted", r"<\|im_end\|>"), lambda p: p != "")
    pattern = r"(?s)^<\|im_start\|>(.*?)<\|im_sep\|>(.*)$"
    pieced = formatted.withColumn("pieces", pieces)
    return pieced.withColumns({
        "read_turns": F.transform("pieces", lambda p: F.struct(
            unescape(F.regexp_extract(p, pattern, 1)).alias("role"),
            unescape(F.regexp_extract(p, pattern, 2)).alias("text"))),
        "loss_text": F.array_join(F.zip_with("pieces", "loss_mask", lambda p, m: unescape(
            F.substr(p, m["loss_start"], m["loss_length"]))), "")}).drop("pieces")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations stored as a row per turn, and return digests of what can be read
    back: ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``."""
    read = read_back(format_turns(canonical_turns(gather_turns(conversations))))
    lines = F.transform("read_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("read_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
