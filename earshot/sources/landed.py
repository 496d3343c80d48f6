"""Readers of landed API responses, each with a declared schema.

Landed data may be Parquet or JSON Lines; the format follows the path's suffix
unless given. Declaring the schema avoids a sampling pass over the input and
keeps types stable when a field is absent from a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot import schemas

_JSON_SUFFIXES = (".json", ".jsonl", ".ndjson", ".json.gz", ".jsonl.gz")


def _read(spark: SparkSession, path: str, schema, fmt: str | None) -> DataFrame:
    fmt = fmt or ("json" if path.rstrip("/").endswith(_JSON_SUFFIXES) else "parquet")
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.format(fmt).load(path)


def read_play_responses(spark: SparkSession, path: str, fmt: str | None = None,
                        part: str | None = None) -> DataFrame:
    """Landed "recently played" responses: listener_id, batch_id, fetched_at, items.

    ``part`` names an entry of ``schemas.RESPONSE_PARTS``, to read only the nested
    fields that one kind of table needs.
    """
    return _read(spark, path, schemas.RESPONSE_PARTS[part] if part else schemas.PLAY_RESPONSES, fmt)


def read_artist_profiles(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Landed artist records of the catalogue, with their genres."""
    return _read(spark, path, schemas.ARTIST_PROFILES, fmt)


def read_artist_searches(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Landed name searches with their ranked track hits."""
    return _read(spark, path, schemas.ARTIST_SEARCHES, fmt)


def read_audio_features(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Landed audio-feature records, one per track and landing run."""
    return _read(spark, path, schemas.AUDIO_FEATURES, fmt)


class Landed:
    """The four landed inputs under one folder, read lazily by name.

    ``Landed(spark, folder)`` expects ``play_responses``, ``artist_profiles``,
    ``artist_searches`` and ``audio_features`` as ``<name>.parquet`` (or ``.json``)
    inside ``folder``.
    """

    def __init__(self, spark: SparkSession, folder: str, suffix: str = ".parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}{self.suffix}"

    def play_responses(self, part: str | None = None) -> DataFrame:
        return read_play_responses(self.spark, self.path("play_responses"), part=part)

    def response_parts(self) -> dict[str, DataFrame]:
        """The responses once for each kind of table, with just the fields it needs."""
        return {part: self.play_responses(part) for part in schemas.RESPONSE_PARTS}

    def artist_profiles(self) -> DataFrame:
        return read_artist_profiles(self.spark, self.path("artist_profiles"))

    def artist_searches(self) -> DataFrame:
        return read_artist_searches(self.spark, self.path("artist_searches"))

    def audio_features(self) -> DataFrame:
        return read_audio_features(self.spark, self.path("audio_features"))
