"""Landed inputs read with declared schemas, as Parquet or JSON Lines."""

from __future__ import annotations

import os
import tempfile

from earshot import schemas
from earshot.plans.model import ListeningModel
from earshot.sources import landed

from . import golden
from .compare import assert_same_rows, spark_rows
from .conftest import data_root


def test_json_lines_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="earshot-json-")
    responses = golden.golden_responses(spark)
    responses.write.json(f"{folder}/play_responses.json")
    back = landed.read_play_responses(spark, f"{folder}/play_responses.json")
    assert back.schema == schemas.PLAY_RESPONSES
    assert_same_rows(spark_rows(back), spark_rows(responses))
    assert ListeningModel(back).song.count() == 6


def test_json_with_missing_fields_reads_nulls(spark):
    folder = tempfile.mkdtemp(prefix="earshot-json-")
    path = f"{folder}/responses.jsonl"
    with open(path, "w") as out:
        # A made-up response whose track lacks album and popularity.
        out.write('{"listener_id": 5, "batch_id": 20240101, "fetched_at": '
                  '"2024-01-01T10:00:00Z", "items": [{"played_at": "2024-01-01T09:00:00Z", '
                  '"track": {"id": "tz", "name": "Loose", "duration_ms": 1000}}]}\n')
    df = landed.read_play_responses(spark, path)
    row = ListeningModel(df).song.first()
    assert row.track_id == "tz" and row.track_popularity is None


def test_parquet_tables_read_with_declared_schemas(spark):
    src = landed.Landed(spark, os.path.join(data_root(), "sf0.01"))
    assert src.play_responses().schema == schemas.PLAY_RESPONSES
    assert src.artist_profiles().schema == schemas.ARTIST_PROFILES
    assert src.artist_searches().schema == schemas.ARTIST_SEARCHES
    assert src.audio_features().schema == schemas.AUDIO_FEATURES
    assert src.play_responses().count() > 0
