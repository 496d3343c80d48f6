"""Moods of tracks: what every grouping must keep, on stored and made-up measures."""

from __future__ import annotations

import numpy as np
import pytest

from earshot.jobs import landed_model
from earshot.operators.moods import track_moods
from earshot.schemas import DECIMAL_MEASURES, FEATURE_TABLE


def check_moods(feature, k):
    rows = feature.select("feature_id", *DECIMAL_MEASURES).collect()
    found = {r["feature_id"]: r["mood"] for r in track_moods(feature, k).collect()}
    assert len(found) == len(rows)
    assert all((found[r[0]] is None) == (None in r[1:]) for r in rows)
    whole = [r for r in rows if None not in r[1:]]
    measures = np.array([[float(x) for x in r[1:]] for r in whole]).reshape(-1, len(DECIMAL_MEASURES))
    mood = np.array([found[r[0]] for r in whole])
    differing = len({tuple(m) for m in measures.tolist()})
    assert set(mood) == set(range(min(k, differing)))
    assert len({(*m, i) for m, i in zip(measures.tolist(), mood.tolist())}) == differing
    if differing:
        varies = measures.min(axis=0) < measures.max(axis=0)
        scaled = (measures - measures.mean(axis=0))[:, varies] / measures.std(axis=0)[varies]
        centres = np.array([scaled[mood == i].mean(axis=0) for i in range(mood.max() + 1)])
        distance = np.linalg.norm(scaled[:, None] - centres, axis=2)
        own = distance[np.arange(len(mood)), mood]
        assert (own <= distance.min(axis=1) + 1e-9).mean() >= 0.99


def made_up(spark, tracks):
    """``tracks``: a value for all measures but loudness, which is constant."""
    rows = [tuple(f"t{i}" if f.name == "feature_id" else 1 if f.name in ("key", "mode")
                  else -5.0 if f.name == "loudness" else value for f in FEATURE_TABLE) for i, value in enumerate(tracks)]
    kinds = ", ".join(f"{f.name} {'string' if f.name == 'feature_id' else 'int' if f.name in ('key', 'mode') else 'double'}"
                      for f in FEATURE_TABLE)
    return spark.createDataFrame(rows, kinds)


def test_moods_of_stored_features(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        check_moods(landed_model(spark, folder).feature, 8)


@pytest.mark.parametrize("tracks", [
    [], [None], [0.5, 0.5, None], [0.1, 0.2, 0.2, 0.9], [0.1] * 50 + [0.2, 0.3, 0.4, 0.5], [i / 7 for i in range(7)]])
def test_moods_of_few_or_equal_tracks(spark, tracks):
    check_moods(made_up(spark, tracks), 4)
