"""Insert-if-absent: the rows of a later load that earlier loads did not store.

Stored rows are never updated; a key already stored keeps its first version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from earshot.operators.relational import new_rows

PLAY_KEY = ("listener_id", "unique_identifier")
LINK_KEYS = ("listener_id", "unique_identifier", "album_id", "artist_id", "feature_id")


def new_table_rows(incoming: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is not stored (``left_anti`` on ``keys``)."""
    return new_rows(incoming, stored, keys)


def new_fact_rows(incoming: DataFrame, stored: DataFrame, match: str = "play") -> DataFrame:
    """Incoming facts not yet stored.

    ``match="play"`` (the default) compares the play key, so a fact with a null
    link is inserted once. ``match="all_keys"`` compares the play key and all
    three links with plain equality, where a null never matches: every incoming
    fact with a null link is inserted again on each load, as the original
    warehouse load did.
    """
    if match == "play":
        return new_rows(incoming, stored, PLAY_KEY)
    if match == "all_keys":
        return new_rows(incoming, stored, LINK_KEYS)
    raise ValueError(f"match must be 'play' or 'all_keys', not {match!r}")
