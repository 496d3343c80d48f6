"""The star schema built lazily from landed inputs, shared by every plan.

Each property is a lazy DataFrame; nothing runs until an action. Properties are
cached on the object, so plans composed from one model share their lineage.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators import dimensions as dims
from earshot.operators import metrics
from earshot.operators.flatten import untimed_items, valid_items


class ListeningModel:
    """Song, album, artist, feature and fact derived from landed responses.

    ``profiles`` and ``features`` are only needed by the tables that use them.
    ``parts`` may hold the same responses read with fewer nested fields, one entry for
    each of ``schemas.RESPONSE_PARTS``; each table then reads only what it needs.
    """

    def __init__(self, responses: DataFrame, profiles: DataFrame | None = None,
                 features: DataFrame | None = None, searches: DataFrame | None = None,
                 inserted_at: dt.datetime | None = None, items: DataFrame | None = None,
                 parts: dict[str, DataFrame] | None = None):
        self.responses = responses
        self.parts = parts or {}
        if items is not None:
            self.__dict__["items"] = items
        self.profiles = profiles
        self.features = features
        self.searches = searches
        self.inserted_at = inserted_at

    @cached_property
    def items(self) -> DataFrame:
        return valid_items(self.responses)

    def items_for(self, part: str, timed: bool = True) -> DataFrame:
        """Valid items with at least the nested fields of ``part``, and their times if ``timed``."""
        if "items" in self.__dict__ or part not in self.parts:
            return self.items
        return (valid_items if timed else untimed_items)(self.parts[part])

    @cached_property
    def plays(self) -> DataFrame:
        return dims.kept_plays(self.items_for("plays"))

    @cached_property
    def song(self) -> DataFrame:
        return dims.build_song(self.plays, self.inserted_at)

    @cached_property
    def album(self) -> DataFrame:
        return dims.build_album(self.items_for("albums", timed=False))

    @cached_property
    def artist(self) -> DataFrame:
        return dims.build_artist(self.items_for("credits", timed=False),
                                 self._need(self.profiles, "artist profiles"))

    @cached_property
    def feature(self) -> DataFrame:
        return dims.build_feature(self.items_for("times", timed=False),
                                  self._need(self.features, "audio features"))

    @cached_property
    def fact(self) -> DataFrame:
        return dims.build_fact(self.plays, self.feature, self.artist)

    @cached_property
    def plays_with_artist(self) -> DataFrame:
        return metrics.name_artists(self.plays, self.artist)

    @cached_property
    def track_decades(self) -> DataFrame:
        return metrics.date_albums(self.plays, self.album)

    def where(self, runs: Column) -> "ListeningModel":
        """The model of only some landing runs, by a condition on ``batch_id``."""
        features = self.features.where(runs) if self.features is not None else None
        return ListeningModel(self.responses.where(runs), self.profiles, features, self.searches, self.inserted_at,
                              parts={name: part.where(runs) for name, part in self.parts.items()})

    def restricted(self, start: dt.datetime | dt.date, end: dt.datetime | None = None
                   ) -> "ListeningModel":
        """A model whose plays are cut to local times from ``start`` to ``end``.

        Every item of one play key shares its local second, so keeping the items
        whose second lies in the range keeps whole keys and the same first item
        per key: the plays in the range are exactly those of the full model.
        Items outside the range never reach the key shuffle, so a weekly metric
        costs one week of data, not the whole history. Albums and artists (first
        versions over all items) still come from the full model.
        """
        start_ts = F.lit(start).cast("timestamp_ntz")
        cond = F.col("local_time") >= start_ts
        if end is not None:
            cond = cond & (F.col("local_seconds")
                           <= F.unix_timestamp(F.lit(end).cast("timestamp_ntz")))
        child = ListeningModel(self.responses, self.profiles, self.features, self.searches,
                               self.inserted_at, items=self.items_for("plays").where(cond))
        child.__dict__["album"] = self.album
        if self.profiles is not None:
            child.__dict__["artist"] = self.artist
        return child

    def table(self, name: str) -> DataFrame:
        """A warehouse table by name: song, album, artist, feature or fact."""
        return getattr(self, name)

    def table_with_landing_run(self, name: str) -> DataFrame:
        """A warehouse table plus ``batch_id``: the run its first occurrence landed in."""
        keep = ("batch_id",)
        if name == "song":
            return dims.build_song(self.plays, self.inserted_at, keep)
        if name == "album":
            return dims.build_album(self.items_for("albums", timed=False), keep)
        if name == "artist":
            return dims.build_artist(self.items_for("credits", timed=False),
                                     self._need(self.profiles, "artist profiles"), keep)
        if name == "feature":
            return dims.build_feature(self.items_for("times", timed=False),
                                      self._need(self.features, "audio features"), keep)
        if name == "fact":
            return dims.build_fact(self.plays, self.feature, self.artist, keep)
        raise ValueError(f"unknown table {name!r}")

    @staticmethod
    def _need(df: DataFrame | None, what: str) -> DataFrame:
        if df is None:
            raise ValueError(f"this table needs the landed {what}")
        return df
