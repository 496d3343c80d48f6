"""Play time and play key expressions.

A play is landed as ISO-8601 UTC text (``2024-01-14T03:00:00.500Z``). The warehouse
stores it as US Central wall-clock time with millisecond precision, and keys each
play by the track id followed by the whole seconds from 1970-01-01 to that
wall-clock time. Those seconds are not true epoch seconds: two plays an hour apart
across the autumn clock change share them, as do two plays within one second.

Every expression here is independent of ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LISTENING_ZONE = "America/Chicago"

# Accepted shape of a landed play time: UTC with a Z suffix, optional fraction.
_INSTANT_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"
_MILLIS_TEXT_LENGTH = len("2024-01-14T03:00:00.500Z")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _to_millis_text(text: Column) -> Column:
    """Cut any fraction beyond milliseconds (rounding down), keeping the Z."""
    return F.when(F.length(text) > _MILLIS_TEXT_LENGTH,
                  F.regexp_replace(text, r"(\.\d{3})\d+Z$", "$1Z")).otherwise(text)


def played_utc(text) -> Column:
    """The play instant (timestamp), or null when the text is not a UTC instant.

    Spark's own ISO-8601 cast does the parsing; the explicit Z makes the result
    independent of the session time zone.
    """
    t = _col(text)
    return F.when(t.rlike(_INSTANT_SHAPE), _to_millis_text(t).try_cast("timestamp"))


def utc_wall_clock(text) -> Column:
    """The instant as a zone-less UTC wall-clock timestamp, to the millisecond."""
    t = _col(text)
    # Without a zone, the cast passes over the Z that shorter texts keep.
    return F.when(t.rlike(_INSTANT_SHAPE),
                  F.substring(t, 1, _MILLIS_TEXT_LENGTH - 1).try_cast("timestamp_ntz"))


def is_valid_played_at(text) -> Column:
    """True when the text is an ISO-8601 UTC instant that names a real time."""
    return F.coalesce(utc_wall_clock(text).isNotNull(), F.lit(False))


def local_time(text, zone: str = LISTENING_ZONE) -> Column:
    """Wall-clock time in ``zone`` (daylight saving applied), without a zone.

    The shifted instant is counted from 1970 instead of using ``convert_timezone``, which
    looks both zones up by name for every row.
    """
    shifted = F.from_utc_timestamp(played_utc(text), F.lit(zone))
    return F.timestamp_add("MICROSECOND", F.unix_micros(shifted), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def local_epoch_seconds(local) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-less wall-clock time."""
    return F.unix_timestamp(_col(local))


def play_identifier(track_id, seconds) -> Column:
    """Track id immediately followed by the seconds in decimal; null if either is."""
    return F.concat(_col(track_id), _col(seconds).cast("string"))
