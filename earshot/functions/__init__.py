"""Column expressions: play times and keys, lookups in nested values, labels."""

from earshot.functions.playtime import (
    LISTENING_ZONE, is_valid_played_at, local_epoch_seconds, local_time, play_identifier,
    played_utc, utc_wall_clock)
from earshot.functions.values import (
    as_date, decade_label, first_field, join_genres, ms_to_hours, release_year,
    report_period, web_url)

__all__ = [
    "LISTENING_ZONE", "as_date", "decade_label", "first_field", "is_valid_played_at",
    "join_genres", "local_epoch_seconds", "local_time", "ms_to_hours", "play_identifier",
    "played_utc", "release_year", "report_period", "utc_wall_clock", "web_url",
]
