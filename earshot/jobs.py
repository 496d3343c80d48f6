"""Ready-to-run jobs over a folder of landed tables.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds ``play_responses``,
``artist_profiles``, ``artist_searches`` and ``audio_features`` as Parquet, and
returns a DataFrame. Parameters that a scheduler would pass (report date, split
run, ...) default to values derived from the landed data itself:

* ``as_of`` defaults to the date of the most recent landing run, i.e. the report
  a weekly job would send right after that run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions import as_date
from earshot.operators import (
    approx, asof, heavy_hitters, history, increments, metrics, moods, positional, quality, recommend, search,
    sessions, yearly)
from earshot.operators import dimensions as dims
from earshot.operators.flatten import flatten_plays
from earshot.plans import load, report, sql_functions, weekly
from earshot.plans.model import ListeningModel
from earshot.session import checkpoint_root, new_workspace
from earshot.sources.landed import Landed

PLAY_KEY = ["listener_id", "unique_identifier"]


def landed_model(spark: SparkSession, data_dir: str, **kwargs) -> ListeningModel:
    """A :class:`ListeningModel` over the landed tables of ``data_dir``."""
    landed = Landed(spark, data_dir)
    return ListeningModel(landed.play_responses(), landed.artist_profiles(),
                          landed.audio_features(), landed.artist_searches(),
                          parts=landed.response_parts(), **kwargs)


def run_date(batch_id: int) -> dt.date:
    """The date a landing run (``yyyymmdd``) names."""
    return dt.datetime.strptime(str(batch_id), "%Y%m%d").date()


def latest_run_date(responses: DataFrame) -> dt.date:
    """Date of the most recent landing run; a one-column aggregate, one value back."""
    latest = responses.agg(F.max("batch_id")).first()[0]
    if latest is None:
        raise ValueError("no landed responses")
    return run_date(latest)


def _as_of(model: ListeningModel, as_of) -> dt.date:
    return as_date(as_of) if as_of is not None else latest_run_date(model.responses)


def week_model(spark: SparkSession, data_dir: str, as_of=None, until=None,
               days: int = 7) -> tuple[ListeningModel, dt.date]:
    """The model restricted to the plays a trailing-week metric can see, and as_of."""
    m = landed_model(spark, data_dir)
    day = _as_of(m, as_of)
    return m.restricted(day - dt.timedelta(days=days), until), day


# --- flattening and the star schema ---------------------------------------------

def flatten_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed item flattened, in response order."""
    return flatten_plays(landed_model(spark, data_dir).responses)


def play_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play time, local time, local seconds and play identifier of each distinct play."""
    items = landed_model(spark, data_dir).items_for("plays")
    return items.select("listener_id", "played_at", "track_id", "played_utc", "local_time",
                        "local_seconds", "unique_identifier").distinct()


def build_song_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song table: one row per play key."""
    return landed_model(spark, data_dir).song


def build_album_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The album table: first version of each album."""
    return landed_model(spark, data_dir).album


def build_artist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist table: every credited artist with catalogue genres."""
    return landed_model(spark, data_dir).artist


def build_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table: earliest audio features of every played track."""
    return landed_model(spark, data_dir).feature


def lookup_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feature records of played tracks, as landed."""
    m = landed_model(spark, data_dir)
    return dims.lookup_features(m.items_for("plays"), m.features)


def build_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table: one row per play, linked by key."""
    return landed_model(spark, data_dir).fact


def album_decades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year and decade label of every album."""
    return metrics.album_decades(landed_model(spark, data_dir).album)


def plays_with_artist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with their fact row and first credited artist."""
    return landed_model(spark, data_dir).plays_with_artist


def track_decades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with their album's release year and decade."""
    return landed_model(spark, data_dir).track_decades


# --- trailing-week metrics ------------------------------------------------------

def top_tracks_job(spark: SparkSession, data_dir: str, as_of=None, until=None) -> DataFrame:
    """The five most played titles of the week before ``as_of``."""
    m, day = week_model(spark, data_dir, as_of, until)
    return metrics.top_tracks(m.song, day, until=until)


def top_tracks_by_listener_job(spark: SparkSession, data_dir: str, as_of=None,
                               until=None) -> DataFrame:
    """Each listener's five most played titles of the week."""
    m, day = week_model(spark, data_dir, as_of, until)
    return metrics.top_tracks(m.song, day, until=until, by=["listener_id"])


def total_hours_job(spark: SparkSession, data_dir: str, as_of=None, until=None) -> DataFrame:
    """Hours listened in the week, all listeners together."""
    m, day = week_model(spark, data_dir, as_of, until)
    return metrics.total_hours(m.song, day, until=until)


def total_hours_by_listener_job(spark: SparkSession, data_dir: str, as_of=None,
                                until=None) -> DataFrame:
    """Hours each listener listened in the week."""
    m, day = week_model(spark, data_dir, as_of, until)
    return metrics.total_hours(m.song, day, until=until, by=["listener_id"])


def top_track_artists_job(spark: SparkSession, data_dir: str, as_of=None,
                          until=None) -> DataFrame:
    """The ten most played title and artist pairs of the week."""
    m, day = week_model(spark, data_dir, as_of, until)
    return metrics.top_track_artists(m.plays_with_artist, day, until=until)


def top_track_artists_by_listener_job(spark: SparkSession, data_dir: str, as_of=None,
                                      until=None) -> DataFrame:
    """Each listener's ten most played title and artist pairs of the week."""
    m, day = week_model(spark, data_dir, as_of, until)
    return metrics.top_track_artists(m.plays_with_artist, day, until=until,
                                     by=["listener_id"])


def top_artists_job(spark: SparkSession, data_dir: str, as_of=None, until=None) -> DataFrame:
    """The ten artist names with most plays in the week."""
    m, day = week_model(spark, data_dir, as_of, until)
    return metrics.top_artists(m.plays_with_artist, day, until=until)


def top_artists_by_listener_job(spark: SparkSession, data_dir: str, as_of=None,
                                until=None) -> DataFrame:
    """Each listener's ten artist names with most plays in the week."""
    m, day = week_model(spark, data_dir, as_of, until)
    return metrics.top_artists(m.plays_with_artist, day, until=until,
                               by=["listener_id"])


def top_decades_job(spark: SparkSession, data_dir: str, as_of=None, until=None) -> DataFrame:
    """Plays of the week per release decade, most played first."""
    m, day = week_model(spark, data_dir, as_of, until)
    return metrics.top_decades(m.track_decades, day, until=until)


def top_decades_by_listener_job(spark: SparkSession, data_dir: str, as_of=None,
                                until=None) -> DataFrame:
    """Each listener's plays of the week per release decade."""
    m, day = week_model(spark, data_dir, as_of, until)
    return metrics.top_decades(m.track_decades, day, until=until,
                               by=["listener_id"])


def plays_by_decade_job(spark: SparkSession, data_dir: str, as_of=None,
                        until=None) -> DataFrame:
    """Plays of the week per release decade, by label descending."""
    m, day = week_model(spark, data_dir, as_of, until)
    return metrics.plays_by_decade(m.track_decades, day, until=until)


def latest_plays_job(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Each listener's ``n`` most recent plays."""
    m = landed_model(spark, data_dir)
    return metrics.latest_plays(m.plays, n)


# --- landing checks and data quality ----------------------------------------------

def run_span(responses: DataFrame) -> tuple[dt.date, dt.date]:
    """Dates of the first and last landing runs (one aggregate, one row back)."""
    first, last = responses.agg(F.min("batch_id"), F.max("batch_id")).first()
    if first is None:
        raise ValueError("no landed responses")
    return run_date(first), run_date(last)


def middle_run(responses: DataFrame) -> int:
    """The run id (``yyyymmdd``) of the day halfway between the first and last run."""
    first, last = run_span(responses)
    middle = first + dt.timedelta(days=(last - first).days // 2)
    return int(middle.strftime("%Y%m%d"))


def duplicate_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses landed more than once."""
    return quality.duplicate_responses(Landed(spark, data_dir).play_responses("times"))


def history_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of listeners' histories where plays may be lost between two fetches."""
    return quality.history_gaps(Landed(spark, data_dir).play_responses("times"))


def quarantine_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that cannot be loaded, with the reason."""
    return quality.quarantine_plays(Landed(spark, data_dir).play_responses("names"))


def batch_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run counts of responses, repeats, empty responses, invalid items, new plays."""
    m = landed_model(spark, data_dir)
    load.require_plays(m.items_for("plays"))
    return quality.batch_validation(m.parts["times"], m.plays)


def late_plays_job(spark: SparkSession, data_dir: str, lag_days: int = 7) -> DataFrame:
    """Plays that reached the warehouse more than ``lag_days`` after they happened."""
    return quality.late_plays(landed_model(spark, data_dir).plays, lag_days)


def album_name_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Albums landed later under another name."""
    m = landed_model(spark, data_dir)
    return quality.album_name_changes(m.items_for("albums"), m.album)


def play_key_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play keys shared by different plays."""
    return quality.play_key_collisions(landed_model(spark, data_dir).items_for("plays"))


def unmatched_tracks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played tracks without any audio-feature record."""
    m = landed_model(spark, data_dir)
    return quality.unmatched_tracks(m.plays, m.features)


def unmatched_artists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited artists without a catalogue record."""
    m = landed_model(spark, data_dir)
    return quality.unmatched_artists(m.artist, m.profiles, m.fact)


def key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or ambiguous keys among the rows offered to each table."""
    m = landed_model(spark, data_dir)
    return quality.key_violations(m.responses, m.features)


def foreign_key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact links without a parent row."""
    m = landed_model(spark, data_dir)
    return quality.foreign_key_violations(m.fact, m.song, m.album, m.artist, m.feature)


# --- search resolution and positional facts --------------------------------------

def resolve_artist_by_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist resolved through its name search."""
    m = landed_model(spark, data_dir)
    return search.resolve_artist_by_search(m.artist, m.searches, m.profiles)


def search_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists whose name search resolves to another record or none."""
    m = landed_model(spark, data_dir)
    return search.search_mismatches(m.artist, m.searches, m.profiles)


def build_fact_positional_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows aligned by position within each response."""
    m = landed_model(spark, data_dir)
    return positional.build_fact_positional(m.parts["plays"], m.feature, m.artist)


def fact_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays whose positional fact links differ from the keyed ones."""
    m = landed_model(spark, data_dir)
    keyed = dims.link_features(m.plays, m.feature)
    return positional.fact_reconciliation(
        positional.with_feature_links(positional.aligned_links(m.parts["plays"]), m.feature), keyed)


# --- insert-if-absent between an earlier and a later load ------------------------

def _split_models(spark: SparkSession, data_dir: str, split: int | None):
    landed = Landed(spark, data_dir)
    responses = landed.play_responses()
    split = middle_run(responses) if split is None else split
    lookups = dict(profiles=landed.artist_profiles(), features=landed.audio_features())

    def model(runs) -> ListeningModel:
        parts = {name: part.where(runs) for name, part in landed.response_parts().items()}
        return ListeningModel(responses.where(runs), parts=parts, **lookups)

    return model(F.col("batch_id") <= split), model(F.col("batch_id") > split)


def new_song_rows_job(spark: SparkSession, data_dir: str, split: int | None = None) -> DataFrame:
    """Songs of the later load whose play key is not stored."""
    stored, incoming = _split_models(spark, data_dir, split)
    return increments.new_table_rows(incoming.song, stored.song, PLAY_KEY).drop(
        "date_time_inserted")


def new_album_rows_job(spark: SparkSession, data_dir: str, split: int | None = None) -> DataFrame:
    """Albums of the later load not yet stored."""
    stored, incoming = _split_models(spark, data_dir, split)
    return increments.new_table_rows(incoming.album, stored.album, ["album_id"])


def new_artist_rows_job(spark: SparkSession, data_dir: str, split: int | None = None) -> DataFrame:
    """Credited artists of the later load not yet stored."""
    stored, incoming = _split_models(spark, data_dir, split)
    return increments.new_table_rows(incoming.artist, stored.artist, ["artist_id"])


def new_feature_rows_job(spark: SparkSession, data_dir: str,
                         split: int | None = None) -> DataFrame:
    """Feature rows of tracks first played in the later load."""
    stored, incoming = _split_models(spark, data_dir, split)
    return increments.new_table_rows(incoming.feature, stored.feature, ["feature_id"])


def new_fact_rows_job(spark: SparkSession, data_dir: str, split: int | None = None) -> DataFrame:
    """Facts of the later load whose play key is not stored."""
    stored, incoming = _split_models(spark, data_dir, split)
    return increments.new_fact_rows(incoming.fact, stored.plays, "play")


def new_fact_rows_all_keys_job(spark: SparkSession, data_dir: str,
                               split: int | None = None) -> DataFrame:
    """Facts of the later load matched on all links, as the original load did."""
    stored, incoming = _split_models(spark, data_dir, split)
    return increments.new_fact_rows(incoming.fact, stored.fact, "all_keys")


# --- approximate counts and history ----------------------------------------------

def approx_track_reach_job(spark: SparkSession, data_dir: str, as_of=None,
                           until=None) -> DataFrame:
    """Estimated distinct listeners per track in the week."""
    m, day = week_model(spark, data_dir, as_of, until)
    return approx.approx_track_reach(m.plays, day, until)


def approx_active_listeners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active listeners and exact plays per local date."""
    return approx.approx_active_listeners(landed_model(spark, data_dir).song)


def _report_span(m: ListeningModel, first, last) -> tuple[dt.date, dt.date]:
    if first is None or last is None:
        span = run_span(m.responses)
        first = span[0] if first is None else first
        last = span[1] if last is None else last
    return as_date(first), as_date(last)


def _history_model(spark: SparkSession, data_dir: str, first, last):
    m = landed_model(spark, data_dir)
    first, last = _report_span(m, first, last)
    return m.restricted(first - dt.timedelta(days=7), last + dt.timedelta(days=1)), first, last


def hours_history_job(spark: SparkSession, data_dir: str, first=None, last=None) -> DataFrame:
    """Weekly hours of every listener for every Sunday report date."""
    m, first, last = _history_model(spark, data_dir, first, last)
    return history.hours_history(m.song, first, last)


def top_tracks_history_job(spark: SparkSession, data_dir: str, first=None,
                           last=None) -> DataFrame:
    """Weekly top-five titles of every listener for every Sunday report date."""
    m, first, last = _history_model(spark, data_dir, first, last)
    return history.top_tracks_history(m.song, first, last)


# --- loads, reports and the weekly job -------------------------------------------

def _landed_frames(spark: SparkSession, data_dir: str):
    landed = Landed(spark, data_dir)
    return landed.play_responses(), landed.artist_profiles(), landed.audio_features()


def etl_load_job(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load every landed table into a warehouse (a fresh one under the checkpoint
    folder unless ``warehouse`` is given); return rows inserted per table."""
    wh = load.open_warehouse(spark, warehouse or new_workspace(spark, "warehouse"))
    responses, profiles, features = _landed_frames(spark, data_dir)
    searches = Landed(spark, data_dir).artist_searches()
    return load.etl_load(spark, wh, responses, profiles, features, searches,
                         parts=Landed(spark, data_dir).response_parts())


def load_increment_job(spark: SparkSession, data_dir: str, split: int | None = None,
                       warehouse: str | None = None) -> DataFrame:
    """Load the runs up to ``split``, then the rest; return what the second load adds."""
    wh = load.open_warehouse(spark, warehouse or new_workspace(spark, "warehouse"))
    responses, profiles, features = _landed_frames(spark, data_dir)
    split = middle_run(responses) if split is None else split
    return load.load_in_two_runs(spark, wh, responses, profiles, features, split,
                                 Landed(spark, data_dir).response_parts())


def rerun_load_job(spark: SparkSession, data_dir: str, stop_after: str = "album",
                   warehouse: str | None = None) -> DataFrame:
    """Stop a load after ``stop_after`` and run it again; return what the rerun adds."""
    wh = load.open_warehouse(spark, warehouse or new_workspace(spark, "warehouse"))
    responses, profiles, features = _landed_frames(spark, data_dir)
    return load.rerun_after_stop(spark, wh, responses, profiles, features, stop_after,
                                 Landed(spark, data_dir).response_parts())


def _weekly_report(spark: SparkSession, data_dir: str, as_of) -> tuple[DataFrame, dt.date]:
    m = landed_model(spark, data_dir)
    day = _as_of(m, as_of)
    week = m.restricted(day - dt.timedelta(days=7))
    listeners = m.items_for("plays").select("listener_id")
    return report.weekly_report(week.song, week.plays_with_artist, week.track_decades, day,
                                listeners=listeners), day


def weekly_report_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every listener's weekly report."""
    return _weekly_report(spark, data_dir, as_of)[0]


def report_text_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every listener's weekly report as a subject line and plain text."""
    rep, day = _weekly_report(spark, data_dir, as_of)
    return report.render_text(rep, day)


def report_html_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every listener's weekly report as an HTML document."""
    rep, day = _weekly_report(spark, data_dir, as_of)
    return report.render_html(rep, day)


def weekly_report_backfill_job(spark: SparkSession, data_dir: str, first=None,
                               last=None) -> DataFrame:
    """Every listener's weekly report for every past Sunday."""
    m, first, last = _history_model(spark, data_dir, first, last)
    return report.weekly_report_history(m.song, m.plays_with_artist, m.track_decades,
                                        first, last)


def weekly_email_run_job(spark: SparkSession, data_dir: str, as_of=None,
                         workspace: str | None = None) -> DataFrame:
    """The weekly job: load, then write every listener's report to the outbox."""
    root = workspace or new_workspace(spark, "weekly")
    wh = load.open_warehouse(spark, f"{root}/warehouse")
    landed = Landed(spark, data_dir)
    responses = landed.play_responses()
    day = as_date(as_of) if as_of is not None else latest_run_date(responses)
    return weekly.weekly_email_run(spark, wh, f"{root}/outbox", responses,
                                   landed.artist_profiles(), landed.audio_features(), day,
                                   landed.artist_searches(), landed.response_parts())


def metric_table_functions_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Register the five metric table functions and call them all from SQL."""
    m, day = week_model(spark, data_dir, as_of)
    sql_functions.register_metric_functions(spark, m.song, m.plays_with_artist,
                                            m.track_decades, day)
    return sql_functions.metric_function_results(spark)


# --- reports on columns the load stores but the weekly report leaves out ----------

def top_genres_job(spark: SparkSession, data_dir: str, as_of=None, until=None) -> DataFrame:
    """The ten genres with most plays in the week (by the first credited artist)."""
    m, day = week_model(spark, data_dir, as_of, until)
    return metrics.top_genres(m.plays, m.profiles, day, until=until)


def audio_profile_by_listener_job(spark: SparkSession, data_dir: str, as_of=None,
                                  until=None) -> DataFrame:
    """Each listener's average audio measures over the week's plays."""
    m, day = week_model(spark, data_dir, as_of, until)
    return metrics.audio_profile(m.fact, m.song, m.feature, day, until=until)


# --- sessions, sequences and what is learned from plays ----------------------------

def listening_sessions_job(spark: SparkSession, data_dir: str, gap_minutes: float = 30) -> DataFrame:
    """Every listener's sessions: when, how long and how much they listened at a stretch."""
    return sessions.listening_sessions(landed_model(spark, data_dir).plays, gap_minutes)


def frequent_track_sequences_job(spark: SparkSession, data_dir: str, min_listeners: int = 3,
                                 gap_minutes: float = 30) -> DataFrame:
    """Tracks that several listeners play directly one after another in the same order."""
    checkpoint_root(spark)
    return sessions.frequent_track_sequences(landed_model(spark, data_dir).plays, min_listeners, gap_minutes)


def features_as_of_play_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with the audio features known when it was loaded."""
    m = landed_model(spark, data_dir)
    return asof.features_as_of_play(m.plays, m.features)


def recommend_tracks_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Tracks that each listener has not played yet but may like."""
    checkpoint_root(spark)
    return recommend.recommend_tracks(landed_model(spark, data_dir).plays, k)


def track_moods_job(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Played tracks in groups that sound alike."""
    checkpoint_root(spark)
    return moods.track_moods(landed_model(spark, data_dir).feature, k)


def heavy_hitter_tracks_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most played tracks of all time, from one mergeable sketch a day."""
    return heavy_hitters.heavy_hitter_tracks(
        heavy_hitters.daily_track_sketches(landed_model(spark, data_dir).plays), k)


def year_in_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's years: hours, variety, longest daily streak and favourite artist."""
    m = landed_model(spark, data_dir)
    return yearly.year_in_review(m.song, m.plays_with_artist)
