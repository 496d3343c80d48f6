"""The weekly report: one row per listener with period, hours and four ranked lists.

Each section is a small ranked list (at most 10 entries, 11 for decades) gathered
per listener with ``collect_list`` after the per-listener limit, so no listener's
plays are ever collected together. Rendering to text and HTML is plain column
expressions over those arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions import as_date, report_period
from earshot.operators import metrics
from earshot.operators.history import tag_report_dates
from earshot.operators.relational import in_trailing_window

SECTIONS = {
    "top_track_artists": ("rank:int,track_name:string,artist_name:string,times_played:int",
                          ["rank", "track_name", "artist_name", "times_played"]),
    "top_tracks": ("rank:int,track:string,most_listened:int",
                   ["rank", "track", "most_listened"]),
    "top_artists": ("rank:int,name:string,number_of_song_played:int",
                    ["rank", "name", "number_of_song_played"]),
    "decades": ("rank:int,decade:string,total_played:int", ["rank", "decade", "total_played"]),
}
REPORT_COLUMNS = ["period", "total_hours", *SECTIONS]


def _gather(ranked: DataFrame, name: str, by: Sequence[str]) -> DataFrame:
    fields = SECTIONS[name][1]
    return ranked.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def _assemble(population: DataFrame, song: DataFrame, pwa: DataFrame, decades: DataFrame,
              by: Sequence[str]) -> DataFrame:
    """Join the windowed sections onto ``population`` (one row per ``by`` key)."""
    by = list(by)
    parts = {
        "total_hours": metrics.total_hours(song, None, by=by),
        "top_track_artists": _gather(metrics.top_track_artists(pwa, None, by=by),
                                     "top_track_artists", by),
        "top_tracks": _gather(metrics.top_tracks(song, None, by=by), "top_tracks", by),
        "top_artists": _gather(metrics.top_artists(pwa, None, by=by), "top_artists", by),
        "decades": _gather(metrics.top_decades(decades, None, by=by), "decades", by),
    }
    report = population
    for part in parts.values():
        report = report.join(part, by, "left")
    zero = F.lit(0).cast("decimal(38,2)")
    return report.select(
        *by,
        F.coalesce("total_time_listened_hrs", zero).alias("total_hours"),
        *[F.coalesce(F.col(name), F.array().cast(f"array<struct<{ddl}>>")).alias(name)
          for name, (ddl, _) in SECTIONS.items()])


def weekly_report(song: DataFrame, pwa: DataFrame, decades: DataFrame, as_of,
                  until=None, listeners: DataFrame | None = None) -> DataFrame:
    """Every listener's report for the week before ``as_of``.

    ``listeners`` (one ``listener_id`` column) names who gets a report; by
    default every listener of ``song``. Listeners with no play in the week
    still get a row, with 0.00 hours and empty sections.
    """
    def window(df: DataFrame) -> DataFrame:
        return df.where(in_trailing_window("date_time_played", as_of, 7, until))

    population = (song if listeners is None else listeners).select("listener_id").distinct()
    report = _assemble(population, window(song), window(pwa), window(decades), ["listener_id"])
    return report.select("listener_id", report_period(as_date(as_of)).alias("period"),
                         "total_hours", *SECTIONS)


def weekly_report_history(song: DataFrame, pwa: DataFrame, decades: DataFrame,
                          first, last) -> DataFrame:
    """Every listener's report for every Sunday from ``first`` to ``last``.

    Each report's window ends before 00:00 of the day after its date; only
    (listener, date) pairs with at least one play in that window appear.
    """
    by = ["listener_id", "as_of"]
    tagged_song = tag_report_dates(song, first, last)
    population = tagged_song.select(*by).distinct()
    report = _assemble(population, tagged_song, tag_report_dates(pwa, first, last),
                       tag_report_dates(decades, first, last), by)
    return report.select(*by, report_period(F.col("as_of")).alias("period"),
                         "total_hours", *SECTIONS)


# --- rendering --------------------------------------------------------------------

def escape_html(text: Column) -> Column:
    """Escape &, < and > (in that order); nothing else changes."""
    return F.replace(F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")),
                               F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def _text(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def _lines(section: str, render) -> Column:
    return F.array_join(F.transform(F.col(section), render), "\n")


def _day(as_of) -> Column:
    return F.col("as_of") if as_of is None else F.lit(as_date(as_of))


def subject_line(day: Column) -> Column:
    """The dated subject of a report."""
    return F.concat(F.lit("Your weekly listening report, "), F.date_format(day, "yyyy-MM-dd"))


def text_body() -> Column:
    """A report row as plain text."""
    return F.concat(
        F.lit("Your listening for "), F.col("period"), F.lit("\n"),
        F.lit("Hours listened: "), F.col("total_hours").cast("string"), F.lit("\n\n"),
        F.lit("Most played songs and artists:\n"),
        _lines("top_track_artists", lambda e: F.concat(
            e["rank"].cast("string"), F.lit(". "), _text(e["track_name"]), F.lit(" - "),
            _text(e["artist_name"]), F.lit(": "), e["times_played"].cast("string"))),
        F.lit("\n\nMost played songs:\n"),
        _lines("top_tracks", lambda e: F.concat(
            e["rank"].cast("string"), F.lit(". "), _text(e["track"]), F.lit(": "),
            e["most_listened"].cast("string"))),
        F.lit("\n\nMost played artists:\n"),
        _lines("top_artists", lambda e: F.concat(
            e["rank"].cast("string"), F.lit(". "), _text(e["name"]), F.lit(": "),
            e["number_of_song_played"].cast("string"))),
        F.lit("\n\nPlays by release decade:\n"),
        _lines("decades", lambda e: F.concat(
            e["rank"].cast("string"), F.lit(". "), _text(e["decade"]), F.lit(": "),
            e["total_played"].cast("string"))),
        F.lit("\n"))


def render_text(report: DataFrame, as_of=None) -> DataFrame:
    """``listener_id, as_of, subject, text``: a dated subject and a plain-text body.

    ``as_of`` is a date, or None when the report has an ``as_of`` column.
    """
    day = _day(as_of)
    return report.select("listener_id", day.alias("as_of"), subject_line(day).alias("subject"),
                         text_body().alias("text"))


def _html_table(section: str, headers: Sequence[str], fields: Sequence[str]) -> Column:
    head = "<tr>" + "".join(f"<th>{h}</th>" for h in headers) + "</tr>"
    rows = F.transform(F.col(section), lambda e: F.concat(
        F.lit("<tr>"),
        *[F.concat(F.lit("<td>"), escape_html(_text(e[f])), F.lit("</td>")) for f in fields],
        F.lit("</tr>")))
    return F.concat(F.lit(f"<table>{head}"), F.array_join(rows, ""), F.lit("</table>"))


def html_body() -> Column:
    """A report row as one HTML document with four tables."""
    return F.concat(
        F.lit("<html><body><h2>Your listening for "), escape_html(F.col("period")),
        F.lit("</h2><p>Hours listened: "), F.col("total_hours").cast("string"),
        F.lit("</p><h3>Most played songs and artists</h3>"),
        _html_table("top_track_artists", ["Song Name", "Artist Name", "Times Played"],
                    ["track_name", "artist_name", "times_played"]),
        F.lit("<h3>Most played songs</h3>"),
        _html_table("top_tracks", ["Song Name", "Count"], ["track", "most_listened"]),
        F.lit("<h3>Most played artists</h3>"),
        _html_table("top_artists", ["Artist Name", "Times Played"],
                    ["name", "number_of_song_played"]),
        F.lit("<h3>Plays by release decade</h3>"),
        _html_table("decades", ["Decade", "Times Played"], ["decade", "total_played"]),
        F.lit("</body></html>"))


def render_html(report: DataFrame, as_of=None) -> DataFrame:
    """``listener_id, as_of, html``: each report as an HTML document."""
    return report.select("listener_id", _day(as_of).alias("as_of"), html_body().alias("html"))


def render_messages(report: DataFrame, as_of=None) -> DataFrame:
    """``listener_id, as_of, subject, text, html``: both bodies of each report, made from
    one evaluation of it."""
    day = _day(as_of)
    return report.select("listener_id", day.alias("as_of"), subject_line(day).alias("subject"),
                         text_body().alias("text"), html_body().alias("html"))
