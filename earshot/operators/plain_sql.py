"""Plain SQL statements of the listening tables and queries, for cross-checking.

They restate, in DuckDB's SQL over the landed tables registered as views
(``play_responses``, ``artist_profiles``, ``artist_searches``, ``audio_features``),
what the DataFrame operators compute, using the default parameters of
:mod:`earshot.jobs` (report date: the latest landing run; split: the run halfway
between the first and last; report dates: the Sundays between them). The test
suite runs both and compares the results.

Common table expressions are written once as templates: ``@`` prefixes every
CTE name and ``$SRC`` names the responses they read, so one statement can build
the star schema twice (for example over earlier and later landing runs).
"""

from __future__ import annotations

# Report date: the date of the most recent landing run; split: the run halfway.
PARAMS_SQL = """span AS (
  SELECT CAST(strptime(CAST(min(batch_id) AS VARCHAR), '%Y%m%d') AS DATE) AS first_run,
         CAST(strptime(CAST(max(batch_id) AS VARCHAR), '%Y%m%d') AS DATE) AS last_run
  FROM play_responses),
as_of AS (SELECT last_run AS d FROM span),
split AS (
  SELECT CAST(strftime(first_run + CAST((last_run - first_run) // 2 AS INTEGER), '%Y%m%d')
              AS BIGINT) AS b FROM span)"""

# Every landed item with its zero-based position.
ITEMS_SQL = """@items AS (
  SELECT listener_id, batch_id, fetched_at, pos - 1 AS item_pos, items[pos] AS it
  FROM (SELECT *, generate_subscripts(items, 1) AS pos FROM $SRC))"""

# Valid items with play time, US Central local time and the play key.
VALID_SQL = """@parsed AS (
  SELECT *, CASE WHEN regexp_full_match(it.played_at,
                   '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?Z')
            THEN try_strptime(regexp_replace(it.played_at, '(\\.\\d{3})\\d+Z$', '\\1Z'),
                              ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) END AS utc
  FROM @items),
@valid AS (
  SELECT listener_id, batch_id, fetched_at, item_pos, it.played_at AS played_at,
         it.track.id AS track_id, it.track.name AS track_name,
         it.track.duration_ms AS duration_ms, it.track.popularity AS popularity,
         it.track.album AS album, it.track.artists AS artists, utc,
         timezone('America/Chicago', timezone('UTC', utc)) AS local_time
  FROM @parsed WHERE it.track.id IS NOT NULL AND utc IS NOT NULL),
@keyed AS (
  SELECT *, epoch_ms(local_time) // 1000 AS local_seconds,
         track_id || CAST(epoch_ms(local_time) // 1000 AS VARCHAR) AS unique_identifier,
         CAST(local_time AS DATE) AS play_date
  FROM @valid)"""

# One row per play key, from its first valid item in landing order.
PLAYS_SQL = """@plays AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY listener_id, unique_identifier
                                 ORDER BY batch_id, fetched_at, item_pos) AS rn
    FROM @keyed) WHERE rn = 1),
@song AS (
  SELECT track_id, track_name, duration_ms AS track_duration, popularity AS track_popularity,
         local_time AS date_time_played, unique_identifier, listener_id, play_date, utc,
         batch_id, fetched_at, item_pos
  FROM @plays)"""

ALBUM_SQL = """@album AS (
  SELECT album_id, name, release_date, total_tracks, url, batch_id FROM (
    SELECT album.id AS album_id, album.name AS name, album.release_date AS release_date,
           TRY_CAST(album.total_tracks AS SMALLINT) AS total_tracks,
           album.external_urls['web'] AS url, batch_id,
           row_number() OVER (PARTITION BY album.id
                              ORDER BY batch_id, fetched_at, listener_id, item_pos) AS rn
    FROM @keyed WHERE album.id IS NOT NULL) WHERE rn = 1)"""

ARTIST_SQL = """@credits AS (
  SELECT batch_id, fetched_at, listener_id, item_pos, track_id, apos - 1 AS artist_pos,
         artists[apos].id AS artist_id, artists[apos].name AS name,
         artists[apos].external_urls['web'] AS url
  FROM (SELECT *, generate_subscripts(artists, 1) AS apos FROM @keyed)),
@genres AS (
  SELECT DISTINCT id AS artist_id, array_to_string(genres, ', ') AS genre FROM artist_profiles),
@artist AS (
  SELECT c.artist_id, c.name, c.url, g.genre, c.batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id
             ORDER BY batch_id, fetched_at, listener_id, item_pos, artist_pos) AS rn
    FROM @credits WHERE artist_id IS NOT NULL) c
  LEFT JOIN @genres g USING (artist_id) WHERE c.rn = 1)"""

FEATURE_SQL = """@played AS (
  SELECT track_id, batch_id FROM (
    SELECT track_id, batch_id, row_number() OVER (PARTITION BY track_id
             ORDER BY batch_id, fetched_at, listener_id, item_pos) AS rn FROM @keyed)
  WHERE rn = 1),
@feature AS (
  SELECT CAST(danceability AS DECIMAL(18,10)) AS danceability,
         CAST(energy AS DECIMAL(18,10)) AS energy, key,
         CAST(loudness AS DECIMAL(18,10)) AS loudness, mode,
         CAST(speechiness AS DECIMAL(18,10)) AS speechiness,
         CAST(acousticness AS DECIMAL(18,10)) AS acousticness,
         CAST(instrumentalness AS DECIMAL(18,10)) AS instrumentalness,
         CAST(liveness AS DECIMAL(18,10)) AS liveness,
         CAST(valence AS DECIMAL(18,10)) AS valence,
         CAST(tempo AS DECIMAL(18,10)) AS tempo, id AS feature_id, first_batch AS batch_id
  FROM (SELECT a.*, p.batch_id AS first_batch,
               row_number() OVER (PARTITION BY a.id ORDER BY a.batch_id) AS rn
        FROM audio_features a JOIN @played p ON p.track_id = a.id) WHERE rn = 1)"""

FACT_SQL = """@fact AS (
  SELECT p.unique_identifier, p.album.id AS album_id, p.artists[1].id AS artist_id,
         f.feature_id, p.duration_ms AS duration_played, f.loudness, a.genre,
         p.listener_id, p.play_date, p.batch_id
  FROM @plays p LEFT JOIN @feature f ON f.feature_id = p.track_id
  LEFT JOIN @artist a ON a.artist_id = p.artists[1].id)"""

PWA_SQL = """@pwa AS (
  SELECT f.listener_id, f.unique_identifier, s.date_time_played, s.track_name,
         f.artist_id, a.name AS artist_name, a.genre
  FROM @fact f JOIN @song s USING (listener_id, unique_identifier)
  JOIN @artist a ON a.artist_id = f.artist_id)"""

DECADES_SQL = """@track_decades AS (
  SELECT f.listener_id, f.album_id, al.name, al.release_date, f.unique_identifier,
         s.date_time_played, s.track_name,
         CASE WHEN regexp_full_match(split_part(al.release_date, '-', 1), '[0-9]+')
              THEN TRY_CAST(split_part(al.release_date, '-', 1) AS INTEGER) END AS release_year
  FROM @fact f JOIN @album al ON al.album_id = f.album_id
  JOIN @song s USING (listener_id, unique_identifier)),
@decades AS (
  SELECT *, CASE WHEN release_year BETWEEN 1950 AND 2049
                 THEN CAST(release_year - release_year % 10 AS VARCHAR) || '''s'
                 ELSE 'Other' END AS decade
  FROM @track_decades)"""

KEYED = (ITEMS_SQL, VALID_SQL)
BASE = KEYED + (PLAYS_SQL,)
STAR = BASE + (ALBUM_SQL, ARTIST_SQL, FEATURE_SQL, FACT_SQL)


def ctes(fragments, prefix: str = "", source: str = "play_responses") -> list[str]:
    """CTE fragments with their names prefixed and reading ``source``."""
    return [f.replace("@", prefix).replace("$SRC", source) for f in fragments]


def with_ctes(*parts) -> str:
    flat = []
    for part in parts:
        flat.extend([part] if isinstance(part, str) else part)
    return "WITH " + ",\n".join(flat) + "\n"


def _window(col: str = "date_time_played") -> str:
    return f"{col} > CAST((SELECT d FROM as_of) - INTERVAL 7 DAY AS TIMESTAMP)"


SONG_COLUMNS = ("track_id, track_name, track_duration, track_popularity, date_time_played, "
                "unique_identifier, listener_id, play_date")
ALBUM_COLUMNS = "album_id, name, release_date, total_tracks, url"
ARTIST_COLUMNS = "artist_id, name, url, genre"
FEATURE_COLUMNS = ("danceability, energy, key, loudness, mode, speechiness, acousticness, "
                   "instrumentalness, liveness, valence, tempo, feature_id")
FACT_COLUMNS = ("unique_identifier, album_id, artist_id, feature_id, duration_played, "
                "loudness, genre, listener_id, play_date")


FLATTEN_PLAYS_SQL = with_ctes(ctes([ITEMS_SQL])) + """
SELECT listener_id, batch_id, fetched_at, CAST(item_pos AS INTEGER) AS item_pos,
       it.played_at AS played_at, it.track.id AS track_id, it.track.name AS track_name,
       it.track.duration_ms AS duration_ms, it.track.popularity AS popularity,
       it.track.album.id AS album_id, it.track.artists[1].id AS artist_id,
       it.track.album.artists[1].id AS album_artist_id,
       CAST(len(it.track.artists) AS INTEGER) AS n_artists
FROM items"""

PLAY_KEYS_SQL = with_ctes(ctes(KEYED)) + """
SELECT DISTINCT listener_id, played_at, track_id, utc AS played_utc, local_time,
       local_seconds, unique_identifier
FROM keyed"""

BUILD_SONG_SQL = with_ctes(ctes(BASE)) + f"SELECT {SONG_COLUMNS} FROM song"
BUILD_ALBUM_SQL = with_ctes(ctes(BASE + (ALBUM_SQL,))) + f"SELECT {ALBUM_COLUMNS} FROM album"
BUILD_ARTIST_SQL = with_ctes(ctes(BASE + (ARTIST_SQL,))) + f"SELECT {ARTIST_COLUMNS} FROM artist"
BUILD_FEATURE_SQL = (with_ctes(ctes(BASE + (FEATURE_SQL,)))
                     + f"SELECT {FEATURE_COLUMNS} FROM feature")
BUILD_FACT_SQL = with_ctes(ctes(STAR)) + f"SELECT {FACT_COLUMNS} FROM fact"

LOOKUP_FEATURES_SQL = with_ctes(ctes(KEYED)) + """
SELECT * FROM audio_features WHERE id IN (SELECT track_id FROM keyed)"""

ALBUM_DECADES_SQL = with_ctes(ctes(BASE + (ALBUM_SQL,))) + """
SELECT album_id, release_date, release_year,
       CASE WHEN release_year BETWEEN 1950 AND 2049
            THEN CAST(release_year - release_year % 10 AS VARCHAR) || '''s'
            ELSE 'Other' END AS decade
FROM (SELECT album_id, release_date,
             CASE WHEN regexp_full_match(split_part(release_date, '-', 1), '[0-9]+')
                  THEN TRY_CAST(split_part(release_date, '-', 1) AS INTEGER) END AS release_year
      FROM album)"""


def _top(source: str, labels: list[str], measure: str, count_expr: str, k: int | None,
         by: str = "", label_alias: dict[str, str] | None = None, where: str | None = None) -> str:
    alias = label_alias or {}
    sel = ", ".join(f"{c} AS {alias.get(c, c)}" for c in labels)
    groups = ", ".join(labels)
    order = ", ".join(f"{alias.get(c, c)} ASC NULLS LAST" for c in labels)
    part = f"PARTITION BY {by} " if by else ""
    lead = f"{by}, " if by else ""
    limit = f"WHERE rank <= {k}" if k is not None else ""
    outs = ", ".join(alias.get(c, c) for c in labels)
    where = _window() if where is None else where
    return f"""
SELECT {lead}CAST(rank AS INTEGER) AS rank, {outs}, {measure} FROM (
  SELECT *, row_number() OVER ({part}ORDER BY {measure} DESC, {order}) AS rank FROM (
    SELECT {lead}{sel}, CAST({count_expr} AS INTEGER) AS {measure}
    FROM {source} WHERE {where} GROUP BY {lead}{groups}))
{limit}"""


def hours_expr(ms: str = "track_duration") -> str:
    return f"CAST(((sum({ms}) + 18000) // 36000) / 100.0 AS DECIMAL(38,2))"


def _hours(by: bool) -> str:
    lead = "listener_id, " if by else ""
    group = "GROUP BY listener_id" if by else ""
    return f"""
SELECT {lead}{hours_expr()} AS total_time_listened_hrs
FROM song WHERE {_window()} {group}"""


METRIC_BASE = ctes((PARAMS_SQL,) + BASE)
METRIC_STAR = ctes((PARAMS_SQL,) + STAR + (PWA_SQL, DECADES_SQL))

TOP_TRACKS_SQL = with_ctes(METRIC_BASE) + _top(
    "song", ["track_name"], "most_listened", "count(track_name)", 5, "",
    {"track_name": "track"})
TOP_TRACKS_BY_LISTENER_SQL = with_ctes(METRIC_BASE) + _top(
    "song", ["track_name"], "most_listened", "count(track_name)", 5, "listener_id",
    {"track_name": "track"})
TOTAL_HOURS_SQL = with_ctes(METRIC_BASE) + _hours(False)
TOTAL_HOURS_BY_LISTENER_SQL = with_ctes(METRIC_BASE) + _hours(True)

PLAYS_WITH_ARTIST_SQL = with_ctes(METRIC_STAR) + "SELECT * FROM pwa"
TOP_TRACK_ARTISTS_SQL = with_ctes(METRIC_STAR) + _top(
    "pwa", ["track_name", "artist_name"], "times_played", "count(*)", 10)
TOP_TRACK_ARTISTS_BY_LISTENER_SQL = with_ctes(METRIC_STAR) + _top(
    "pwa", ["track_name", "artist_name"], "times_played", "count(*)", 10, "listener_id")
TOP_ARTISTS_SQL = with_ctes(METRIC_STAR) + _top(
    "pwa", ["artist_name"], "number_of_song_played", "count(*)", 10, "",
    {"artist_name": "name"})
TOP_ARTISTS_BY_LISTENER_SQL = with_ctes(METRIC_STAR) + _top(
    "pwa", ["artist_name"], "number_of_song_played", "count(*)", 10, "listener_id",
    {"artist_name": "name"})

TRACK_DECADES_SQL = with_ctes(METRIC_STAR) + """
SELECT listener_id, album_id, name, release_date, unique_identifier, date_time_played,
       track_name, release_year, decade FROM decades"""
TOP_DECADES_SQL = with_ctes(METRIC_STAR) + _top(
    "decades", ["decade"], "total_played", "count(*)", None)
TOP_DECADES_BY_LISTENER_SQL = with_ctes(METRIC_STAR) + _top(
    "decades", ["decade"], "total_played", "count(*)", None, "listener_id")
PLAYS_BY_DECADE_SQL = with_ctes(METRIC_STAR) + f"""
SELECT CAST(row_number() OVER (ORDER BY decade DESC) AS INTEGER) AS rank, decade,
       CAST(count(*) AS INTEGER) AS total_played
FROM decades WHERE {_window()} GROUP BY decade"""

LATEST_PLAYS_SQL = with_ctes(METRIC_BASE) + """
SELECT listener_id, CAST(rank AS INTEGER) AS rank, unique_identifier, track_id, track_name,
       date_time_played FROM (
  SELECT *, row_number() OVER (PARTITION BY listener_id
                               ORDER BY utc DESC, unique_identifier ASC) AS rank FROM song)
WHERE rank <= 50"""

# --- history: every Sunday report date between the first and last landing run ---

REPORT_DATES_SQL = """report_dates AS (
  SELECT CAST(d AS DATE) AS as_of
  FROM span, generate_series(CAST(first_run AS TIMESTAMP), CAST(last_run AS TIMESTAMP),
                             INTERVAL 1 DAY) AS g(d)
  WHERE dayofweek(d) = 0)"""


def _tagged(source: str) -> str:
    return f"""(SELECT x.*, r.as_of FROM {source} x JOIN report_dates r
   ON x.date_time_played > CAST(r.as_of - INTERVAL 7 DAY AS TIMESTAMP)
  AND x.date_time_played < CAST(r.as_of + INTERVAL 1 DAY AS TIMESTAMP))"""


HOURS_HISTORY_SQL = with_ctes(METRIC_BASE, REPORT_DATES_SQL) + f"""
SELECT listener_id, as_of, {hours_expr()} AS total_time_listened_hrs, count(*) AS plays
FROM {_tagged('song')} GROUP BY listener_id, as_of"""

TOP_TRACKS_HISTORY_SQL = with_ctes(METRIC_BASE, REPORT_DATES_SQL) + _top(
    _tagged("song"), ["track_name"], "most_listened", "count(track_name)", 5,
    "listener_id, as_of", {"track_name": "track"}, where="TRUE")

# --- landing checks and data quality -----------------------------------------------

DUPLICATE_RESPONSES_SQL = """
SELECT listener_id, fetched_at, min(batch_id) AS batch_id, count(*) AS copies,
       CAST(min(len(items)) AS INTEGER) AS n_items
FROM play_responses GROUP BY listener_id, fetched_at HAVING count(*) > 1"""

HISTORY_GAPS_SQL = with_ctes(ctes(KEYED)) + """,
fetched AS (
  SELECT listener_id, fetched_at, count(DISTINCT item_pos) AS n, min(utc) AS earliest,
         max(utc) AS latest
  FROM parsed GROUP BY listener_id, fetched_at)
SELECT f.listener_id, f.fetched_at, max(e.latest) AS gap_start, f.earliest AS gap_end
FROM fetched f JOIN fetched e ON e.listener_id = f.listener_id AND e.fetched_at < f.fetched_at
WHERE f.n >= 50
GROUP BY f.listener_id, f.fetched_at, f.earliest HAVING f.earliest > max(e.latest)"""

QUARANTINE_PLAYS_SQL = with_ctes(ctes(KEYED)) + """
SELECT DISTINCT p.listener_id, p.batch_id, p.fetched_at, CAST(p.item_pos AS INTEGER) AS item_pos,
       p.it.played_at AS played_at, p.it.track.name AS track_name,
       CASE WHEN p.it.track.id IS NULL THEN 'null_track_id' ELSE 'bad_played_at' END AS reason
FROM parsed p WHERE p.it.track.id IS NULL OR p.utc IS NULL"""

BATCH_VALIDATION_SQL = with_ctes(ctes(BASE)) + """,
runs AS (
  SELECT batch_id, count(*) AS responses,
         sum(CASE WHEN coalesce(len(items), 0) = 0 THEN 1 ELSE 0 END) AS empty,
         sum(coalesce(len(items), 0)) AS items
  FROM play_responses GROUP BY batch_id),
item_counts AS (
  SELECT batch_id, count(*) FILTER (WHERE it.track.id IS NULL OR utc IS NULL) AS invalid_items,
         count(*) FILTER (WHERE it.track.id IS NOT NULL AND utc IS NOT NULL) AS valid_items
  FROM parsed GROUP BY batch_id),
firsts AS (
  SELECT b AS batch_id, count(*) AS first_copies FROM (
    SELECT min(batch_id) AS b FROM play_responses GROUP BY listener_id, fetched_at)
  GROUP BY b),
new_plays AS (SELECT batch_id, count(*) AS new_plays FROM plays GROUP BY batch_id)
SELECT r.batch_id, r.responses, r.responses - coalesce(f.first_copies, 0) AS repeated,
       r.empty, r.items, coalesce(i.invalid_items, 0) AS invalid_items,
       coalesce(n.new_plays, 0) AS new_plays,
       CASE WHEN coalesce(i.valid_items, 0) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM runs r LEFT JOIN item_counts i USING (batch_id) LEFT JOIN firsts f USING (batch_id)
LEFT JOIN new_plays n USING (batch_id)"""

LATE_PLAYS_SQL = with_ctes(ctes(BASE)) + """
SELECT listener_id, unique_identifier, play_date, batch_id AS landed_batch_id,
       CAST(CAST(strptime(CAST(batch_id AS VARCHAR), '%Y%m%d') AS DATE) - play_date AS INTEGER)
         AS days_late
FROM plays
WHERE CAST(strptime(CAST(batch_id AS VARCHAR), '%Y%m%d') AS DATE) - play_date > 7"""

ALBUM_NAME_CHANGES_SQL = with_ctes(ctes(BASE + (ALBUM_SQL,))) + """
SELECT n.album_id, a.name AS stored_name, n.other_name, count(*) AS plays
FROM (SELECT DISTINCT listener_id, fetched_at, item_pos, album.id AS album_id,
                      album.name AS other_name
      FROM keyed WHERE album.id IS NOT NULL) n
JOIN album a ON a.album_id = n.album_id
WHERE n.other_name IS DISTINCT FROM a.name
GROUP BY n.album_id, a.name, n.other_name"""

PLAY_KEY_COLLISIONS_SQL = with_ctes(ctes(BASE)) + """
SELECT k.listener_id, k.unique_identifier, count(DISTINCT k.played_at) AS plays,
       min(p.played_at) AS kept_played_at
FROM keyed k JOIN plays p USING (listener_id, unique_identifier)
GROUP BY k.listener_id, k.unique_identifier HAVING count(DISTINCT k.played_at) > 1"""

UNMATCHED_TRACKS_SQL = with_ctes(ctes(BASE)) + """
SELECT track_id, arg_min(track_name, (batch_id, fetched_at, listener_id, item_pos))
       AS track_name, count(*) AS plays
FROM plays WHERE track_id NOT IN (SELECT id FROM audio_features WHERE id IS NOT NULL)
GROUP BY track_id"""

UNMATCHED_ARTISTS_SQL = with_ctes(ctes(STAR)) + """
SELECT a.artist_id, a.name,
       (SELECT count(*) FROM fact f WHERE f.artist_id = a.artist_id) AS plays
FROM artist a WHERE a.artist_id NOT IN (SELECT id FROM artist_profiles WHERE id IS NOT NULL)"""

FOREIGN_KEY_VIOLATIONS_SQL = with_ctes(ctes(STAR)) + """
SELECT 'unique_identifier' AS "column", unique_identifier AS value, count(*) AS rows
FROM fact f WHERE unique_identifier IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM song s WHERE s.listener_id = f.listener_id
                         AND s.unique_identifier = f.unique_identifier)
GROUP BY unique_identifier
UNION ALL
SELECT 'album_id', album_id, count(*) FROM fact
WHERE album_id IS NOT NULL AND album_id NOT IN (SELECT album_id FROM album) GROUP BY album_id
UNION ALL
SELECT 'artist_id', artist_id, count(*) FROM fact
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artist)
GROUP BY artist_id
UNION ALL
SELECT 'feature_id', feature_id, count(*) FROM fact
WHERE feature_id IS NOT NULL AND feature_id NOT IN (SELECT feature_id FROM feature)
GROUP BY feature_id"""

KEY_VIOLATIONS_SQL = with_ctes(ctes(KEYED)) + """,
song_c AS (
  SELECT DISTINCT 'song' AS table_name,
         CASE WHEN p.it.track.id IS NOT NULL AND p.utc IS NOT NULL THEN
           CAST(p.listener_id AS VARCHAR) || ':' || p.it.track.id ||
           CAST(epoch_ms(timezone('America/Chicago', timezone('UTC', p.utc))) // 1000 AS VARCHAR)
         END AS key, p.listener_id, p.it.played_at AS played_at
  FROM parsed p),
album_c AS (
  SELECT DISTINCT 'album' AS table_name, it.track.album.id AS key, it.track.album.name,
         it.track.album.release_date, it.track.album.total_tracks,
         it.track.album.external_urls['web'] AS url
  FROM items),
artist_c AS (
  SELECT DISTINCT 'artist' AS table_name, a.id AS key, a.name, a.external_urls['web'] AS url
  FROM (SELECT unnest(it.track.artists) AS a FROM items)),
feature_c AS (SELECT DISTINCT 'feature' AS table_name, id AS key, * FROM audio_features),
offered AS (
  SELECT table_name, key, count(*) AS candidates FROM song_c GROUP BY ALL
  UNION ALL SELECT table_name, key, count(*) FROM album_c GROUP BY ALL
  UNION ALL SELECT table_name, key, count(*) FROM artist_c GROUP BY ALL
  UNION ALL SELECT table_name, key, count(*) FROM feature_c GROUP BY ALL)
SELECT table_name, key, CASE WHEN key IS NULL THEN 'null_key' ELSE 'duplicate' END AS kind,
       candidates
FROM offered WHERE key IS NULL OR candidates > 1"""

# --- search resolution ---------------------------------------------------------------

SEARCH_SQL = """hits AS (
  SELECT DISTINCT query, tracks.items[1].artists[1].external_urls['web'] AS search_url
  FROM artist_searches),
by_url AS (
  SELECT external_urls['web'] AS search_url, min(id) AS matched_artist_id
  FROM artist_profiles WHERE external_urls['web'] IS NOT NULL GROUP BY 1),
resolved AS (
  SELECT a.artist_id, a.name, h.search_url, u.matched_artist_id, g.genre,
         coalesce(u.matched_artist_id = a.artist_id, FALSE) AS same_artist,
         h.query IS NOT NULL AS searched
  FROM artist a LEFT JOIN hits h ON h.query = a.name
  LEFT JOIN by_url u ON u.search_url = h.search_url
  LEFT JOIN genres g ON g.artist_id = u.matched_artist_id)"""

RESOLVE_ARTIST_BY_SEARCH_SQL = with_ctes(ctes(BASE + (ARTIST_SQL,)), SEARCH_SQL) + """
SELECT artist_id, name, search_url, matched_artist_id, genre, same_artist FROM resolved"""

SEARCH_MISMATCHES_SQL = with_ctes(ctes(BASE + (ARTIST_SQL,)), SEARCH_SQL) + """
SELECT artist_id, name, matched_artist_id,
       CASE WHEN NOT searched THEN 'no_search' WHEN search_url IS NULL THEN 'no_hit'
            WHEN matched_artist_id IS NULL THEN 'no_profile' ELSE 'other_artist' END AS reason
FROM resolved WHERE NOT same_artist"""

# --- positional fact ------------------------------------------------------------------

POSITIONAL_SQL = """whole AS (
  SELECT listener_id, fetched_at, any_value(items) AS items FROM play_responses
  GROUP BY listener_id, fetched_at),
whole_items AS (
  SELECT w.listener_id, w.fetched_at, p.pos - 1 AS item_pos, w.items[p.pos] AS it
  FROM whole w, (SELECT listener_id, fetched_at, generate_subscripts(items, 1) AS pos
                 FROM whole) p
  WHERE p.listener_id = w.listener_id AND p.fetched_at = w.fetched_at),
checked AS (
  SELECT *, CASE WHEN regexp_full_match(it.played_at,
                   '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?Z')
            THEN try_strptime(regexp_replace(it.played_at, '(\\.\\d{3})\\d+Z$', '\\1Z'),
                              ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) END AS utc
  FROM whole_items),
ok_responses AS (
  SELECT listener_id, fetched_at FROM checked GROUP BY ALL
  HAVING bool_and(it.track.id IS NOT NULL AND utc IS NOT NULL)),
pos_items AS (
  SELECT c.* FROM checked c JOIN ok_responses USING (listener_id, fetched_at)),
album_entries AS (
  SELECT listener_id, fetched_at, item_pos,
         CASE WHEN row_number() OVER (PARTITION BY listener_id, fetched_at, it.track.album.id
                                      ORDER BY item_pos) = 1
              THEN it.track.album.id END AS album_id
  FROM pos_items),
track_entries AS (
  SELECT listener_id, fetched_at, item_pos,
         CASE WHEN row_number() OVER (PARTITION BY listener_id, fetched_at, it.track.id
                                      ORDER BY item_pos) = 1
              THEN it.track.id END AS track_entry
  FROM pos_items),
credit_list AS (
  SELECT listener_id, fetched_at, item_pos, apos, it.track.artists[apos].id AS artist_id
  FROM (SELECT *, generate_subscripts(it.track.artists, 1) AS apos FROM pos_items)),
credit_entries AS (
  SELECT listener_id, fetched_at,
         row_number() OVER (PARTITION BY listener_id, fetched_at ORDER BY item_pos, apos) - 1
           AS j, artist_id,
         row_number() OVER (PARTITION BY listener_id, fetched_at, artist_id
                            ORDER BY item_pos, apos) AS occurrence
  FROM credit_list),
aligned AS (
  SELECT p.listener_id, p.fetched_at, CAST(p.item_pos AS INTEGER) AS item_pos,
         p.it.track.id || CAST(epoch_ms(timezone('America/Chicago', timezone('UTC', p.utc)))
                               // 1000 AS VARCHAR) AS unique_identifier,
         a.album_id, CASE WHEN c.occurrence = 1 THEN c.artist_id END AS artist_id,
         f.feature_id, p.it.track.duration_ms AS duration_played, f.loudness, g.genre
  FROM pos_items p
  JOIN album_entries a USING (listener_id, fetched_at, item_pos)
  JOIN track_entries t USING (listener_id, fetched_at, item_pos)
  LEFT JOIN credit_entries c ON c.listener_id = p.listener_id
       AND c.fetched_at = p.fetched_at AND c.j = p.item_pos
  LEFT JOIN feature f ON f.feature_id = t.track_entry
  LEFT JOIN artist g ON g.artist_id = CASE WHEN c.occurrence = 1 THEN c.artist_id END)"""

BUILD_FACT_POSITIONAL_SQL = with_ctes(ctes(STAR), POSITIONAL_SQL) + "SELECT * FROM aligned"

FACT_RECONCILIATION_SQL = with_ctes(ctes(STAR), POSITIONAL_SQL) + """
SELECT f.listener_id, f.unique_identifier, f.album_id, f.artist_id, f.feature_id,
       p.album_id AS positional_album_id, p.artist_id AS positional_artist_id,
       p.feature_id AS positional_feature_id
FROM fact f JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY listener_id, unique_identifier
                                              ORDER BY fetched_at, item_pos) AS rn
                 FROM aligned) WHERE rn = 1) p USING (listener_id, unique_identifier)
WHERE f.album_id IS DISTINCT FROM p.album_id OR f.artist_id IS DISTINCT FROM p.artist_id
   OR f.feature_id IS DISTINCT FROM p.feature_id"""

# --- insert-if-absent between the runs up to the split and the later ones -------------

SPLIT_SOURCES_SQL = """early AS (
  SELECT * FROM play_responses WHERE batch_id <= (SELECT b FROM split)),
late AS (
  SELECT * FROM play_responses WHERE batch_id > (SELECT b FROM split))"""

SPLIT_STAR = ([PARAMS_SQL, SPLIT_SOURCES_SQL] + ctes(STAR, "s_", "early")
              + ctes(STAR, "i_", "late"))

NEW_SONG_ROWS_SQL = with_ctes(SPLIT_STAR) + f"""
SELECT {SONG_COLUMNS} FROM i_song i WHERE NOT EXISTS (
  SELECT 1 FROM s_song s WHERE s.listener_id = i.listener_id
                          AND s.unique_identifier = i.unique_identifier)"""
NEW_ALBUM_ROWS_SQL = with_ctes(SPLIT_STAR) + f"""
SELECT {ALBUM_COLUMNS} FROM i_album WHERE album_id NOT IN (SELECT album_id FROM s_album)"""
NEW_ARTIST_ROWS_SQL = with_ctes(SPLIT_STAR) + f"""
SELECT {ARTIST_COLUMNS} FROM i_artist WHERE artist_id NOT IN (SELECT artist_id FROM s_artist)"""
NEW_FEATURE_ROWS_SQL = with_ctes(SPLIT_STAR) + f"""
SELECT {FEATURE_COLUMNS} FROM i_feature
WHERE feature_id NOT IN (SELECT feature_id FROM s_feature)"""
NEW_FACT_ROWS_SQL = with_ctes(SPLIT_STAR) + f"""
SELECT {FACT_COLUMNS} FROM i_fact i WHERE NOT EXISTS (
  SELECT 1 FROM s_fact s WHERE s.listener_id = i.listener_id
                          AND s.unique_identifier = i.unique_identifier)"""
NEW_FACT_ROWS_ALL_KEYS_SQL = with_ctes(SPLIT_STAR) + f"""
SELECT {FACT_COLUMNS} FROM i_fact i WHERE NOT EXISTS (
  SELECT 1 FROM s_fact s WHERE s.listener_id = i.listener_id
     AND s.unique_identifier = i.unique_identifier AND s.album_id = i.album_id
     AND s.artist_id = i.artist_id AND s.feature_id = i.feature_id)"""

LOAD_INCREMENT_SQL = with_ctes(SPLIT_STAR) + """
SELECT 'song' AS table_name, count(*) AS rows_inserted FROM i_song i WHERE NOT EXISTS (
  SELECT 1 FROM s_song s WHERE s.listener_id = i.listener_id
                          AND s.unique_identifier = i.unique_identifier)
UNION ALL SELECT 'album', count(*) FROM i_album
  WHERE album_id NOT IN (SELECT album_id FROM s_album)
UNION ALL SELECT 'artist', count(*) FROM i_artist
  WHERE artist_id NOT IN (SELECT artist_id FROM s_artist)
UNION ALL SELECT 'feature', count(*) FROM i_feature
  WHERE feature_id NOT IN (SELECT feature_id FROM s_feature)
UNION ALL SELECT 'fact', count(*) FROM i_fact i WHERE NOT EXISTS (
  SELECT 1 FROM s_fact s WHERE s.listener_id = i.listener_id
                          AND s.unique_identifier = i.unique_identifier)"""

# --- whole loads: rows per table, per landing run and per listener and date ----------


def table_counts(column: str, skip: tuple[str, ...] = ()) -> str:
    parts = [f"SELECT '{t}' AS table_name, CAST(0 AS BIGINT) AS {column}" if t in skip
             else f"SELECT '{t}' AS table_name, count(*) AS {column} FROM {t}"
             for t in ("song", "album", "artist", "feature", "fact")]
    return "\nUNION ALL ".join(parts)


ETL_LOAD_SQL = with_ctes(ctes(STAR)) + table_counts("rows_inserted")
RERUN_LOAD_SQL = with_ctes(ctes(STAR)) + table_counts("rows_inserted", ("song", "album"))
APPROX_EXACT_TRACK_REACH_SQL = with_ctes(METRIC_BASE) + f"""
SELECT track_id, count(DISTINCT listener_id) AS listeners FROM song
WHERE {_window()} GROUP BY track_id"""

APPROX_EXACT_ACTIVE_LISTENERS_SQL = with_ctes(METRIC_BASE) + """
SELECT play_date, count(DISTINCT listener_id) AS listeners, count(*) AS plays
FROM song GROUP BY play_date"""

# --- genres and audio measures of the week ----------------------------------------

TOP_GENRES_SQL = with_ctes(METRIC_STAR) + """,
genre_plays AS (
  SELECT unnest(string_split(f.genre, ', ')) AS genre
  FROM fact f JOIN song s USING (listener_id, unique_identifier)
  WHERE f.genre IS NOT NULL AND f.genre <> ''
    AND s.date_time_played > CAST((SELECT d FROM as_of) - INTERVAL 7 DAY AS TIMESTAMP))
SELECT CAST(rank AS INTEGER) AS rank, genre, times_played FROM (
  SELECT *, row_number() OVER (ORDER BY times_played DESC, genre ASC NULLS LAST) AS rank
  FROM (SELECT genre, CAST(count(*) AS INTEGER) AS times_played FROM genre_plays
        GROUP BY genre))
WHERE rank <= 10"""

AUDIO_PROFILE_BY_LISTENER_SQL = with_ctes(METRIC_STAR) + f"""
SELECT f.listener_id, count(*) AS plays, avg(ft.danceability) AS danceability,
       avg(ft.energy) AS energy, avg(ft.valence) AS valence, avg(ft.tempo) AS tempo
FROM fact f JOIN song s USING (listener_id, unique_identifier)
JOIN feature ft ON ft.feature_id = f.feature_id
WHERE {_window('s.date_time_played')}
GROUP BY f.listener_id"""

# --- the weekly report: one row per listener with four ranked sections -------------


def _section(name: str, inner: str, fields: list[str], by: str) -> str:
    packed = ", ".join(f"{f} := {f}" for f in fields)
    return f"""{name} AS (
  SELECT {by}, list(struct_pack({packed}) ORDER BY rank) AS {name}
  FROM ({inner}) GROUP BY {by})"""


def _report_sections(by: str, where: str | None, song: str, pwa: str, decades: str) -> list[str]:
    where = where or "TRUE"
    return [
        f"""hours AS (
  SELECT {by}, {hours_expr()} AS total FROM {song} WHERE {where} GROUP BY {by})""",
        _section("top_track_artists", _top(pwa, ["track_name", "artist_name"], "times_played",
                                           "count(*)", 10, by, where=where),
                 ["rank", "track_name", "artist_name", "times_played"], by),
        _section("top_tracks", _top(song, ["track_name"], "most_listened", "count(track_name)",
                                    5, by, {"track_name": "track"}, where=where),
                 ["rank", "track", "most_listened"], by),
        _section("top_artists", _top(pwa, ["artist_name"], "number_of_song_played", "count(*)",
                                     10, by, {"artist_name": "name"}, where=where),
                 ["rank", "name", "number_of_song_played"], by),
        _section("decade_list", _top(decades, ["decade"], "total_played", "count(*)", None, by,
                                     where=where),
                 ["rank", "decade", "total_played"], by),
    ]


def _report_select(by_join: str, period: str) -> str:
    return f"""
SELECT {by_join}, {period} AS period,
       coalesce(h.total, CAST(0 AS DECIMAL(38,2))) AS total_hours,
       coalesce(a.top_track_artists, []) AS top_track_artists,
       coalesce(t.top_tracks, []) AS top_tracks,
       coalesce(r.top_artists, []) AS top_artists,
       coalesce(d.decade_list, []) AS decades
FROM population p
LEFT JOIN hours h USING (BY_COLS) LEFT JOIN top_track_artists a USING (BY_COLS)
LEFT JOIN top_tracks t USING (BY_COLS) LEFT JOIN top_artists r USING (BY_COLS)
LEFT JOIN decade_list d USING (BY_COLS)"""


WEEKLY_REPORT_SQL = with_ctes(
    METRIC_STAR, "population AS (SELECT DISTINCT listener_id FROM song)",
    _report_sections("listener_id", _window(), "song", "pwa", "decades")) + _report_select(
    "p.listener_id",
    "strftime((SELECT d FROM as_of) - 6, '%Y-%m-%d') || ' - ' || "
    "strftime((SELECT d FROM as_of), '%Y-%m-%d')").replace("BY_COLS", "listener_id")

WEEKLY_REPORT_BACKFILL_SQL = with_ctes(
    METRIC_STAR, REPORT_DATES_SQL,
    f"tagged_song AS {_tagged('song')}", f"tagged_pwa AS {_tagged('pwa')}",
    f"tagged_decades AS {_tagged('decades')}",
    "population AS (SELECT DISTINCT listener_id, as_of FROM tagged_song)",
    _report_sections("listener_id, as_of", None, "tagged_song", "tagged_pwa",
                     "tagged_decades")) + _report_select(
    "p.listener_id, p.as_of",
    "strftime(p.as_of - 6, '%Y-%m-%d') || ' - ' || strftime(p.as_of, '%Y-%m-%d')").replace(
    "BY_COLS", "listener_id, as_of")

# --- the five metric table functions, called together --------------------------------

METRIC_TABLE_FUNCTIONS_SQL = with_ctes(METRIC_STAR) + f"""
SELECT 'get_most_listened_last_7days' AS function, rank, track AS label1,
       CAST(NULL AS VARCHAR) AS label2, CAST(most_listened AS DECIMAL(38,2)) AS value
FROM ({_top("song", ["track_name"], "most_listened", "count(track_name)", 5, "",
            {"track_name": "track"})})
UNION ALL
SELECT 'get_total_time_listened_hrs_last_7days', CAST(NULL AS INTEGER), NULL, NULL,
       total_time_listened_hrs FROM ({_hours(False)})
UNION ALL
SELECT 'get_song_artist_most_popular_last_7days', rank, track_name, artist_name,
       CAST(times_played AS DECIMAL(38,2))
FROM ({_top("pwa", ["track_name", "artist_name"], "times_played", "count(*)", 10)})
UNION ALL
SELECT 'get_artist_played_last_7days', rank, name, NULL,
       CAST(number_of_song_played AS DECIMAL(38,2))
FROM ({_top("pwa", ["artist_name"], "number_of_song_played", "count(*)", 10, "",
            {"artist_name": "name"})})
UNION ALL
SELECT 'get_top_decades_last_7days', rank, decade, NULL, CAST(total_played AS DECIMAL(38,2))
FROM ({_top("decades", ["decade"], "total_played", "count(*)", None)})"""

# --- sessions, sequences and features over time ------------------------------------

SESSIONS_SQL = """marked AS (
  SELECT *, CASE WHEN lag(utc) OVER w IS NULL OR utc - lag(utc) OVER w >= INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS starts
  FROM song WINDOW w AS (PARTITION BY listener_id ORDER BY utc, unique_identifier)),
sat AS (
  SELECT *, sum(starts) OVER (PARTITION BY listener_id ORDER BY utc, unique_identifier) AS session
  FROM marked)"""

LISTENING_SESSIONS_SQL = with_ctes(ctes(BASE), SESSIONS_SQL) + f"""
SELECT listener_id, min(utc) AS session_start, max(utc) AS session_end, count(*) AS plays,
       {hours_expr()} AS hours
FROM sat GROUP BY listener_id, session"""

# Lists every run of up to twelve tracks, which is longer than any frequent one in small tables.
FREQUENT_TRACK_SEQUENCES_SQL = ("WITH RECURSIVE " + with_ctes(ctes(BASE), SESSIONS_SQL)[len("WITH "):].rstrip() + """,
placed AS (
  SELECT listener_id, session, track_id,
         row_number() OVER (PARTITION BY listener_id, session ORDER BY utc, unique_identifier) AS place
  FROM sat),
runs AS (
  SELECT listener_id, session, place AS last_place, [track_id] AS tracks FROM placed
  UNION ALL
  SELECT r.listener_id, r.session, p.place, list_append(r.tracks, p.track_id)
  FROM runs r JOIN placed p ON p.listener_id = r.listener_id AND p.session = r.session AND p.place = r.last_place + 1
  WHERE len(r.tracks) < 12)
SELECT tracks, count(DISTINCT listener_id) AS listeners, count(*) AS times
FROM runs WHERE len(tracks) > 1 GROUP BY tracks HAVING count(DISTINCT listener_id) >= 3""")

FEATURES_AS_OF_PLAY_SQL = with_ctes(ctes(BASE)) + """,
records AS (SELECT DISTINCT * FROM audio_features)
SELECT s.listener_id, s.unique_identifier, s.track_id, s.batch_id AS loaded_batch_id,
       r.batch_id AS feature_batch_id, CAST(r.danceability AS DECIMAL(18,10)) AS danceability,
       CAST(r.energy AS DECIMAL(18,10)) AS energy, r.key, CAST(r.loudness AS DECIMAL(18,10)) AS loudness, r.mode,
       CAST(r.speechiness AS DECIMAL(18,10)) AS speechiness, CAST(r.acousticness AS DECIMAL(18,10)) AS acousticness,
       CAST(r.instrumentalness AS DECIMAL(18,10)) AS instrumentalness, CAST(r.liveness AS DECIMAL(18,10)) AS liveness,
       CAST(r.valence AS DECIMAL(18,10)) AS valence, CAST(r.tempo AS DECIMAL(18,10)) AS tempo
FROM song s ASOF LEFT JOIN records r ON r.id = s.track_id AND s.batch_id >= r.batch_id"""

HEAVY_HITTER_TRACKS_SQL = with_ctes(ctes(BASE)) + """
SELECT track_id, count(*) AS plays FROM song GROUP BY track_id"""

YEAR_IN_REVIEW_SQL = with_ctes(ctes(STAR + (PWA_SQL,))) + f""",
years AS (SELECT *, CAST(year(play_date) AS INTEGER) AS year FROM song),
totals AS (
  SELECT listener_id, year, count(*) AS plays, {hours_expr()} AS hours, count(DISTINCT track_id) AS tracks
  FROM years GROUP BY listener_id, year),
runs AS (
  SELECT listener_id, year, play_date - CAST(row_number() OVER (PARTITION BY listener_id, year ORDER BY play_date) AS INTEGER) AS run
  FROM (SELECT DISTINCT listener_id, year, play_date FROM years)),
streaks AS (
  SELECT listener_id, year, CAST(max(n) AS INTEGER) AS longest_streak
  FROM (SELECT listener_id, year, run, count(*) AS n FROM runs GROUP BY ALL) GROUP BY listener_id, year),
named AS (
  SELECT listener_id, CAST(year(date_time_played) AS INTEGER) AS year, artist_name, count(*) AS n FROM pwa GROUP BY ALL),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY year, artist_name ORDER BY n DESC) AS place,
         row_number() OVER (PARTITION BY listener_id, year ORDER BY n DESC, artist_name ASC NULLS LAST) AS best
  FROM named)
SELECT t.listener_id, t.year, t.plays, t.hours, t.tracks, s.longest_streak, r.artist_name AS top_artist,
       r.n AS top_artist_plays, r.place AS top_artist_rank
FROM totals t JOIN streaks s USING (listener_id, year)
LEFT JOIN ranked r ON r.listener_id = t.listener_id AND r.year = t.year AND r.best = 1"""
