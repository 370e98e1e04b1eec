"""Reference SQL for the table-driven results, in DuckDB's dialect.

Each constant states what one table-driven run in :mod:`cinetally.plans.tables`
returns, as SQL over views named after the input tables (``rating_lines``,
``movie_lines``, ``favourite_lines``, ``named_favourite_lines``, ``like_count_lines``,
``rating_log``). They are written independently of the Spark code, as a second
statement of the same rules, and the tests compare both. Rating literals here accept
decimal, ``NaN`` and ``Infinity`` spellings with an optional ``f``/``d`` suffix; the
hexadecimal form is covered by the unit tests instead.
"""

from __future__ import annotations

from cinetally.functions.text import _DIGITS_FROM, _DIGITS_TO


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _split(x: str, delimiter_sql: str, delimiter_re: str) -> str:
    return f"string_split(regexp_replace({x}, '{delimiter_re}+$', ''), {delimiter_sql})"


_LITERAL = (
    r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)"
)


def _is_literal(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '{_LITERAL}'), false)"


def _value(x: str) -> str:
    return f"try_cast(regexp_replace({x}, '[fFdD]$', '') AS DOUBLE)"


def _title(x: str) -> str:
    return f"CASE WHEN contains({x}, ')') THEN {_trim(f'regexp_extract({x}, ' + chr(39) + '(?s)^(.*[)])' + chr(39) + ', 1)')} END"


_ELIGIBLE = "(rating IS NOT NULL AND movie_id IS NOT NULL AND rating > 4.9e-324 AND NOT isnan(rating))"

_TAB = "chr(9)"

# Lenient rating ingest over all rating lines.
_RATINGS_LENIENT = f"""
rl_t AS (SELECT file_name, line_no, line, {_trim('line')} AS t FROM rating_lines),
rl_f AS (SELECT *, {_split('t', "','", ',')} AS f FROM rl_t),
rl_s AS (
  SELECT file_name, line_no, line, f, {_trim('f[3]')} AS r,
    CASE WHEN line_no = 0 AND contains(lower(t), 'userid') THEN 'header'
         WHEN len(f) < 4 THEN 'short'
         WHEN NOT {_is_literal(_trim('f[3]'))} THEN 'bad_rating'
         ELSE 'ok' END AS status
  FROM rl_f),
ratings_lenient AS (
  SELECT file_name, line_no, line, status,
    CASE WHEN status = 'ok' THEN {_trim('f[1]')} END AS user_id,
    CASE WHEN status = 'ok' THEN {_trim('f[2]')} END AS movie_id,
    CASE WHEN status = 'ok' THEN {_value('r')} END AS rating
  FROM rl_s),
ok_ratings AS (SELECT * FROM ratings_lenient WHERE status = 'ok')"""

# Favourites of the lenient job.
_LENIENT_FAVOURITES = f"""
lenient_favourites AS (
  SELECT user_id, movie_id FROM ok_ratings WHERE {_ELIGIBLE}
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) = 1)"""

# Strict rule fields over all rating lines.
_STRICT_FIELDS = f"""
rs_f AS (SELECT file_name, line_no, line, {_split('line', "','", ',')} AS f FROM rating_lines),
strict_fields AS (
  SELECT file_name, line_no, line, {_trim('f[1]')} AS user_id, {_trim('f[2]')} AS movie_id,
    {_trim('f[3]')} AS rating_text, line_no <> 0 AND len(f) >= 3 AS keep,
    {_is_literal(_trim('f[3]'))} AS rating_ok
  FROM rs_f)"""

_MOVIES = f"""
mv_t AS (SELECT file_name, line_no, line, {_trim('line')} AS t FROM movie_lines),
movies_ingested AS (
  SELECT file_name, line_no, line,
    CASE WHEN line_no = 0 AND contains(lower(t), 'movieid') THEN 'header'
         WHEN position(',' IN t) = 0 THEN 'short' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN {_trim("substr(t, 1, position(',' IN t) - 1)")} END AS movie_id,
    CASE WHEN status = 'ok' THEN {_trim("substr(t, position(',' IN t) + 1)")} END AS movie_name
  FROM mv_t),
movies AS (SELECT movie_id, movie_name FROM movies_ingested WHERE status = 'ok'),
catalogue AS (SELECT movie_id, max(movie_name) AS movie_name, count(*) AS listings
              FROM movies GROUP BY movie_id)"""

_FAVOURITE_LINES = f"""
fl_f AS (SELECT file_name, line_no, line, {_split('line', _TAB, chr(92) + 't')} AS f FROM favourite_lines),
favourites_ingested AS (
  SELECT file_name, line_no, line, CASE WHEN len(f) < 2 THEN 'short' ELSE 'ok' END AS status,
    CASE WHEN len(f) >= 2 THEN {_trim('f[1]')} END AS user_id,
    CASE WHEN len(f) >= 2 THEN {_trim('f[2]')} END AS movie_id
  FROM fl_f),
ok_favourites AS (SELECT * FROM favourites_ingested WHERE status = 'ok')"""

_NAMED_LINES = f"""
nl_f AS (SELECT file_name, line_no, line, {_split(_trim('line'), _TAB, chr(92) + 't')} AS f
         FROM named_favourite_lines),
named_ingested AS (
  SELECT file_name, line_no, line,
    CASE WHEN len(f) < 2 THEN 'short' WHEN len(f) > 2 THEN 'long' ELSE 'ok' END AS status,
    CASE WHEN len(f) = 2 THEN {_trim('f[1]')} END AS user_id,
    CASE WHEN len(f) = 2 THEN {_trim('f[2]')} END AS movie_name
  FROM nl_f),
titled_named AS (
  SELECT file_name, line_no, user_id, {_title('movie_name')} AS title
  FROM named_ingested WHERE status = 'ok' AND contains(movie_name, ')')),
like_counts AS (SELECT title, count(*) AS like_count FROM titled_named GROUP BY title)"""

_INT32 = r"[+-]?\p{Nd}+"

_LIKE_COUNT_LINES = f"""
lc_f AS (SELECT file_name, line_no, line, {_split(_trim('line'), _TAB, chr(92) + 't')} AS f
         FROM like_count_lines),
lc_v AS (
  SELECT *, CASE WHEN regexp_full_match({_trim('f[2]')}, '{_INT32}')
    THEN try_cast(translate({_trim('f[2]')}, '{_DIGITS_FROM}', '{_DIGITS_TO}') AS INTEGER) END AS v
  FROM lc_f),
like_counts_ingested AS (
  SELECT file_name, line_no, line,
    CASE WHEN len(f) < 2 THEN 'short' WHEN len(f) > 2 THEN 'long'
         WHEN v IS NULL THEN 'bad_count' ELSE 'ok' END AS status,
    CASE WHEN len(f) = 2 AND v IS NOT NULL THEN {_trim('f[1]')} END AS title,
    CASE WHEN len(f) = 2 AND v IS NOT NULL THEN CAST(v AS BIGINT) END AS like_count
  FROM lc_v)"""

_LOG_FAVOURITES = f"""
eligible AS (SELECT * FROM rating_log WHERE {_ELIGIBLE}),
log_favourites AS (
  SELECT user_id, movie_id FROM eligible
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) = 1),
log_top AS (
  SELECT user_id, movie_id, rating FROM eligible
  QUALIFY rating = max(rating) OVER (PARTITION BY user_id))"""

_LOG_NAMES = f"""{_LOG_FAVOURITES},{_MOVIES},
log_named AS (SELECT f.user_id, f.movie_id, c.movie_name
              FROM log_favourites f JOIN catalogue c USING (movie_id)),
log_titled AS (SELECT *, {_title('movie_name')} AS title FROM log_named WHERE contains(movie_name, ')')),
log_like_counts AS (SELECT title, count(*) AS like_count FROM log_titled GROUP BY title)"""

# The name join of favourite lines to the catalogue.
_NAMES = f"""{_FAVOURITE_LINES},{_MOVIES},
named AS (SELECT f.user_id, f.movie_id, c.movie_name
          FROM ok_favourites f JOIN catalogue c USING (movie_id)),
unmatched AS (
  SELECT coalesce(f.movie_id, c.movie_id) AS movie_id,
         CASE WHEN c.movie_id IS NULL THEN 'catalogue' ELSE 'favourites' END AS missing_side
  FROM (SELECT DISTINCT movie_id FROM ok_favourites) f
  FULL OUTER JOIN (SELECT DISTINCT movie_id FROM movies) c USING (movie_id)
  WHERE f.movie_id IS NULL OR c.movie_id IS NULL)"""

# The end-to-end chain with both text hand-offs.
_CHAIN = f"""{_RATINGS_LENIENT},{_LENIENT_FAVOURITES},{_MOVIES},
fav_lines AS (SELECT user_id AS sent_user, movie_id AS sent_movie,
                     coalesce(user_id, '') || chr(9) || coalesce(movie_id, '') AS line
              FROM lenient_favourites),
fav_f AS (SELECT *, {_split('line', _TAB, chr(92) + 't')} AS f FROM fav_lines),
fav_reread AS (SELECT *, len(f) >= 2 AS ok, {_trim('f[1]')} AS user_id, {_trim('f[2]')} AS movie_id
               FROM fav_f),
chain_named AS (SELECT r.user_id, r.movie_id, c.movie_name
                FROM fav_reread r JOIN catalogue c USING (movie_id) WHERE r.ok),
chain_unmatched AS (
  SELECT coalesce(f.movie_id, c.movie_id) AS movie_id
  FROM (SELECT DISTINCT movie_id FROM fav_reread WHERE ok) f
  FULL OUTER JOIN (SELECT DISTINCT movie_id FROM movies) c USING (movie_id)
  WHERE f.movie_id IS NULL OR c.movie_id IS NULL),
named_f AS (SELECT *, {_split(_trim("coalesce(user_id, '') || chr(9) || coalesce(movie_name, '')"), _TAB, chr(92) + 't')} AS f
            FROM chain_named),
named_reread AS (SELECT *, len(f) = 2 AS ok, {_trim('f[2]')} AS reread_name FROM named_f),
chain_titled AS (SELECT {_title('reread_name')} AS title FROM named_reread
                 WHERE ok AND contains(reread_name, ')')),
chain_like_counts AS (SELECT title, count(*) AS like_count FROM chain_titled GROUP BY title)"""


def _with(body: str, query: str) -> str:
    return f"WITH {body.strip().lstrip(',')}\n{query}"


def _groups(counts: str) -> str:
    return (
        f"SELECT like_count, string_agg(title, ' ' ORDER BY title) AS titles FROM {counts} "
        "GROUP BY like_count"
    )


INGEST_RATINGS_LENIENT_SQL = _with(
    _RATINGS_LENIENT,
    "SELECT file_name, line_no, status, user_id, movie_id, rating FROM ratings_lenient",
)
RATINGS_QUARANTINE_SQL = _with(
    _RATINGS_LENIENT,
    "SELECT file_name, line_no, status AS reason, line FROM ratings_lenient "
    "WHERE status IN ('short', 'bad_rating')",
)
INGEST_STATUS_BY_FILE_SQL = _with(
    _RATINGS_LENIENT,
    "SELECT file_name, count(*) AS lines, count_if(status = 'header') AS header, "
    "count_if(status = 'short') AS short, count_if(status = 'bad_rating') AS bad_rating, "
    "count_if(status = 'ok') AS ok FROM ratings_lenient GROUP BY file_name",
)
USERS_WITHOUT_FAVOURITE_SQL = _with(
    _RATINGS_LENIENT,
    f"SELECT user_id, count(*) AS ok_lines FROM ok_ratings GROUP BY user_id "
    f"HAVING NOT bool_or({_ELIGIBLE})",
)
HIGHEST_RATED_LENIENT_SQL = _with(
    _RATINGS_LENIENT + "," + _LENIENT_FAVOURITES, "SELECT * FROM lenient_favourites"
)
FAVOURITES_TSV_OUTPUT_SQL = _with(
    _RATINGS_LENIENT + "," + _LENIENT_FAVOURITES,
    "SELECT row_number() OVER (ORDER BY user_id) AS seq, user_id || chr(9) || movie_id AS line "
    "FROM lenient_favourites",
)
STRICT_BLOCKING_LINES_SQL = _with(
    _STRICT_FIELDS,
    "SELECT file_name, line_no, line, rating_text FROM strict_fields WHERE keep AND NOT rating_ok",
)
INGEST_RATINGS_STRICT_SQL = _with(
    _STRICT_FIELDS,
    f"SELECT file_name, line_no, user_id, movie_id, {_value('rating_text')} AS rating "
    "FROM strict_fields WHERE keep AND starts_with(file_name, 'exports/legacy/')",
)
HIGHEST_RATED_STRICT_SQL = _with(
    _STRICT_FIELDS,
    f"""SELECT user_id, movie_id FROM (
      SELECT user_id, movie_id, {_value('rating_text')} AS rating FROM strict_fields
      WHERE keep AND starts_with(file_name, 'exports/legacy/')) s
    WHERE {_ELIGIBLE}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) = 1""",
)
HEADER_LINES_BY_FILE_SQL = f"""
WITH first AS (SELECT file_name, line,
  {_split('line', "','", ',')} AS f, {_trim('line')} AS t FROM rating_lines WHERE line_no = 0)
SELECT file_name, line AS first_line, true AS strict_drops,
  contains(lower(t), 'userid') AS lenient_header,
  len(f) >= 3 AND {_is_literal(_trim('f[3]'))} AS lost_rating
FROM first"""

INGEST_MOVIES_SQL = _with(
    _MOVIES, "SELECT file_name, line_no, status, movie_id, movie_name FROM movies_ingested"
)
CATALOGUE_QUARANTINE_SQL = _with(
    _MOVIES,
    "SELECT file_name, line_no, line, status AS reason FROM movies_ingested WHERE status = 'short'",
)
DEDUPE_MOVIES_SQL = _with(_MOVIES, "SELECT movie_id, movie_name, listings FROM catalogue")
CATALOGUE_TITLES_SQL = _with(
    _MOVIES, f"SELECT movie_id, movie_name, {_title('movie_name')} AS title FROM catalogue"
)
CATALOGUE_DUPLICATE_IDS_SQL = _with(
    _MOVIES,
    "SELECT movie_id, count(*) AS rows, count(DISTINCT movie_name) AS distinct_names, "
    "max(movie_name) AS kept_name FROM movies GROUP BY movie_id HAVING count(*) > 1",
)
TITLE_COLLISIONS_SQL = _with(
    _MOVIES,
    f"""SELECT title, count(*) AS movies, list_sort(list(movie_id)) AS movie_ids FROM (
      SELECT movie_id, {_title('movie_name')} AS title FROM catalogue) t
    WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2""",
)

INGEST_FAVOURITES_SQL = _with(
    _FAVOURITE_LINES, "SELECT file_name, line_no, status, user_id, movie_id FROM favourites_ingested"
)
HIGHEST_RATED_NAMES_SQL = _with(_NAMES, "SELECT user_id, movie_id, movie_name FROM named")
NAMED_FAVOURITES_TSV_OUTPUT_SQL = _with(
    _NAMES,
    "SELECT row_number() OVER (ORDER BY movie_id, user_id) AS seq, "
    "user_id || chr(9) || movie_name AS line FROM named",
)
UNMATCHED_MOVIE_KEYS_SQL = _with(_NAMES, "SELECT movie_id, missing_side FROM unmatched")
UNKNOWN_FAVOURITE_MOVIES_SQL = _with(
    _NAMES,
    "SELECT file_name, line_no, user_id, movie_id FROM ok_favourites "
    "WHERE movie_id NOT IN (SELECT movie_id FROM movies)",
)
LIKE_GROUPS_FROM_FAVOURITES_SQL = _with(
    _NAMES,
    f""", nf AS (SELECT {_split(_trim("coalesce(user_id, '') || chr(9) || coalesce(movie_name, '')"), _TAB, chr(92) + 't')} AS f FROM named),
    nt AS (SELECT {_title(_trim('f[2]'))} AS title FROM nf WHERE len(f) = 2 AND contains(f[2], ')')),
    lc AS (SELECT title, count(*) AS like_count FROM nt GROUP BY title)
    {_groups('lc')}""".replace("WITH ,", "WITH "),
)

INGEST_NAMED_FAVOURITES_SQL = _with(
    _NAMED_LINES, "SELECT file_name, line_no, status, user_id, movie_name FROM named_ingested"
)
EXTRACT_TITLE_SQL = _with(_NAMED_LINES, "SELECT file_name, line_no, user_id, title FROM titled_named")
LIKE_COUNT_PER_TITLE_SQL = _with(_NAMED_LINES, "SELECT title, like_count FROM like_counts")
LIKE_COUNTS_TSV_OUTPUT_SQL = _with(
    _NAMED_LINES,
    "SELECT row_number() OVER (ORDER BY title) AS seq, "
    "title || chr(9) || CAST(like_count AS VARCHAR) AS line FROM like_counts",
)
TITLES_BY_LIKE_COUNT_ARRAY_SQL = _with(
    _NAMED_LINES,
    "SELECT like_count, list_sort(list(title)) AS titles, count(*) AS n_titles "
    "FROM like_counts GROUP BY like_count",
)
LIKE_COUNT_GROUPS_SQL = _with(_NAMED_LINES, _groups("like_counts"))
LIKE_GROUPS_TSV_OUTPUT_SQL = _with(
    _NAMED_LINES,
    f""", g AS ({_groups('like_counts')})
    SELECT row_number() OVER (ORDER BY like_count) AS seq,
           CAST(like_count AS VARCHAR) || chr(9) || titles AS line FROM g""".replace(
        "\n, g", ", g"
    ),
)
LIKE_COUNT_REJECTS_SQL = _with(
    _NAMED_LINES,
    "SELECT file_name, line_no, line, CASE WHEN status <> 'ok' THEN status ELSE 'no_paren' END "
    "AS reason FROM named_ingested WHERE status <> 'ok' OR NOT contains(movie_name, ')')",
)

INGEST_LIKE_COUNTS_SQL = _with(
    _LIKE_COUNT_LINES, "SELECT file_name, line_no, status, title, like_count FROM like_counts_ingested"
)
LIKE_GROUPS_FROM_COUNTS_SQL = _with(
    _LIKE_COUNT_LINES,
    "SELECT like_count, string_agg(title, ' ' ORDER BY title) AS titles "
    "FROM like_counts_ingested WHERE status = 'ok' GROUP BY like_count",
)

HANDOFF_QUARANTINE_SQL = _with(
    _FAVOURITE_LINES + "," + _NAMED_LINES + "," + _LIKE_COUNT_LINES,
    """SELECT 'favourite_lines' AS source, file_name, line_no, line, status AS reason
         FROM favourites_ingested WHERE status <> 'ok'
       UNION ALL SELECT 'named_favourite_lines', file_name, line_no, line, status
         FROM named_ingested WHERE status <> 'ok'
       UNION ALL SELECT 'like_count_lines', file_name, line_no, line, status
         FROM like_counts_ingested WHERE status <> 'ok'""",
)

ELIGIBLE_RATINGS_SQL = _with(
    _LOG_FAVOURITES, "SELECT event_id, user_id, movie_id, rating FROM eligible"
)
FAVOURITE_PER_USER_SQL = _with(_LOG_FAVOURITES, "SELECT user_id, movie_id FROM log_favourites")
FAVOURITE_COUNT_PER_MOVIE_SQL = _with(
    _LOG_FAVOURITES, "SELECT movie_id, count(*) AS users FROM log_favourites GROUP BY movie_id"
)
USERS_WITHOUT_FAVOURITE_LOG_SQL = (
    f"SELECT user_id, count(*) AS rows FROM rating_log GROUP BY user_id "
    f"HAVING NOT bool_or(coalesce({_ELIGIBLE}, false))"
)
FAVOURITE_CHANGES_FROM_LOG_SQL = f"""
WITH eligible AS (SELECT * FROM rating_log WHERE {_ELIGIBLE}),
running AS (
  SELECT user_id, arrived_at, event_id,
         min({{'neg_score': -rating, 'item': movie_id}}) OVER (
           PARTITION BY user_id ORDER BY arrived_at, event_id, movie_id, rating
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING).item AS previous_movie_id,
         min({{'neg_score': -rating, 'item': movie_id}}) OVER (
           PARTITION BY user_id ORDER BY arrived_at, event_id, movie_id, rating
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW).item AS movie_id
  FROM eligible)
SELECT * FROM running WHERE previous_movie_id IS DISTINCT FROM movie_id
"""
LIKE_COUNT_CHANGES_FROM_LOG_SQL = _with(
    f"""{_MOVIES},
changes AS ({FAVOURITE_CHANGES_FROM_LOG_SQL}),
titles AS (SELECT movie_id, {_title('movie_name')} AS title FROM catalogue WHERE contains(movie_name, ')')),
deltas AS (
  SELECT t.title, d.arrived_at, d.event_id, sum(d.delta) AS delta
  FROM (SELECT arrived_at, event_id, previous_movie_id AS movie_id, -1 AS delta FROM changes
        UNION ALL SELECT arrived_at, event_id, movie_id, 1 FROM changes) d
  JOIN titles t USING (movie_id)
  GROUP BY ALL HAVING sum(d.delta) <> 0)""",
    "SELECT title, arrived_at, event_id, CAST(sum(delta) OVER (PARTITION BY title ORDER BY arrived_at, event_id "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS like_count FROM deltas",
)
TITLE_LIKE_PEAKS_SQL = f"""
WITH history AS ({LIKE_COUNT_CHANGES_FROM_LOG_SQL}),
peaks AS (SELECT title, min({{'neg': -like_count, 'arrived_at': arrived_at, 'event_id': event_id}}) AS p
          FROM history GROUP BY title)
SELECT title, -p.neg AS peak_like_count, p.arrived_at AS arrived_at, p.event_id AS event_id FROM peaks
"""
COPIED_LOG_EVENTS_SQL = (
    "SELECT event_id, user_id, movie_id, rating, rated_at, arrived_at, source, count(*) AS copies "
    "FROM rating_log GROUP BY ALL HAVING count(*) > 1"
)
FAVOURITE_WITH_RATING_SQL = _with(
    _LOG_FAVOURITES,
    "SELECT user_id, min(movie_id) AS movie_id, max(rating) AS top_rating, "
    "count(DISTINCT movie_id) AS tied_movies FROM log_top GROUP BY user_id",
)
TIED_TOP_MOVIES_SQL = _with(
    _LOG_FAVOURITES,
    "SELECT user_id, max(rating) AS top_rating, list_sort(list(DISTINCT movie_id)) AS movie_ids "
    "FROM log_top GROUP BY user_id HAVING count(DISTINCT movie_id) >= 2",
)
FAVOURITE_NAMES_FROM_LOG_SQL = _with(_LOG_NAMES, "SELECT user_id, movie_id, movie_name FROM log_named")
LIKE_COUNTS_FROM_LOG_SQL = _with(_LOG_NAMES, "SELECT title, like_count FROM log_like_counts")
LIKE_GROUPS_FROM_LOG_SQL = _with(
    _LOG_NAMES,
    "SELECT like_count, string_agg(title, ' ' ORDER BY title) AS titles, count(*) AS n_titles "
    "FROM log_like_counts GROUP BY like_count",
)
MERGED_TITLE_LIKES_SQL = _with(
    _LOG_NAMES,
    "SELECT title, count(*) AS like_count, list_sort(list(DISTINCT movie_id)) AS movie_ids "
    "FROM log_titled GROUP BY title HAVING count(DISTINCT movie_id) >= 2",
)
TOP_LIKED_TITLES_SQL = _with(
    _LOG_NAMES,
    "SELECT CAST(row_number() OVER (ORDER BY like_count DESC, title) AS INTEGER) AS rank, "
    "title, like_count FROM log_like_counts QUALIFY rank <= 10",
)

FAVOURITES_END_TO_END_SQL = _with(_CHAIN, _groups("chain_like_counts"))
FAVOURITE_NAMES_END_TO_END_SQL = _with(_CHAIN, "SELECT user_id, movie_id, movie_name FROM chain_named")
HANDOFF_LOSSES_SQL = _with(
    _CHAIN,
    """SELECT 'favourites' AS stage, sent_user AS user_id, sent_movie AS movie_id,
              CAST(NULL AS VARCHAR) AS movie_name
       FROM fav_reread WHERE NOT ok OR user_id IS DISTINCT FROM sent_user
                          OR movie_id IS DISTINCT FROM sent_movie
       UNION ALL
       SELECT 'named_favourites', user_id, movie_id, movie_name FROM named_reread WHERE NOT ok""",
)

QUALITY_COUNTERS_SQL = _with(
    _RATINGS_LENIENT + "," + _NAMES,
    f"""SELECT * FROM (VALUES
      ('RatingsMapper', 'HeaderSkipped', (SELECT count_if(status = 'header') FROM ratings_lenient)),
      ('RatingsMapper', 'InvalidLines', (SELECT count_if(status = 'short') FROM ratings_lenient)),
      ('RatingsMapper', 'ValidLines', (SELECT count_if(status = 'ok') FROM ratings_lenient)),
      ('RatingsMapper', 'InvalidRatings', (SELECT count_if(status = 'bad_rating') FROM ratings_lenient)),
      ('MaxRatingReducer', 'InvalidValues', 0),
      ('MaxRatingReducer', 'InvalidRatings', 0),
      ('MaxRatingReducer', 'OutputRecords',
        (SELECT count(DISTINCT user_id) FROM ok_ratings WHERE {_ELIGIBLE})),
      ('MaxRatingReducer', 'NoMaxFound', (SELECT count(*) FROM (
        SELECT user_id FROM ok_ratings GROUP BY user_id HAVING NOT bool_or({_ELIGIBLE})))),
      ('MoviesMapper', 'HeaderSkipped', (SELECT count_if(status = 'header') FROM movies_ingested)),
      ('MoviesMapper', 'InvalidLines', (SELECT count_if(status = 'short') FROM movies_ingested)),
      ('MoviesMapper', 'ValidLines', (SELECT count_if(status = 'ok') FROM movies_ingested)),
      ('UserMaxMovieMapper', 'InvalidLines', (SELECT count_if(status = 'short') FROM favourites_ingested)),
      ('UserMaxMovieMapper', 'ValidLines', (SELECT count_if(status = 'ok') FROM favourites_ingested)),
      ('JoinReducer', 'OutputRecords', (SELECT count(*) FROM named)),
      ('JoinReducer', 'NoJoin', (SELECT count(*) FROM unmatched))
    ) t(counter_group, counter_name, value)""",
)


LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, rating, coalesce(rated_at, arrived_at) AS as_of, event_id
FROM rating_log WHERE movie_id IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY user_id, movie_id ORDER BY coalesce(rated_at, arrived_at) DESC, event_id DESC) = 1
"""
MOVIE_RATING_REPORT_SQL = f"""
WITH kept AS ({DEDUPE_MOVIES_SQL}), latest AS ({LATEST_RATINGS_SQL}), favourite AS ({FAVOURITE_PER_USER_SQL})
SELECT movie_id, movie_name,
  (SELECT count(*) FROM latest l WHERE l.movie_id = k.movie_id AND rating BETWEEN 0.5 AND 5.0) AS raters,
  (SELECT avg(rating) FROM latest l WHERE l.movie_id = k.movie_id AND rating BETWEEN 0.5 AND 5.0) AS mean_rating,
  (SELECT count(*) FROM favourite f WHERE f.movie_id = k.movie_id) AS favourites
FROM kept k
"""
FAVOURITE_GENRES_SQL = f"""
WITH named AS ({FAVOURITE_NAMES_FROM_LOG_SQL}),
tagged AS (
  SELECT user_id, movie_id, movie_name,
    unnest(list_distinct(string_split(string_split(movie_name, ',')[-1], '|'))) AS genre
  FROM named WHERE contains(movie_name, ',')),
counted AS (SELECT genre, movie_id, movie_name, count(*) AS n FROM tagged WHERE genre != '' GROUP BY ALL)
SELECT genre, sum(n)::BIGINT AS users, first(movie_id ORDER BY n DESC, movie_id) AS top_movie_id,
  first(movie_name ORDER BY n DESC, movie_id) AS top_movie_name
FROM counted GROUP BY genre
"""
MERGE_CATALOGUE_UPDATES_SQL = _with(
    _MOVIES,
    """SELECT movie_id,
      coalesce(last(movie_name ORDER BY file_name, line_no) FILTER (movie_name <> ''), '') AS movie_name,
      coalesce(first(movie_name ORDER BY file_name, line_no) FILTER (movie_name <> ''), '') AS first_name
    FROM movies_ingested WHERE status = 'ok' GROUP BY movie_id""",
)
STALE_FAVOURITES_SQL = f"""
WITH fresh AS (SELECT * FROM ({HIGHEST_RATED_LENIENT_SQL}) WHERE movie_id <> ''),
stored AS (SELECT user_id, list_sort(list(DISTINCT movie_id)) AS ids FROM ({INGEST_FAVOURITES_SQL})
           WHERE status = 'ok' GROUP BY user_id)
SELECT user_id, movie_id AS fresh_movie_id, coalesce(ids, []) AS stored_movie_ids,
  CASE WHEN ids IS NULL THEN 'missing' WHEN movie_id IS NULL THEN 'orphaned' ELSE 'changed' END AS status
FROM fresh FULL JOIN stored USING (user_id) WHERE ids IS DISTINCT FROM [movie_id]
"""
RECOMMEND_MOVIES_SQL = f"""
WITH eligible AS (SELECT DISTINCT user_id, movie_id, rating FROM rating_log WHERE {_ELIGIBLE}),
liked AS (SELECT user_id, movie_id FROM eligible e
          WHERE rating = (SELECT max(rating) FROM eligible m WHERE m.user_id = e.user_id)),
scores AS (
  SELECT mine.user_id, theirs.movie_id, count(*) AS score
  FROM liked mine JOIN liked same ON same.movie_id = mine.movie_id
  JOIN liked theirs ON theirs.user_id = same.user_id
  GROUP BY ALL),
ranked AS (
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank,
         movie_id, movie_name, score
  FROM scores JOIN ({DEDUPE_MOVIES_SQL}) USING (movie_id)
  WHERE (user_id, movie_id) NOT IN (
    SELECT (user_id, movie_id) FROM rating_log WHERE user_id IS NOT NULL AND movie_id IS NOT NULL))
SELECT * FROM ranked WHERE rank <= 10
"""
MONTHLY_TITLE_CHART_SQL = f"""
WITH names AS (SELECT movie_id, title FROM ({CATALOGUE_TITLES_SQL}) WHERE title IS NOT NULL),
monthly AS (SELECT *, CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month
            FROM rating_log WHERE rated_at IS NOT NULL AND {_ELIGIBLE}),
favourite AS (SELECT month, user_id, first(movie_id ORDER BY rating DESC, movie_id) AS movie_id
              FROM monthly GROUP BY month, user_id),
likes AS (SELECT month, title, count(*) AS like_count FROM favourite JOIN names USING (movie_id) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY like_count DESC, title) AS rank FROM likes)
SELECT r.month, r.rank, r.title, r.like_count, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.title = r.title AND p.month + INTERVAL 1 MONTH = r.month
WHERE r.rank <= 10
"""
RATINGS_TABLE_SQL = f"""
WITH cut AS (SELECT line_no, {_trim('line')} AS t, {_split(_trim('line'), "','", ',')} AS f FROM rating_lines),
kept AS (SELECT f, {_trim('f[3]')} AS r FROM cut WHERE NOT (line_no = 0 AND contains(lower(t), 'userid')) AND len(f) >= 3)
SELECT {_trim('f[1]')} AS user_id, {_trim('f[2]')} AS movie_id, {_value('r')} AS rating,
  CASE WHEN regexp_full_match({_trim('f[4]')}, '[0-9]{{1,11}}') THEN to_timestamp(CAST({_trim('f[4]')} AS BIGINT)) END AS rated_at,
  count(*) AS copies
FROM kept WHERE {_is_literal('r')} GROUP BY ALL
"""
RATING_SESSIONS_SQL = """
WITH events AS (SELECT DISTINCT event_id, user_id, movie_id, rated_at FROM rating_log WHERE rated_at IS NOT NULL),
gaps AS (SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at, event_id) AS gap FROM events),
placed AS (
  SELECT *, sum(CASE WHEN gap <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
    OVER (PARTITION BY user_id ORDER BY rated_at, event_id) AS sitting FROM gaps)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS ratings,
  count(DISTINCT movie_id) AS movies
FROM placed GROUP BY user_id, sitting
"""
RATING_FEATURES_SQL = """
WITH rated AS (
  SELECT DISTINCT event_id, user_id, movie_id, rating, arrived_at, least(rated_at, arrived_at) AS moment
  FROM rating_log WHERE movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5.0)
SELECT event_id, user_id, movie_id, rating,
  (SELECT count(*) FROM rated k WHERE k.user_id = r.user_id AND k.arrived_at < r.moment) AS user_ratings,
  (SELECT avg(rating) FROM rated k WHERE k.user_id = r.user_id AND k.arrived_at < r.moment) AS user_mean,
  (SELECT count(*) FROM rated k WHERE k.movie_id = r.movie_id AND k.arrived_at < r.moment) AS movie_ratings,
  (SELECT avg(rating) FROM rated k WHERE k.movie_id = r.movie_id AND k.arrived_at < r.moment) AS movie_mean
FROM rated r
"""
LIKES_CUBE_SQL = f"""
WITH best AS (
  SELECT user_id, movie_id, source, CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month
  FROM rating_log WHERE {_ELIGIBLE}
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id, arrived_at, event_id) = 1),
likes AS (SELECT user_id, month, source, movie_name FROM best JOIN ({DEDUPE_MOVIES_SQL}) USING (movie_id)),
tagged AS (
  SELECT user_id, month, source, unnest(list_distinct(string_split(string_split(movie_name, ',')[-1], '|'))) AS genre
  FROM likes WHERE contains(movie_name, ','))
SELECT genre, month, source, false AS all_genres, grouping(month) = 1 AS all_months, grouping(source) = 1 AS all_sources,
  count(DISTINCT user_id) AS users
FROM tagged WHERE genre <> '' GROUP BY GROUPING SETS ((genre, month, source), (genre, month), (genre, source), (genre))
UNION ALL
SELECT NULL, month, source, true, grouping(month) = 1, grouping(source) = 1, count(DISTINCT user_id)
FROM likes GROUP BY CUBE (month, source)
"""


def all_expected_sql() -> dict[str, str]:
    """Every reference query, keyed by the table-driven run it describes."""
    suffix = "_SQL"
    return {
        name[: -len(suffix)].lower(): value
        for name, value in globals().items()
        if name.endswith(suffix) and name.isupper() and isinstance(value, str)
    }
