"""Independent DuckDB formulations of the models, used to test the Spark plans.

Each constant is a complete DuckDB query over the four source tables,
registered as views under their own names (catalog_titles, trending_history,
genre_list, landed_payloads).  They restate each definition in plain SQL;
the test suite runs them next to the Spark jobs and compares the rows.
"""

# Shared definitions: the cleaned and joined models every query starts from.
# {trending} names the relation holding the trending history.
_MODEL_CTE_LIST = r"""
raw_catalog AS (
    SELECT show_id, type, title, date_added,
           CASE WHEN trim(release_year, ' ') = '' THEN NULL
                ELSE TRY_CAST(trim(release_year, ' ') AS BIGINT) END AS release_year,
           rating, duration, listed_in, country
    FROM catalog_titles
    WHERE release_year IS NULL OR trim(release_year, ' ') = ''
       OR regexp_full_match(trim(release_year, ' '), '[+-]?[0-9]+')
),
kept_catalog AS (
    SELECT nullif(trim(show_id, ' '), '') AS show_id,
           trim(type, ' ') AS type,
           nullif(trim(title, ' '), '') AS title,
           nullif(trim(date_added, ' '), '') AS date_added,
           release_year,
           nullif(trim(rating, ' '), '') AS rating,
           nullif(trim(duration, ' '), '') AS duration,
           nullif(trim(listed_in, ' '), '') AS listed_in,
           coalesce(nullif(trim(country, ' '), ''), 'Unknown') AS country
    FROM raw_catalog
),
typed_catalog AS (
    SELECT show_id, type, title,
           CASE WHEN regexp_full_match(date_added,
                '(January|February|March|April|May|June|July|August|September|October|November|December) [1-9][0-9]?, [0-9]{4}')
                THEN CAST(try_strptime(date_added, '%B %d, %Y') AS DATE) END AS date_added,
           release_year, rating,
           CAST(replace(duration, ' min', '') AS BIGINT) AS duration,
           listed_in, country
    FROM kept_catalog
    WHERE type = 'Movie' AND show_id IS NOT NULL AND title IS NOT NULL
),
stg_catalog AS (
    SELECT show_id, type, title, date_added, release_year, rating, duration,
           trim(g, ' ') AS listed_in, trim(c, ' ') AS country
    FROM typed_catalog,
         unnest(string_split(listed_in, ',')) AS t1(g),
         unnest(string_split(country, ',')) AS t2(c)
    WHERE listed_in IS NOT NULL
),
stg_trending AS (
    SELECT movie_id, nullif(trim(title, ' '), '') AS title, release_date, popularity,
           vote_average, vote_count, genre_ids,
           nullif(trim(original_language, ' '), '') AS original_language, snapshot_timestamp
    FROM {trending}
    WHERE movie_id IS NOT NULL AND nullif(trim(title, ' '), '') IS NOT NULL
),
stg_genres AS (
    SELECT genre_id, nullif(trim(genre_name, ' '), '') AS genre_name
    FROM genre_list
    WHERE genre_id IS NOT NULL AND nullif(trim(genre_name, ' '), '') IS NOT NULL
),
catalog_genres AS (
    SELECT show_id, title, type, release_year, rating, duration, date_added,
           listed_in AS genre_name, country
    FROM stg_catalog WHERE listed_in IS NOT NULL AND listed_in <> ''
),
trending_exploded AS (
    SELECT movie_id, title, release_date, popularity, vote_average, vote_count,
           original_language, snapshot_timestamp, unnest(genre_ids) AS genre_id
    FROM stg_trending
),
trending_genres AS (
    SELECT e.movie_id, e.title, e.release_date, e.popularity, e.vote_average, e.vote_count,
           e.original_language, e.snapshot_timestamp, e.genre_id, g.genre_name
    FROM trending_exploded e LEFT JOIN stg_genres g ON e.genre_id = g.genre_id
),
fact_catalog AS (
    SELECT show_id, title, date_added,
           CASE genre_name
               WHEN 'Comedies' THEN 'Comedy' WHEN 'Dramas' THEN 'Drama'
               WHEN 'Thrillers' THEN 'Thriller' WHEN 'Action & Adventure' THEN 'Action'
               WHEN 'Sci-Fi & Fantasy' THEN 'Sci-Fi' WHEN 'Romantic Movies' THEN 'Romance'
               WHEN 'Horror Movies' THEN 'Horror' WHEN 'Children & Family Movies' THEN 'Family'
               WHEN 'Anime Features' THEN 'Animation' WHEN 'Documentaries' THEN 'Documentary'
               WHEN 'Music & Musicals' THEN 'Music' ELSE genre_name END AS genre_name,
           release_year, type
    FROM catalog_genres
),
fact_trending AS (
    SELECT movie_id, title,
           CASE WHEN genre_name = 'Science Fiction' THEN 'Sci-Fi' ELSE genre_name END AS genre_name,
           popularity, vote_average, snapshot_timestamp
    FROM trending_genres
)
"""

MODEL_CTES = "WITH " + _MODEL_CTE_LIST.replace("{trending}", "trending_history")

STG_CATALOG_SQL = MODEL_CTES + "SELECT * FROM stg_catalog"
STG_TRENDING_SQL = MODEL_CTES + "SELECT * FROM stg_trending"
STG_GENRES_SQL = MODEL_CTES + "SELECT * FROM stg_genres"
CATALOG_GENRES_SQL = MODEL_CTES + "SELECT * FROM catalog_genres"
TRENDING_GENRES_SQL = MODEL_CTES + "SELECT * FROM trending_genres"
FACT_CATALOG_SQL = MODEL_CTES + "SELECT * FROM fact_catalog"
FACT_TRENDING_SQL = MODEL_CTES + "SELECT * FROM fact_trending"

DIM_TITLE_SQL = MODEL_CTES + """
SELECT DISTINCT show_id, title, type, release_year, rating, duration, country FROM stg_catalog
"""

DIM_GENRE_SQL = MODEL_CTES + """
SELECT genre_name FROM fact_catalog WHERE genre_name IS NOT NULL
UNION
SELECT genre_name FROM fact_trending WHERE genre_name IS NOT NULL
"""

LOAD_AUDIT_SQL = MODEL_CTES + """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE show_id IS NULL OR title IS NULL) AS BIGINT) AS missing_key_rows
FROM raw_catalog
"""

ROWS_MISSING_KEYS_SQL = MODEL_CTES + """
SELECT * FROM raw_catalog WHERE show_id IS NULL OR title IS NULL
"""

_DAY_FACTS = """
, f AS (SELECT CAST(snapshot_timestamp AS DATE) AS snapshot_date, * FROM fact_trending)
"""

CATALOG_GENRE_BY_COUNTRY_SQL = MODEL_CTES + """
SELECT f.country, f.genre_name, count(*) AS catalog_rows, count(DISTINCT f.show_id) AS distinct_titles
FROM (SELECT country, show_id,
             CASE genre_name
               WHEN 'Comedies' THEN 'Comedy' WHEN 'Dramas' THEN 'Drama'
               WHEN 'Thrillers' THEN 'Thriller' WHEN 'Action & Adventure' THEN 'Action'
               WHEN 'Sci-Fi & Fantasy' THEN 'Sci-Fi' WHEN 'Romantic Movies' THEN 'Romance'
               WHEN 'Horror Movies' THEN 'Horror' WHEN 'Children & Family Movies' THEN 'Family'
               WHEN 'Anime Features' THEN 'Animation' WHEN 'Documentaries' THEN 'Documentary'
               WHEN 'Music & Musicals' THEN 'Music' ELSE genre_name END AS genre_name
      FROM catalog_genres) f
GROUP BY f.country, f.genre_name
"""

CATALOG_ADDITIONS_BY_MONTH_SQL = MODEL_CTES + """
SELECT CAST(date_trunc('month', date_added) AS DATE) AS month, count(DISTINCT show_id) AS titles_added
FROM stg_catalog WHERE date_added IS NOT NULL GROUP BY 1
"""

CATALOG_RELEASE_DECADE_MIX_SQL = MODEL_CTES + """
, c AS (SELECT release_year - release_year % 10 AS decade, genre_name, count(*) AS catalog_rows
        FROM fact_catalog GROUP BY 1, 2)
SELECT decade, genre_name, catalog_rows,
       catalog_rows / sum(catalog_rows) OVER (PARTITION BY decade) AS decade_share
FROM c
"""

CATALOG_RATING_MIX_SQL = MODEL_CTES + """
SELECT rating, count(DISTINCT show_id) AS titles,
       count(DISTINCT show_id) / (SELECT count(DISTINCT show_id) FROM stg_catalog) AS title_share
FROM stg_catalog GROUP BY rating
"""

GENRE_DAILY_COUNTS_SQL = MODEL_CTES + _DAY_FACTS + """
SELECT snapshot_date, genre_name, count(*) AS genre_count, count(DISTINCT movie_id) AS distinct_titles
FROM f GROUP BY 1, 2
"""

TOP_GENRES_PER_DAY_SQL = MODEL_CTES + _DAY_FACTS + """
, c AS (SELECT snapshot_date, genre_name, count(*) AS genre_count FROM f GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY snapshot_date ORDER BY genre_count DESC) AS INTEGER) AS genre_rank FROM c)
SELECT * FROM r WHERE genre_rank <= 3
"""

TOP_TITLES_PER_DAY_SQL = MODEL_CTES + """
, p AS (SELECT CAST(snapshot_timestamp AS DATE) AS snapshot_date, movie_id, max(popularity) AS peak_popularity
        FROM stg_trending WHERE popularity IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY snapshot_date ORDER BY peak_popularity DESC) AS INTEGER) AS popularity_rank FROM p)
SELECT * FROM r WHERE popularity_rank <= 10
"""

TITLE_TREND_SUMMARY_SQL = MODEL_CTES + """
, s AS (SELECT movie_id, min(snapshot_timestamp) AS first_seen, max(snapshot_timestamp) AS last_seen,
               count(DISTINCT CAST(snapshot_timestamp AS DATE)) AS days_trending,
               count(DISTINCT snapshot_timestamp) AS snapshots, max(popularity) AS peak_popularity
        FROM stg_trending GROUP BY movie_id)
SELECT s.*, (SELECT max(t.title) FROM stg_trending t
             WHERE t.movie_id = s.movie_id AND t.snapshot_timestamp = s.last_seen) AS latest_title
FROM s
"""

NEW_TITLES_PER_DAY_SQL = MODEL_CTES + """
, td AS (SELECT DISTINCT movie_id, CAST(snapshot_timestamp AS DATE) AS d FROM stg_trending),
deb AS (SELECT movie_id, min(d) AS d FROM td GROUP BY movie_id)
SELECT td.d AS snapshot_date,
       CAST(count(DISTINCT CASE WHEN deb.d = td.d THEN td.movie_id END) AS BIGINT) AS new_titles,
       count(DISTINCT td.movie_id) AS total_titles
FROM td JOIN deb USING (movie_id) GROUP BY td.d
"""

TITLE_TRENDING_STREAKS_SQL = MODEL_CTES + """
, td AS (SELECT DISTINCT movie_id, CAST(snapshot_timestamp AS DATE) AS d FROM stg_trending),
i AS (SELECT movie_id, d, d - CAST(row_number() OVER (PARTITION BY movie_id ORDER BY d) AS INTEGER) AS grp FROM td)
SELECT movie_id, min(d) AS streak_start, max(d) AS streak_end, count(*) AS streak_days
FROM i GROUP BY movie_id, grp
"""

GENRE_POPULARITY_ROLLING_7D_SQL = MODEL_CTES + _DAY_FACTS + """
, d AS (SELECT genre_name, snapshot_date FROM f GROUP BY 1, 2)
SELECT d.snapshot_date, d.genre_name, count(*) AS rolling_rows, avg(f.popularity) AS rolling_avg_popularity
FROM d JOIN f ON f.genre_name IS NOT DISTINCT FROM d.genre_name
             AND f.snapshot_date BETWEEN d.snapshot_date - 6 AND d.snapshot_date
GROUP BY 1, 2
"""

LANGUAGE_MIX_DAILY_SQL = MODEL_CTES + """
, t AS (SELECT CAST(snapshot_timestamp AS DATE) AS snapshot_date, * FROM stg_trending)
SELECT snapshot_date, original_language, count(DISTINCT movie_id) AS titles,
       count(DISTINCT movie_id) / (SELECT count(DISTINCT movie_id) FROM t t2 WHERE t2.snapshot_date = t.snapshot_date) AS title_share
FROM t GROUP BY 1, 2
"""

VOTE_WEIGHTED_RATING_BY_GENRE_SQL = MODEL_CTES + """
SELECT genre_name, count(*) AS rows,
       sum(CASE WHEN vote_average IS NOT NULL AND vote_count IS NOT NULL THEN vote_average * vote_count END)
       / nullif(CAST(sum(CASE WHEN vote_average IS NOT NULL AND vote_count IS NOT NULL THEN vote_count END) AS DOUBLE), 0)
       AS weighted_vote
FROM (SELECT CASE WHEN genre_name = 'Science Fiction' THEN 'Sci-Fi' ELSE genre_name END AS genre_name,
             vote_average, vote_count FROM trending_genres)
GROUP BY genre_name
"""

KPIS_WEEKLY_SQL = MODEL_CTES + """
SELECT CAST(date_trunc('week', snapshot_timestamp) AS DATE) AS week_start, count(*) AS rows,
       count(DISTINCT movie_id) AS distinct_titles, avg(popularity) AS avg_popularity,
       avg(vote_average) AS avg_vote_average
FROM fact_trending GROUP BY 1
"""

SNAPSHOT_COVERAGE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT CAST(snapshot_timestamp AS DATE) AS d FROM trending_history),
n AS (SELECT d, lead(d) OVER (ORDER BY d) AS nd FROM d)
SELECT d + 1 AS gap_start, nd - 1 AS gap_end, CAST(nd - d - 1 AS BIGINT) AS missing_days
FROM n WHERE nd - d > 1
"""

RELEASE_TO_TREND_LAG_SQL = MODEL_CTES + """
SELECT movie_id, min(release_date) AS release_date, min(CAST(snapshot_timestamp AS DATE)) AS first_trend_date,
       CAST(min(CAST(snapshot_timestamp AS DATE)) - min(release_date) AS BIGINT) AS lag_days
FROM stg_trending GROUP BY movie_id HAVING min(release_date) IS NOT NULL
"""

POPULARITY_SPIKES_SQL = MODEL_CTES + """
, p AS (SELECT movie_id, CAST(snapshot_timestamp AS DATE) AS snapshot_date, max(popularity) AS peak_popularity
        FROM stg_trending WHERE popularity IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(snapshot_date) OVER w AS prev_date, lag(peak_popularity) OVER w AS prev_peak
      FROM p WINDOW w AS (PARTITION BY movie_id ORDER BY snapshot_date))
SELECT * FROM l WHERE prev_peak > 0 AND peak_popularity >= 2 * prev_peak
"""

TITLE_RANK_MOVEMENT_SQL = """
WITH s AS (SELECT snapshot_id, movie_id, max(popularity) AS score FROM trending_history
           WHERE movie_id IS NOT NULL AND popularity IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY snapshot_id ORDER BY score DESC) AS rk FROM s),
o AS (SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY ts, snapshot_id) AS prev_id
      FROM (SELECT snapshot_id, min(snapshot_timestamp) AS ts FROM trending_history GROUP BY 1))
SELECT r.snapshot_id, r.movie_id, r.score, CAST(r.rk AS INTEGER) AS rank,
       CAST(p.rk AS INTEGER) AS prev_rank, CAST(p.rk - r.rk AS INTEGER) AS rank_change
FROM r JOIN o USING (snapshot_id)
LEFT JOIN r p ON p.snapshot_id = o.prev_id AND p.movie_id = r.movie_id
"""

LATEST_SNAPSHOT_DAILY_KPIS_SQL = MODEL_CTES + _DAY_FACTS + """
, last AS (SELECT snapshot_date, max(snapshot_timestamp) AS ts FROM f GROUP BY 1),
k AS (SELECT f.* FROM f JOIN last ON f.snapshot_date = last.snapshot_date AND f.snapshot_timestamp = last.ts),
stats AS (SELECT snapshot_date, count(DISTINCT movie_id) AS trending_title_count,
                 avg(vote_average) AS avg_vote_average, avg(popularity) AS avg_popularity
          FROM k GROUP BY 1),
gc AS (SELECT snapshot_date, genre_name, count(*) AS n FROM k GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY n DESC, genre_name ASC NULLS LAST) AS r FROM gc)
SELECT s.snapshot_date, s.trending_title_count, s.avg_vote_average, s.avg_popularity,
       rk.genre_name AS top_genre, rk.n AS top_genre_count
FROM stats s JOIN rk ON rk.snapshot_date = s.snapshot_date AND rk.r = 1
"""

GENRE_GAP_DISTINCT_TITLES_SQL = MODEL_CTES + """
, c AS (SELECT genre_name, count(DISTINCT show_id) AS n FROM fact_catalog GROUP BY 1),
t AS (SELECT genre_name, count(DISTINCT movie_id) AS n FROM fact_trending GROUP BY 1),
g AS (SELECT coalesce(c.genre_name, t.genre_name) AS genre_name,
             CAST(coalesce(c.n, 0) AS BIGINT) AS catalog_count, CAST(coalesce(t.n, 0) AS BIGINT) AS trending_count
      FROM c FULL JOIN t ON c.genre_name IS NOT DISTINCT FROM t.genre_name),
tot AS (SELECT sum(catalog_count) AS ct, sum(trending_count) AS tt FROM g)
SELECT genre_name, catalog_count, trending_count, catalog_count / nullif(ct, 0) AS catalog_share,
       trending_count / nullif(tt, 0) AS trending_share,
       trending_count / nullif(tt, 0) - catalog_count / nullif(ct, 0) AS share_gap
FROM g, tot
"""

GENRE_GAP_MONTHLY_SQL = MODEL_CTES + """
, c AS (SELECT genre_name, count(*) AS n FROM fact_catalog GROUP BY 1),
ct AS (SELECT sum(n) AS ct FROM c),
t AS (SELECT CAST(date_trunc('month', snapshot_timestamp) AS DATE) AS month, genre_name, count(*) AS n
      FROM fact_trending GROUP BY 1, 2),
mt AS (SELECT month, sum(n) AS tt FROM t GROUP BY 1),
grid AS (SELECT mt.month, c.genre_name, c.n FROM mt, c),
g AS (SELECT coalesce(grid.month, t.month) AS month, coalesce(grid.genre_name, t.genre_name) AS genre_name,
             CAST(coalesce(grid.n, 0) AS BIGINT) AS catalog_count, CAST(coalesce(t.n, 0) AS BIGINT) AS trending_count
      FROM grid FULL JOIN t ON grid.month = t.month AND grid.genre_name IS NOT DISTINCT FROM t.genre_name)
SELECT g.month, genre_name, catalog_count, trending_count, catalog_count / ct.ct AS catalog_share,
       trending_count / mt.tt AS trending_share, trending_count / mt.tt - catalog_count / ct.ct AS share_gap
FROM g JOIN mt ON g.month = mt.month, ct
"""

GENRE_COOCCURRENCE_SQL = MODEL_CTES + """
, s AS (SELECT DISTINCT movie_id, g FROM (SELECT movie_id, unnest(genre_ids) AS g FROM stg_trending) WHERE g IS NOT NULL)
SELECT a.g AS genre_a, b.g AS genre_b, count(*) AS titles
FROM s a JOIN s b ON a.movie_id = b.movie_id AND a.g < b.g GROUP BY 1, 2
"""

GENRE_COUNTS_ROLLUP_SQL = MODEL_CTES + """
, m AS (SELECT CAST(date_trunc('month', snapshot_timestamp) AS DATE) AS month, genre_name FROM fact_trending)
SELECT month, genre_name, 'genre' AS level, count(*) AS rows FROM m GROUP BY 1, 2
UNION ALL SELECT month, NULL, 'month', count(*) FROM m GROUP BY 1
UNION ALL SELECT NULL, NULL, 'all', count(*) FROM m
"""

UNKNOWN_GENRE_IDS_SQL = MODEL_CTES + """
, e AS (SELECT movie_id, snapshot_timestamp, unnest(genre_ids) AS genre_id FROM stg_trending)
SELECT genre_id, count(*) AS occurrences, count(DISTINCT movie_id) AS distinct_titles,
       min(snapshot_timestamp) AS first_seen, max(snapshot_timestamp) AS last_seen
FROM e WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM stg_genres)
GROUP BY genre_id
"""

GENRE_LOOKUP_CONFLICTS_SQL = """
WITH g AS (SELECT genre_id, nullif(trim(genre_name, ' '), '') AS n FROM genre_list WHERE genre_id IS NOT NULL)
SELECT genre_id, count(*) AS load_rows, CAST(count(DISTINCT n) AS BIGINT) AS distinct_names,
       coalesce(list_sort(list(DISTINCT n) FILTER (WHERE n IS NOT NULL)), []) AS names
FROM g GROUP BY genre_id HAVING count(*) > 1 OR count(DISTINCT n) <> 1
"""

UNMAPPED_CATALOG_LABELS_SQL = MODEL_CTES + """
SELECT genre_name, count(*) AS catalog_rows, count(DISTINCT show_id) AS distinct_titles,
       genre_name IN (SELECT genre_name FROM fact_trending WHERE genre_name IS NOT NULL) AS in_trending
FROM catalog_genres
WHERE genre_name NOT IN ('Comedies', 'Dramas', 'Thrillers', 'Action & Adventure', 'Sci-Fi & Fantasy',
                         'Romantic Movies', 'Horror Movies', 'Children & Family Movies', 'Anime Features',
                         'Documentaries', 'Music & Musicals')
GROUP BY genre_name
"""

CATALOG_DUPLICATE_IDS_SQL = """
WITH c AS (SELECT trim(show_id, ' ') AS id, * FROM catalog_titles)
SELECT id AS show_id, count(*) AS records,
       count(DISTINCT (show_id, type, title, director, cast_members, country, date_added, release_year,
                       rating, duration, listed_in, description)) AS distinct_records
FROM c WHERE id IS NOT NULL AND id <> '' GROUP BY id HAVING count(*) > 1
"""

TRENDING_LOAD_AUDIT_SQL = """
SELECT count(*) AS total_rows,
       CAST(count(*) FILTER (WHERE movie_id IS NULL OR title IS NULL) AS BIGINT) AS missing_key_rows,
       CAST(count(*) FILTER (WHERE title IS NOT NULL AND trim(title, ' ') = '') AS BIGINT) AS blank_title_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trending_history)) AS repeated_rows,
       count(DISTINCT snapshot_id) AS snapshots
FROM trending_history
"""

LIST_LANDED_FILES_SQL = """
SELECT payload_id, path, nullif(regexp_extract(path, '^landing/([^/]+)/', 1), '') AS dataset,
       CAST(coalesce(octet_length(encode(body)), 0) AS BIGINT) AS length, received_at
FROM landed_payloads
"""

CATALOG_DURATION_BY_GENRE_SQL = MODEL_CTES + """
, p AS (SELECT DISTINCT
             CASE genre_name
               WHEN 'Comedies' THEN 'Comedy' WHEN 'Dramas' THEN 'Drama'
               WHEN 'Thrillers' THEN 'Thriller' WHEN 'Action & Adventure' THEN 'Action'
               WHEN 'Sci-Fi & Fantasy' THEN 'Sci-Fi' WHEN 'Romantic Movies' THEN 'Romance'
               WHEN 'Horror Movies' THEN 'Horror' WHEN 'Children & Family Movies' THEN 'Family'
               WHEN 'Anime Features' THEN 'Animation' WHEN 'Documentaries' THEN 'Documentary'
               WHEN 'Music & Musicals' THEN 'Music' ELSE genre_name END AS genre_name,
             show_id, duration FROM catalog_genres)
SELECT genre_name, count(DISTINCT show_id) AS distinct_titles, min(duration) AS min_minutes,
       max(duration) AS max_minutes, avg(duration) AS avg_minutes
FROM p GROUP BY genre_name
"""

RELEASE_DECADE_GAP_SQL = MODEL_CTES + """
, c AS (SELECT release_year - release_year % 10 AS decade, count(DISTINCT show_id) AS n
        FROM stg_catalog WHERE release_year IS NOT NULL GROUP BY 1),
t AS (SELECT CAST(year(release_date) - year(release_date) % 10 AS BIGINT) AS decade,
             count(DISTINCT movie_id) AS n
      FROM stg_trending WHERE release_date IS NOT NULL GROUP BY 1),
g AS (SELECT coalesce(c.decade, t.decade) AS decade, CAST(coalesce(c.n, 0) AS BIGINT) AS catalog_titles,
             CAST(coalesce(t.n, 0) AS BIGINT) AS trending_titles
      FROM c FULL JOIN t ON c.decade = t.decade),
tot AS (SELECT sum(catalog_titles) AS ct, sum(trending_titles) AS tt FROM g)
SELECT decade, catalog_titles, trending_titles, catalog_titles / nullif(ct, 0) AS catalog_share,
       trending_titles / nullif(tt, 0) AS trending_share,
       trending_titles / nullif(tt, 0) - catalog_titles / nullif(ct, 0) AS share_gap
FROM g, tot
"""

TRENDING_IN_CATALOG_SQL = MODEL_CTES + r"""
, ft AS (SELECT DISTINCT movie_id,
                trim(regexp_replace(lower(nfc_normalize(title)), '[\s\pZ\x{85}]+', ' ', 'g'), ' ') AS n
         FROM stg_trending),
fc AS (SELECT DISTINCT show_id,
              trim(regexp_replace(lower(nfc_normalize(title)), '[\s\pZ\x{85}]+', ' ', 'g'), ' ') AS n
       FROM stg_catalog)
SELECT DISTINCT ft.movie_id, fc.show_id, ft.n AS norm_title
FROM ft JOIN fc ON ft.n = fc.n WHERE ft.n <> ''
"""

GENRE_GAP_DAILY_SQL = MODEL_CTES + """
, c AS (SELECT genre_name, count(*) AS n FROM fact_catalog GROUP BY 1),
ct AS (SELECT sum(n) AS ct FROM c),
t AS (SELECT CAST(snapshot_timestamp AS DATE) AS snapshot_date, genre_name, count(*) AS n
      FROM fact_trending GROUP BY 1, 2),
dt AS (SELECT snapshot_date, sum(n) AS tt FROM t GROUP BY 1),
grid AS (SELECT dt.snapshot_date, c.genre_name, c.n FROM dt, c),
g AS (SELECT coalesce(grid.snapshot_date, t.snapshot_date) AS snapshot_date,
             coalesce(grid.genre_name, t.genre_name) AS genre_name,
             CAST(coalesce(grid.n, 0) AS BIGINT) AS catalog_count, CAST(coalesce(t.n, 0) AS BIGINT) AS trending_count
      FROM grid FULL JOIN t ON grid.snapshot_date = t.snapshot_date
                           AND grid.genre_name IS NOT DISTINCT FROM t.genre_name)
SELECT g.snapshot_date, genre_name, catalog_count, trending_count, catalog_count / ct.ct AS catalog_share,
       trending_count / dt.tt AS trending_share, trending_count / dt.tt - catalog_count / ct.ct AS share_gap
FROM g JOIN dt ON g.snapshot_date = dt.snapshot_date, ct
"""

KPI_DAY_OVER_DAY_SQL = MODEL_CTES + """
, d AS (SELECT CAST(snapshot_timestamp AS DATE) AS snapshot_date, * FROM fact_trending),
k AS (SELECT snapshot_date, count(DISTINCT movie_id) AS trending_title_count, avg(popularity) AS avg_popularity
      FROM d GROUP BY 1)
SELECT snapshot_date, trending_title_count, avg_popularity, lag(snapshot_date) OVER w AS prev_date,
       trending_title_count - lag(trending_title_count) OVER w AS title_count_change,
       avg_popularity - lag(avg_popularity) OVER w AS popularity_change
FROM k WINDOW w AS (ORDER BY snapshot_date)
"""

_TRENDING_FILES = r"""
WITH p AS (
    SELECT payload_id, path, received_at, body,
           nullif(regexp_extract(path, '(^|/)snapshot_id=([0-9]{8}T[0-9]{6})(/|$)', 2), '') AS s
    FROM landed_payloads WHERE starts_with(path, 'landing/trending/')
),
pv AS (SELECT *, CASE WHEN try_strptime(s, '%Y%m%dT%H%M%S') IS NOT NULL THEN s END AS sv FROM p),
cls AS (
    SELECT *, CASE WHEN sv IS NULL THEN 'bad_path'
                   WHEN body IS NULL OR regexp_full_match(body, '[\s\pZ\x{85}]*') THEN 'empty'
                   WHEN NOT json_valid(body) THEN 'malformed_json'
                   WHEN coalesce(json_type(body, '$.results') <> 'ARRAY', true) THEN 'no_results'
              END AS reason
    FROM pv
)
"""

QUARANTINE_BAD_PAYLOADS_SQL = _TRENDING_FILES + """
SELECT payload_id, path, received_at, reason FROM cls WHERE reason IS NOT NULL
"""

LATE_ARRIVALS_REPORT_SQL = _TRENDING_FILES + """
, v AS (SELECT CAST(strptime(sv, '%Y%m%dT%H%M%S') AS TIMESTAMP) AS st, received_at FROM cls WHERE sv IS NOT NULL),
h AS (SELECT CAST(st AS DATE) AS snapshot_date,
             (epoch_us(received_at) - epoch_us(st)) / 3600000000.0 AS hours FROM v)
SELECT snapshot_date, count(*) AS payloads, count(*) FILTER (WHERE hours > 24) AS late_payloads,
       max(hours) AS max_lateness_hours
FROM h GROUP BY 1
"""

_RESULT_TYPE = ('[{"id": "BIGINT", "title": "VARCHAR", "release_date": "VARCHAR", "popularity": "DOUBLE", '
                '"vote_average": "DOUBLE", "vote_count": "BIGINT", "genre_ids": ["BIGINT"], '
                '"original_language": "VARCHAR"}]')

_LATEST_PAYLOAD_ROWS = _TRENDING_FILES + """
, latest AS (SELECT * FROM cls WHERE reason IS NULL
             QUALIFY row_number() OVER (PARTITION BY sv ORDER BY received_at DESC, payload_id DESC) = 1),
r AS (SELECT sv, unnest(from_json(json_extract(body, '$.results'), '""" + _RESULT_TYPE + """')) AS x
      FROM latest),
parsed AS (
    SELECT x.id AS movie_id, x.title AS title,
           CASE WHEN regexp_full_match(x.release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(x.release_date AS DATE) END AS release_date,
           x.popularity AS popularity, x.vote_average AS vote_average, x.vote_count AS vote_count,
           x.genre_ids AS genre_ids, x.original_language AS original_language,
           CAST(strptime(sv, '%Y%m%dT%H%M%S') AS TIMESTAMP) AS snapshot_timestamp, sv AS snapshot_id
    FROM r
)
"""

INGEST_TRENDING_PAYLOADS_SQL = _LATEST_PAYLOAD_ROWS + """
SELECT * FROM trending_history
UNION ALL
SELECT * FROM parsed WHERE snapshot_id NOT IN (SELECT snapshot_id FROM trending_history)
"""

REPLAYED_SNAPSHOT_DIFF_SQL = _LATEST_PAYLOAD_ROWS + """
, both_ids AS (SELECT DISTINCT snapshot_id FROM trending_history
               WHERE snapshot_id IN (SELECT snapshot_id FROM parsed)),
h AS (SELECT snapshot_id, movie_id, max(popularity) AS hp FROM trending_history
      WHERE movie_id IS NOT NULL GROUP BY 1, 2),
pp AS (SELECT snapshot_id, movie_id, max(popularity) AS pp FROM parsed WHERE movie_id IS NOT NULL GROUP BY 1, 2),
j AS (SELECT coalesce(h.snapshot_id, pp.snapshot_id) AS snapshot_id, h.movie_id AS hm, pp.movie_id AS pm, hp, pp.pp
      FROM h FULL JOIN pp ON h.snapshot_id = pp.snapshot_id AND h.movie_id = pp.movie_id)
SELECT b.snapshot_id, count(j.hm) AS history_titles, count(j.pm) AS payload_titles,
       count(*) FILTER (WHERE j.hm IS NOT NULL AND j.pm IS NOT NULL) AS common_titles,
       count(*) FILTER (WHERE j.hm IS NOT NULL AND j.pm IS NOT NULL AND j.hp IS DISTINCT FROM j.pp)
           AS changed_popularity
FROM both_ids b LEFT JOIN j ON j.snapshot_id = b.snapshot_id
GROUP BY b.snapshot_id
"""

SNAPSHOT_QUALITY_REPORT_SQL = """
WITH known AS (SELECT DISTINCT genre_id FROM genre_list
               WHERE genre_id IS NOT NULL AND trim(coalesce(genre_name, ''), ' ') <> ''),
refs AS (SELECT snapshot_id, count(*) AS n
         FROM (SELECT snapshot_id, unnest(genre_ids) AS g FROM trending_history)
         WHERE g IS NULL OR g NOT IN (SELECT genre_id FROM known) GROUP BY 1),
d AS (SELECT snapshot_id, count(*) AS n FROM (SELECT DISTINCT * FROM trending_history) GROUP BY 1)
SELECT t.snapshot_id, min(snapshot_timestamp) AS first_taken, count(*) AS rows, any_value(d.n) AS distinct_rows,
       count(*) FILTER (WHERE movie_id IS NULL) AS null_id_rows,
       count(*) FILTER (WHERE title IS NULL OR trim(title, ' ') = '') AS blank_title_rows,
       count(*) FILTER (WHERE genre_ids IS NULL OR len(genre_ids) = 0) AS no_genre_rows,
       CAST(coalesce(any_value(refs.n), 0) AS BIGINT) AS unknown_genre_refs,
       count(*) FILTER (WHERE popularity IS NULL) AS null_popularity_rows
FROM trending_history t JOIN d ON d.snapshot_id = t.snapshot_id
LEFT JOIN refs ON refs.snapshot_id = t.snapshot_id
GROUP BY t.snapshot_id
"""

LOAD_CATALOG_CSV_SQL = MODEL_CTES + "SELECT * FROM raw_catalog"

DEDUPE_TRENDING_HISTORY_SQL = "SELECT DISTINCT * FROM trending_history"

STREAM_HOURLY_SNAPSHOT_COUNTS_SQL = """
SELECT date_trunc('hour', snapshot_timestamp) AS window_start, count(*) AS rows,
       count(*) FILTER (WHERE movie_id IS NULL) AS null_id_rows
FROM trending_history GROUP BY 1
"""

STREAM_GENRE_DAILY_COUNTS_SQL = MODEL_CTES + """
SELECT CAST(snapshot_timestamp AS DATE) AS snapshot_date, genre_name, count(*) AS genre_count
FROM fact_trending GROUP BY 1, 2
"""

CATALOG_COVERAGE_DAILY_SQL = MODEL_CTES + r"""
, ft AS (SELECT DISTINCT movie_id,
                trim(regexp_replace(lower(nfc_normalize(title)), '[\s\pZ\x{85}]+', ' ', 'g'), ' ') AS n
         FROM stg_trending),
fc AS (SELECT DISTINCT trim(regexp_replace(lower(nfc_normalize(title)), '[\s\pZ\x{85}]+', ' ', 'g'), ' ') AS n
       FROM stg_catalog),
carried AS (SELECT DISTINCT movie_id FROM ft JOIN fc USING (n) WHERE n <> ''),
td AS (SELECT DISTINCT CAST(snapshot_timestamp AS DATE) AS snapshot_date, movie_id FROM stg_trending)
SELECT snapshot_date, count(*) AS trending_titles,
       count(*) FILTER (WHERE movie_id IN (SELECT movie_id FROM carried)) AS catalog_titles,
       count(*) FILTER (WHERE movie_id IN (SELECT movie_id FROM carried)) / count(*) AS coverage
FROM td GROUP BY snapshot_date
"""

LOAD_GENRE_PAYLOADS_SQL = r"""
WITH g AS (SELECT body FROM landed_payloads
           WHERE starts_with(path, 'landing/genres/')
             AND NOT (body IS NULL OR regexp_full_match(body, '[\s\pZ\x{85}]*'))
             AND json_valid(body) AND json_type(body, '$.genres') = 'ARRAY'),
e AS (SELECT unnest(from_json(json_extract(body, '$.genres'), '[{"id": "BIGINT", "name": "VARCHAR"}]')) AS x
      FROM g)
SELECT genre_id, genre_name FROM genre_list
UNION ALL
SELECT x.id AS genre_id, x.name AS genre_name FROM e
"""

BACKFILL_TRENDING_SQL = _LATEST_PAYLOAD_ROWS + """
SELECT * FROM trending_history WHERE snapshot_id NOT IN (SELECT snapshot_id FROM parsed)
UNION ALL
SELECT * FROM parsed
"""

EXPORT_TRENDING_CSV_SQL = "SELECT * FROM trending_history"

LOAD_TRENDING_STRICT_SQL = """
SELECT movie_id, title, release_date, popularity, vote_average, vote_count, genre_ids,
       original_language, snapshot_timestamp
FROM trending_history
"""

STAGE_COMPRESSED_FEEDS_SQL = """
SELECT 'trending' AS dataset, count(*) AS rows_written, count(*) AS rows_read_back FROM trending_history
UNION ALL
SELECT 'genres', count(*), count(*) FROM genre_list
"""

PUBLISH_DASHBOARD_VIEWS_SQL = MODEL_CTES + """
, d AS (SELECT DISTINCT CAST(snapshot_timestamp AS DATE) AS snapshot_date FROM fact_trending),
gap AS (SELECT genre_name FROM fact_catalog UNION SELECT genre_name FROM fact_trending),
dg AS (SELECT genre_name FROM gap WHERE genre_name IS NOT NULL),
dt AS (SELECT DISTINCT show_id, title, type, release_year, rating, duration, country FROM stg_catalog)
SELECT 'catalog_facts' AS view_name, 'fact_catalog' AS source_model, count(*) AS row_count FROM fact_catalog
UNION ALL SELECT 'trending_snapshot', 'fact_trending', count(*) FROM fact_trending
UNION ALL SELECT 'genre_gap_analysis', 'genre_gap', count(*) FROM gap
UNION ALL SELECT 'kpis_daily', 'daily_kpis', count(*) FROM d
UNION ALL SELECT 'dim_genre', 'dim_genre', count(*) FROM dg
UNION ALL SELECT 'dim_title', 'dim_title', count(*) FROM dt
"""
