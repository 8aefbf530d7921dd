"""Reference SQL (DuckDB dialect) for the ingest and history queries.

Each constant states one query's result independently of the DataFrame code:
plain joins and windows over the input tables registered as views under their
own names. Tests run both and compare the rows.
"""

# Lines of files whose header has every required column.
ACCEPTED_LINES_CTE = r"""
acc AS (
  SELECT * FROM season_rows
  WHERE file_name NOT IN (
    SELECT file_name FROM season_files
    WHERE NOT list_has_all(header, ['Date', 'HomeTeam', 'AwayTeam', 'FTHG', 'FTAG', 'FTR']))
)"""

# Every line, for queries that read the lines alone.
ALL_LINES_CTE = r"""
acc AS (SELECT * FROM season_rows)"""

# Typed records, one row per line (copies included), over ``acc``.
TYPED_CTE = r""", t0 AS (
  SELECT file_name, line_no, Div, Date AS raw_date,
         regexp_replace(Date, '^\s+|\s+$', '', 'g') AS td,
         HomeTeam, AwayTeam,
         regexp_replace(FTHG, '^\s+|\s+$', '', 'g') AS hg,
         regexp_replace(FTAG, '^\s+|\s+$', '', 'g') AS ag,
         FTR AS raw_ftr,
         regexp_replace(FTR, '^\s+|\s+$', '', 'g') AS tr,
         regexp_replace(AvgH, '^\s+|\s+$', '', 'g') AS oh,
         regexp_replace(AvgD, '^\s+|\s+$', '', 'g') AS od,
         regexp_replace(AvgA, '^\s+|\s+$', '', 'g') AS oa
  FROM acc
), t1 AS (
  SELECT *,
    regexp_extract(td, '^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$', 1) AS dd,
    regexp_extract(td, '^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$', 2) AS mm,
    regexp_extract(td, '^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$', 3) AS yy
  FROM t0
), t2 AS (
  SELECT file_name, line_no, Div, raw_date, raw_ftr,
    CASE
      WHEN regexp_matches(td, '^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$') THEN
        CAST(try_strptime(
          CASE WHEN length(yy) = 4 THEN yy WHEN CAST(yy AS INTEGER) >= 69 THEN '19' || yy ELSE '20' || yy END
          || '-' || lpad(mm, 2, '0') || '-' || lpad(dd, 2, '0'), '%Y-%m-%d') AS DATE)
      WHEN regexp_matches(td, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(td, '%Y-%m-%d') AS DATE)
    END AS date,
    CASE WHEN NOT (HomeTeam IS NULL OR lower(regexp_replace(HomeTeam, '^\s+|\s+$', '', 'g'))
                   IN ('', 'na', 'n/a', 'nan', 'null')) THEN HomeTeam END AS home_team,
    CASE WHEN NOT (AwayTeam IS NULL OR lower(regexp_replace(AwayTeam, '^\s+|\s+$', '', 'g'))
                   IN ('', 'na', 'n/a', 'nan', 'null')) THEN AwayTeam END AS away_team,
    CASE WHEN regexp_matches(hg, '^[+-]?\d+$') THEN TRY_CAST(hg AS INTEGER) END AS FTHG,
    CASE WHEN regexp_matches(ag, '^[+-]?\d+$') THEN TRY_CAST(ag AS INTEGER) END AS FTAG,
    CASE WHEN NOT (tr IS NULL OR lower(tr) IN ('', 'na', 'n/a', 'nan', 'null')) THEN tr END AS FTR,
    CASE WHEN regexp_matches(oh, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(oh AS DOUBLE) END AS AvgH,
    CASE WHEN regexp_matches(od, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(od AS DOUBLE) END AS AvgD,
    CASE WHEN regexp_matches(oa, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(oa AS DOUBLE) END AS AvgA,
    (raw_ftr IS NULL OR regexp_matches(raw_ftr, '^\s*$')) AS unplayed
  FROM t1
), typed AS (
  SELECT *,
    coalesce(
      CASE WHEN regexp_extract(regexp_replace(file_name, '\.csv$', ''), '(\d{4})', 1) <> '' THEN
        '20' || substr(regexp_extract(regexp_replace(file_name, '\.csv$', ''), '(\d{4})', 1), 1, 2) || '/20'
        || substr(regexp_extract(regexp_replace(file_name, '\.csv$', ''), '(\d{4})', 1), 3, 2) END,
      CASE WHEN date IS NOT NULL THEN
        lpad(CAST(CASE WHEN month(date) >= 7 THEN year(date) ELSE year(date) - 1 END AS VARCHAR), 4, '0') || '/'
        || lpad(CAST(CASE WHEN month(date) >= 7 THEN year(date) + 1 ELSE year(date) END AS VARCHAR), 4, '0') END
    ) AS season
  FROM t2
)"""

# One row per distinct (file_name, line_no).
DISTINCT_CTE = r""", records AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY raw_date) AS rn FROM typed)
  WHERE rn = 1
)"""

RECORDS_CTE = ACCEPTED_LINES_CTE + TYPED_CTE + DISTINCT_CTE
ALL_RECORDS_CTE = ALL_LINES_CTE + TYPED_CTE + DISTINCT_CTE

INGEST_SEASON_FILES_SQL = "WITH " + RECORDS_CTE + r"""
SELECT file_name, line_no, Div, date, season, home_team, away_team, FTHG, FTAG, FTR, AvgH, AvgD, AvgA
FROM records"""

# Played, conflict-free matches and the history built from them with literal
# home and away joins.
MATCHES_CTE = RECORDS_CTE + r""", cand AS (
  SELECT * FROM records
  WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AND FTR IN ('H', 'D', 'A')
), contents AS (
  SELECT DISTINCT date, home_team, away_team, Div, season, FTHG, FTAG, FTR, AvgH, AvgD, AvgA FROM cand
), good_keys AS (
  SELECT date, home_team, away_team FROM contents GROUP BY ALL HAVING count(*) = 1
), bad_keys AS (
  SELECT date, home_team, away_team FROM contents GROUP BY ALL HAVING count(*) > 1
), matches AS (
  SELECT c.* FROM contents c JOIN good_keys USING (date, home_team, away_team)
), apps AS (
  SELECT date, season, Div, home_team, away_team, home_team AS team, away_team AS opponent, 1 AS is_home,
         FTHG AS gf, FTAG AS ga,
         CASE FTR WHEN 'H' THEN 3 WHEN 'D' THEN 1 WHEN 'A' THEN 0 END AS points
  FROM matches
  UNION ALL
  SELECT date, season, Div, home_team, away_team, away_team, home_team, 0, FTAG, FTHG,
         CASE FTR WHEN 'A' THEN 3 WHEN 'D' THEN 1 WHEN 'H' THEN 0 END
  FROM matches
), form AS (
  SELECT *,
    lag(date) OVER w AS prev_date,
    CAST(sum(points) OVER w5 AS DOUBLE) AS points_last5,
    CAST(sum(gf) OVER w5 AS DOUBLE) AS gf_last5,
    CAST(sum(ga) OVER w5 AS DOUBLE) AS ga_last5,
    CAST(greatest(coalesce(date - lag(date) OVER w, 7), 0) AS DOUBLE) AS rest_days
  FROM apps
  WINDOW w AS (PARTITION BY team ORDER BY date, home_team, away_team, is_home DESC),
         w5 AS (PARTITION BY team ORDER BY date, home_team, away_team, is_home DESC
                ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
), history AS (
  SELECT m.date, m.season, m.Div, m.home_team, m.away_team, m.FTR, m.AvgH, m.AvgD, m.AvgA,
    h.points_last5 AS home_points_last5, h.gf_last5 AS home_gf_last5,
    h.ga_last5 AS home_ga_last5, h.rest_days AS home_rest_days,
    a.points_last5 AS away_points_last5, a.gf_last5 AS away_gf_last5,
    a.ga_last5 AS away_ga_last5, a.rest_days AS away_rest_days
  FROM matches m
  LEFT JOIN form h ON h.is_home = 1 AND h.date = m.date AND h.home_team = m.home_team AND h.away_team = m.away_team
  LEFT JOIN form a ON a.is_home = 0 AND a.date = m.date AND a.home_team = m.home_team AND a.away_team = m.away_team
)"""

BUILD_LEAGUE_HISTORY_SQL = "WITH " + MATCHES_CTE + "\nSELECT * FROM history"

TEAM_APPEARANCES_SQL = "WITH " + MATCHES_CTE + r"""
SELECT date, season, team, opponent, is_home, gf, ga, points FROM apps"""

TEAM_REST_DAYS_SQL = "WITH " + MATCHES_CTE + r"""
SELECT date, team, opponent, is_home, prev_date, rest_days FROM form"""

TEAM_ROLLING_FORM_SQL = "WITH " + MATCHES_CTE + r"""
SELECT date, team, opponent, is_home, points_last5, gf_last5, ga_last5 FROM form"""

TEAM_FORM_WITHIN_LEAGUE_SQL = "WITH " + MATCHES_CTE + r"""
SELECT Div, date, team, opponent, is_home,
  CAST(sum(points) OVER w5 AS DOUBLE) AS points_last5,
  CAST(sum(gf) OVER w5 AS DOUBLE) AS gf_last5,
  CAST(sum(ga) OVER w5 AS DOUBLE) AS ga_last5,
  CAST(greatest(coalesce(date - lag(date) OVER w, 7), 0) AS DOUBLE) AS rest_days
FROM apps
WINDOW w AS (PARTITION BY Div, team ORDER BY date, home_team, away_team, is_home DESC),
       w5 AS (PARTITION BY Div, team ORDER BY date, home_team, away_team, is_home DESC
              ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""

QUARANTINE_CONFLICTING_MATCHES_SQL = "WITH " + MATCHES_CTE + r"""
SELECT file_name, line_no, date, home_team, away_team, FTHG, FTAG, FTR
FROM cand JOIN bad_keys USING (date, home_team, away_team)"""

REJECTED_SEASON_ROWS_SQL = "WITH " + MATCHES_CTE + r""", reasons AS (
  SELECT file_name, line_no, raw_date,
    CASE WHEN date IS NULL THEN 'bad_date'
         WHEN home_team IS NULL OR away_team IS NULL THEN 'missing_team'
         WHEN FTR IS NULL THEN 'unplayed'
         WHEN FTR NOT IN ('H', 'D', 'A') THEN 'bad_result'
         WHEN (date, home_team, away_team) IN (SELECT (date, home_team, away_team) FROM bad_keys) THEN 'conflict'
    END AS reason
  FROM records
)
SELECT file_name, line_no, reason, raw_date FROM reasons WHERE reason IS NOT NULL"""

MATCH_POINTS_SQL = "WITH " + MATCHES_CTE + r"""
SELECT date, home_team, away_team, FTR,
  CASE FTR WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS home_points,
  CASE FTR WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS away_points
FROM history"""

HISTORY_SUMMARY_SQL = "WITH " + MATCHES_CTE + r"""
SELECT (SELECT count(*) FROM history) AS n_matches,
       (SELECT count(DISTINCT season) FROM history) AS n_seasons,
       (SELECT count(DISTINCT t) FROM (SELECT home_team AS t FROM history UNION ALL SELECT away_team FROM history)) AS n_teams,
       (SELECT min(date) FROM history) AS first_date,
       (SELECT max(date) FROM history) AS last_date"""

LEAGUE_STANDINGS_SQL = "WITH " + MATCHES_CTE + r"""
SELECT Div, season, team, count(*) AS played,
  count(*) FILTER (WHERE points = 3) AS won,
  count(*) FILTER (WHERE points = 1) AS drawn,
  count(*) FILTER (WHERE points = 0) AS lost,
  CAST(coalesce(sum(gf), 0) AS BIGINT) AS goals_for,
  CAST(coalesce(sum(ga), 0) AS BIGINT) AS goals_against,
  CAST(coalesce(sum(points), 0) AS BIGINT) AS points
FROM apps GROUP BY Div, season, team"""

RESULT_DISTRIBUTION_BY_LEAGUE_SEASON_SQL = "WITH " + MATCHES_CTE + r"""
SELECT Div, season, count(*) AS n,
  count(*) FILTER (WHERE FTR = 'H') / count(*) AS share_H,
  count(*) FILTER (WHERE FTR = 'D') / count(*) AS share_D,
  count(*) FILTER (WHERE FTR = 'A') / count(*) AS share_A
FROM history GROUP BY Div, season"""

LATEST_SEASON_SQL = "WITH " + MATCHES_CTE + r"""
SELECT max(season) AS season,
       count(*) FILTER (WHERE season = (SELECT max(season) FROM history)) AS n_matches
FROM history"""

CHRONOLOGICAL_PREVIEW_SQL = "WITH " + MATCHES_CTE + r"""
SELECT * FROM history ORDER BY date, home_team, away_team LIMIT 10"""

MATCH_IDS_SQL = "WITH " + MATCHES_CTE + r"""
SELECT date, home_team, away_team,
  row_number() OVER (ORDER BY date, home_team, away_team) - 1 AS match_id
FROM history"""

SPLIT_LAST_SEASON_SQL = "WITH " + MATCHES_CTE + r"""
SELECT date, home_team, away_team,
  CASE WHEN season = (SELECT max(season) FROM history) THEN 'test' ELSE 'train' END AS split, season
FROM history"""

SPLIT_CHRONOLOGICAL_SQL = "WITH " + MATCHES_CTE + r"""
SELECT date, home_team, away_team,
  CASE WHEN row_number() OVER (ORDER BY date, home_team, away_team)
            <= floor(0.8 * (SELECT count(*) FROM history)) THEN 'train' ELSE 'test' END AS split
FROM history"""

CLASS_DISTRIBUTION_SQL = "WITH " + MATCHES_CTE + r""", test AS (
  SELECT * FROM history WHERE season = (SELECT max(season) FROM history)
)
SELECT FTR, count(*) AS n, count(*) / (SELECT count(*) FROM test) AS share FROM test GROUP BY FTR"""

PARSE_MATCH_DATES_SQL = "WITH " + ALL_RECORDS_CTE + r"""
SELECT file_name, line_no, raw_date, date FROM records"""

RESOLVE_MATCH_SEASON_SQL = "WITH " + ALL_RECORDS_CTE + r"""
SELECT file_name, line_no,
  CASE WHEN regexp_extract(regexp_replace(file_name, '\.csv$', ''), '(\d{4})', 1) <> '' THEN
    '20' || substr(regexp_extract(regexp_replace(file_name, '\.csv$', ''), '(\d{4})', 1), 1, 2) || '/20'
    || substr(regexp_extract(regexp_replace(file_name, '\.csv$', ''), '(\d{4})', 1), 3, 2) END AS season_from_name,
  CASE WHEN date IS NOT NULL THEN
    lpad(CAST(CASE WHEN month(date) >= 7 THEN year(date) ELSE year(date) - 1 END AS VARCHAR), 4, '0') || '/'
    || lpad(CAST(CASE WHEN month(date) >= 7 THEN year(date) + 1 ELSE year(date) END AS VARCHAR), 4, '0') END
    AS season_from_date,
  season
FROM records"""

SEASON_FROM_DATE_SQL = "WITH " + ALL_RECORDS_CTE + r"""
SELECT DISTINCT date,
  lpad(CAST(CASE WHEN month(date) >= 7 THEN year(date) ELSE year(date) - 1 END AS VARCHAR), 4, '0') || '/'
  || lpad(CAST(CASE WHEN month(date) >= 7 THEN year(date) + 1 ELSE year(date) END AS VARCHAR), 4, '0') AS season
FROM records WHERE date IS NOT NULL"""

SEASON_FROM_FILENAME_SQL = r"""
SELECT file_name,
  CASE WHEN regexp_extract(regexp_replace(file_name, '\.csv$', ''), '(\d{4})', 1) <> '' THEN
    '20' || substr(regexp_extract(regexp_replace(file_name, '\.csv$', ''), '(\d{4})', 1), 1, 2) || '/20'
    || substr(regexp_extract(regexp_replace(file_name, '\.csv$', ''), '(\d{4})', 1), 3, 2) END AS season
FROM season_files"""

CLEAN_RESULTS_SQL = "WITH " + ALL_RECORDS_CTE + r"""
SELECT file_name, line_no, date, season, home_team, away_team, FTHG, FTAG, FTR, AvgH, AvgD, AvgA
FROM records
WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AND FTR IS NOT NULL"""

CLEAN_FIXTURES_SQL = "WITH " + ALL_RECORDS_CTE + r"""
SELECT file_name, line_no, date, home_team, away_team, AvgH, AvgD, AvgA, unplayed
FROM records
WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL"""

VALIDATE_SEASON_FILES_SQL = r"""
SELECT file_name,
  len(list_filter(['Date', 'HomeTeam', 'AwayTeam', 'FTHG', 'FTAG', 'FTR'], lambda x: NOT list_contains(header, x))) = 0
    AS has_required,
  list_filter(['Date', 'HomeTeam', 'AwayTeam', 'FTHG', 'FTAG', 'FTR'], lambda x: NOT list_contains(header, x))
    AS missing_required,
  list_has_all(header, ['AvgH', 'AvgD', 'AvgA']) AS has_odds,
  n_lines
FROM season_files"""

HEADER_LAYOUTS_SQL = r"""
SELECT header, count(*) AS n_files, sum(n_lines) AS n_lines, list_sort(list(file_name)) AS files
FROM season_files GROUP BY header"""

FILE_INVENTORY_SQL = "WITH " + RECORDS_CTE + r""", per_file AS (
  SELECT file_name,
    count(*) FILTER (WHERE FTR IN ('H', 'D', 'A')) AS n_played,
    count(*) FILTER (WHERE unplayed) AS n_unplayed,
    count(*) FILTER (WHERE date IS NULL) AS n_bad_date,
    min(date) AS first_date, max(date) AS last_date
  FROM records GROUP BY file_name
)
SELECT f.file_name,
  CASE WHEN regexp_extract(regexp_replace(f.file_name, '\.csv$', ''), '(\d{4})', 1) <> '' THEN
    '20' || substr(regexp_extract(regexp_replace(f.file_name, '\.csv$', ''), '(\d{4})', 1), 1, 2) || '/20'
    || substr(regexp_extract(regexp_replace(f.file_name, '\.csv$', ''), '(\d{4})', 1), 3, 2) END AS season,
  coalesce(n_played, 0) AS n_played, coalesce(n_unplayed, 0) AS n_unplayed,
  coalesce(n_bad_date, 0) AS n_bad_date, first_date, last_date,
  list_has_all(f.header, ['AvgH', 'AvgD', 'AvgA']) AS has_odds
FROM season_files f LEFT JOIN per_file p USING (file_name)"""

UPSERT_MATCH_RESULTS_SQL = "WITH " + RECORDS_CTE + r"""
SELECT date, home_team, away_team, Div, season, FTHG, FTAG, FTR, AvgH, AvgD, AvgA, file_name, line_no
FROM (
  SELECT r.*, row_number() OVER (PARTITION BY date, home_team, away_team
                                 ORDER BY f.loaded_at DESC, r.file_name DESC, r.line_no DESC) AS rk
  FROM records r JOIN season_files f USING (file_name)
  WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL)
WHERE rk = 1"""

TEAM_FORM_CHUNKED_SQL = r"""
WITH sides AS (
  SELECT match_id, 1 AS is_home, home_team AS team, kickoff, FTHG AS gf, FTAG AS ga,
    CASE FTR WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS points
  FROM virtual_matches WHERE FTR IN ('H', 'D', 'A')
  UNION ALL
  SELECT match_id, 0, away_team, kickoff, FTAG, FTHG, CASE FTR WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END
  FROM virtual_matches WHERE FTR IN ('H', 'D', 'A')
)
SELECT match_id, is_home, team, kickoff, CAST(sum(points) OVER past AS DOUBLE) AS points_last5,
  CAST(sum(gf) OVER past AS DOUBLE) AS gf_last5, CAST(sum(ga) OVER past AS DOUBLE) AS ga_last5
FROM sides
WINDOW past AS (PARTITION BY team ORDER BY kickoff NULLS FIRST, match_id NULLS FIRST, is_home DESC
                ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""

TEAM_NAME_VARIANTS_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, Div, HomeTeam, AwayTeam FROM season_rows),
names AS (SELECT Div, HomeTeam AS team FROM lines UNION ALL SELECT Div, AwayTeam FROM lines),
uses AS (
  SELECT Div, team, count(*) AS n_uses,
    trim(regexp_replace(lower(strip_accents(team)), '[\s\p{Z}]+', ' ', 'g')) AS plain
  FROM names WHERE lower(regexp_replace(team, '^\s+|\s+$', '', 'g')) NOT IN ('', 'na', 'n/a', 'nan', 'null')
  GROUP BY Div, team
)
SELECT Div, team, n_uses, first_value(team) OVER (PARTITION BY Div, plain ORDER BY n_uses DESC, team) AS main_name
FROM uses QUALIFY count(*) OVER (PARTITION BY Div, plain) > 1"""
