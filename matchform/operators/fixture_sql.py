"""Reference SQL (DuckDB dialect) for fixture selection and requests."""

from matchform.operators.history_sql import ALL_RECORDS_CTE
from matchform.operators.model_sql import scoring_ctes

FIXTURE_RECORDS_CTE = ALL_RECORDS_CTE + r""", frec AS (
  SELECT * FROM records WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
), rounds AS (
  SELECT *, CAST(floor((row_number() OVER (PARTITION BY file_name ORDER BY date, home_team, away_team, line_no) - 1) / 9) + 1 AS INTEGER) AS round_n
  FROM frec
)"""

ASSIGN_ROUND_NUMBERS_SQL = "WITH " + FIXTURE_RECORDS_CTE + r"""
SELECT file_name, line_no, date, home_team, away_team, round_n FROM rounds"""

SELECT_FIXTURES_BY_ROUND_SQL = "WITH " + FIXTURE_RECORDS_CTE + r"""
SELECT strftime(date, '%Y-%m-%d') AS date, home_team, away_team, AvgH, AvgD, AvgA
FROM rounds WHERE file_name = (SELECT min(file_name) FROM season_files) AND round_n = 1"""

SELECT_FIXTURES_BY_DATE_WINDOW_SQL = "WITH " + FIXTURE_RECORDS_CTE + r""", w AS (
  SELECT min(date) AS lo, min(date) + 30 AS hi FROM frec WHERE file_name = (SELECT min(file_name) FROM season_files)
)
SELECT strftime(date, '%Y-%m-%d') AS date, home_team, away_team, AvgH, AvgD, AvgA
FROM frec, w WHERE file_name = (SELECT min(file_name) FROM season_files) AND date BETWEEN w.lo AND w.hi"""

SELECT_UNPLAYED_FIXTURES_SQL = "WITH " + FIXTURE_RECORDS_CTE + r""", f AS (
  SELECT min(file_name) AS fn FROM frec WHERE unplayed
)
SELECT strftime(date, '%Y-%m-%d') AS date, home_team, away_team, AvgH, AvgD, AvgA
FROM frec, f WHERE file_name = f.fn AND unplayed
  AND file_name IN (SELECT file_name FROM season_files WHERE list_contains(header, 'FTR'))"""

REQUESTS_CTE = FIXTURE_RECORDS_CTE + r""", req AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_from, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date_from, '%Y-%m-%d') AS DATE) END AS lo,
    CASE WHEN regexp_full_match(date_to, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date_to, '%Y-%m-%d') AS DATE) END AS hi
  FROM fixture_requests
), checked AS (
  SELECT *, CASE WHEN mode = 'round' AND (round_n IS NULL OR round_n < 1) THEN 'bad_round'
                 WHEN mode = 'date_window' AND (lo IS NULL OR hi IS NULL) THEN 'bad_dates' END AS bad
  FROM req
), selected AS (
  SELECT c.request_id, r.date, r.home_team, r.away_team, r.AvgH, r.AvgD, r.AvgA
  FROM checked c JOIN rounds r ON r.file_name = c.file_name
  WHERE c.bad IS NULL AND (
       (c.mode = 'round' AND r.round_n = c.round_n)
    OR (c.mode = 'date_window' AND r.date BETWEEN c.lo AND c.hi)
    OR (c.mode = 'unplayed' AND r.unplayed
        AND r.file_name IN (SELECT file_name FROM season_files WHERE list_contains(header, 'FTR'))))
), fixtures AS (
  SELECT request_id, strftime(date, '%Y-%m-%d') AS date, home_team, away_team, AvgH, AvgD, AvgA FROM selected
)"""

SERVE_FIXTURE_REQUESTS_SQL = "WITH " + REQUESTS_CTE + "\nSELECT * FROM fixtures"

PREDICT_REQUESTED_FIXTURES_SQL = "WITH " + REQUESTS_CTE + scoring_ctes(
    "fixtures", 1, "['AvgH', 'AvgD', 'AvgA']", "[AvgH, AvgD, AvgA]") + r"""
SELECT request_id, date, home_team, away_team, pred_FTR, pred_proba_A, pred_proba_D, pred_proba_H,
  greatest(pred_proba_A, pred_proba_D, pred_proba_H) AS pred_confidence,
  list_sort([pred_proba_A, pred_proba_D, pred_proba_H], 'DESC')[1]
    - list_sort([pred_proba_A, pred_proba_D, pred_proba_H], 'DESC')[2] AS pred_margin
FROM labelled"""
