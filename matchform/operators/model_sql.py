"""Reference SQL (DuckDB dialect) for splits, feature statistics, saved-model
scoring and fixture prediction.

Scoring here looks each model feature up by name in the row's feature list,
fills it with the model's median, standardizes it, and applies the softmax with
list functions over the saved arrays.
"""

from matchform.operators.history_sql import ALL_RECORDS_CTE, MATCHES_CTE

FEATURE_NAMES = ("home_points_last5", "home_gf_last5", "home_ga_last5", "home_rest_days",
                 "away_points_last5", "away_gf_last5", "away_ga_last5", "away_rest_days",
                 "AvgH", "AvgD", "AvgA")
_NAMES = "[" + ", ".join(f"'{n}'" for n in FEATURE_NAMES) + "]"
_VALUES = "[" + ", ".join(f"CAST({n} AS DOUBLE)" for n in FEATURE_NAMES) + "]"
_ODDS_NAMES = "['AvgH', 'AvgD', 'AvgA']"
_ODDS_VALUES = "[AvgH, AvgD, AvgA]"


def scoring_ctes(source: str, model_id: int, names: str = _NAMES, values: str = _VALUES) -> str:
    """CTEs ``zrows`` (standardized features) and ``probs`` (softmax) over
    ``source`` scored with one saved model."""
    return rf""", mdl AS (
  SELECT * FROM models WHERE model_id = {model_id}
), zrows AS (
  SELECT s.*, list_transform(range(1, len(mdl.features) + 1), lambda j:
      (coalesce(({values})[list_position({names}, mdl.features[j])], mdl.medians[j]) - mdl.means[j])
      / mdl.scales[j]) AS z,
    mdl.coefficients AS coef, mdl.intercepts AS icpt
  FROM {source} s, mdl
), lin AS (
  SELECT *, list_transform(range(1, 4), lambda c:
      icpt[c] + list_sum(list_transform(range(1, len(z) + 1), lambda j: coef[c][j] * z[j]))) AS sc
  FROM zrows
), probs AS (
  SELECT * EXCLUDE (sc, coef, icpt, ex),
    ex[1] / (ex[1] + ex[2] + ex[3]) AS pred_proba_A,
    ex[2] / (ex[1] + ex[2] + ex[3]) AS pred_proba_D,
    ex[3] / (ex[1] + ex[2] + ex[3]) AS pred_proba_H
  FROM (SELECT *, list_transform(sc, lambda v: exp(v - list_max(sc))) AS ex FROM lin)
), labelled AS (
  SELECT *, CASE WHEN pred_proba_A >= pred_proba_D AND pred_proba_A >= pred_proba_H THEN 'A'
                 WHEN pred_proba_D >= pred_proba_H THEN 'D' ELSE 'H' END AS pred_FTR
  FROM probs
)"""


HOLDOUT_CTE = MATCHES_CTE + r""", holdout AS (
  SELECT * FROM history WHERE season = (SELECT max(season) FROM history)
)"""


def _holdout_metrics_sql(model_id: int) -> str:
    return "WITH " + HOLDOUT_CTE + scoring_ctes("holdout", model_id) + r""", scored AS (
  SELECT *, FTR AS true_FTR FROM labelled
), labels AS (
  SELECT true_FTR AS label FROM scored UNION SELECT pred_FTR FROM scored
), per_label AS (
  SELECT label, CASE WHEN p = 0 THEN 0.0 ELSE c / p END AS pr, CASE WHEN t = 0 THEN 0.0 ELSE c / t END AS rc
  FROM (SELECT l.label,
          (SELECT count(*) FROM scored WHERE true_FTR = l.label AND pred_FTR = l.label) AS c,
          (SELECT count(*) FROM scored WHERE pred_FTR = l.label) AS p,
          (SELECT count(*) FROM scored WHERE true_FTR = l.label) AS t
        FROM labels l)
), ovr AS (
  SELECT 'A' AS class, pred_proba_A AS score, true_FTR = 'A' AS pos FROM scored
  UNION ALL SELECT 'D', pred_proba_D, true_FTR = 'D' FROM scored
  UNION ALL SELECT 'H', pred_proba_H, true_FTR = 'H' FROM scored
), per_score AS (
  SELECT class, score, count(*) FILTER (WHERE pos) AS np, count(*) FILTER (WHERE NOT pos) AS nn
  FROM ovr GROUP BY ALL
), cum AS (
  SELECT *,
    sum(np) OVER (PARTITION BY class ORDER BY score DESC) AS tp,
    sum(nn) OVER (PARTITION BY class ORDER BY score DESC) AS fp,
    sum(nn) OVER (PARTITION BY class ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS nb,
    sum(np) OVER (PARTITION BY class) AS P, sum(nn) OVER (PARTITION BY class) AS N
  FROM per_score
), per_class AS (
  SELECT class,
    CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(np * (coalesce(nb, 0) + 0.5 * nn)) / (max(P) * max(N)) END AS roc,
    CASE WHEN max(P) > 0 THEN sum(np / P * tp / (tp + fp)) END AS ap
  FROM cum GROUP BY class
)
SELECT CAST(""" + str(model_id) + r""" AS BIGINT) AS model_id, 'season_last_as_test' AS split,
  (SELECT count(*) FROM scored) AS n_test,
  (SELECT avg(CASE WHEN pred_FTR = true_FTR THEN 1.0 ELSE 0.0 END) FROM scored) AS accuracy,
  (SELECT avg(CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END) FROM per_label) AS f1_macro,
  (SELECT avg(-ln(least(greatest(CASE true_FTR WHEN 'A' THEN pred_proba_A WHEN 'D' THEN pred_proba_D
                                              ELSE pred_proba_H END, pow(2, -52)), 1 - pow(2, -52))))
   FROM scored) AS log_loss,
  (SELECT CASE WHEN count(roc) = 3 THEN avg(roc) END FROM per_class) AS roc_auc_ovr_macro,
  (SELECT CASE WHEN count(ap) = 3 THEN avg(ap) END FROM per_class) AS pr_auc_ovr_macro"""


EVALUATE_MODEL_SQL = _holdout_metrics_sql(1)

EVALUATION_TEST_PREDICTIONS_SQL = "WITH " + HOLDOUT_CTE + scoring_ctes("holdout", 3) + r"""
SELECT date, season, home_team, away_team, home_points_last5, home_gf_last5, home_ga_last5,
  home_rest_days, away_points_last5, away_gf_last5, away_ga_last5, away_rest_days, AvgH, AvgD, AvgA,
  FTR AS true_FTR, pred_FTR, pred_proba_A, pred_proba_D, pred_proba_H
FROM labelled"""

SCORE_HISTORY_WITH_MODEL_SQL = "WITH " + MATCHES_CTE + scoring_ctes("history", 3) + r"""
SELECT date, home_team, away_team, pred_FTR, pred_proba_A, pred_proba_D, pred_proba_H FROM labelled"""

PREPARE_MODEL_FEATURES_SQL = "WITH " + MATCHES_CTE + scoring_ctes("history", 3) + r"""
SELECT date, home_team, away_team, z FROM zrows"""

CLASS_DISTRIBUTION_SQL = "WITH " + HOLDOUT_CTE + r"""
SELECT FTR, count(*) AS n, count(*) / (SELECT count(*) FROM holdout) AS share FROM holdout GROUP BY FTR"""

SPLIT_LAST_SEASON_SQL = "WITH " + MATCHES_CTE + r"""
SELECT date, home_team, away_team,
  CASE WHEN season IS NOT DISTINCT FROM (SELECT max(season) FROM history) THEN 'test' ELSE 'train' END AS split,
  season
FROM history"""

SPLIT_CHRONOLOGICAL_SQL = "WITH " + MATCHES_CTE + r"""
SELECT date, home_team, away_team,
  CASE WHEN row_number() OVER (ORDER BY date, home_team, away_team)
            <= floor(0.8 * (SELECT count(*) FROM history)) THEN 'train' ELSE 'test' END AS split
FROM history"""

TRAIN_CTE = MATCHES_CTE + r""", train AS (
  SELECT * FROM history WHERE season IS DISTINCT FROM (SELECT max(season) FROM history)
), longf AS (
  SELECT unnest(""" + _NAMES + r""") AS feature, unnest(""" + _VALUES + r""") AS x,
         unnest(range(1, 12)) AS ord
  FROM train
), meds AS (
  SELECT feature, min(ord) AS ord, median(x) AS median, count(*) FILTER (WHERE x IS NULL) AS n_null
  FROM longf GROUP BY feature
)"""

IMPUTE_FEATURE_MEDIANS_SQL = "WITH " + TRAIN_CTE + r""", names AS (
  SELECT unnest(""" + _NAMES + r""") AS feature
)
SELECT n.feature, CAST(m.median AS DOUBLE) AS median, coalesce(m.n_null, 0) AS n_null
FROM names n LEFT JOIN meds m USING (feature)"""

STANDARDIZE_FEATURES_SQL = "WITH " + TRAIN_CTE + r"""
SELECT l.feature, m.median, avg(coalesce(l.x, m.median)) AS mean,
  CASE WHEN stddev_pop(coalesce(l.x, m.median)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(l.x, m.median)) END AS scale
FROM longf l JOIN meds m USING (feature)
WHERE m.median IS NOT NULL
GROUP BY l.feature, m.median"""

UNPLAYED_CTE = ALL_RECORDS_CTE + r""", fixtures AS (
  SELECT file_name, line_no, date, home_team, away_team, AvgH, AvgD, AvgA FROM records
  WHERE unplayed AND date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
)"""

PREDICT_FIXTURES_SQL = "WITH " + UNPLAYED_CTE + scoring_ctes(
    "fixtures", 1, _ODDS_NAMES, _ODDS_VALUES) + r"""
SELECT file_name, line_no, date, home_team, away_team, pred_FTR, pred_proba_A, pred_proba_D, pred_proba_H,
  greatest(pred_proba_A, pred_proba_D, pred_proba_H) AS pred_confidence,
  list_sort([pred_proba_A, pred_proba_D, pred_proba_H], 'DESC')[1]
    - list_sort([pred_proba_A, pred_proba_D, pred_proba_H], 'DESC')[2] AS pred_margin
FROM labelled"""

TOP_HOME_WINS_SQL = "WITH " + UNPLAYED_CTE + scoring_ctes(
    "fixtures", 1, _ODDS_NAMES, _ODDS_VALUES) + r"""
SELECT file_name, line_no, date, home_team, away_team, pred_FTR, pred_proba_H, pred_proba_D, pred_proba_A,
  greatest(pred_proba_A, pred_proba_D, pred_proba_H) AS pred_confidence,
  list_sort([pred_proba_A, pred_proba_D, pred_proba_H], 'DESC')[1]
    - list_sort([pred_proba_A, pred_proba_D, pred_proba_H], 'DESC')[2] AS pred_margin
FROM labelled
ORDER BY pred_proba_H DESC, date, home_team, away_team, file_name, line_no LIMIT 10"""

# Pre-match form of fixtures: each side's played matches strictly before the
# fixture, the latest five summed, rest from the latest.
FIXTURE_FORM_CTE = MATCHES_CTE + r""", fixtures AS (
  SELECT file_name, line_no, date, home_team, away_team, AvgH, AvgD, AvgA FROM records
  WHERE unplayed AND date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
), sides AS (
  SELECT file_name, line_no, date, home_team AS team, 1 AS is_home FROM fixtures
  UNION ALL SELECT file_name, line_no, date, away_team, 0 FROM fixtures
), prior AS (
  SELECT s.file_name, s.line_no, s.is_home, s.date AS fdate, a.date, a.points, a.gf, a.ga,
    row_number() OVER (PARTITION BY s.file_name, s.line_no, s.is_home
                       ORDER BY a.date DESC, a.home_team DESC, a.away_team DESC, a.is_home ASC) AS rn
  FROM sides s JOIN apps a ON a.team = s.team AND a.date < s.date
), side_form AS (
  SELECT s.file_name, s.line_no, s.is_home,
    CAST(sum(p.points) AS DOUBLE) AS points_last5, CAST(sum(p.gf) AS DOUBLE) AS gf_last5,
    CAST(sum(p.ga) AS DOUBLE) AS ga_last5,
    CAST(greatest(coalesce(min(s.date) - max(p.date), 7), 0) AS DOUBLE) AS rest_days
  FROM sides s LEFT JOIN prior p ON p.file_name = s.file_name AND p.line_no = s.line_no
                                 AND p.is_home = s.is_home AND p.rn <= 5
  GROUP BY s.file_name, s.line_no, s.is_home
), formed AS (
  SELECT f.file_name, f.line_no, f.date, f.home_team, f.away_team,
    h.points_last5 AS home_points_last5, h.gf_last5 AS home_gf_last5, h.ga_last5 AS home_ga_last5,
    h.rest_days AS home_rest_days,
    a.points_last5 AS away_points_last5, a.gf_last5 AS away_gf_last5, a.ga_last5 AS away_ga_last5,
    a.rest_days AS away_rest_days, f.AvgH, f.AvgD, f.AvgA
  FROM fixtures f
  JOIN side_form h ON h.file_name = f.file_name AND h.line_no = f.line_no AND h.is_home = 1
  JOIN side_form a ON a.file_name = f.file_name AND a.line_no = f.line_no AND a.is_home = 0
)"""

FIXTURE_PRE_MATCH_FORM_SQL = "WITH " + FIXTURE_FORM_CTE + "\nSELECT * FROM formed"

PREDICT_FIXTURES_WITH_FORM_SQL = "WITH " + FIXTURE_FORM_CTE + scoring_ctes("formed", 3) + r"""
SELECT file_name, line_no, date, home_team, away_team, pred_FTR, pred_proba_A, pred_proba_D, pred_proba_H,
  greatest(pred_proba_A, pred_proba_D, pred_proba_H) AS pred_confidence,
  list_sort([pred_proba_A, pred_proba_D, pred_proba_H], 'DESC')[1]
    - list_sort([pred_proba_A, pred_proba_D, pred_proba_H], 'DESC')[2] AS pred_margin
FROM labelled"""

_SCORED_HOLDOUT = "WITH " + HOLDOUT_CTE + scoring_ctes("holdout", 1) + r""", scored AS (
  SELECT *, FTR AS true_FTR FROM labelled
)"""

MODEL_CLASSIFICATION_REPORT_SQL = _SCORED_HOLDOUT + r""", labels AS (
  SELECT true_FTR AS label FROM scored UNION SELECT pred_FTR FROM scored
), pr AS (
  SELECT label, CASE WHEN p = 0 THEN 0.0 ELSE c / p END AS precision,
         CASE WHEN t = 0 THEN 0.0 ELSE c / t END AS recall, t AS support
  FROM (SELECT l.label,
          (SELECT count(*) FROM scored WHERE true_FTR = l.label AND pred_FTR = l.label) AS c,
          (SELECT count(*) FROM scored WHERE pred_FTR = l.label) AS p,
          (SELECT count(*) FROM scored WHERE true_FTR = l.label) AS t
        FROM labels l)
), per_label AS (
  SELECT label, precision, recall,
    CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1, support
  FROM pr
)
SELECT CAST(1 AS BIGINT) AS model_id, label, precision, recall, f1, support FROM per_label
UNION ALL
SELECT 1, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM per_label
UNION ALL
SELECT 1, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support) FROM per_label"""

EVALUATE_MODEL_BY_LEAGUE_SQL = _SCORED_HOLDOUT + r""", labels AS (
  SELECT Div, true_FTR AS label FROM scored UNION SELECT Div, pred_FTR FROM scored
), pr AS (
  SELECT Div, label, CASE WHEN p = 0 THEN 0.0 ELSE c / p END AS pr, CASE WHEN t = 0 THEN 0.0 ELSE c / t END AS rc
  FROM (SELECT l.Div, l.label,
          (SELECT count(*) FROM scored s WHERE s.Div IS NOT DISTINCT FROM l.Div AND true_FTR = l.label AND pred_FTR = l.label) AS c,
          (SELECT count(*) FROM scored s WHERE s.Div IS NOT DISTINCT FROM l.Div AND pred_FTR = l.label) AS p,
          (SELECT count(*) FROM scored s WHERE s.Div IS NOT DISTINCT FROM l.Div AND true_FTR = l.label) AS t
        FROM labels l)
), f1 AS (
  SELECT Div, avg(CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END) AS f1_macro FROM pr GROUP BY Div
)
SELECT CAST(1 AS BIGINT) AS model_id, s.Div, count(*) AS n_test,
  avg(CASE WHEN pred_FTR = true_FTR THEN 1.0 ELSE 0.0 END) AS accuracy, max(f.f1_macro) AS f1_macro,
  avg(-ln(least(greatest(CASE true_FTR WHEN 'A' THEN pred_proba_A WHEN 'D' THEN pred_proba_D
                                      ELSE pred_proba_H END, pow(2, -52)), 1 - pow(2, -52)))) AS log_loss
FROM scored s JOIN f1 f ON s.Div IS NOT DISTINCT FROM f.Div
GROUP BY s.Div"""
