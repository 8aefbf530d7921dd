"""Reference SQL (DuckDB dialect) for the forecast-quality queries."""

SCORED_CTE = r"""
scored AS (
  SELECT * FROM match_forecasts
  WHERE true_FTR IS NOT NULL AND pred_FTR IS NOT NULL AND pred_proba_A IS NOT NULL
    AND pred_proba_D IS NOT NULL AND pred_proba_H IS NOT NULL
)"""

FORECAST_ACCURACY_BY_SOURCE_SQL = "WITH " + SCORED_CTE + r"""
SELECT source, count(*) AS n_scored, avg(CASE WHEN pred_FTR = true_FTR THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored GROUP BY source"""

CONFUSION_MATRIX_BY_SOURCE_SQL = "WITH " + SCORED_CTE + r""", cls AS (
  SELECT * FROM (VALUES ('A'), ('D'), ('H')) v(c)
)
SELECT s.source, t.c AS true_FTR, p.c AS pred_FTR,
  (SELECT count(*) FROM scored x WHERE x.source = s.source AND x.true_FTR = t.c AND x.pred_FTR = p.c) AS n
FROM (SELECT DISTINCT source FROM scored) s, cls t, cls p"""

# Per source and label: precision, recall, f1 and support.
LABEL_SCORES_BODY = r""", labels AS (
  SELECT source, true_FTR AS label FROM scored UNION SELECT source, pred_FTR FROM scored
), counts AS (
  SELECT l.source, l.label,
    (SELECT count(*) FROM scored x WHERE x.source = l.source AND x.true_FTR = l.label AND x.pred_FTR = l.label) AS c,
    (SELECT count(*) FROM scored x WHERE x.source = l.source AND x.pred_FTR = l.label) AS p,
    (SELECT count(*) FROM scored x WHERE x.source = l.source AND x.true_FTR = l.label) AS t
  FROM labels l
), pr AS (
  SELECT source, label,
    CASE WHEN p = 0 THEN 0.0 ELSE c / p END AS precision,
    CASE WHEN t = 0 THEN 0.0 ELSE c / t END AS recall, t AS support
  FROM counts
), per_label AS (
  SELECT source, label, precision, recall,
    CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
    support
  FROM pr
)"""
LABEL_SCORES_CTE = SCORED_CTE + LABEL_SCORES_BODY

CLASSIFICATION_REPORT_BY_SOURCE_SQL = "WITH " + LABEL_SCORES_CTE + r"""
SELECT source, label, precision, recall, f1, support FROM per_label
UNION ALL
SELECT source, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM per_label GROUP BY source
UNION ALL
SELECT source, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)
FROM per_label GROUP BY source"""

MACRO_F1_BY_SOURCE_SQL = "WITH " + LABEL_SCORES_CTE + r"""
SELECT source, avg(f1) AS f1_macro, sum(f1 * support) / sum(support) AS weighted_f1
FROM per_label GROUP BY source"""

LOG_LOSS_BY_SOURCE_SQL = "WITH " + SCORED_CTE + r"""
SELECT source, count(*) AS n_scored,
  avg(-ln(least(greatest(CASE true_FTR WHEN 'A' THEN pred_proba_A WHEN 'D' THEN pred_proba_D
                                       WHEN 'H' THEN pred_proba_H END, pow(2, -52)), 1 - pow(2, -52)))) AS log_loss
FROM scored GROUP BY source"""

ONE_VS_REST_SCORES_SQL = "WITH " + SCORED_CTE + r"""
SELECT forecast_id, source, 'A' AS class, pred_proba_A AS score, true_FTR = 'A' AS is_positive FROM scored
UNION ALL SELECT forecast_id, source, 'D', pred_proba_D, true_FTR = 'D' FROM scored
UNION ALL SELECT forecast_id, source, 'H', pred_proba_H, true_FTR = 'H' FROM scored"""

# Areas per (source, class) from pairwise definitions: ROC as the share of
# positive-negative pairs ordered correctly (ties half), AP as the mean over
# positives of the precision at their score threshold.
CURVES_BODY = r""", ovr AS (
  SELECT source, 'A' AS class, pred_proba_A AS score, true_FTR = 'A' AS pos FROM scored
  UNION ALL SELECT source, 'D', pred_proba_D, true_FTR = 'D' FROM scored
  UNION ALL SELECT source, 'H', pred_proba_H, true_FTR = 'H' FROM scored
), per_score AS (
  SELECT source, class, score, count(*) FILTER (WHERE pos) AS np, count(*) FILTER (WHERE NOT pos) AS nn
  FROM ovr GROUP BY ALL
), cum AS (
  SELECT *,
    sum(np) OVER (PARTITION BY source, class ORDER BY score DESC) AS tp,
    sum(nn) OVER (PARTITION BY source, class ORDER BY score DESC) AS fp,
    sum(nn) OVER (PARTITION BY source, class ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS nb,
    sum(np) OVER (PARTITION BY source, class) AS P,
    sum(nn) OVER (PARTITION BY source, class) AS N
  FROM per_score
), per_class AS (
  SELECT source, class,
    CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(np * (coalesce(nb, 0) + 0.5 * nn)) / (max(P) * max(N)) END AS roc_auc,
    CASE WHEN max(P) > 0 THEN sum(np / P * tp / (tp + fp)) END AS average_precision
  FROM cum GROUP BY source, class
), areas AS (
  SELECT * FROM per_class
  UNION ALL
  SELECT source, 'macro',
    CASE WHEN count(roc_auc) = 3 THEN avg(roc_auc) END,
    CASE WHEN count(average_precision) = 3 THEN avg(average_precision) END
  FROM per_class GROUP BY source
)"""
CURVES_CTE = SCORED_CTE + CURVES_BODY

ROC_AUC_OVR_BY_SOURCE_SQL = "WITH " + CURVES_CTE + "\nSELECT source, class, roc_auc FROM areas"

AVERAGE_PRECISION_OVR_BY_SOURCE_SQL = "WITH " + CURVES_CTE + \
    "\nSELECT source, class, average_precision FROM areas"

FORECAST_SCORES_BY_SOURCE_SQL = "WITH " + SCORED_CTE + CURVES_BODY + LABEL_SCORES_BODY + r"""
SELECT s.source, s.n_scored, s.accuracy, f.f1_macro, s.log_loss, a.roc_auc AS roc_auc_ovr_macro,
       a.average_precision AS pr_auc_ovr_macro
FROM (
  SELECT source, count(*) AS n_scored, avg(CASE WHEN pred_FTR = true_FTR THEN 1.0 ELSE 0.0 END) AS accuracy,
    avg(-ln(least(greatest(CASE true_FTR WHEN 'A' THEN pred_proba_A WHEN 'D' THEN pred_proba_D
                                         WHEN 'H' THEN pred_proba_H END, pow(2, -52)), 1 - pow(2, -52)))) AS log_loss
  FROM scored GROUP BY source) s
JOIN (SELECT source, avg(f1) AS f1_macro FROM per_label GROUP BY source) f USING (source)
JOIN (SELECT * FROM areas WHERE class = 'macro') a USING (source)"""

LATEST_FORECAST_PER_MATCH_SQL = r"""
SELECT source, Div, date, home_team, away_team, forecast_id, pred_FTR, pred_proba_A, pred_proba_D,
       pred_proba_H, made_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY source, Div, date, home_team, away_team
                               ORDER BY made_at DESC, forecast_id DESC) AS rn
  FROM match_forecasts)
WHERE rn = 1"""

PREDICTION_CONFIDENCE_MARGIN_SQL = r"""
SELECT forecast_id,
  CASE WHEN pred_proba_A IS NULL OR pred_proba_D IS NULL OR pred_proba_H IS NULL THEN NULL
       WHEN pred_proba_A >= pred_proba_D AND pred_proba_A >= pred_proba_H THEN 'A'
       WHEN pred_proba_D >= pred_proba_H THEN 'D' ELSE 'H' END AS top_label,
  CASE WHEN pred_proba_A IS NOT NULL AND pred_proba_D IS NOT NULL AND pred_proba_H IS NOT NULL
       THEN greatest(pred_proba_A, pred_proba_D, pred_proba_H) END AS confidence,
  CASE WHEN pred_proba_A IS NOT NULL AND pred_proba_D IS NOT NULL AND pred_proba_H IS NOT NULL
       THEN list_sort([pred_proba_A, pred_proba_D, pred_proba_H], 'DESC')[1]
            - list_sort([pred_proba_A, pred_proba_D, pred_proba_H], 'DESC')[2] END AS margin
FROM match_forecasts"""
