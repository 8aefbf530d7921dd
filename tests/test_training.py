import numpy as np
import pytest
from pyspark.ml import PipelineModel

from matchform.operators import scoring as S
from matchform.operators import training as T
from matchform.operators.ingest import ODDS_COLUMNS
from matchform.plans import model_jobs, training_jobs


def _synthetic(n=400, seed=5):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * [1.0, 2.0, 0.5] + [2.5, 3.4, 3.1]
    w = np.array([[0.8, -0.2, -0.5], [0.0, 0.3, 0.1], [-0.8, -0.1, 0.4]])
    logits = (x - x.mean(0)) @ w.T
    p = np.exp(logits) / np.exp(logits).sum(1, keepdims=True)
    y = np.array([rng.choice(3, p=pi) for pi in p])
    x[rng.choice(n, 20, replace=False), 1] = np.nan
    return x, y


def _newton(z, y, k=3, iters=50):
    """Minimize sum of -ln softmax + 0.5 ||W||^2 (intercepts free) by Newton steps."""
    n, p = z.shape
    zt = np.hstack([z, np.ones((n, 1))])
    theta = np.zeros((k, p + 1))
    onehot = np.eye(k)[y]
    pen = np.zeros((k, p + 1))
    pen[:, :p] = 1.0
    for _ in range(iters):
        s = zt @ theta.T
        s -= s.max(1, keepdims=True)
        pr = np.exp(s) / np.exp(s).sum(1, keepdims=True)
        grad = ((pr - onehot).T @ zt + pen * theta).ravel()
        hess = np.zeros((k * (p + 1), k * (p + 1)))
        for i in range(n):
            a = np.diag(pr[i]) - np.outer(pr[i], pr[i])
            hess += np.kron(a, np.outer(zt[i], zt[i]))
        hess += np.diag(pen.ravel())
        theta -= (np.linalg.pinv(hess) @ grad).reshape(k, p + 1)
    s = zt @ theta.T
    s -= s.max(1, keepdims=True)
    return np.exp(s) / np.exp(s).sum(1, keepdims=True)


def test_fit_matches_penalized_optimum(spark, tmp_out):
    x, y = _synthetic()
    labels = np.array(["A", "D", "H"])[y]
    rows = [(None if np.isnan(a) else float(a), None if np.isnan(b) else float(b), float(c), str(l))
            for (a, b, c), l in zip(x, labels)]
    df = spark.createDataFrame(rows, "AvgH double, AvgD double, AvgA double, FTR string")
    model, pipeline, n = T.fit_outcome_model(df, ["AvgH", "AvgD", "AvgA"], "odds_only_logreg")
    assert n == len(rows) and model.classes == ("A", "D", "H")

    med = np.nanmedian(x, axis=0)
    filled = np.where(np.isnan(x), med, x)
    z = (filled - filled.mean(0)) / filled.std(0)
    assert np.allclose(model.medians, med) and np.allclose(model.scales, filled.std(0))
    want = _newton(z, y)

    got = S.score(df.drop("FTR"), model).select("pred_proba_A", "pred_proba_D", "pred_proba_H").collect()
    assert np.abs(np.array(got) - want).max() < 1e-4

    path = f"{tmp_out}/model"
    pipeline.write().overwrite().save(path)
    again = T.pipeline_probabilities(PipelineModel.load(path), df, ["FTR"]) \
        .select("pred_proba_A", "pred_proba_D", "pred_proba_H").collect()
    assert np.abs(np.array(again) - np.array(got)).max() < 1e-9


def test_empty_training_set_is_an_error(spark):
    df = spark.createDataFrame([], "AvgH double, AvgD double, AvgA double, FTR string")
    with pytest.raises(ValueError, match="empty"):
        T.fit_outcome_model(df, ["AvgH"], "m")


def test_training_stores_only_the_columns_it_reads(spark, small_dir, monkeypatch):
    monkeypatch.setattr(training_jobs, "train_on", lambda history, *rest: history.columns)
    assert training_jobs.train_odds_model(spark, small_dir) == ["season", "FTR", *ODDS_COLUMNS]
    assert model_jobs._train_rows(spark, small_dir).columns == ["season", *model_jobs.ALL_FEATURES]


def test_counted_rows_fit_as_their_copies_do(spark):
    x, y = _synthetic(60)
    rows = [(*[None if np.isnan(v) else round(float(v), 1) for v in r], "ADH"[c], 1 + i % 4) for i, (r, c) in enumerate(zip(x, y))]
    counted = spark.createDataFrame(rows, "AvgH double, AvgD double, AvgA double, FTR string, n long")
    each = spark.createDataFrame([r for r in rows for _ in range(r[-1])], counted.schema)
    a, _, n = T.fit_outcome_model(counted, ODDS_COLUMNS, "counted", weight="n")
    b, _, m = T.fit_outcome_model(each, ODDS_COLUMNS, "each")
    assert n == m == each.count() and a.medians == b.medians
    for part in ("means", "scales", "coefficients"):
        assert np.allclose(getattr(a, part), getattr(b, part), atol=1e-5)
