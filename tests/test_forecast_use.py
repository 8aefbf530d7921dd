"""Bets on forecasts, corrected forecasts and feature drift, compared with plain computations. All rows are made up."""

import datetime as dt
import random

import numpy as np
import pytest

from matchform.operators import calibration, forecasts, preprocessing
from matchform.operators import history as H
from matchform.plans import forecast_jobs, model_jobs

FORECAST = ("forecast_id long, source string, Div string, date date, home_team string, away_team string, true_FTR string, "
            "pred_FTR string, pred_proba_A double, pred_proba_D double, pred_proba_H double, made_at timestamp_ntz")
DAY = dt.date(2024, 8, 10)


def forecast(n, source, probs, result=None, home="a", made=dt.datetime(2024, 8, 9, 23, 59)):
    return (n, source, "L", DAY, home, "b", result, None, *probs, made)


def test_value_bets(spark):
    made = spark.createDataFrame([
        forecast(1, "s", (0.9, 0.05, 0.05), made=dt.datetime(2024, 8, 1)),  # replaced by the next one
        forecast(2, "s", (0.3, 0.2, 0.5)), forecast(3, "s", (1.0, 0.0, 0.0), made=dt.datetime(2024, 8, 10)),  # on the day
        forecast(4, "s", (None, 0.5, 0.5)), forecast(5, "s", (0.5, 0.3, 0.2), home="c"), forecast(6, "s", (0.5, 0.3, 0.2), home="x"),
        forecast(7, "late", (0.5, 0.3, 0.2), made=dt.datetime(2024, 8, 11)), forecast(8, "even", (0.25, 0.25, 0.5))], FORECAST)
    matches = spark.createDataFrame([("L", DAY, "a", "b", "H"), ("L", DAY, "c", "b", "D")],
                                    "Div string, date date, home_team string, away_team string, FTR string")
    names = ["Div", "Date", "HomeTeam", "AwayTeam", "MaxH", "MaxD", "MaxA"]
    lines = spark.createDataFrame([("L", "10/08/2024", "a", "b", "2.0", "NA", "3.5"), ("L", "10/08/24", "a", "b", "1.9", "4", ""),
                                   ("L", "10/08/2024", "c", "b", None, "1", "0.9")], ", ".join(f"{c} string" for c in names))
    odds = forecasts.best_odds(lines)
    got = {r.source: tuple(r)[1:] for r in forecasts.settle_value_bets(made, matches, odds).collect()}
    # "s" backs only A at 3.5 (0.3 * 3.5 > 1) and loses: H at 2.0 is exactly fair.
    assert got == {"s": (2, 1, 0.0, -1.0), "late": (0, 0, 0.0, None), "even": (1, 0, 0.0, None)}
    sure = spark.createDataFrame([forecast(1, "s", (0.3, 0.1, 0.6))], FORECAST)
    r, = forecasts.settle_value_bets(sure, matches, odds).collect()
    assert tuple(r) == ("s", 1, 2, 2.0, 0.0)


def monotone_fit(points):
    """Least squares over non-decreasing functions by the max-min formula: value of each distinct x."""
    xs = sorted({x for x, _ in points})
    total = [sum(y for x, y in points if x == v) for v in xs]
    n = [sum(x == v for x, _ in points) for v in xs]
    mean = [[sum(total[i:j + 1]) / sum(n[i:j + 1]) if i <= j else None for j in range(len(xs))] for i in range(len(xs))]
    return xs, [max(min(mean[i][j] for j in range(k, len(xs))) for i in range(k + 1)) for k in range(len(xs))]


def test_recalibrated_forecasts(spark):
    draw, rows = random.Random(5), []
    for n in range(400):
        a, d = draw.randint(0, 30) / 60, draw.randint(0, 30) / 60
        rows.append(forecast(n, draw.choice("st"), (a, d, 1 - a - d), draw.choice(["A", "D", "H", "H", None])))
    rows += [forecast(900, "new", (0.2, 0.3, 0.5)), forecast(901, "s", (float("nan"), 0.5, 0.5)), forecast(902, "s", (None, 0.5, 0.5)),
             forecast(903, "s", (None, 0.5, 0.5), "H"), forecast(904, "never", (0.1, 0.1, 0.1), "A"), forecast(905, "s", (0.0, 0.0, 1.0))]
    got = {r.forecast_id: tuple(r)[2:] for r in calibration.recalibrate(spark.createDataFrame(rows, FORECAST)).collect()}
    want = {900: (0.2, 0.3, 0.5)}
    for source in "st":
        past = [r for r in rows if r[1] == source and r[6] and r[8] is not None]
        fits = [monotone_fit([(r[8 + k], r[6] == c) for r in past]) for k, c in enumerate("ADH")]
        for r in rows:
            if r[1] == source and r[6] is None and r[8] is not None and r[8] == r[8]:
                y = [float(np.interp(r[8 + k], *fits[k])) for k in range(3)]
                want[r[0]] = tuple(v / sum(y) for v in y) if sum(y) else r[8:11]
    assert set(got) == set(want)
    for n, probs in want.items():
        assert got[n] == pytest.approx(probs, abs=1e-9)


def test_pooling():
    assert calibration.pool([(0.2, 0.2, 1, 1), (0.4, 0.4, 0, 1), (0.6, 0.6, 1, 1)]) == [(0.2, 0.4, 1, 2), (0.6, 0.6, 1, 1)]


def test_feature_drift(spark):
    old = spark.createDataFrame([(1.0, 1, None), (2.0, 1, None), (3.0, 1, None), (4.0, None, None)], "x double, y int, z double")
    new = spark.createDataFrame([(3.0, 7, 1.0), (4.0, 7, 1.0), (5.0, 7, 1.0), (6.0, 7, None)], old.schema)
    got = {r.feature: tuple(r)[1:] for r in preprocessing.feature_drift(old, new.union(new), "xyz").collect()}
    assert got == {"x": (0, 0, 0.5), "y": (0.25, 0, 1), "z": (1, 0.25, None)}
    got = {r.feature: tuple(r)[1:] for r in preprocessing.feature_drift(old, new.limit(0), "xy").collect()}
    assert got == {"x": (0, None, None), "y": (0.25, None, None)}


def test_jobs_over_the_tables(spark, small_dir):
    bets = forecast_jobs.settle_value_bets(spark, small_dir).collect()
    assert bets and any(r.n_bets for r in bets) and all(r.n_matches * 3 >= r.n_bets for r in bets)
    open_ones = spark.read.parquet(f"{small_dir}/match_forecasts.parquet").where("true_FTR is null and pred_proba_A is not null")
    fixed = forecast_jobs.recalibrate_forecasts(spark, small_dir).collect()
    assert len(fixed) == open_ones.count() and all(sum(tuple(r)[2:]) == pytest.approx(1, abs=0.002) for r in fixed)
    drift = {r.feature: r.distance for r in model_jobs.monitor_feature_drift(spark, small_dir).collect()}
    assert set(drift) == set(model_jobs.ALL_FEATURES) and all(d is None or 0 <= d <= 1 for d in drift.values())


def test_drift_finds_the_matches_once(spark, small_dir, monkeypatch):
    found, resolve = [], H.resolve_match_keys
    monkeypatch.setattr(H, "resolve_match_keys", lambda c: found.append(c) or resolve(c))
    model_jobs.monitor_feature_drift(spark, small_dir)
    assert len(found) == 1
