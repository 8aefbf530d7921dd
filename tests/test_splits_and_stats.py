import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchform.operators import preprocessing as PP
from matchform.operators import splits as SP


def _hist(spark, labels, seasons=None):
    rows = []
    for i, lab in enumerate(labels):
        season = seasons[i] if seasons else "2024/2025"
        rows.append((dt.date(2024, 8, 1) + dt.timedelta(days=i // 3), f"H{i:04d}", f"A{i:04d}", lab, season))
    return spark.createDataFrame(rows, "date date, home_team string, away_team string, FTR string, season string")


def test_season_split_puts_null_season_in_train(spark):
    h = _hist(spark, ["H", "D", "A"], seasons=["2023/2024", None, "2024/2025"])
    got = [r.split for r in SP.split_last_season(h).orderBy("home_team").collect()]
    assert got == ["train", "train", "test"]


def test_chronological_split_eleven_rows(spark):
    h = _hist(spark, ["H"] * 11)
    got = SP.split_chronological(h).orderBy("date", "home_team").collect()
    assert [r.split for r in got] == ["train"] * 8 + ["test"] * 3


def test_stratified_split_quotas_and_determinism(spark):
    labels = ["H"] * 50 + ["A"] * 30 + ["D"] * 20
    h = _hist(spark, labels)
    a = SP.split_stratified(h, seed=42)
    counts = {r.FTR: r["count"] for r in a.where(F.col("split") == "test").groupBy("FTR").count().collect()}
    assert counts == {"H": 10, "A": 6, "D": 4}
    b = SP.split_stratified(h.repartition(5), seed=42)
    assert sorted(map(tuple, a.select("home_team", "split").collect())) == \
        sorted(map(tuple, b.select("home_team", "split").collect()))
    c = SP.split_stratified(h, seed=7)
    assert sorted(map(tuple, a.select("home_team", "split").collect())) != \
        sorted(map(tuple, c.select("home_team", "split").collect()))


def test_stratified_quota_remainders(spark):
    labels = ["H"] * 7 + ["A"] * 2 + ["D"] * 2
    q = {r.FTR: r.quota for r in SP.stratified_quotas(_hist(spark, labels)).collect()}
    # t = 3; exact shares 1.91, 0.55, 0.55: H keeps 1 and gets the first extra row,
    # the A-D remainder tie goes to A by class order.
    assert q == {"H": 2, "A": 1, "D": 0}


def test_median_interpolates_and_scale_is_population(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    med = PP.feature_medians(df, ["x"]).first()
    assert med.median == 2.5 and med.n_null == 0
    sc = PP.feature_scaling(df, ["x"]).first()
    assert sc.mean == pytest.approx(4.0) and sc.scale == pytest.approx(3.535534, abs=1e-6)


def test_all_null_feature_is_dropped_and_zero_spread_scales_to_one(spark):
    df = spark.createDataFrame([(None, 5.0), (None, 5.0)], "x double, y double")
    assert PP.feature_medians(df, ["x"]).first().median is None
    rows = PP.feature_scaling(df, ["x", "y"]).collect()
    assert [(r.feature, r.scale) for r in rows] == [("y", 1.0)]


def test_approximate_median_rank_bound(spark):
    import random

    rnd = random.Random(3)
    vals = [rnd.random() for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    approx = PP.feature_medians(df, ["x"], approximate=True).first().median
    rank = sorted(vals).index(approx) + 1
    assert abs(rank - len(vals) / 2) <= 0.01 * len(vals)
