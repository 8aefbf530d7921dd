"""Raw season files, rejected files, settled forecasts, and inputs beyond usual sizes. All rows are made up."""

import datetime as dt
import math

import pytest

from matchform.operators import forecasts, raw_files, splits
from matchform.plans import history_jobs, model_jobs
from matchform.sources import sinks

FILES = [
    ("L1_2324.csv", "﻿Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR,AvgH,AvgD,AvgA\r\nL1,05/08/23,\"A, B\",Cé ,2,1,H,1.5,4,NaN\r\n,,,\r\n"),
    ("L2.csv", "Extra,FTR,AwayTeam,HomeTeam,Date,FTAG,FTHG,\nx,,Y,X,1/7/2024,,,\nx,,Y,X,1/7/2024,,,"),
    ("bad.csv", "Date,HT,AwayTeam,FTHG,FTAG,ftr\n1/1/24,a,b,1,0,H\n\"\",,,,,\n"), ("empty.csv", None)]


def test_raw_files(spark, tmp_out):
    spark.createDataFrame(FILES, "file_name string, content string").write.parquet(f"{tmp_out}/raw_season_files.parquet")
    got = history_jobs.load_raw_season_files(spark, tmp_out, tmp_out + "/out").orderBy("file_name").collect()
    first = (got[0].Div, got[0].date, got[0].season, got[0].home_team, got[0].away_team, got[0].FTHG, got[0].FTAG, got[0].FTR,
             got[0].AvgH, got[0].AvgD, got[0].AvgA)
    assert first == ("L1", dt.date(2023, 8, 5), "2023/2024", "A, B", "Cé ", 2, 1, "H", 1.5, 4.0, None)
    assert len(got) == 3 and got[1] == got[2] and (got[1].season, got[1].FTR, got[1].Div) == ("2024/2025", None, None)
    bad = {r.file_name: (r.missing_columns, r.n_lines) for r in history_jobs.rejected_season_files(spark, tmp_out).collect()}
    assert bad == {"bad.csv": (["HomeTeam", "FTR"], 1),
                   "empty.csv": (["Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR"], 0)}
    assert spark.read.parquet(tmp_out + "/out/rejected_files").count() == 2


def test_more_rejected_files_than_fit_one_message(spark):
    files = spark.createDataFrame([(f"{i}.csv", "Date") for i in range(1001)], "file_name string, content string")
    assert raw_files.rejected(raw_files.parsed_files(files)).count() == 1001


def test_bookmaker_scores(spark):
    names = [b + r for b in forecasts.BOOKMAKERS for r in "HDA"]
    odds = {"QBH": "2", "QBD": "4", "QBA": "4", "ZTH": "2", "ZTD": "0", "ZTA": "3"}
    rows = [("f", n, "01/08/2024", "a", "b", r, *[odds.get(c) for c in names]) for n, r in ((1, "H"), (1, "H"), (2, "A"), (3, " "))]
    lines = spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}" for c in (
        "file_name", "line_no", "Date", "HomeTeam", "AwayTeam", "FTR", *names)))
    r, = forecasts.bookmaker_scores(lines).collect()
    assert tuple(r) == pytest.approx(("QB", 2, 0.5, (math.log(2) + math.log(4)) / 2, 0.0))


def test_settled_forecasts(spark):
    day = dt.date(2024, 8, 1)
    made = spark.createDataFrame([(1, "s", "L", day, "a", "b", "H", "A"), (2, "s", "L", day, "a", "b", None, "D"), (3, "s", "L", day, "x", "b", "H", "H")],
                                 "forecast_id long, source string, Div string, date date, home_team string, away_team string, pred_FTR string, true_FTR string")
    matches = spark.createDataFrame([("L", day, "a", "b", "H")], "Div string, date date, home_team string, away_team string, FTR string")
    got = {r[0]: tuple(r)[3:] for r in forecasts.settle_forecasts(made, matches).collect()}
    assert got == {1: ("H", True, True), 2: ("H", None, True), 3: (None, None, False)}


def test_quotas_of_huge_classes(spark, monkeypatch):
    history = spark.createDataFrame([("A",), ("D",), ("H",)], "FTR string")
    sizes = spark.createDataFrame([("A", 3 * 10**12), ("D", 2 * 10**12 + 1), ("H", 5 * 10**12)], "FTR string, n_c long")
    monkeypatch.setattr(type(history), "groupBy", lambda self, *c: type("G", (), {"agg": lambda _, *a: sizes})())
    got = {r.FTR: r.quota for r in splits.stratified_quotas(history).collect()}
    # 2 * 10**12 + 1 test rows; H has the largest remainder and takes the odd one.
    assert got == {"A": 6 * 10**11, "D": 4 * 10**11, "H": 10**12 + 1}


def test_empty_partitioned_table_reads_back(spark, tmp_out):
    empty = spark.createDataFrame([], "a int, season string")
    assert sinks.write_table(empty, tmp_out + "/empty", partition_by=["season"]).count() == 0


def test_every_saved_model_is_compared(spark, small_dir, monkeypatch):
    real = model_jobs.S.model_groups
    monkeypatch.setattr(model_jobs.S, "model_groups", lambda models: real(models, size=2))
    assert model_jobs.compare_models_on_holdout(spark, small_dir).count() == 5
