"""Season files read from a folder, and CSV read by column name. All rows are made up."""

import datetime as dt

import pytest

from matchform.plans import folder_jobs, history_jobs
from matchform.sources import sinks
from matchform.sources.csv_folder import read_csv_folder
from matchform.sources.tables import read_table

FILES = {
    "L1_2324.csv": "﻿Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR,AvgH,AvgD,AvgA\r\nL1,05/08/23,\"A, B\",Cé ,2,1,H,1.5,4,6\r\nL1,12/08/23,Cé ,\"A, B\",,, ,2,3,4",
    "_L1 50%é_2425.csv": "Extra,FTR,AwayTeam,HomeTeam,Date,FTAG,FTHG\nx,D,\"A, B\",Cé ,1/9/2024,0,0\nx,,D,E,9/9/2024,,\nx,,D,E,9/9/2024,,\n",
    ".L2.csv": "HomeTeam,AwayTeam,Date\nP,Q,1/9/2024\n",
    "none.csv": "",
    "note.txt": "Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR\n1/1/24,a,b,1,0,H\n",
}


@pytest.fixture
def folder(tmp_path):
    at = tmp_path / "seasons"
    at.mkdir()
    for name, content in FILES.items():
        (at / name).write_bytes(content.encode())
    return str(at)


def test_whole_texts_with_their_names(spark, folder, tmp_out):
    rows = read_csv_folder(spark, folder, f"{tmp_out}/copied").collect()
    assert sorted(map(tuple, rows)) == sorted((n, c) for n, c in FILES.items() if n.endswith(".csv"))


def test_history(spark, folder, tmp_out):
    rows = folder_jobs.history_from_csv_folder(spark, folder, tmp_out).orderBy("date").collect()
    assert [(r.date, r.season, r.Div, r.home_team, r.FTR, r.AvgH, r.away_points_last5, r.home_rest_days) for r in rows] == [
        (dt.date(2023, 8, 5), "2023/2024", "L1", "A, B", "H", 1.5, None, 7.0),
        (dt.date(2024, 9, 1), "2024/2025", None, "Cé ", "D", None, 3.0, 393.0)]
    rejected = {r.file_name: len(r.missing_columns) for r in spark.read.parquet(f"{tmp_out}/rejected_files").collect()}
    assert rejected == {".L2.csv": 3, "none.csv": 6}
    back = spark.read.option("header", True).csv(f"{tmp_out}/history_csv")
    assert back.count() == 2 and "home_points_last5" in back.columns


def test_same_history_as_from_a_table(spark, small_dir, tmp_path, tmp_out):
    raw = read_table(spark, small_dir, "raw_season_files")
    for r in raw.collect():
        (tmp_path / r.file_name).write_bytes(r.content.encode())
    records = history_jobs.load_raw_season_files(spark, small_dir, tmp_out + "/records")
    found = folder_jobs.history_from_csv_folder(spark, str(tmp_path), tmp_out)
    played = records.where("FTR in ('H', 'D', 'A') and date is not null and home_team is not null and away_team is not null")
    key = ["date", "home_team", "away_team"]
    held = spark.read.parquet(f"{tmp_out}/quarantine").select(*key)
    want = played.select(*key).distinct().join(held, key, "left_anti")
    assert found.count() == want.count() > 0 and found.select(*key).exceptAll(want).count() == 0


def test_predictions(spark, folder, small_dir, tmp_out):
    models = read_table(spark, small_dir, "models")
    rows = folder_jobs.predict_from_csv_folder(spark, folder, models, out_dir=tmp_out).orderBy("date").collect()
    assert [(r.model_id, r.file_name, r.home_team) for r in rows] == [
        (1, "L1_2324.csv", "Cé ")] + 2 * [(1, "_L1 50%é_2425.csv", "E")]
    assert all(r.pred_proba_A + r.pred_proba_D + r.pred_proba_H == pytest.approx(1) for r in rows) and rows[1] == rows[2]
    assert [r.file_name for r in spark.read.parquet(f"{tmp_out}/rejected_files").collect()] == ["none.csv"]
    with pytest.raises(ValueError, match="home_points_last5"):
        folder_jobs.predict_from_csv_folder(spark, folder, models, model_id=3, out_dir=tmp_out + "/other")


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("extra,b,a,day\n1, x ,y,2024-02-29\n2,NA,,\n")
    rows = sinks.read_csv(spark, str(tmp_path), "a string, day date, b string").collect()
    assert [tuple(r) for r in rows] == [("y", dt.date(2024, 2, 29), " x "), (None, None, "NA")]
    with pytest.raises(ValueError, match="lacks columns: c, d"):
        sinks.read_csv(spark, str(tmp_path), "a string, c string, d int")
