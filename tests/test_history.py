import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchform.operators import history as H
from matchform.operators import ingest as I
from matchform.plans import history_jobs, model_jobs
from tests.helpers import files_table, lines

# Made-up matches of three teams; the expected values are team X's form
# before each match (row 7 drops row 1 from the frame and crosses seasons).
MATCHES = [
    ("10/08/2024", "X", "Y", "2", "0", "H"),
    ("17/08/2024", "Z", "X", "1", "1", "D"),
    ("20/08/2024", "X", "Z", "0", "1", "A"),
    ("01/09/2024", "Y", "X", "0", "3", "A"),
    ("08/09/2024", "X", "Y", "1", "1", "D"),
    ("17/05/2025", "Z", "X", "2", "1", "H"),
    ("09/08/2025", "X", "Z", "4", "0", "H"),
]
EXPECTED_X = [
    (None, None, None, 7.0), (3.0, 2.0, 0.0, 7.0), (4.0, 3.0, 1.0, 3.0), (4.0, 3.0, 2.0, 12.0),
    (7.0, 6.0, 2.0, 7.0), (8.0, 7.0, 3.0, 251.0), (5.0, 6.0, 5.0, 84.0),
]


def _history(spark, rows, **kw):
    df = lines(spark, rows)
    return H.league_history(I.history_input(df, files_table(spark, ["L1_2425.csv"])), **kw)


def _x_form(history):
    rows = history.orderBy("date").collect()
    out = []
    for r in rows:
        side = "home_" if r.home_team == "X" else "away_"
        out.append(tuple(r[side + f] for f in H.FORM_FIELDS))
    return out


def test_rolling_form_and_rest(spark):
    assert _x_form(_history(spark, MATCHES)) == EXPECTED_X


def test_changing_a_result_never_changes_own_or_earlier_features(spark):
    base = _history(spark, MATCHES).orderBy("date").collect()
    changed = list(MATCHES)
    changed[3] = ("01/09/2024", "Y", "X", "5", "0", "H")
    after = _history(spark, changed).orderBy("date").collect()
    for i in range(4):
        for f in H.FORM_FEATURES:
            assert base[i][f] == after[i][f]


def test_copies_count_once_and_conflicts_are_left_out(spark):
    rows = MATCHES + [MATCHES[0], ("17/08/2024", "Z", "X", "2", "1", "H")]
    hist = _history(spark, rows)
    keys = {(r.date, r.home_team) for r in hist.collect()}
    assert (dt.date(2024, 8, 10), "X") in keys
    assert (dt.date(2024, 8, 17), "Z") not in keys
    cands = H.history_candidates(I.history_input(lines(spark, rows), None))
    q = H.quarantined_records(cands).collect()
    assert sorted(r.line_no for r in q) == [2, 9]


def test_rows_missing_parts_do_not_enter(spark):
    rows = MATCHES + [("TBC", "X", "Y", "1", "0", "H"), ("20/09/2024", "X", " ", "1", "0", "H"),
                      ("21/09/2024", "X", "Y", "", "", "\t"), ("22/09/2024", "X", "Y", "1", "0", "W")]
    assert _history(spark, rows).count() == len(MATCHES)


def test_order_and_partitioning_do_not_matter(spark):
    a = _history(spark, MATCHES).orderBy("date").collect()
    shuffled = lines(spark, list(reversed(MATCHES))).repartition(7)
    b = H.league_history(I.history_input(shuffled, None)).orderBy("date").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_form_within_league_keeps_leagues_apart(spark):
    l1 = lines(spark, MATCHES[:3], file_name="L1_2425.csv", div="L1")
    l2 = lines(spark, [("11/08/2024", "X", "W", "1", "0", "H")], file_name="L2_2425.csv", div="L2")
    matches = H.played_matches(H.history_candidates(I.history_input(l1.unionByName(l2), None)))
    scoped = H.team_form_within_league(matches).where(F.col("team") == "X").orderBy("date").collect()
    assert [(r.Div, r.rest_days) for r in scoped] == [("L1", 7.0), ("L2", 7.0), ("L1", 7.0), ("L1", 3.0)]
    mixed = H.team_rest_days(matches).where(F.col("team") == "X").orderBy("date").collect()
    assert [r.rest_days for r in mixed] == [7.0, 1.0, 6.0, 3.0]


@pytest.mark.parametrize("k", [1, 3])
def test_window_size_is_a_parameter(spark, k):
    hist = _history(spark, MATCHES, k=k)
    got = _x_form(hist)[4]
    pts = {1: 3.0, 3: 4.0}[k]
    assert got[0] == pts


def test_history_of_some_teams_equals_their_part_of_the_whole(spark):
    teams = "abcdefg"
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(n), teams[n % 7], teams[(n * 3 + 1) % 7], "L", "2023/2024", n % 4, n % 3,
             "HDA"[n % 3], 2.0, 3.0, None) for n in range(60)]
    matches = spark.createDataFrame(rows, "date date, home_team string, away_team string, Div string, season string, "
                                          "FTHG int, FTAG int, FTR string, AvgH double, AvgD double, AvgA double")
    chosen = spark.createDataFrame([("a",), ("new",)], "team string")
    want = H.history_from_matches(matches).where("home_team = 'a' or away_team = 'a'")
    got = H.history_of_teams(matches, chosen)
    assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_home_and_away_rows_are_folded_without_sorting(spark):
    matches = spark.createDataFrame([], "date date, home_team string, away_team string, Div string, season string, "
                                        "FTHG int, FTAG int, FTR string, AvgH double, AvgD double, AvgA double")
    assert "SortAggregate" not in _plan(H.history_from_matches(matches.repartition(2)))


def test_latest_season_reads_the_history_once(spark):
    rows = [("2022/2023",), ("2023/2024",), (None,), ("2023/2024",)]
    history = spark.createDataFrame(rows, "season string")
    assert [tuple(r) for r in H.latest_season(history).collect()] == [("2023/2024", 2)]
    assert [tuple(r) for r in H.latest_season(history.where("season is null")).collect()] == [(None, 0)]
    assert "subquery" not in _plan(H.latest_season(history)).lower()


def test_each_field_of_a_line_is_parsed_once(spark):
    cands = H.history_candidates(I.history_input(lines(spark, []), None))
    plan = cands._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(r"^(\d{1,2}/\d{1,2}/") == 1


def test_a_stored_history_has_only_the_columns_asked_for(spark, tmp_out):
    lines(spark, MATCHES).write.parquet(f"{tmp_out}/season_rows.parquet")
    files_table(spark, ["L1_2425.csv"]).write.parquet(f"{tmp_out}/season_files.parquet")
    stored = model_jobs.materialized_history(spark, tmp_out, ["season", "FTR"])
    assert stored.columns == ["season", "FTR"]
    assert sorted(r.FTR for r in stored.collect()) == sorted(m[5] for m in MATCHES)
    assert {r.FTR: r.n for r in model_jobs.class_distribution(spark, tmp_out).collect()} == {"H": 3, "D": 2, "A": 2}


def test_rejected_lines_are_listed_once(spark, tmp_path):
    """A made-up file, landed twice, with a line for each reason."""
    rows = lines(spark, [("01/08/24", "A", "B", "1", "0", "H"), ("32/08/24", "A", "C", "1", "0", "H"), ("02/08/24", "na", "C", "1", "0", "H"),
                         ("03/08/24", "A", "D", None, None, " "), ("04/08/24", "A", "E", "1", "0", "X"), ("05/08/24", "B", "C", "1", "0", "H"),
                         ("05/08/24", "B", "C", "0", "0", "D")])
    rows.union(rows).write.parquet(f"{tmp_path}/season_rows.parquet")
    files_table(spark, ["L1_2425.csv"]).write.parquet(f"{tmp_path}/season_files.parquet")
    found = history_jobs.rejected_season_rows(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert sorted((r.line_no, r.reason) for r in found) == [
        (2, "bad_date"), (3, "missing_team"), (4, "unplayed"), (5, "bad_result"), (6, "conflict"), (7, "conflict")]
