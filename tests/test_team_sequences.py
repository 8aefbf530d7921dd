"""Form summed in chunks, and spellings of team names, on rows worked out by hand."""

import datetime as dt

import pytest

from helpers import lines
from matchform.operators import history as H
from matchform.operators.team_names import team_name_variants

KICKOFF = dt.datetime(2025, 3, 30, 1, 30)
SCHEMA = "match_id long, kickoff timestamp_ntz, home_team string, away_team string, FTHG int, FTAG int, FTR string"


def _form(df):
    return {(r.match_id, r.is_home): (r.points_last5, r.gf_last5, r.ga_last5) for r in df.collect()}


def test_sums_run_on_over_cuts(spark):
    # "Ever" plays 40 matches, three at a time; every seventh is broken off and some goals are unknown.
    rows = [(i, KICKOFF + dt.timedelta(minutes=20 * (i // 3)), *(("Ever", f"T{i % 4}") if i % 2 else (f"T{i % 4}", "Ever")),
             None if i % 5 == 0 else i % 3, 1, None if i % 7 == 6 else "HDA"[i % 3]) for i in range(40)]
    matches = spark.createDataFrame(rows, SCHEMA)
    past, want = [], {}
    for i, _, home, _, hg, ag, code in rows:
        if code:
            at_home = home == "Ever"
            sums = [[x for x in column if x is not None] for column in zip(*past[-5:])] or [[]] * 3
            want[i, int(at_home)] = tuple(float(sum(x)) if x else None for x in sums)
            points = 1 if code == "D" else 3 if (code == "H") == at_home else 0
            past.append((points, *((hg, ag) if at_home else (ag, hg))))
    for chunk in (5, 7, 100):
        ever = H.team_form_in_chunks(matches, chunk=chunk).where("team = 'Ever'")
        assert _form(ever) == want
    with pytest.raises(ValueError, match="at least 5"):
        H.team_form_in_chunks(matches, chunk=4)
    assert H.team_form_in_chunks(matches.limit(0)).count() == 0


def test_spellings_of_one_team(spark):
    apart = "Ma\u0301laga"  # the accent as a character of its own
    rows = [("1/8/2025", "M\u00e1laga", "Roma", "1", "0", "H"), ("2/8/2025", "Malaga", "Roma", None, None, None),
            ("3/8/2025", "Roma", "M\u00e1laga", "1", "0", "H"), ("4/8/2025", apart, " MALAGA ", "1", "0", "H"),
            ("5/8/2025", "NA", None, "1", "0", "H")]
    table = lines(spark, rows)
    other = lines(spark, [("1/8/2025", "malaga", "Turin", "1", "0", "H")], "L2_2425.csv", "L2")
    got = {(r.Div, r.team): (r.n_uses, r.main_name) for r in team_name_variants(table.union(table).union(other)).collect()}
    main = "M\u00e1laga"
    assert got == {("L1", main): (2, main), ("L1", "Malaga"): (1, main), ("L1", apart): (1, main), ("L1", " MALAGA "): (1, main)}
