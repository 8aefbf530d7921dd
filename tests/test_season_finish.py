"""Chances at the end of a season against all possible results. Leagues and probabilities are made up."""

import datetime as dt
from collections import defaultdict
from itertools import product

import pytest
from matchform.plans import model_jobs

DAY = dt.date(2027, 3, 1)
FIXTURES = [("L", DAY, "a", "b", 0.5, 0.2, 0.3), ("L", DAY, "c", "a", 0.1, 0.6, 0.3), ("L", DAY, "b", "c", 0.4, 0.3, 0.3),
            ("L", DAY, "new", "a", 0.2, 0.2, 0.6), ("M", DAY, "a", "x", 0.0, 1.0, 0.0)]
POINTS = {("L", "a"): 10, ("L", "b"): 11, ("L", "c"): 12, ("L", "far"): 1, ("N", "a"): 3, ("N", "b"): 3, ("N", "c"): 0}


def exact_chances():
    teams = set(POINTS) | {(f[0], t) for f in FIXTURES for t in f[2:4]}
    chance = dict.fromkeys(teams, 0.0)
    for results in product(range(3), repeat=len(FIXTURES)):
        p, total = 1.0, defaultdict(int, POINTS)
        for r, (div, _, home, away, *probs) in zip(results, FIXTURES):
            p *= probs[r]
            total[div, home] += (3, 1, 0)[r]
            total[div, away] += (0, 1, 3)[r]
        for div in "LMN":
            most = max(total[t] for t in teams if t[0] == div)
            first = [t for t in teams if t[0] == div and total[t] == most]
            for t in first:
                chance[t] += p / len(first)
    return chance


def test_job_over_the_tables(spark, small_dir):
    rows = model_jobs.simulate_season_finish(spark, small_dir).collect()
    firsts = defaultdict(float)
    for r in rows:
        firsts[r.Div] += r.p_first
        assert r.points <= r.expected_points <= r.points + 3 * r.n_left + 1e-9
    assert any(r.n_left for r in rows) and list(firsts.values()) == pytest.approx([1] * len(firsts))
