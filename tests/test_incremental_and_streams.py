"""Stored tables and streams: batches in any order, replays and restarts give
the batch result."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from helpers import lines as season_lines
from matchform.plans import forecast_jobs, history_jobs
from matchform.sources.tables import read_table
from matchform.streaming import jobs as S


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def split_dir(small_dir):
    """A copy of the small tables with season lines and forecasts cut into
    several files, the first one repeated as a replayed file."""
    d = tempfile.mkdtemp(prefix="matchform-stream-")
    for f in os.listdir(small_dir):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(small_dir, f), d)
    for name in ("season_rows", "match_forecasts"):
        table = pq.read_table(os.path.join(small_dir, f"{name}.parquet"))
        os.remove(os.path.join(d, f"{name}.parquet"))
        folder = os.path.join(d, f"{name}.parquet")
        os.makedirs(folder)
        n = table.num_rows
        step = max(1, n // 4)
        parts = [table.slice(i, step) for i in range(0, n, step)]
        for i, part in enumerate(reversed(parts)):
            pq.write_table(part, os.path.join(folder, f"part-{i:03d}.parquet"))
        pq.write_table(parts[0], os.path.join(folder, "part-replayed.parquet"))
    return d


def test_stream_ingest_with_restart_and_replay(spark, split_dir, tmp_out):
    first = S.stream_ingest_season_rows(spark, split_dir, out_dir=tmp_out, max_files_per_trigger=2)
    again = S.stream_ingest_season_rows(spark, split_dir, out_dir=tmp_out, max_files_per_trigger=2)
    want = history_jobs.ingest_season_files(spark, split_dir)
    assert _rows(first) == _rows(want) == _rows(again)


def test_stream_history_matches_batch(spark, split_dir, tmp_out):
    got = S.stream_league_history(spark, split_dir, out_dir=tmp_out, max_files_per_trigger=1)
    assert _rows(got) == _rows(history_jobs.league_history_frame(spark, split_dir))


def test_stream_forecasts_match_batch(spark, split_dir, small_dir, tmp_out):
    latest = S.stream_latest_forecasts(spark, split_dir, out_dir=f"{tmp_out}/l", max_files_per_trigger=1)
    assert _rows(latest) == _rows(forecast_jobs.latest_forecast_per_match(spark, split_dir))
    scores = S.stream_forecast_scores(spark, split_dir, out_dir=f"{tmp_out}/s", max_files_per_trigger=1)
    want = forecast_jobs.forecast_scores_by_source(spark, small_dir)
    # The replayed file adds nothing: each forecast counts once.
    rounded = lambda df: sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                                for r in df.collect())
    assert rounded(scores) == rounded(want)
