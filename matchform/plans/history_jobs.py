"""Jobs over the season files: ingest, league history and what derives from it.

Every public function takes ``(spark, data_dir)``, where ``data_dir`` holds the
input tables as Parquet, and returns a DataFrame. Jobs that keep an output
write it below ``out_dir`` (a fresh folder under the shared folder when not
given) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators import history as H
from matchform.operators import ingest as I
from matchform.operators import ranking, raw_files, team_names
from matchform.sources import sinks
from matchform.sources.tables import read_table


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "season_rows")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "season_files")


def history_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played, conflict-free matches (one per key) with goals, result and odds."""
    recs = I.history_input(_rows(spark, data_dir), _files(spark, data_dir))
    return H.played_matches(H.history_candidates(recs))


def league_history_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The league history as a lazy DataFrame (no write)."""
    recs = I.history_input(_rows(spark, data_dir), _files(spark, data_dir))
    return H.league_history(recs)


# ---------------------------------------------------------------- ingest


def ingest_season_files(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        strict: bool = False) -> DataFrame:
    """Typed match records, written partitioned by season.

    Files whose header lacks a required column are left out and written, with
    the missing names, to ``<out>/rejected_files``; with ``strict`` the job
    fails instead, naming them.
    """
    files = _files(spark, data_dir)
    if strict:
        I.raise_on_rejected(files)
    recs = I.ingest_season_files(_rows(spark, data_dir), files)
    base = sinks.output_dir(spark, "season_records", out_dir)
    sinks.write_table(I.rejected_files(files), f"{base}/rejected_files")
    return sinks.write_table(recs, f"{base}/records", partition_by=["season"])


def load_raw_season_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed match records of season files that are stored as whole texts.

    Columns are found by name. Files that lack a required one are written, with
    the missing names, to ``<out>/rejected_files``; the others still load.
    """
    files = raw_files.parsed_files(read_table(spark, data_dir, "raw_season_files"))
    sinks.write_table(raw_files.rejected(files), f"{sinks.output_dir(spark, 'raw_records', out_dir)}/rejected_files")
    return I.typed_records(raw_files.season_lines(files)).select(*[c for c in I.RECORD_COLUMNS if c != "line_no"])


def rejected_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season files that cannot enter the history, with the columns they lack."""
    return raw_files.rejected(raw_files.parsed_files(read_table(spark, data_dir, "raw_season_files")))


def validate_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.validate_season_files(_files(spark, data_dir))


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.header_layouts(_files(spark, data_dir))


def parse_match_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.parse_match_dates(_rows(spark, data_dir))


def season_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.season_from_filename_table(_files(spark, data_dir))


def season_from_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.season_from_date_table(_rows(spark, data_dir))


def resolve_match_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.resolve_match_season(_rows(spark, data_dir))


def clean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = I.typed_records(I.distinct_lines(_rows(spark, data_dir)))
    return I.clean_results(recs)


def clean_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.clean_fixtures(_rows(spark, data_dir))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.file_inventory(_rows(spark, data_dir), _files(spark, data_dir))


# ---------------------------------------------------------------- history


def build_league_history(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         strict: bool = False) -> DataFrame:
    """Build the league history and write it partitioned by season.

    Files lacking required columns are left out and named in
    ``<out>/rejected_files`` (or, with ``strict``, fail the job by name); records of conflicting match keys are written to
    ``<out>/quarantine``; the row and season counts go to ``<out>/summary``.
    Returns the written history.
    """
    rows, files = _rows(spark, data_dir), _files(spark, data_dir)
    if strict:
        I.raise_on_rejected(files)
    base = sinks.output_dir(spark, "league_history", out_dir)
    sinks.write_table(I.rejected_files(files), f"{base}/rejected_files")
    return write_history(H.history_candidates(I.history_input(rows, files)), base).select(*H.HISTORY_COLUMNS)


def write_history(cands: DataFrame, base: str) -> DataFrame:
    """Write the history of candidate records, their quarantine and the summary below ``base``; return the history."""
    # Match keys are resolved once (copies folded, conflicts flagged) and
    # feed both the quarantine and the history.
    keys = H.resolve_match_keys(cands).checkpoint()
    conflicting = keys.where(F.col("conflict")).select(*H.MATCH_KEY)
    quarantine = cands.dropDuplicates(["file_name", "line_no"]) \
        .join(conflicting, list(H.MATCH_KEY), "left_semi") \
        .select("file_name", "line_no", *H.MATCH_KEY, "FTHG", "FTAG", "FTR")
    sinks.write_table(quarantine, f"{base}/quarantine")
    matches = keys.where(~F.col("conflict")).drop("conflict")
    history = sinks.write_table(H.history_from_matches(matches), f"{base}/history",
                                partition_by=["season"])
    sinks.write_table(H.history_summary(history), f"{base}/summary")
    return history


def quarantine_conflicting_matches(spark: SparkSession, data_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Records of match keys whose records disagree, written for review."""
    recs = I.history_input(_rows(spark, data_dir), _files(spark, data_dir))
    q = H.quarantined_records(H.history_candidates(recs))
    return sinks.write_table(q, sinks.output_dir(spark, "quarantine", out_dir))


def rejected_season_rows(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Lines that do not enter the history, with the first reason that applies.

    Copies of a line share its reason, so only the rejected lines are made distinct, not all of them.
    """
    rows, files = _rows(spark, data_dir), _files(spark, data_dir)
    recs = I.parsed_once(I.typed_records(I.accepted_lines(rows.select(*I.RAW_COLUMNS), files)))
    cands = H.history_candidates(recs)
    reason = (F.when(F.col("date").isNull(), "bad_date")
              .when(F.col("home_team").isNull() | F.col("away_team").isNull(), "missing_team")
              .when(F.col("FTR").isNull(), "unplayed")
              .when(~F.col("FTR").isin("H", "D", "A"), "bad_result"))
    early = recs.select("file_name", "line_no", reason.alias("reason"), "raw_date") \
        .where(F.col("reason").isNotNull())
    conflicted = cands.join(H.conflicting_keys(cands), list(H.MATCH_KEY), "left_semi") \
        .select("file_name", "line_no", F.lit("conflict").alias("reason"), "raw_date")
    out = early.unionByName(conflicted).distinct()
    return sinks.write_table(out, sinks.output_dir(spark, "rejected_lines", out_dir))


def team_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.team_appearances(history_matches(spark, data_dir))


def team_rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.team_rest_days(history_matches(spark, data_dir))


def team_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.team_rolling_form(history_matches(spark, data_dir))


def team_form_within_league(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.team_form_within_league(history_matches(spark, data_dir))


def team_form_chunked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form over each team's previous five simulated matches, of which one team may play very many."""
    return H.team_form_in_chunks(read_table(spark, data_dir, "virtual_matches"))


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates for renaming: spellings of a team that split its form."""
    return team_names.team_name_variants(_rows(spark, data_dir))


def match_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.match_points(history_matches(spark, data_dir))


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.history_summary(history_matches(spark, data_dir))


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.league_standings(history_matches(spark, data_dir))


def result_distribution_by_league_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.result_distribution(history_matches(spark, data_dir))


def latest_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.latest_season(history_matches(spark, data_dir))


def chronological_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.chronological_preview(league_history_frame(spark, data_dir))


def match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based position of each match in (date, home, away) order, computed
    with date buckets so no single task orders the whole history."""
    m = history_matches(spark, data_dir).select(*H.MATCH_KEY)
    pos = ranking.positions(m, list(H.MATCH_KEY), [F.col("date"), ranking.name_prefix("home_team")])
    return pos.select(*H.MATCH_KEY, (F.col("pos") - 1).alias("match_id"))


def export_history_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history as headered CSV and return it read back with the
    history schema."""
    history = league_history_frame(spark, data_dir)
    path = sinks.output_dir(spark, "history_csv", out_dir)
    sinks.write_csv(history, path)
    return sinks.read_csv(spark, path, history.schema)
