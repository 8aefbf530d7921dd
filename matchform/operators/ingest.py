"""Turning raw season-file lines into typed match records.

A season file is one league's season as a headered CSV. Files arrive with
drifting headers: the column order changes, odds may be absent, extra columns
appear. The landed lines (``season_rows``) hold every field as raw text, and
only the columns named in the file's header carry values, so aligning by name
is a projection; the file log (``season_files``) carries each header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions import columns as C

# Columns every result file must have in its header (names are case-sensitive).
REQUIRED_COLUMNS = ("Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR")
# Columns a fixture file must have.
FIXTURE_COLUMNS = ("Date", "HomeTeam", "AwayTeam")
# Average decimal odds for home win, draw and away win.
ODDS_COLUMNS = ("AvgH", "AvgD", "AvgA")

RAW_COLUMNS = ("Div", "file_name", "line_no", "Date", "HomeTeam", "AwayTeam",
               "FTHG", "FTAG", "FTR", *ODDS_COLUMNS)

RECORD_COLUMNS = ("file_name", "line_no", "Div", "date", "season", "home_team",
                  "away_team", "FTHG", "FTAG", "FTR", *ODDS_COLUMNS)


def _lits(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def missing_columns(header: Column, required=REQUIRED_COLUMNS) -> Column:
    """The required names absent from a header array, in the required order."""
    return F.filter(_lits(required), lambda name: ~F.array_contains(header, name))


def has_all(header: Column, names) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.array_contains(header, n)
    return cond


def validate_season_files(season_files: DataFrame) -> DataFrame:
    """Per file: which required columns its header lacks, and whether it has odds."""
    missing = missing_columns(F.col("header"))
    return season_files.select(
        "file_name",
        (F.size(missing) == 0).alias("has_required"),
        missing.alias("missing_required"),
        has_all(F.col("header"), ODDS_COLUMNS).alias("has_odds"),
        "n_lines",
    )


def header_layouts(season_files: DataFrame) -> DataFrame:
    """Group files by their exact header so each layout is read once.

    The number of layouts is small and does not grow with the number of files,
    so a reader issues one scan per layout rather than one per file.
    """
    return season_files.groupBy("header").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_lines").alias("n_lines"),
        F.sort_array(F.collect_list("file_name")).alias("files"),
    )


def rejected_files(season_files: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Files whose header lacks a required column, with the absent names."""
    missing = missing_columns(F.col("header"), required)
    return season_files.select("file_name", missing.alias("missing_required")) \
        .where(F.size("missing_required") > 0)


def raise_on_rejected(season_files: DataFrame, required=REQUIRED_COLUMNS) -> None:
    """Fail naming every file whose header lacks a required column.

    Only the rejected files (normally none) reach the driver.
    """
    bad = rejected_files(season_files, required).collect()
    if bad:
        detail = "; ".join(f"{r.file_name}: {', '.join(r.missing_required)}" for r in bad)
        raise ValueError(f"season files lack required columns: {detail}")


def typed_records(season_rows: DataFrame) -> DataFrame:
    """Parse raw lines into typed fields; no rows are removed.

    Keeps ``raw_date`` and ``raw_ftr`` for reporting and ``unplayed`` (raw result
    null or white space only). The date is parsed once in its own projection
    and the season is derived from the parsed column.
    """
    parsed = season_rows.select(
        "file_name",
        "line_no",
        "Div",
        C.parse_match_date("Date").alias("date"),
        C.present_or_null("HomeTeam").alias("home_team"),
        C.present_or_null("AwayTeam").alias("away_team"),
        C.parse_int("FTHG").alias("FTHG"),
        C.parse_int("FTAG").alias("FTAG"),
        C.trimmed_or_null("FTR").alias("FTR"),
        *[C.parse_decimal(c).alias(c) for c in ODDS_COLUMNS],
        F.col("Date").alias("raw_date"),
        C.is_blank_result("FTR").alias("unplayed"),
    )
    season = F.coalesce(C.season_from_filename("file_name"), C.season_from_date("date"))
    return parsed.withColumn("season", season)


def distinct_lines(season_rows: DataFrame) -> DataFrame:
    """One row per (file_name, line_no). Rows sharing that pair are exact copies,
    so any one may stand for the rest; the hash aggregate behind this combines
    copies map-side, so a heavily copied file never lands on one reducer whole."""
    return season_rows.select(*RAW_COLUMNS).distinct()


def accepted_lines(season_rows: DataFrame, season_files: DataFrame | None,
                   required=REQUIRED_COLUMNS) -> DataFrame:
    """Drop the lines of files whose header lacks a required column.

    The set of rejected files is normally empty or tiny, so the anti join is
    planned against a small side; adaptive execution picks a broadcast when the
    runtime size allows it.
    """
    if season_files is None:
        return season_rows
    bad = rejected_files(season_files, required).select("file_name")
    return season_rows.join(bad, "file_name", "left_anti")


def ingest_season_files(season_rows: DataFrame, season_files: DataFrame | None) -> DataFrame:
    """Typed match records, one per distinct (file_name, line_no), from the files
    whose header has every required column. Played and unplayed lines are kept."""
    lines = distinct_lines(accepted_lines(season_rows, season_files))
    return typed_records(lines).select(*RECORD_COLUMNS)


def history_input(season_rows: DataFrame, season_files: DataFrame | None) -> DataFrame:
    """Typed lines of accepted files for the history build. Copies of a line are
    not removed here: the history groups records by match key anyway, and that
    one aggregate folds copies too, saving a shuffle."""
    return parsed_once(typed_records(accepted_lines(season_rows.select(*RAW_COLUMNS), season_files)).select(*RECORD_COLUMNS))


def parsed_once(records: DataFrame) -> DataFrame:
    """The same records, from which later filters take the parsed fields. Spark moves a filter to before the
    parsing otherwise, and then parses each field twice; it does not move one to before ``inline``."""
    return records.select(F.inline(F.array(F.struct(*records.columns))))


def parse_match_dates(season_rows: DataFrame) -> DataFrame:
    """Raw date text and its parse, per distinct line."""
    lines = season_rows.select("file_name", "line_no", "Date").dropDuplicates(["file_name", "line_no"])
    return lines.select("file_name", "line_no", F.col("Date").alias("raw_date"),
                        C.parse_match_date("Date").alias("date"))


def season_from_filename_table(season_files: DataFrame) -> DataFrame:
    return season_files.select("file_name", C.season_from_filename("file_name").alias("season"))


def season_from_date_table(season_rows: DataFrame) -> DataFrame:
    """Season label of every distinct parsed match date."""
    dates = season_rows.select(C.parse_match_date("Date").alias("date")).where("date IS NOT NULL").distinct()
    return dates.select("date", C.season_from_date("date").alias("season"))


def resolve_match_season(season_rows: DataFrame) -> DataFrame:
    """Season of each line from its file name, else from its date; the name wins."""
    lines = season_rows.select("file_name", "line_no", "Date").dropDuplicates(["file_name", "line_no"])
    by_name = C.season_from_filename("file_name")
    by_date = C.season_from_date(C.parse_match_date("Date"))
    return lines.select(
        "file_name", "line_no",
        by_name.alias("season_from_name"),
        by_date.alias("season_from_date"),
        F.coalesce(by_name, by_date).alias("season"),
    )


def clean_results(records: DataFrame) -> DataFrame:
    """Records with a date, both teams and a result code; goals and odds may be null."""
    return records.where(
        F.col("date").isNotNull() & F.col("home_team").isNotNull()
        & F.col("away_team").isNotNull() & F.col("FTR").isNotNull()
    ).select("file_name", "line_no", "date", "season", "home_team", "away_team",
             "FTHG", "FTAG", "FTR", *ODDS_COLUMNS)


def fixture_records(season_rows: DataFrame) -> DataFrame:
    """Distinct lines with date and both teams present, played or not, typed,
    with ``unplayed`` set from the raw result."""
    typed = typed_records(distinct_lines(season_rows))
    return typed.where(
        F.col("date").isNotNull() & F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
    )


def clean_fixtures(season_rows: DataFrame) -> DataFrame:
    """Fixtures with canonical names, keeping unplayed lines."""
    return fixture_records(season_rows).select(
        "file_name", "line_no", "date", "home_team", "away_team", *ODDS_COLUMNS, "unplayed")


def file_inventory(season_rows: DataFrame, season_files: DataFrame) -> DataFrame:
    """Per file of the log: season, line counts by state, date range, odds presence.

    Aggregates the lines per file first (partial aggregation keeps the shuffle
    at one row per file and task), then attaches them to the file log, so a
    file with no lines still gets a row with zero counts.
    """
    recs = typed_records(distinct_lines(accepted_lines(season_rows, season_files)))
    per_file = recs.groupBy("file_name").agg(
        F.count_if(F.col("FTR").isin(*C.RESULT_CLASSES)).alias("n_played"),
        F.count_if(F.col("unplayed")).alias("n_unplayed"),
        F.count_if(F.col("date").isNull()).alias("n_bad_date"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    files = season_files.select(
        "file_name",
        C.season_from_filename("file_name").alias("season"),
        has_all(F.col("header"), ODDS_COLUMNS).alias("has_odds"),
    )
    out = files.join(per_file, "file_name", "left")
    return out.select(
        "file_name", "season",
        F.coalesce("n_played", F.lit(0)).cast("long").alias("n_played"),
        F.coalesce("n_unplayed", F.lit(0)).cast("long").alias("n_unplayed"),
        F.coalesce("n_bad_date", F.lit(0)).cast("long").alias("n_bad_date"),
        "first_date", "last_date", "has_odds",
    )
