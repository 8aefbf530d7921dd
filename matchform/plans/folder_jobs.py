"""Jobs that start from a folder of season CSV files, as they were downloaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators import history as H
from matchform.operators import ingest as I
from matchform.operators import raw_files
from matchform.operators import scoring as S
from matchform.plans.history_jobs import write_history
from matchform.plans.model_jobs import ODDS_MODEL_ID, PROBS
from matchform.sources import sinks
from matchform.sources.csv_folder import read_csv_folder


def history_from_csv_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The league history of all season files in ``folder``, whatever their column order.

    Written below ``out_dir``: ``history_csv`` with a header, ``rejected_files`` (files that lack required columns,
    with those columns), ``quarantine`` (records of matches whose records disagree) and ``summary``.
    """
    base = sinks.output_dir(spark, "folder_history", out_dir)
    files = raw_files.parsed_files(read_csv_folder(spark, folder, f"{base}/copied"))
    sinks.write_table(raw_files.rejected(files), f"{base}/rejected_files")
    records = I.typed_records(raw_files.season_lines(files))
    history = write_history(H.history_candidates(records), base).select(*H.HISTORY_COLUMNS)
    sinks.write_csv(history, f"{base}/history_csv")
    return history


def predict_from_csv_folder(spark: SparkSession, folder: str, models: DataFrame, model_id: int = ODDS_MODEL_ID,
                            out_dir: str | None = None) -> DataFrame:
    """Forecasts of all unplayed matches in a folder of season files, by a saved model on the average odds.

    The fixtures are written to ``fixtures_csv`` without results and read back by column name, so that another
    program may edit or replace them; ``predictions_csv`` holds the forecasts. A file needs a date and both teams.
    Those that lack one are named in ``rejected_files``; files without a result column have no unplayed matches.
    """
    model = S.load_model(models, model_id)
    if unknown := sorted(set(model.features) - set(I.ODDS_COLUMNS)):
        raise ValueError(f"model {model.name} needs more than the odds: {', '.join(unknown)}")
    base = sinks.output_dir(spark, "folder_predictions", out_dir)
    files = raw_files.parsed_files(read_csv_folder(spark, folder, f"{base}/copied"))
    sinks.write_table(raw_files.rejected(files, I.FIXTURE_COLUMNS), f"{base}/rejected_files")
    lines = raw_files.season_lines(files.where(F.array_contains("header", "FTR")), I.FIXTURE_COLUMNS)
    fixtures = I.typed_records(lines).where("unplayed and date is not null and home_team is not null and away_team is not null")
    sinks.write_csv(fixtures.select("file_name", "date", "home_team", "away_team", *I.ODDS_COLUMNS), f"{base}/fixtures_csv")
    predictions = predict_fixture_csv(spark, f"{base}/fixtures_csv", model)
    sinks.write_csv(predictions, f"{base}/predictions_csv")
    return sinks.read_csv(spark, f"{base}/predictions_csv", predictions.schema)


def predict_fixture_csv(spark: SparkSession, path: str, model: S.OutcomeModel) -> DataFrame:
    """Score a fixture CSV by column name. A column that the model needs and the file lacks is an error naming it;
    columns that look like results are dropped first, and others are ignored."""
    keep = ["file_name", "date", "home_team", "away_team"]
    schema = "file_name string, date date, home_team string, away_team string"
    fixtures = sinks.read_csv(spark, path, ", ".join([schema, *(f"{f} double" for f in model.features)]))
    scored = S.with_confidence(S.score(S.drop_labels(fixtures), model, keep=keep))
    return scored.select(F.lit(model.model_id).cast("long").alias("model_id"), *keep, "pred_FTR", *PROBS, "pred_confidence",
                         "pred_margin")
