"""Quality of outside forecast sources, from the ``match_forecasts`` table.

Scored rows are forecasts with a result, a label and all three probabilities;
every such row counts, revisions included. All metrics are grouped by source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators import calibration
from matchform.operators import forecasts as FC
from matchform.operators import ingest as I
from matchform.operators import metrics as M
from matchform.plans.history_jobs import history_matches
from matchform.sources.tables import read_table

KEYS = ["source"]


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.scored_forecasts(read_table(spark, data_dir, "match_forecasts"))


def forecast_accuracy_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.accuracy(_scored(spark, data_dir), KEYS)


def confusion_matrix_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_matrix(_scored(spark, data_dir), KEYS)


def classification_report_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_report(_scored(spark, data_dir), KEYS)


def macro_f1_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.f1_scores(_scored(spark, data_dir), KEYS)


def log_loss_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.log_loss(_scored(spark, data_dir), KEYS)


def roc_auc_ovr_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.curve_areas(_scored(spark, data_dir), KEYS).select("source", "class", "roc_auc")


def average_precision_ovr_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.curve_areas(_scored(spark, data_dir), KEYS).select(
        "source", "class", "average_precision")


def one_vs_rest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.one_vs_rest(_scored(spark, data_dir), KEYS, carry=["forecast_id"])


def forecast_scores_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.headline(_scored(spark, data_dir), KEYS)


def latest_forecast_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.latest_forecast_per_match(read_table(spark, data_dir, "match_forecasts"))


def prediction_confidence_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.confidence_margin(read_table(spark, data_dir, "match_forecasts"))


def bookmaker_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline that an odds-based model has to beat: each bookmaker's odds, scored as forecasts."""
    rows = I.accepted_lines(read_table(spark, data_dir, "season_rows"), read_table(spark, data_dir, "season_files"))
    return FC.bookmaker_scores(rows)


def settle_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts against the results that the season files report."""
    return FC.settle_forecasts(read_table(spark, data_dir, "match_forecasts"), history_matches(spark, data_dir))


def settle_value_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a source's forecasts beat the market: one unit on every result that the best odds seem to underrate."""
    lines = I.accepted_lines(read_table(spark, data_dir, "season_rows"), read_table(spark, data_dir, "season_files"))
    return FC.settle_value_bets(read_table(spark, data_dir, "match_forecasts"), history_matches(spark, data_dir), FC.best_odds(lines))


def recalibrate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of unplayed matches, corrected for the confidence that each source's past forecasts deserved."""
    return calibration.recalibrate(read_table(spark, data_dir, "match_forecasts"))
