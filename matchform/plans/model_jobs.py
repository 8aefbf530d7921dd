"""Jobs that apply saved outcome models to the history and to fixtures.

Test rows are the history matches of the latest season (the hold-out season).
Scoring follows the saved model exactly: median fill, standardization,
linear class scores and a softmax over A, D, H.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.columns import RESULT_CLASSES
from matchform.operators import fixtures as FX
from matchform.operators import history as H
from matchform.operators import ingest as I
from matchform.operators import metrics as M
from matchform.operators import scoring as S
from matchform.operators import season_finish
from matchform.operators import splits as SP
from matchform.operators.history import FORM_FEATURES, MATCH_KEY
from matchform.operators.ingest import ODDS_COLUMNS
from matchform.plans.history_jobs import history_matches, league_history_frame
from matchform.sources import sinks
from matchform.sources.tables import read_table

ODDS_MODEL_ID = 1
FORM_MODEL_ID = 3
# The eleven-feature set: both teams' form and rest, then the odds.
ALL_FEATURES = (*FORM_FEATURES, *ODDS_COLUMNS)
PROBS = tuple(f"pred_proba_{c}" for c in RESULT_CLASSES)


def materialized_history(spark: SparkSession, data_dir: str, columns: Sequence[str] = H.HISTORY_COLUMNS) -> DataFrame:
    """The league history, or the given columns of it, written once to the shared checkpoint folder.

    Model jobs read the history several times (the hold-out season, then one
    pass per metric family); a reliable checkpoint computes it once and
    survives the loss of an executor. Form that no column needs is not computed.
    """
    return league_history_frame(spark, data_dir).select(*columns).checkpoint()


def _model(spark: SparkSession, data_dir: str, model_id: int) -> S.OutcomeModel:
    return S.load_model(read_table(spark, data_dir, "models"), model_id)


def holdout(history: DataFrame) -> DataFrame:
    """History rows of the latest season."""
    return history.where(SP.is_test_by_season(history))


def scored_holdout(spark: SparkSession, data_dir: str, model: S.OutcomeModel,
                   keep: Sequence[str] = H.HISTORY_COLUMNS) -> DataFrame:
    """Hold-out rows with truth, label and probabilities. Only these rows are
    kept, in the shared checkpoint folder, for all the metrics that read them.
    Of the history they have the columns in ``keep`` and those that the model reads."""
    needed = {"season", "FTR", *keep, *model.features}
    test = holdout(materialized_history(spark, data_dir, [c for c in H.HISTORY_COLUMNS if c in needed]))
    # The result is set aside under a neutral name so it never reaches the model.
    truth_aside = test.withColumnRenamed("FTR", "__truth")
    scored = S.score(S.drop_labels(truth_aside), model)
    return scored.withColumnRenamed("__truth", M.TRUE).checkpoint()


def _metrics_row(scored: DataFrame, model_id: int) -> DataFrame:
    head = M.headline(scored.withColumn("model_id", F.lit(model_id).cast("long")), ["model_id"])
    return head.select("model_id", F.lit("season_last_as_test").alias("split"),
                       F.col("n_scored").alias("n_test"), "accuracy", "f1_macro", "log_loss",
                       "roc_auc_ovr_macro", "pr_auc_ovr_macro")


def metrics_document(scored: DataFrame, model_id: int) -> DataFrame:
    """One row per model: headline metrics, class order, test class shares,
    the confusion matrix (true rows A, D, H; predicted columns A, D, H, zeros
    kept) and the classification report. Built from small aggregates only."""
    keyed = scored.withColumn("model_id", F.lit(model_id).cast("long"))
    head = _metrics_row(scored, model_id)
    cells = keyed.groupBy("model_id").agg(*[
        F.count_if((F.col(M.TRUE) == t) & (F.col(M.PRED) == p)).alias(f"n_{t}_{p}")
        for t in RESULT_CLASSES for p in RESULT_CLASSES])
    matrix = F.array(*[F.array(*[F.col(f"n_{t}_{p}") for p in RESULT_CLASSES])
                       for t in RESULT_CLASSES]).alias("confusion_matrix")
    shares = keyed.groupBy("model_id", M.TRUE).agg(F.count(F.lit(1)).alias("n"))
    shares = shares.join(head.select("model_id", "n_test"), "model_id").groupBy("model_id").agg(
        F.map_from_entries(F.collect_list(F.struct(M.TRUE, F.col("n") / F.col("n_test"))))
        .alias("class_distribution_test"))
    report = M.classification_report(keyed, ["model_id"]).groupBy("model_id").agg(
        F.sort_array(F.collect_list(F.struct("label", "precision", "recall", "f1", "support")))
        .alias("classification_report"))
    doc = head.join(cells.select("model_id", matrix), "model_id") \
        .join(shares, "model_id").join(report, "model_id")
    return doc.select(
        "model_id", "accuracy", "f1_macro", "log_loss", "roc_auc_ovr_macro", "pr_auc_ovr_macro",
        F.array(*[F.lit(c) for c in RESULT_CLASSES]).alias("classes"),
        "class_distribution_test", "confusion_matrix", "n_test", "split", "classification_report")


def test_predictions(scored: DataFrame) -> DataFrame:
    """Per-row export: identifiers, the eleven features before filling, truth,
    label and probabilities."""
    return scored.select("date", "season", "home_team", "away_team", *FORM_FEATURES,
                         *ODDS_COLUMNS, M.TRUE, M.PRED, *PROBS)


def evaluate_model(spark: SparkSession, data_dir: str, model_id: int = ODDS_MODEL_ID,
                   out_dir: str | None = None) -> DataFrame:
    """Hold-out metrics of a saved model. Writes the metrics document as JSON
    to ``<out>/metrics`` and the per-row test predictions as headered CSV to
    ``<out>/test_predictions``; returns the metrics row."""
    model = _model(spark, data_dir, model_id)
    scored = scored_holdout(spark, data_dir, model)
    base = sinks.output_dir(spark, "evaluation", out_dir)
    sinks.write_json(metrics_document(scored, model_id), f"{base}/metrics")
    sinks.write_csv(test_predictions(scored), f"{base}/test_predictions")
    return _metrics_row(scored, model_id)


def write_metrics_document(spark: SparkSession, data_dir: str, model_id: int = ODDS_MODEL_ID,
                           out_dir: str | None = None) -> DataFrame:
    """The evaluation document of one saved model, written as JSON."""
    model = _model(spark, data_dir, model_id)
    scored = scored_holdout(spark, data_dir, model, keep=())
    doc = metrics_document(scored, model_id)
    path = sinks.output_dir(spark, "metrics_document", out_dir)
    sinks.write_json(doc, path)
    return doc.drop("classification_report")


def evaluation_test_predictions(spark: SparkSession, data_dir: str,
                                model_id: int = FORM_MODEL_ID,
                                out_dir: str | None = None) -> DataFrame:
    """Per-row hold-out predictions, written as headered CSV and read back."""
    model = _model(spark, data_dir, model_id)
    preds = test_predictions(scored_holdout(spark, data_dir, model))
    path = sinks.output_dir(spark, "test_predictions", out_dir)
    sinks.write_csv(preds, path)
    return sinks.read_csv(spark, path, preds.schema)


def evaluate_model_by_league(spark: SparkSession, data_dir: str,
                             model_id: int = ODDS_MODEL_ID) -> DataFrame:
    scored = scored_holdout(spark, data_dir, _model(spark, data_dir, model_id), keep=["Div"])
    head = M.headline(scored, ["Div"], with_curves=False)
    return head.select(F.lit(model_id).cast("long").alias("model_id"), "Div",
                       F.col("n_scored").alias("n_test"), "accuracy", "f1_macro", "log_loss")


def evaluate_model_by_season(spark: SparkSession, data_dir: str,
                             model_id: int = ODDS_MODEL_ID) -> DataFrame:
    model = _model(spark, data_dir, model_id)
    history = materialized_history(spark, data_dir).withColumnRenamed("FTR", M.TRUE)
    head = M.headline(S.score(history, model), ["season"], with_curves=False)
    return head.select(F.lit(model_id).cast("long").alias("model_id"), "season",
                       F.col("n_scored").alias("n"), "accuracy", "f1_macro", "log_loss")


def compare_models_on_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved model on the same hold-out rows, side by side: the rows are
    scored by a group of models in one pass and the metrics grouped by model.
    Each group's few result rows are written before the next one starts."""
    models_df = read_table(spark, data_dir, "models")
    test = holdout(materialized_history(spark, data_dir)).withColumnRenamed("FTR", M.TRUE).checkpoint()
    head = None
    for models in S.model_groups(models_df):
        feats = sorted({f for m in models for f in m.features})
        scored = S.score_many(test, models, keep=[M.TRUE, "Div", *feats])
        part = M.headline(scored, ["model_id"]).checkpoint()
        head = part if head is None else head.unionByName(part)
    if head is None:
        raise ValueError("there is no saved model to compare")
    names = models_df.select("model_id", "name")
    return head.join(names, "model_id").select(
        "model_id", "name", F.col("n_scored").alias("n_test"), "accuracy", "f1_macro",
        "log_loss", "roc_auc_ovr_macro", "pr_auc_ovr_macro")


def model_classification_report(spark: SparkSession, data_dir: str,
                                model_id: int = ODDS_MODEL_ID) -> DataFrame:
    scored = scored_holdout(spark, data_dir, _model(spark, data_dir, model_id), keep=())
    rep = M.classification_report(scored, [])
    return rep.select(F.lit(model_id).cast("long").alias("model_id"), "label", "precision",
                      "recall", "f1", "support")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.class_distribution(holdout(materialized_history(spark, data_dir, ["season", "FTR"])), "FTR")


def score_history_with_model(spark: SparkSession, data_dir: str,
                             model_id: int = FORM_MODEL_ID) -> DataFrame:
    model = _model(spark, data_dir, model_id)
    history = S.drop_labels(league_history_frame(spark, data_dir))
    return S.score(history, model, keep=list(MATCH_KEY))


def prepare_model_features(spark: SparkSession, data_dir: str,
                           model_id: int = FORM_MODEL_ID) -> DataFrame:
    model = _model(spark, data_dir, model_id)
    return S.feature_vector(league_history_frame(spark, data_dir), model, list(MATCH_KEY))


# ---------------------------------------------------------------- splits and statistics


def split_last_season(spark: SparkSession, data_dir: str) -> DataFrame:
    h = history_matches(spark, data_dir)
    return SP.split_last_season(h).select(*MATCH_KEY, "split", "season")


def split_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    h = history_matches(spark, data_dir).select(*MATCH_KEY)
    return SP.split_chronological(h).select(*MATCH_KEY, "split")


def split_stratified(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    h = history_matches(spark, data_dir).select(*MATCH_KEY, "FTR")
    return SP.split_stratified(h, seed=seed).select(*MATCH_KEY, "split")


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    history = league_history_frame(spark, data_dir).select("season", *ALL_FEATURES).checkpoint()
    return history.where(~SP.is_test_by_season(history))


def impute_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    from matchform.operators import preprocessing as PP

    return PP.feature_medians(_train_rows(spark, data_dir), ALL_FEATURES)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from matchform.operators import preprocessing as PP

    return PP.feature_scaling(_train_rows(spark, data_dir), ALL_FEATURES)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    from matchform.operators import preprocessing as PP

    return PP.feature_medians(_train_rows(spark, data_dir), ALL_FEATURES, approximate=True) \
        .withColumnRenamed("median", "approx_median")


# ---------------------------------------------------------------- fixtures


def _fixture_predictions(fixtures: DataFrame, model: S.OutcomeModel) -> DataFrame:
    keep = ["file_name", "line_no", "date", "home_team", "away_team"]
    scored = S.score(S.drop_labels(fixtures), model, keep=keep)
    return S.with_confidence(scored).select(*keep, "pred_FTR", *PROBS, "pred_confidence",
                                            "pred_margin")


def top_home_wins_of(preds: DataFrame, model: S.OutcomeModel, n: int = 10) -> DataFrame:
    """The ``n`` fixtures with the highest home-win probability (ties by date,
    teams, file and line): a per-partition top-n merged by Spark, no full
    sort. Empty when the model has no class H."""
    cols = ["file_name", "line_no", "date", "home_team", "away_team", "pred_FTR",
            "pred_proba_H", "pred_proba_D", "pred_proba_A", "pred_confidence", "pred_margin"]
    if "H" not in model.classes:
        return preds.select(*cols).limit(0)
    return preds.orderBy(F.col("pred_proba_H").desc(), "date", "home_team", "away_team",
                         "file_name", "line_no").limit(n).select(*cols)


def predict_fixtures(spark: SparkSession, data_dir: str, model_id: int = ODDS_MODEL_ID,
                     out_dir: str | None = None) -> DataFrame:
    """Score every unplayed fixture. Writes the predictions to
    ``<out>/predictions`` and the ten likeliest home wins to ``<out>/top_home_wins``
    and returns the written predictions."""
    model = _model(spark, data_dir, model_id)
    fixtures = FX.unplayed_fixtures(read_table(spark, data_dir, "season_rows"))
    base = sinks.output_dir(spark, "fixture_predictions", out_dir)
    preds = sinks.write_table(_fixture_predictions(fixtures, model), f"{base}/predictions")
    sinks.write_table(top_home_wins_of(preds, model), f"{base}/top_home_wins")
    return preds


def top_home_wins(spark: SparkSession, data_dir: str, model_id: int = ODDS_MODEL_ID) -> DataFrame:
    model = _model(spark, data_dir, model_id)
    fixtures = FX.unplayed_fixtures(read_table(spark, data_dir, "season_rows"))
    return top_home_wins_of(_fixture_predictions(fixtures, model), model)


def fixture_pre_match_form(spark: SparkSession, data_dir: str) -> DataFrame:
    fixtures = FX.unplayed_fixtures(read_table(spark, data_dir, "season_rows"))
    return FX.fixture_pre_match_form(fixtures, history_matches(spark, data_dir))


def predict_fixtures_with_form(spark: SparkSession, data_dir: str, model_id: int = FORM_MODEL_ID,
                               out_dir: str | None = None) -> DataFrame:
    """Score unplayed fixtures with a form-and-odds model from the teams'
    current form; writes the predictions and returns them."""
    model = _model(spark, data_dir, model_id)
    formed = fixture_pre_match_form(spark, data_dir)
    preds = _fixture_predictions(formed, model)
    return sinks.write_table(preds, sinks.output_dir(spark, "form_predictions", out_dir))


def monitor_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the features of upcoming fixtures have moved from those that the model was trained on."""
    from matchform.operators import preprocessing as PP

    # Both sides come from the same matches, which are found once.
    matches = history_matches(spark, data_dir).checkpoint()
    history = H.history_from_matches(matches).select("season", *ALL_FEATURES).checkpoint()
    fixtures = FX.unplayed_fixtures(read_table(spark, data_dir, "season_rows"))
    return PP.feature_drift(history.where(~SP.is_test_by_season(history)), FX.fixture_pre_match_form(fixtures, matches), ALL_FEATURES)


def simulate_season_finish(spark: SparkSession, data_dir: str, model_id: int = ODDS_MODEL_ID) -> DataFrame:
    """Each league's current season played out from forecasts of its remaining matches."""
    matches = history_matches(spark, data_dir).checkpoint()
    season = H.latest_season_value(matches)
    lines = I.accepted_lines(read_table(spark, data_dir, "season_rows"), read_table(spark, data_dir, "season_files"))
    unplayed = I.fixture_records(lines).where(F.col("unplayed") & (F.col("season") == season)).select(
        *season_finish.FIXTURE, "file_name", "line_no", *ODDS_COLUMNS)
    left = season_finish.remaining_fixtures(unplayed, matches)
    scored = S.score(S.drop_labels(left), _model(spark, data_dir, model_id), keep=season_finish.FIXTURE)
    table = season_finish.season_finish(H.league_standings(matches.where(F.col("season") == season)), scored)
    return table.select(F.lit(model_id).cast("long").alias("model_id"), "*")
