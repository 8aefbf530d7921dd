"""Training jobs: fit an outcome model on all seasons but the last and report
hold-out metrics; persist and reload the fitted pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.columns import RESULT_CLASSES
from matchform.operators import fixtures as FX
from matchform.operators import metrics as M
from matchform.operators import preprocessing as PP
from matchform.operators import scoring as S
from matchform.operators import splits as SP
from matchform.operators import training as T
from matchform.operators.history import MATCH_KEY
from matchform.operators.ingest import ODDS_COLUMNS
from matchform.plans.history_jobs import build_league_history, league_history_frame
from matchform.plans.model_jobs import ALL_FEATURES, PROBS, metrics_document, test_predictions
from matchform.sources import sinks
from matchform.sources.tables import read_table

ODDS_MODEL_NAME = "odds_only_logreg"
FORM_MODEL_NAME = "form_logreg"


def fit_and_save(history: DataFrame, features: Sequence[str], name: str,
                 base: str) -> tuple[S.OutcomeModel, int, DataFrame, str]:
    """Fit on all seasons of a stored history but the latest.

    Saves the pipeline (preprocessing, classifier and class order) to
    ``<base>/model`` and the same parameters as a catalog row to
    ``<base>/params``. Returns the model, its number of training rows, the rows
    of the latest season and the name of the split.
    """
    season = history.agg(F.max("season")).first()[0]
    is_test = F.col("season").eqNullSafe(F.lit(season))
    model, pipeline, n_train = T.fit_outcome_model(history.where(~is_test), features, name)
    pipeline.write().overwrite().save(f"{base}/model")
    params = history.sparkSession.createDataFrame([{**model.as_row(), "split": SP.split_name(season)}],
                                                  schema=_params_schema())
    params.write.mode("overwrite").parquet(f"{base}/params")
    return model, n_train, history.where(is_test), SP.split_name(season)


def train_on(history: DataFrame, features: Sequence[str], name: str, base: str) -> DataFrame:
    """Fit and save a model, and write its hold-out metrics (report and
    confusion matrix) to ``<base>/metrics``. Returns one row of them."""
    model, n_train, test, split = fit_and_save(history, features, name, base)
    scored = S.score(test.withColumnRenamed("FTR", M.TRUE), model)
    sinks.write_json(metrics_document(scored, 0).drop("model_id")
                     .withColumn("model", F.lit(name)), f"{base}/metrics")
    head = M.headline(scored, [], with_curves=False)
    return head.select(
        F.lit(name).alias("model"), F.lit(split).alias("split"),
        F.lit(n_train).cast("long").alias("n_train"), F.col("n_scored").alias("n_test"),
        "accuracy", "f1_macro", "log_loss")


def train_model(spark: SparkSession, data_dir: str, features: Sequence[str], name: str,
                out_dir: str | None = None) -> DataFrame:
    """Fit on all seasons but the latest, evaluate on the latest; see :func:`train_on`."""
    # The history feeds several passes (counts, statistics, every optimizer
    # step reads the training rows), so it is materialized once, with the
    # columns that they read.
    history = league_history_frame(spark, data_dir).select("season", "FTR", *features).checkpoint()
    return train_on(history, features, name, sinks.output_dir(spark, f"model_{name}", out_dir))


def _params_schema() -> str:
    return ("model_id long, name string, features array<string>, classes array<string>, "
            "medians array<double>, means array<double>, scales array<double>, "
            "coefficients array<array<double>>, intercepts array<double>, split string")


def train_odds_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The odds-only model: AvgH, AvgD, AvgA."""
    return train_model(spark, data_dir, ODDS_COLUMNS, ODDS_MODEL_NAME, out_dir)


def train_form_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The eleven-feature model: both teams' form and rest, then the odds."""
    return train_model(spark, data_dir, ALL_FEATURES, FORM_MODEL_NAME, out_dir)


def model_save_load_roundtrip(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Fit the odds model, save the pipeline, load it back and score the
    hold-out season with the loaded copy. Each row carries the loaded model's
    prediction and ``max_abs_diff``, its largest probability difference from
    the fitted model; a faithful round trip gives 0."""
    history = league_history_frame(spark, data_dir).checkpoint()
    season = history.agg(F.max("season")).first()[0]
    is_test = F.col("season").eqNullSafe(F.lit(season))
    model, pipeline, _ = T.fit_outcome_model(history.where(~is_test), ODDS_COLUMNS,
                                             ODDS_MODEL_NAME)
    path = f"{sinks.output_dir(spark, 'model_roundtrip', out_dir)}/model"
    pipeline.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    test = history.where(is_test)
    keep = list(MATCH_KEY)
    fresh = S.score(test, model, keep=keep)
    again = T.pipeline_probabilities(loaded, test, keep)
    probs = [f"pred_proba_{c}" for c in ("A", "D", "H")]
    joined = again.join(fresh.select(*keep, *[F.col(p).alias(f"fit_{p}") for p in probs]), keep)
    diff = F.greatest(*[F.abs(F.col(p) - F.col(f"fit_{p}")) for p in probs])
    return joined.select(*keep, "pred_FTR", *probs, diff.alias("max_abs_diff"))


def evaluate_pipeline_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hold-out metrics of the form model as it was saved: fit and save it, load the pipeline and score the
    latest season with that copy alone.

    Writes the metrics document to ``<out>/metrics`` and the per-row predictions as headered CSV to
    ``<out>/test_predictions``; returns one row of metrics.
    """
    base = sinks.output_dir(spark, "pipeline_evaluation", out_dir)
    history = league_history_frame(spark, data_dir).checkpoint()
    _, _, test, _ = fit_and_save(history, ALL_FEATURES, FORM_MODEL_NAME, base)
    keep = ["date", "season", "home_team", "away_team", *ALL_FEATURES, M.TRUE]
    scored = T.pipeline_probabilities(PipelineModel.load(f"{base}/model"), test.withColumnRenamed("FTR", M.TRUE),
                                      keep).checkpoint()
    document = metrics_document(scored, 0).drop("model_id").withColumn("model", F.lit(FORM_MODEL_NAME)).checkpoint()
    sinks.write_json(document, f"{base}/metrics")
    sinks.write_csv(test_predictions(scored), f"{base}/test_predictions")
    return document.select("model", "split", "n_test", "accuracy", "f1_macro", "log_loss", "roc_auc_ovr_macro", "pr_auc_ovr_macro")


def matchday_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """From season lines to forecasts: write the history, train and save the odds model with its metrics, load it
    and score every unplayed fixture. Returns the predictions, written as headered CSV to ``<out>/predictions``."""
    base = sinks.output_dir(spark, "matchday", out_dir)
    history = build_league_history(spark, data_dir, f"{base}/league_history")
    train_on(history, ODDS_COLUMNS, ODDS_MODEL_NAME, base)
    fixtures = S.drop_labels(FX.unplayed_fixtures(read_table(spark, data_dir, "season_rows")))
    keep = ["file_name", "line_no", "date", "home_team", "away_team"]
    scored = T.pipeline_probabilities(PipelineModel.load(f"{base}/model"), fixtures, keep)
    predictions = S.with_confidence(scored).select(*keep, "pred_FTR", *PROBS, "pred_confidence", "pred_margin")
    sinks.write_csv(predictions, f"{base}/predictions")
    return sinks.read_csv(spark, f"{base}/predictions", predictions.schema)


def backtest_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the odds model would have done in each season, had it been trained on the matches before it.

    One row per season whose earlier matches hold all three results. Models are fitted one after another, as
    each is a distributed fit of its own; only the seasons' first days reach the driver. Odds have two decimals, so
    many matches have the same ones: equal matches are counted once, and every fit reads the counts.
    """
    history = league_history_frame(spark, data_dir).select("date", "season", "FTR", *ODDS_COLUMNS).checkpoint()
    first_days = history.groupBy("FTR").agg(F.min("date").alias("day")).collect()
    all_seen = max((r.day for r in first_days), default=None)
    seasons = history.groupBy("season").agg(F.min("date")).orderBy("season").collect()
    starts = sorted({start for _, start in seasons})
    begun = sum(((F.col("date") >= F.lit(day)).cast("int") for day in starts), F.lit(0))
    counted = PP.folded(history.withColumn("begun", begun), ["begun", "season", "FTR", *ODDS_COLUMNS], "n").checkpoint()
    parts = [counted.limit(0).select("season", "n", F.lit(0).cast("long").alias("n_train"), F.col("FTR").alias(M.TRUE),
                                     F.lit("").alias(M.PRED), *[F.lit(0.0).alias(p) for p in PROBS])]
    for season, start in seasons:
        if len(first_days) < len(RESULT_CLASSES) or start <= all_seen:
            continue
        before = counted.where(F.col("begun") <= starts.index(start))
        model, _, n_train = T.fit_outcome_model(before, ODDS_COLUMNS, ODDS_MODEL_NAME, weight="n")
        test = counted.where(F.col("season").eqNullSafe(F.lit(season))).withColumnRenamed("FTR", M.TRUE)
        parts.append(S.score(test, model, keep=["season", "n", M.TRUE]).select(
            "season", "n", F.lit(n_train).cast("long").alias("n_train"), M.TRUE, M.PRED, *PROBS))
    scored = reduce(DataFrame.unionByName, parts).checkpoint()
    matches = scored.withColumn("nth", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
    head = M.headline(matches, ["season", "n_train"], with_curves=False)
    return head.select("season", "n_train", F.col("n_scored").alias("n_test"), "accuracy", "f1_macro", "log_loss")
