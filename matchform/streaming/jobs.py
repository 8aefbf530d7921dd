"""Structured Streaming jobs over the landed tables.

Each job reads its table as a file stream and handles every micro-batch with
``foreachBatch``: its rows are stored under the batch id, so a batch that
Spark runs again after a failure replaces itself, and a restarted query resumes
from its checkpoint. What is current follows when the stored rows are read. The jobs
run with ``availableNow`` (process what has arrived, then stop) and return
the stored result; a long-running deployment uses a processing-time trigger
with the same handlers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.operators import fixtures as FX
from matchform.operators import forecasts as FC
from matchform.operators import history as H
from matchform.operators import ingest as I
from matchform.operators import metrics as M
from matchform.plans.incremental_jobs import HistoryRefresher, _schemas
from matchform.sources import sinks
from matchform.sources.batches import BatchTable
from matchform.sources.tables import read_stream, read_table, table_path

def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str) -> None:
    """Run ``handler`` on every micro-batch of what has arrived, then stop."""
    q = (stream.writeStream.foreachBatch(handler)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream failed: {q.exception()}")


# ---------------------------------------------------------------- season lines


def stream_ingest_season_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed match records from a stream of season lines; a replayed line
    adds nothing. Returns the stored records."""
    files = read_table(spark, data_dir, "season_files")
    base = sinks.output_dir(spark, "stream_records", out_dir)
    schema = I.typed_records(read_table(spark, data_dir, "season_rows").limit(0)) \
        .select(*I.RECORD_COLUMNS).schema
    table = BatchTable(spark, f"{base}/records", schema)

    def handle(batch: DataFrame, epoch: int) -> None:
        table.write(epoch, I.typed_records(I.distinct_lines(I.accepted_lines(batch, files))))

    stream = read_stream(spark, table_path(data_dir, "season_rows"), max_files_per_trigger)
    run_available(stream, handle, f"{base}/checkpoint")
    # Rows of one file and line are copies, whichever batches they came in.
    return table.read().select(*I.RECORD_COLUMNS).distinct()


def stream_league_history(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """League history kept current from a stream of season lines. Each batch
    revises the matches of the teams it touches; the revised rows are found in
    ``<out>/store/revisions``. Returns the stored history."""
    rows, files = read_table(spark, data_dir, "season_rows"), read_table(spark, data_dir, "season_files")
    typed_schema, hist_schema = _schemas(rows, files)
    base = sinks.output_dir(spark, "stream_history", out_dir)
    refresher = HistoryRefresher(spark, f"{base}/store", typed_schema, hist_schema)

    def handle(batch: DataFrame, epoch: int) -> None:
        refresher.apply(I.typed_records(I.accepted_lines(batch, files)), epoch)

    stream = read_stream(spark, table_path(data_dir, "season_rows"), max_files_per_trigger)
    run_available(stream, handle, f"{base}/checkpoint")
    return refresher.history().select(*H.HISTORY_COLUMNS)


# ---------------------------------------------------------------- forecasts


def stream_latest_forecasts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert a stream of forecasts into a table of each source's latest
    forecast per match; an older forecast arriving late changes nothing."""
    schema = FC.latest_forecast_per_match(read_table(spark, data_dir, "match_forecasts").limit(0)).schema
    base = sinks.output_dir(spark, "stream_latest", out_dir)
    table = BatchTable(spark, f"{base}/latest", schema)

    def handle(batch: DataFrame, epoch: int) -> None:
        table.write(epoch, FC.latest_forecast_per_match(batch))

    stream = read_stream(spark, table_path(data_dir, "match_forecasts"), max_files_per_trigger)
    run_available(stream, handle, f"{base}/checkpoint")
    return FC.latest_forecast_per_match(table.read())


_BASE_SCHEMA = T.StructType([T.StructField("source", T.StringType()),
                             T.StructField("n", T.LongType()),
                             T.StructField("n_ok", T.LongType()),
                             T.StructField("sum_ll", T.DoubleType())])
_LABEL_SCHEMA = T.StructType([T.StructField("source", T.StringType()),
                              T.StructField("label", T.StringType()),
                              T.StructField("n_correct", T.LongType()),
                              T.StructField("n_pred", T.LongType()),
                              T.StructField("n_true", T.LongType())])
_SCORE_SCHEMA = T.StructType([T.StructField("source", T.StringType()),
                              T.StructField("class", T.StringType()),
                              T.StructField("score", T.DoubleType()),
                              T.StructField("pos", T.LongType()),
                              T.StructField("neg", T.LongType())])


def forecast_statistics(scored: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sufficient statistics of forecast quality per source: row, correct and
    log-loss totals; per-label counts; per-score positive and negative counts.
    All are sums, so batches combine by adding."""
    p = F.least(F.greatest(M.true_class_probability(), F.lit(M.EPS)), F.lit(1.0 - M.EPS))
    base = scored.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(M.TRUE) == F.col(M.PRED)).alias("n_ok"),
        F.sum(-F.log(p)).alias("sum_ll"))
    return base, M.label_counts(scored, ["source"]), M.score_counts(scored, ["source"])


def scores_from_statistics(base: DataFrame, labels: DataFrame, scores: DataFrame) -> DataFrame:
    keys = ["source"]
    head = base.select("source", F.col("n").alias("n_scored"),
                       (F.col("n_ok") / F.col("n")).alias("accuracy"),
                       (F.col("sum_ll") / F.col("n")).alias("log_loss"))
    f1 = M.f1_from_scores(M.scores_from_label_counts(labels, keys), keys).select("source", "f1_macro")
    areas = M.areas_from_score_counts(scores, keys).where(F.col("class") == "macro").select(
        "source", F.col("roc_auc").alias("roc_auc_ovr_macro"),
        F.col("average_precision").alias("pr_auc_ovr_macro"))
    return head.join(f1, "source").join(areas, "source").select(
        "source", "n_scored", "accuracy", "f1_macro", "log_loss", "roc_auc_ovr_macro",
        "pr_auc_ovr_macro")


def stream_forecast_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-source forecast quality over a stream of forecasts.

    Each batch stores its sufficient statistics, which add up over the batches,
    and the ids it counted. A batch leaves out what earlier ones counted, so a
    replayed forecast counts once.
    """
    base_dir = sinks.output_dir(spark, "stream_scores", out_dir)
    tables = [(BatchTable(spark, f"{base_dir}/{name}", schema), keys) for name, schema, keys in (
        ("base", _BASE_SCHEMA, ["source"]), ("labels", _LABEL_SCHEMA, ["source", "label"]),
        ("scores", _SCORE_SCHEMA, ["source", "class", "score"]))]
    seen = BatchTable(spark, f"{base_dir}/seen", "forecast_id long")

    def handle(batch: DataFrame, epoch: int) -> None:
        fresh = batch.dropDuplicates(["forecast_id"]).join(seen.read(epoch).select("forecast_id"), "forecast_id", "left_anti") \
            .checkpoint()
        for (table, _), part in zip(tables, forecast_statistics(M.scored_forecasts(fresh))):
            table.write(epoch, part)
        seen.write(epoch, fresh)

    stream = read_stream(spark, table_path(data_dir, "match_forecasts"), max_files_per_trigger)
    run_available(stream, handle, f"{base_dir}/checkpoint")
    return scores_from_statistics(*[table.read().groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in table.schema.fieldNames() if c not in keys]) for table, keys in tables])


# ---------------------------------------------------------------- fixture requests


def stream_fixture_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer fixture requests as they arrive against the season files on
    hand. Answers and rejections (with reason) are written once per batch to
    ``<out>/fixtures`` and ``<out>/rejected``; returns all answers."""
    rows, files = read_table(spark, data_dir, "season_rows"), read_table(spark, data_dir, "season_files")
    base = sinks.output_dir(spark, "stream_requests", out_dir)
    probe_f, probe_r = FX.serve_requests(read_table(spark, data_dir, "fixture_requests").limit(0),
                                         rows.limit(0), files)
    answers = BatchTable(spark, f"{base}/fixtures", probe_f.schema)
    rejected = BatchTable(spark, f"{base}/rejected", probe_r.schema)

    def handle(batch: DataFrame, epoch: int) -> None:
        reqs = batch.checkpoint()
        fixtures, rej = FX.serve_requests(reqs, rows, files)
        rejected.write(epoch, rej)
        answers.write(epoch, fixtures)

    stream = read_stream(spark, table_path(data_dir, "fixture_requests"), max_files_per_trigger)
    run_available(stream, handle, f"{base}/checkpoint")
    return answers.read().drop("batch")
