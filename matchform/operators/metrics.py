"""Classification quality of scored rows, grouped by any key columns.

A scored row has ``true_FTR`` (the result), ``pred_FTR`` (the predicted label)
and one probability column per class, ``pred_proba_A``, ``pred_proba_D`` and
``pred_proba_H``. Every metric is a DataFrame aggregation over scored rows,
grouped by ``keys`` (a source, a model, a league, ...); null key values form a
group of their own. No metric gathers rows on the driver or in one task:

* counts are partial aggregates (one small row per group and task),
* curve areas first group equal scores, then take running sums in score order
  with score-range buckets (see :mod:`matchform.operators.ranking`), so a
  group holding most of the rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.columns import RESULT_CLASSES
from matchform.operators import ranking

TRUE = "true_FTR"
PRED = "pred_FTR"
# Probabilities are clipped to [EPS, 1 - EPS] before taking logs.
EPS = 2.0 ** -52
SCORE_BUCKETS = 1024


def proba(c: str) -> str:
    return f"pred_proba_{c}"


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join two per-group results on their keys, null keys matching."""
    if not keys:
        return _single_row_join(left, right)
    return ranking._null_safe_join(left, right, list(keys))


def _single_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    # Both sides are one-row aggregates: join them on a constant key.
    return left.withColumn("__one", F.lit(1)).join(right.withColumn("__one", F.lit(1)), "__one") \
        .drop("__one")


def scored_forecasts(forecasts: DataFrame) -> DataFrame:
    """Forecast rows that can be scored: result, label and all three
    probabilities present."""
    cond = F.col(TRUE).isNotNull() & F.col(PRED).isNotNull()
    for c in RESULT_CLASSES:
        cond = cond & F.col(proba(c)).isNotNull()
    return forecasts.where(cond)


def accuracy(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``n_scored`` and the share of rows whose label matches the result."""
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg((F.col(TRUE) == F.col(PRED)).cast("double")).alias("accuracy"),
    )


def true_class_probability(classes=RESULT_CLASSES) -> Column:
    expr = None
    for c in classes:
        expr = F.when(F.col(TRUE) == c, F.col(proba(c))) if expr is None \
            else expr.when(F.col(TRUE) == c, F.col(proba(c)))
    return expr


def log_loss(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean of -ln p(result), p as given (not renormalized), clipped to [EPS, 1-EPS]."""
    p = F.least(F.greatest(true_class_probability(), F.lit(EPS)), F.lit(1.0 - EPS))
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg(-F.log(p)).alias("log_loss"),
    )


def confusion_matrix(scored: DataFrame, keys: Sequence[str], classes=RESULT_CLASSES) -> DataFrame:
    """Every (true, predicted) cell over ``classes`` for each group, zeros kept.

    One aggregate counts all cells per group; ``inline`` then lays the cells
    out as rows, so no grid is joined in.
    """
    cells = [(t, p) for t in classes for p in classes]
    counts = scored.groupBy(*keys).agg(*[
        F.count_if((F.col(TRUE) == t) & (F.col(PRED) == p)).alias(f"__n_{t}_{p}") for t, p in cells])
    grid = F.array(*[F.struct(F.lit(t).alias(TRUE), F.lit(p).alias(PRED),
                              F.col(f"__n_{t}_{p}").alias("n")) for t, p in cells])
    return counts.select(*keys, F.inline(grid))


def label_counts(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group and label seen in truth or prediction: correct, predicted and
    true counts."""
    correct = (F.col(TRUE) == F.col(PRED)).cast("long")
    sides = F.array(
        F.struct(F.col(TRUE).alias("label"), F.lit(1).cast("long").alias("t"),
                 F.lit(0).cast("long").alias("p"), correct.alias("c")),
        F.struct(F.col(PRED).alias("label"), F.lit(0).cast("long").alias("t"),
                 F.lit(1).cast("long").alias("p"), F.lit(0).cast("long").alias("c")),
    )
    return scored.select(*keys, F.inline(sides)).groupBy(*keys, "label").agg(
        F.sum("c").alias("n_correct"), F.sum("p").alias("n_pred"), F.sum("t").alias("n_true"))


def per_label_scores(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Precision, recall, F1 and support per group and label; 0/0 gives 0."""
    return scores_from_label_counts(label_counts(scored, keys), keys)


def scores_from_label_counts(lc: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per-label scores from (correct, predicted, true) counts."""
    prec = _ratio(F.col("n_correct"), F.col("n_pred"))
    rec = _ratio(F.col("n_correct"), F.col("n_true"))
    scores = lc.select(*keys, "label", prec.alias("precision"), rec.alias("recall"), "n_true")
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return scores.select(*keys, "label", "precision", "recall", f1.alias("f1"),
                         F.col("n_true").alias("support"))


def classification_report(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per-label rows plus ``macro avg`` (plain means) and ``weighted avg``
    (support-weighted means), each with the total support."""
    per = per_label_scores(scored, keys)
    total = F.sum("support")
    avgs = per.groupBy(*keys).agg(
        F.avg("precision").alias("m_p"), F.avg("recall").alias("m_r"), F.avg("f1").alias("m_f"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("w_p"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("w_r"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("w_f"),
        total.alias("support"),
    )
    rows = F.array(
        F.struct(F.lit("macro avg").alias("label"), F.col("m_p").alias("precision"),
                 F.col("m_r").alias("recall"), F.col("m_f").alias("f1"), F.col("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("w_p").alias("precision"),
                 F.col("w_r").alias("recall"), F.col("w_f").alias("f1"), F.col("support")),
    )
    summary = avgs.select(*keys, F.inline(rows))
    return per.unionByName(summary)


def f1_scores(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Macro F1 (plain mean over labels seen in truth or prediction) and the
    support-weighted F1."""
    return f1_from_scores(per_label_scores(scored, keys), keys)


def f1_from_scores(per: DataFrame, keys: Sequence[str]) -> DataFrame:
    return per.groupBy(*keys).agg(
        F.avg("f1").alias("f1_macro"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"),
    )


def one_vs_rest(scored: DataFrame, keys: Sequence[str], carry: Sequence[str] = (),
                classes=RESULT_CLASSES) -> DataFrame:
    """Three rows per scored row: ``class``, ``score`` (its probability) and
    ``is_positive`` (the result is that class)."""
    arr = F.array(*[F.struct(F.lit(c).alias("class"), F.col(proba(c)).alias("score"),
                             (F.col(TRUE) == c).alias("is_positive")) for c in classes])
    return scored.select(*carry, *keys, F.inline(arr))


def curve_areas(scored: DataFrame, keys: Sequence[str], classes=RESULT_CLASSES) -> DataFrame:
    """One-vs-rest ROC area and average precision per group and class, plus a
    ``macro`` row with their means (null if any class is null).

    ROC area: the chance a random positive outscores a random negative, ties
    counting half; null without positives or negatives. Average precision:
    sum over distinct scores, descending, of (R_k - R_k-1) * P_k; null without
    positives. Both come from one running sum of positives and negatives over
    distinct scores in ascending order.
    """
    return areas_from_score_counts(score_counts(scored, keys, classes), keys, classes)


def score_counts(scored: DataFrame, keys: Sequence[str], classes=RESULT_CLASSES) -> DataFrame:
    """Positives and negatives per group, class and distinct score."""
    ovr = one_vs_rest(scored, keys, classes=classes)
    return ovr.groupBy(*keys, "class", "score").agg(
        F.count_if("is_positive").alias("pos"),
        F.count_if(~F.col("is_positive")).alias("neg"),
    )


def areas_from_score_counts(per_score: DataFrame, keys: Sequence[str],
                            classes=RESULT_CLASSES) -> DataFrame:
    """ROC area and average precision per group and class (plus ``macro``)
    from per-score positive and negative counts."""
    bucket = F.floor(F.col("score") * SCORE_BUCKETS)
    run = ranking.running_sums(
        per_score, order_cols=["score"], buckets=[bucket],
        values={"pos": F.col("pos"), "neg": F.col("neg")},
        partition_cols=[*keys, "class"], totals=True)
    pos, neg = F.col("pos"), F.col("neg")
    P, N = F.col("tot_pos"), F.col("tot_neg")
    neg_below = F.col("cum_neg") - neg
    pos_below = F.col("cum_pos") - pos
    tp_at_least = P - pos_below
    fp_at_least = N - neg_below
    terms = run.select(
        *keys, "class", P.alias("P"), N.alias("N"),
        (pos * (neg_below + 0.5 * neg)).alias("roc_term"),
        F.when(P > 0, (pos / P) * (tp_at_least / (tp_at_least + fp_at_least))).alias("ap_term"),
    )
    per_class = terms.groupBy(*keys, "class").agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        F.sum("roc_term").alias("roc_sum"), F.sum("ap_term").alias("ap_sum"))
    per_class = per_class.select(
        *keys, "class",
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("roc_sum") / (F.col("P").cast("double") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("ap_sum")).alias("average_precision"),
    )
    k = len(classes)
    macro = per_class.groupBy(*keys).agg(
        F.when(F.count("roc_auc") == k, F.avg("roc_auc")).alias("roc_auc"),
        F.when(F.count("average_precision") == k, F.avg("average_precision"))
        .alias("average_precision"),
    ).select(*keys, F.lit("macro").alias("class"), "roc_auc", "average_precision")
    return per_class.unionByName(macro)


def headline(scored: DataFrame, keys: Sequence[str], with_curves: bool = True) -> DataFrame:
    """n_scored, accuracy, f1_macro, log_loss and, with ``with_curves``, the
    macro ROC area and average precision, one row per group."""
    p = F.least(F.greatest(true_class_probability(), F.lit(EPS)), F.lit(1.0 - EPS))
    base = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg((F.col(TRUE) == F.col(PRED)).cast("double")).alias("accuracy"),
        F.avg(-F.log(p)).alias("log_loss"),
    )
    out = join_on_keys(base, f1_scores(scored, keys).select(*keys, "f1_macro"), keys)
    cols = [*keys, "n_scored", "accuracy", "f1_macro", "log_loss"]
    if with_curves:
        macro = curve_areas(scored, keys).where(F.col("class") == "macro").select(
            *keys, F.col("roc_auc").alias("roc_auc_ovr_macro"),
            F.col("average_precision").alias("pr_auc_ovr_macro"))
        out = join_on_keys(out, macro, keys)
        cols += ["roc_auc_ovr_macro", "pr_auc_ovr_macro"]
    return out.select(*cols)


def class_distribution(rows: DataFrame, label: str = "FTR") -> DataFrame:
    """Count and share of each label value."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # The counts table has one row per label value, so a whole-table window is cheap.
    return counts.select(label, "n", (F.col("n") / F.sum("n").over(Window.partitionBy()))
                         .alias("share"))
