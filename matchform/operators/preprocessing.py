"""Training-set statistics for model features: medians, means, scales, and drift since training.

Each training statistic is one aggregation pass over the training rows with one
aggregate per feature; no per-feature job and no explode of the rows. The exact
median keeps a value-to-count map per feature, which stays small for the
model's features (point and goal sums, day counts, two-decimal odds); the
approximate variant bounds memory for continuous features of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.operators import ranking

# Relative rank error of the approximate median is 1 / APPROX_ACCURACY.
APPROX_ACCURACY = 10000


def _long_form(row: DataFrame, features: Sequence[str], fields: dict[str, str]) -> DataFrame:
    structs = [F.struct(F.lit(f).alias("feature"),
                        *[F.col(f"{prefix}{i}").alias(name) for name, prefix in fields.items()])
               for i, f in enumerate(features)]
    return row.select(F.inline(F.array(*structs)))


def folded(rows: DataFrame, columns: Sequence[str], weight: str) -> DataFrame:
    """The distinct rows of some columns and, in ``weight``, how many rows each stands for."""
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias(weight))


def feature_medians(train: DataFrame, features: Sequence[str],
                    approximate: bool = False) -> DataFrame:
    """Per feature: the median of its non-null values (interpolated, or an
    approximate rank-based value), null when all are null, and ``n_null``."""
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        med = F.percentile_approx(x, 0.5, APPROX_ACCURACY) if approximate else F.median(x)
        aggs += [med.cast("double").alias(f"m{i}"), F.count_if(x.isNull()).alias(f"n{i}")]
    return _long_form(train.agg(*aggs), features, {"median": "m", "n_null": "n"})


def fitted_medians(train: DataFrame, features: Sequence[str], weight: str | None = None) -> dict[str, float | None]:
    """Medians as driver-side model parameters (one number per feature)."""
    if weight:
        return train.agg(*[F.percentile(F.col(f).cast("double"), 0.5, F.col(weight)).alias(f) for f in features]).first().asDict()
    return {r.feature: r.median for r in feature_medians(train, features).collect()}


def scaling_for(train: DataFrame, medians: dict[str, float], weight: str | None = None) -> DataFrame:
    """Mean and population deviation (1 when zero) of each feature after its
    nulls take the median."""
    feats = list(medians)
    aggs = []
    for i, f in enumerate(feats):
        x = F.coalesce(F.col(f).cast("double"), F.lit(float(medians[f])))
        mean, deviation = F.avg(x), F.stddev_pop(x)
        if weight:  # distances from the median are small, so their squares lose no digits
            n, apart = F.col(weight), x - F.lit(float(medians[f]))
            off = F.sum(n * apart) / F.sum(n)
            mean = off + F.lit(float(medians[f]))
            deviation = F.sqrt(F.greatest(F.sum(n * apart * apart) / F.sum(n) - off * off, F.lit(0.0)))
        aggs += [mean.alias(f"mu{i}"), deviation.alias(f"sd{i}"),
                 F.lit(float(medians[f])).alias(f"md{i}")]
    long = _long_form(train.agg(*aggs), feats, {"median": "md", "mean": "mu", "sd": "sd"})
    scale = F.when((F.col("sd").isNull()) | (F.col("sd") == 0), F.lit(1.0)).otherwise(F.col("sd"))
    return long.select("feature", "median", "mean", scale.alias("scale"))


def feature_scaling(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Median, mean and scale per feature; features with no non-null training
    value are dropped, as the model drops them."""
    meds = {f: m for f, m in fitted_medians(train, features).items() if m is not None}
    if not meds:
        spark = train.sparkSession
        return spark.createDataFrame([], "feature string, median double, mean double, scale double")
    return scaling_for(train, meds)


def feature_drift(old: DataFrame, new: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature the shares of nulls on both sides, and the greatest distance between the two distributions.

    The distance (Kolmogorov-Smirnov) is 0 for equal distributions and 1 for ranges that do not overlap. Both
    sides are counted by value first, so only distinct values are put in order, range by range.
    """
    def values(df: DataFrame, is_old: int) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
        return df.select(pairs.alias("p")).select("p.*", F.lit(is_old).alias("old"), F.lit(1 - is_old).alias("new"))

    counts = values(old, 1).unionAll(values(new, 0)).groupBy("feature", "value").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new")).checkpoint()
    absent = F.col("value").isNull()
    nulls = counts.groupBy("feature").agg(*[
        F.try_divide(F.sum(F.when(absent, F.col(side)).otherwise(0)), F.sum(side)).alias(f"null_share_{side}") for side in ("old", "new")])
    run = ranking.running_sums(counts.where(~absent), ["value"], [F.floor(F.col("value") * 10)],
                               {"old": F.col("old"), "new": F.col("new")}, ["feature"], totals=True)
    gap = F.abs(F.try_divide("cum_old", "tot_old") - F.try_divide("cum_new", "tot_new"))
    apart = run.groupBy("feature").agg(F.max(gap).alias("distance"))
    named = old.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, features))).alias("feature"))
    return named.join(nulls, "feature", "left").join(apart, "feature", "left").select(
        "feature", "null_share_old", "null_share_new", "distance")
