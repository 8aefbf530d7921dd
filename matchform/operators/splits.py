"""Train/test splits of the league history.

* by season: the latest season is the test set (the hold-out season);
* chronological: the first 80 percent in (date, home, away) order train;
* stratified: a seeded random 80/20 split with exact per-class test counts.

None of them orders the history in one task: positions come from bucketed
running counts (:mod:`matchform.operators.ranking`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.columns import RESULT_CLASSES
from matchform.operators import ranking
from matchform.operators.history import MATCH_KEY


def test_season(history: DataFrame) -> Column:
    """The greatest non-null season, as a scalar subquery (one value)."""
    return history.select(F.max("season")).scalar()


def is_test_by_season(history: DataFrame) -> Column:
    """True for the latest season; a null season is train (null-safe)."""
    return F.col("season").eqNullSafe(test_season(history))


def split_last_season(history: DataFrame) -> DataFrame:
    """Label each match train or test; the latest season is test."""
    split = F.when(is_test_by_season(history), "test").otherwise("train")
    return history.withColumn("split", split)


def split_name(season: str | None) -> str:
    return f"season_last_as_test({season})"


def split_chronological(history: DataFrame, train_share: float = 0.8) -> DataFrame:
    """The first floor(share * n) matches in (date, home, away) order train."""
    pos = ranking.positions(history, list(MATCH_KEY),
                            [F.col("date"), ranking.name_prefix("home_team")], total="__n")
    split = F.when(F.col("pos") <= F.floor(F.col("__n") * F.lit(train_share)), "train") \
        .otherwise("test")
    return pos.withColumn("split", split).drop("pos", "__n")


def stratified_quotas(history: DataFrame, label: str = "FTR", test_share: float = 0.2,
                      classes=RESULT_CLASSES) -> DataFrame:
    """Test rows per class: ceil(share * n) in total, shared in proportion to
    class size by largest remainder; ties go to the larger class, then to the
    earlier class in A, D, H order. One row per class; computed from the class
    counts only, so the window below runs over a handful of rows."""
    counts = history.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    w_all = Window.partitionBy()
    n = F.sum("n_c").over(w_all)
    counts = counts.withColumn("n", n)
    # Exact integer arithmetic: t = ceil(share * n) and quota = t * n_c / n.
    share_num, share_den = _as_fraction(test_share)
    counts = counts.selectExpr(
        "*", f"(cast(n as decimal(19,0)) * {share_num} + {share_den - 1}) div {share_den} as t")
    product = "cast(t as decimal(19,0)) * cast(n_c as decimal(19,0))"
    counts = counts.selectExpr("*", f"{product} div n as base", f"{product} % n as rem")
    order_idx = F.coalesce(F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label)),
                           F.lit(len(classes) + 1))
    w_rank = Window.partitionBy().orderBy(F.col("rem").desc(), F.col("n_c").desc(), order_idx,
                                          F.col(label))
    left = F.col("t") - F.sum("base").over(w_all)
    ranked = counts.withColumn("r", F.row_number().over(w_rank)).withColumn("left", left)
    return ranked.select(label, "n_c", (F.col("base") + F.when(F.col("r") <= F.col("left"), 1)
                                         .otherwise(0)).cast("long").alias("quota"))


def _as_fraction(x: float) -> tuple[int, int]:
    from fractions import Fraction

    f = Fraction(str(x))
    return f.numerator, f.denominator


def split_stratified(history: DataFrame, seed: int = 42, test_share: float = 0.2,
                     label: str = "FTR") -> DataFrame:
    """Seeded stratified split: within each class, the rows with the smallest
    seeded hash of their match key are test, up to the class quota.

    The draw depends only on the seed and the match key, never on partitioning.
    Ranking inside a class uses hash-range buckets, so even a class holding
    most rows is ranked by many tasks.
    """
    quotas = stratified_quotas(history, label, test_share)
    draw = F.xxhash64(F.lit(seed), *[F.col(k) for k in MATCH_KEY])
    keyed = history.withColumn("__draw", draw)
    # Arithmetic shift keeps the buckets in the draw's (signed) order.
    bucket = F.shiftright(F.col("__draw"), 54)
    pos = ranking.positions(keyed, ["__draw", *MATCH_KEY], [bucket], partition_cols=[label])
    # One row per class: a tiny, bounded side.
    joined = ranking._null_safe_join(pos, F.broadcast(quotas.select(label, "quota")), [label])
    split = F.when(F.col("pos") <= F.col("quota"), "test").otherwise("train")
    return joined.withColumn("split", split).drop("pos", "quota", "__draw")
