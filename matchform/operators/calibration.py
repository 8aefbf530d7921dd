"""Corrections for over- and underconfident forecast sources, learned from their past forecasts."""

from __future__ import annotations

import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.columns import RESULT_CLASSES

RANGES = 64  # parts of the probability scale that are pooled on their own first
_BLOCK = "source string, class string, low double, high double, hits long, n long"
_PIECE = "source string, class string, x0 double, y0 double, x1 double, y1 double"


def pool(blocks: Iterable[tuple[float, float, int, int]]) -> list[tuple[float, float, int, int]]:
    """Merge neighbouring (low, high, hits, n) until the share of hits rises from block to block.

    The shares are then the non-decreasing least-squares fit. Whole numbers are compared, so ties are exact.
    """
    out: list[tuple[float, float, int, int]] = []
    for low, high, hits, n in blocks:
        while out and out[-1][2] * n >= hits * out[-1][3]:
            before = out.pop()
            low, hits, n = before[0], hits + before[2], n + before[3]
        out.append((low, high, hits, n))
    return out


def _blocks(pdf: pd.DataFrame) -> list[tuple[float, float, int, int]]:
    pdf = pdf.sort_values("low")
    return pool(zip(*[pdf[c].tolist() for c in ("low", "high", "hits", "n")]))


def _pool_range(pdf: pd.DataFrame) -> pd.DataFrame:
    rows = [(pdf["source"].iloc[0], pdf["class"].iloc[0], *b) for b in _blocks(pdf)]
    return pd.DataFrame(rows, columns=["source", "class", "low", "high", "hits", "n"])


def _pieces(pdf: pd.DataFrame) -> pd.DataFrame:
    """The curve as pieces that cover all numbers: level in and beyond blocks, linear between them."""
    knots = [(x, hits / n) for low, high, hits, n in _blocks(pdf) for x in sorted({low, high})]
    knots = [(-math.inf, knots[0][1]), *knots, (math.inf, knots[-1][1])]
    rows = [(pdf["source"].iloc[0], pdf["class"].iloc[0], *a, *b) for a, b in zip(knots, knots[1:])]
    return pd.DataFrame(rows, columns=["source", "class", "x0", "y0", "x1", "y1"])


def _range(x: Column) -> Column:
    return F.floor(F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)) * RANGES)


def calibration_curves(past: DataFrame) -> DataFrame:
    """For each source and class the non-decreasing curve from stated to observed probability, in linear pieces.

    Forecasts are counted by their value first. Values are pooled within ranges, then across them: pooling
    only ever merges neighbours, so the order of merging does not matter, and few blocks are left for the last step.
    """
    stated = F.explode(F.array(*[F.struct(F.lit(c).alias("class"), F.col(f"pred_proba_{c}").alias("low"),
                                          (F.col("true_FTR") == c).cast("long").alias("hit")) for c in RESULT_CLASSES]))
    counted = past.select("source", stated.alias("s")).groupBy("source", "s.class", "s.low").agg(
        F.sum("s.hit").alias("hits"), F.count(F.lit(1)).alias("n")).withColumn("high", F.col("low"))
    ranges = counted.groupBy("source", "class", _range(F.col("low")).alias("range")).applyInPandas(
        _pool_range, _BLOCK)
    return ranges.groupBy("source", "class").applyInPandas(_pieces, _PIECE)


def recalibrate(forecasts: DataFrame) -> DataFrame:
    """Corrected probabilities of forecasts without a result, by the curves of their source; they sum to one.

    Forecasts with a null or NaN probability are left out. Where a source has no past forecast, or all its
    curves give zero, the stated probabilities stay.
    """
    stated = [F.col(f"pred_proba_{c}") for c in RESULT_CLASSES]
    whole = forecasts.where(~F.greatest(*[F.coalesce(F.isnan(p) | p.isNull(), F.lit(True)) for p in stated]))
    curves = calibration_curves(whole.where(F.col("true_FTR").isin(*RESULT_CLASSES))).withColumn(
        "range", F.explode(F.sequence(_range(F.col("x0")), _range(F.col("x1"))))).checkpoint()
    rows = whole.where("true_FTR is null").select("forecast_id", "source", *stated)
    for c, p in zip(RESULT_CLASSES, stated):
        slope = (F.col("y1") - F.col("y0")) / (F.col("x1") - F.col("x0"))
        piece = curves.where(F.col("class") == c).select(
            F.col("source").alias("s"), "range", "x0", "x1", "y0", F.when(F.col("y1") == F.col("y0"), 0.0).otherwise(slope).alias("slope"))
        rows = rows.join(piece, (F.col("source") == F.col("s")) & (_range(p) == F.col("range"))
                         & (p >= F.col("x0")) & (p < F.col("x1")), "left").withColumn(
            f"y_{c}", F.when(F.col("slope") == 0, F.col("y0")).otherwise(F.col("y0") + F.col("slope") * (p - F.col("x0")))).drop(*piece.columns)
    total = sum((F.col(f"y_{c}") for c in RESULT_CLASSES), F.lit(0.0))
    return rows.select("forecast_id", "source", *[
        F.when(total > 0, F.col(f"y_{c}") / total).otherwise(p).alias(f"cal_proba_{c}") for c, p in zip(RESULT_CLASSES, stated)])
