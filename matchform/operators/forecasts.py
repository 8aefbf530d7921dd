"""Outside outcome forecasts: the latest per match, confidence and margin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.functions.columns import RESULT_CLASSES
from matchform.operators import metrics as M

FORECAST_KEY = ("source", "Div", "date", "home_team", "away_team")
LATEST_COLUMNS = (*FORECAST_KEY, "forecast_id", "pred_FTR", "pred_proba_A", "pred_proba_D",
                  "pred_proba_H", "made_at")


def latest_forecast_per_match(forecasts: DataFrame) -> DataFrame:
    """Each source's most recent forecast of each match: greatest ``made_at``,
    then greatest ``forecast_id``; fields unchanged, nulls kept.

    One aggregate over the struct ordered by (made_at, forecast_id) keeps the
    winner; partial aggregation reduces each key map-side, with no sort of a
    whole source.
    """
    payload = F.struct("made_at", "forecast_id", "pred_FTR", "pred_proba_A", "pred_proba_D",
                       "pred_proba_H")
    best = forecasts.groupBy(*FORECAST_KEY).agg(F.max(payload).alias("w"))
    return best.select(*FORECAST_KEY, *[F.col(f"w.{c}").alias(c) for c in (
        "forecast_id", "pred_FTR", "pred_proba_A", "pred_proba_D", "pred_proba_H", "made_at")])


def confidence_margin(forecasts: DataFrame) -> DataFrame:
    """Top label, confidence (largest probability) and margin (lead over the
    runner-up, 0 on a tie) of each forecast; all null when any probability is."""
    probs = {c: F.col(f"pred_proba_{c}") for c in RESULT_CLASSES}
    plist = [probs[c] for c in RESULT_CLASSES]
    any_null = plist[0].isNull() | plist[1].isNull() | plist[2].isNull()
    return forecasts.select(
        "forecast_id",
        C.top_label(probs).alias("top_label"),
        F.when(~any_null, C.confidence(plist)).alias("confidence"),
        C.margin(plist).alias("margin"),
    )


BOOKMAKERS = ("QB", "ZT", "MV", "LX", "RK", "NW", "Avg")


def bookmaker_scores(season_lines: DataFrame) -> DataFrame:
    """How well each bookmaker's odds alone forecast the results of raw season lines.

    A match counts for a bookmaker that offers all three odds. Its probabilities are the inverse odds, scaled
    to sum to one; the margin is what their sum exceeds one by. The forecast is the result with the lowest
    odds, the first of A, D, H on a tie.
    """
    results = ("A", "D", "H")
    lines = season_lines.select("file_name", "line_no", "Date", "HomeTeam", "AwayTeam", "FTR",
                                *[b + r for b in BOOKMAKERS for r in results]).distinct()
    played = lines.select(
        C.trimmed_or_null("FTR").alias("result"), C.parse_match_date("Date").alias("date"),
        C.present_or_null("HomeTeam").alias("home"), C.present_or_null("AwayTeam").alias("away"),
        F.explode(F.array(*[F.struct(F.lit(b).alias("bookmaker"), *[C.parse_decimal(b + r).alias(r) for r in results])
                            for b in BOOKMAKERS])).alias("odds"))
    played = played.where(F.col("result").isin(*results) & F.col("date").isNotNull() & F.col("home").isNotNull()
                          & F.col("away").isNotNull()).select("result", "odds.*").where("A > 0 and D > 0 and H > 0")
    total = sum((1 / F.col(r) for r in results), F.lit(0.0))
    given = F.when(F.col("result") == "A", F.col("A")).when(F.col("result") == "D", F.col("D")).otherwise(F.col("H"))
    label = F.when((F.col("A") <= F.col("D")) & (F.col("A") <= F.col("H")), "A").when(F.col("D") <= F.col("H"), "D").otherwise("H")
    p = F.least(F.greatest(1 / given / total, F.lit(M.EPS)), F.lit(1 - M.EPS))
    return played.groupBy("bookmaker").agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg((label == F.col("result")).cast("double")).alias("accuracy"),
        F.avg(-F.log(p)).alias("log_loss"), F.avg(total - 1).alias("mean_margin"))


def settle_forecasts(forecasts: DataFrame, matches: DataFrame) -> DataFrame:
    """Every forecast with the result that the history reports for its match, null if it reports none."""
    key = ("Div", "date", "home_team", "away_team")
    results = matches.select(*[F.col(k).alias(f"__{k}") for k in key], F.col("FTR").alias("result"))
    same = [F.col(k) == F.col(f"__{k}") for k in key]
    return forecasts.join(results, same, "left").select(
        "forecast_id", "source", "pred_FTR", "result", (F.col("pred_FTR") == F.col("result")).alias("is_correct"),
        F.coalesce(F.col("true_FTR") != F.col("result"), F.lit(False)).alias("disputed"))


BEST_ODDS = {"H": "MaxH", "D": "MaxD", "A": "MaxA"}
MATCH = ("Div", "date", "home_team", "away_team")


def best_odds(season_lines: DataFrame) -> DataFrame:
    """The greatest odds on offer for each result of a match, over all its lines."""
    return season_lines.select(
        "Div", C.parse_match_date("Date").alias("date"), C.present_or_null("HomeTeam").alias("home_team"),
        C.present_or_null("AwayTeam").alias("away_team"), *[C.parse_decimal(c).alias(c) for c in BEST_ODDS.values()],
    ).groupBy(*MATCH).agg(*[F.max(c).alias(c) for c in BEST_ODDS.values()])


def settle_value_bets(forecasts: DataFrame, matches: DataFrame, odds: DataFrame) -> DataFrame:
    """What one unit on every result that a source rates above the market would have returned.

    Only forecasts made before the day of the match count, the latest one of each source. A result is backed if
    its probability times its best odds exceeds one. Sources without a settled match are listed with zeros.
    """
    stated = [F.col(f"pred_proba_{c}") for c in RESULT_CLASSES]
    early = forecasts.where((F.to_date("made_at") < F.col("date")) & ~F.greatest(*[p.isNull() for p in stated]))
    settled = latest_forecast_per_match(early).join(matches.select(*MATCH, "FTR"), list(MATCH)).join(odds, list(MATCH), "left")
    n_bets, returned = F.lit(0), F.lit(0.0)
    for result, column in BEST_ODDS.items():
        p, offer = F.col(f"pred_proba_{result}"), F.col(column)
        backed = F.coalesce((offer > 1) & ~F.isnan(p) & (p * offer > 1 + 1e-9), F.lit(False))
        n_bets += backed.cast("int")
        returned += F.when(backed & (F.col("FTR") == result), offer).otherwise(0.0)
    sums = settled.groupBy("source").agg(F.count(F.lit(1)).alias("n_matches"), F.sum(n_bets).alias("n_bets"),
                                         F.sum(returned).alias("returned"))
    out = forecasts.select("source").distinct().join(sums, "source", "left").na.fill(0, ["n_matches", "n_bets", "returned"])
    return out.withColumn("roi", F.when(F.col("n_bets") > 0, F.col("returned") / F.col("n_bets") - 1))
