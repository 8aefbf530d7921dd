"""League history: one row per played match with both teams' pre-match form.

Plan shape (three shuffles, no join of the match table with itself):

1. Group candidate records by the match key (date, home_team, away_team). One
   hash aggregate both drops exact copies and finds keys whose records
   disagree (least and greatest content differ). Partial aggregation folds
   copies map-side, so a file loaded many times never piles up on a reducer.
2. Turn each match into a home and an away appearance with ``inline`` (one
   pass, no union) and evaluate lag and the k-row rolling sums in one window
   partitioned by team. A team's rows are bounded by its fixture list.
3. Fold the appearances back to match grain with conditional aggregates, in
   place of joining the home and away sides to the match table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.operators import ranking
from matchform.operators.ingest import ODDS_COLUMNS

MATCH_KEY = ("date", "home_team", "away_team")
# Fields that must agree between records of one match for it to be trusted.
CONTENT_FIELDS = ("Div", "season", "FTHG", "FTAG", "FTR", *ODDS_COLUMNS)
FORM_FIELDS = ("points_last5", "gf_last5", "ga_last5", "rest_days")
HOME_FEATURES = tuple(f"home_{f}" for f in FORM_FIELDS)
AWAY_FEATURES = tuple(f"away_{f}" for f in FORM_FIELDS)
FORM_FEATURES = HOME_FEATURES + AWAY_FEATURES
HISTORY_COLUMNS = ("date", "season", "Div", "home_team", "away_team", "FTR", *ODDS_COLUMNS,
                   *FORM_FEATURES)
DEFAULT_K = 5
DEFAULT_REST = 7
CHUNK = 100_000  # matches of one team that a task handles at once


def history_candidates(records: DataFrame) -> DataFrame:
    """Records of played matches: date and both teams present, result H, D or A."""
    return records.where(
        F.col("date").isNotNull() & F.col("home_team").isNotNull()
        & F.col("away_team").isNotNull() & F.col("FTR").isin(*C.RESULT_CLASSES)
    )


def resolve_match_keys(candidates: DataFrame) -> DataFrame:
    """One row per match key with its agreed content and a ``conflict`` flag.

    Records that agree on every content field (null equal to null) count once;
    a key whose records disagree is flagged.
    """
    content = F.struct(*[F.col(c) for c in CONTENT_FIELDS])
    agg = candidates.groupBy(*MATCH_KEY).agg(
        F.min(content).alias("lo"), F.max(content).alias("hi"))
    return agg.select(
        *MATCH_KEY,
        *[F.col(f"lo.{c}").alias(c) for c in CONTENT_FIELDS],
        (~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflict"),
    )


def played_matches(candidates: DataFrame) -> DataFrame:
    """The agreed, conflict-free matches: one row per key with goals, result and odds."""
    return resolve_match_keys(candidates).where(~F.col("conflict")).drop("conflict")


def conflicting_keys(candidates: DataFrame) -> DataFrame:
    return resolve_match_keys(candidates).where(F.col("conflict")).select(*MATCH_KEY)


def quarantined_records(candidates: DataFrame) -> DataFrame:
    """Every distinct record of a conflicting match key, with its typed values."""
    recs = candidates.dropDuplicates(["file_name", "line_no"])
    return recs.join(conflicting_keys(candidates), list(MATCH_KEY), "left_semi").select(
        "file_name", "line_no", *MATCH_KEY, "FTHG", "FTAG", "FTR")


def appearances(matches: DataFrame, carry: Sequence[str] = (), both: Sequence[str] = ()) -> DataFrame:
    """Two rows per match, one per team, in a single pass over the matches.

    Columns: the match key, ``season``, ``Div``, ``team``, ``opponent``,
    ``is_home``, ``gf``, ``ga``, ``points``, any columns in ``both``, and any
    ``carry`` columns, which are kept on the home row only (null on the away row).
    """
    def side(is_home: bool) -> Column:
        team, opp = ("home_team", "away_team") if is_home else ("away_team", "home_team")
        gf, ga = ("FTHG", "FTAG") if is_home else ("FTAG", "FTHG")
        return F.struct(
            *[F.col(k).alias(k) for k in MATCH_KEY],
            F.col("season").alias("season"),
            F.col("Div").alias("Div"),
            F.col(team).alias("team"),
            F.col(opp).alias("opponent"),
            F.lit(1 if is_home else 0).alias("is_home"),
            F.col(gf).cast("int").alias("gf"),
            F.col(ga).cast("int").alias("ga"),
            C.points_for_side("FTR", "H" if is_home else "A").alias("points"),
            *[F.col(c).alias(c) for c in both],
            *[(F.col(c) if is_home else F.lit(None).cast(matches.schema[c].dataType)).alias(c)
              for c in carry],
        )
    return matches.select(F.inline(F.array(side(True), side(False))))


def team_window(scope: Sequence[str] = ()) -> Window:
    """Each team's matches, home and away together, in (date, home, away) order.

    ``scope`` adds partition columns (such as ``Div``) so that equal names in
    different scopes never share a sequence. The home row sorts first if a
    team somehow plays itself, so the order is always total.
    """
    return Window.partitionBy(*scope, "team").orderBy(
        "date", "home_team", "away_team", F.col("is_home").desc())


def with_form(apps: DataFrame, k: int = DEFAULT_K, default_rest: int = DEFAULT_REST,
              scope: Sequence[str] = ()) -> DataFrame:
    """Add ``prev_date``, ``rest_days`` and the ``*_last5`` sums to appearances.

    The sums cover the team's up to ``k`` previous matches, never the current
    one: a null value still takes a slot, and the sum is null when there is no
    earlier match or all values are null. Rest is the days since the previous
    match, ``default_rest`` for a first match, never negative and uncapped.
    All columns share one window node.
    """
    w = team_window(scope)
    frame = w.rowsBetween(-k, -1)
    prev = F.lag("date").over(w)
    return apps.withColumns({
        "prev_date": prev,
        "points_last5": F.sum("points").over(frame).cast("double"),
        "gf_last5": F.sum("gf").over(frame).cast("double"),
        "ga_last5": F.sum("ga").over(frame).cast("double"),
    }).withColumn(
        "rest_days",
        F.greatest(F.coalesce(F.datediff("date", "prev_date"), F.lit(default_rest)), F.lit(0))
        .cast("double"),
    )


def to_match_grain(form_rows: DataFrame, both: Sequence[str], carry: Sequence[str], either: Sequence[str] = ()) -> DataFrame:
    """Fold home and away appearance rows back into one row per match. Flags in ``either`` are true if one row's is.

    Texts, which both rows have, are grouped by: Spark sorts all rows to aggregate a text, but hashes numbers.
    """
    home = F.col("is_home") == 1
    aggs = [F.max(F.when(home, F.col(c))).alias(c) for c in carry] + [F.max(c).alias(c) for c in either]
    for prefix, cond in (("home_", home), ("away_", ~home)):
        aggs += [F.max(F.when(cond, F.col(f))).alias(prefix + f) for f in FORM_FIELDS]
    return form_rows.groupBy(*MATCH_KEY, *both).agg(*aggs)


def league_history(records: DataFrame, k: int = DEFAULT_K,
                   default_rest: int = DEFAULT_REST) -> DataFrame:
    """One row per played, conflict-free match with label, odds and both teams'
    pre-match form and rest over all leagues and seasons."""
    return history_from_matches(played_matches(history_candidates(records)), k, default_rest)


def history_from_matches(matches: DataFrame, k: int = DEFAULT_K,
                         default_rest: int = DEFAULT_REST) -> DataFrame:
    """The history from agreed, conflict-free matches (one row per key)."""
    return _history_from_appearances(appearances(matches, carry=ODDS_COLUMNS, both=("FTR",)), k, default_rest)


def history_of_teams(matches: DataFrame, teams: DataFrame, k: int = DEFAULT_K,
                     default_rest: int = DEFAULT_REST) -> DataFrame:
    """The rows of :func:`history_from_matches` in which one of ``teams`` (distinct, column ``team``) plays.

    Only the sequences of these teams and their opponents are computed. Matches are dealt by team once, which serves
    both the choice of sequences and their windows.
    """
    apps = appearances(matches, carry=ODDS_COLUMNS, both=("FTR",))
    opponents = apps.join(teams, "team", "left_semi").select(F.col("opponent").alias("team")).distinct()
    needed = teams.select("team", F.lit(True).alias("chosen")).unionByName(
        opponents.select("team", F.lit(False).alias("chosen"))).groupBy("team").agg(F.max("chosen").alias("chosen"))
    met = _history_from_appearances(apps.join(needed, "team"), k, default_rest, either=("chosen",))
    return met.where("chosen").drop("chosen")


def _history_from_appearances(apps: DataFrame, k: int, default_rest: int, either: Sequence[str] = ()) -> DataFrame:
    formed = with_form(apps, k, default_rest)
    folded = to_match_grain(formed, ("season", "Div", "FTR"), ODDS_COLUMNS, either)
    return folded.select(*HISTORY_COLUMNS, *either)


def team_appearances(history_matches: DataFrame) -> DataFrame:
    """Home and away rows of each match, points from the result code."""
    return appearances(history_matches).select(
        "date", "season", "team", "opponent", "is_home", "gf", "ga", "points")


def team_rest_days(history_matches: DataFrame, default_rest: int = DEFAULT_REST) -> DataFrame:
    formed = with_form(appearances(history_matches), default_rest=default_rest)
    return formed.select("date", "team", "opponent", "is_home", "prev_date", "rest_days")


def team_rolling_form(history_matches: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    formed = with_form(appearances(history_matches), k=k)
    return formed.select("date", "team", "opponent", "is_home",
                         "points_last5", "gf_last5", "ga_last5")


def team_form_within_league(history_matches: DataFrame, k: int = DEFAULT_K,
                            default_rest: int = DEFAULT_REST) -> DataFrame:
    """Form and rest with one sequence per (Div, team)."""
    formed = with_form(appearances(history_matches), k, default_rest, scope=("Div",))
    return formed.select("Div", "date", "team", "opponent", "is_home",
                         "points_last5", "gf_last5", "ga_last5", "rest_days")


def team_form_in_chunks(matches: DataFrame, k: int = DEFAULT_K, chunk: int = CHUNK) -> DataFrame:
    """Form of teams that play around the clock: the ``*_last5`` sums of :func:`with_form` for matches with an id
    and a kick-off time, where one team's sequence may be too long for a task.

    Matches are numbered within each team, hour by hour, and every ``chunk`` of them is summed apart. The last
    ``k`` matches of a chunk also go to the next one, so its first matches see the same past as in one sequence.
    """
    if chunk < k:
        raise ValueError(f"a chunk must hold at least {k} matches")

    def side(is_home: int, team: str, gf: str, ga: str, code: str) -> Column:
        return F.struct(F.lit(is_home).alias("is_home"), F.col(team).alias("team"), F.col(gf).alias("gf"),
                        F.col(ga).alias("ga"), C.points_for_side("FTR", code).alias("points"))

    sides = F.array(side(1, "home_team", "FTHG", "FTAG", "H"), side(0, "away_team", "FTAG", "FTHG", "A"))
    apps = matches.where(F.col("FTR").isin(*C.RESULT_CLASSES)).select("match_id", "kickoff", F.inline(sides))
    hour = F.unix_date(F.to_date("kickoff")) * 24 + F.hour("kickoff")
    placed = ranking.positions(apps, ["kickoff", "match_id", F.col("is_home").desc()], [hour], ["team"])
    own = F.expr(f"(pos - 1) div {chunk}")
    is_tail = (F.col("pos") - 1) % chunk >= chunk - k
    spread = placed.withColumn("chunk", F.explode(F.when(is_tail, F.array(own, own + 1)).otherwise(F.array(own))))
    before = Window.partitionBy("team", "chunk").orderBy("pos").rowsBetween(-k, -1)
    summed = spread.withColumns({f"{c}_last5": F.sum(c).over(before).cast("double") for c in ("points", "gf", "ga")})
    return summed.where(F.col("chunk") == own).select(
        "match_id", "is_home", "team", "kickoff", "points_last5", "gf_last5", "ga_last5")


def match_points(history: DataFrame) -> DataFrame:
    return history.select(
        *MATCH_KEY, "FTR",
        C.points_for_side("FTR", "H").alias("home_points"),
        C.points_for_side("FTR", "A").alias("away_points"),
    )


def history_summary(history: DataFrame) -> DataFrame:
    """Matches, seasons, teams and date range of a history, in one pass.

    Team names are counted over both sides with ``inline``, so the plan scans
    the history once.
    """
    teams = history.select(
        "date", "season",
        F.inline(F.array(F.struct(F.col("home_team").alias("team"), F.lit(1).alias("m")),
                         F.struct(F.col("away_team").alias("team"), F.lit(0).alias("m")))))
    return teams.agg(
        F.sum("m").cast("long").alias("n_matches"),
        F.count_distinct("season").alias("n_seasons"),
        F.count_distinct("team").alias("n_teams"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ).select(
        F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"),
        F.col("n_seasons").cast("long"), F.col("n_teams").cast("long"),
        "first_date", "last_date",
    )


def league_standings(history_matches: DataFrame) -> DataFrame:
    """League table rows per (Div, season, team) from the played matches (with
    goals); each match counts for both teams. No rank is given."""
    apps = appearances(history_matches)
    return apps.groupBy("Div", "season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("points") == 3).alias("won"),
        F.count_if(F.col("points") == 1).alias("drawn"),
        F.count_if(F.col("points") == 0).alias("lost"),
        F.coalesce(F.sum("gf"), F.lit(0)).cast("long").alias("goals_for"),
        F.coalesce(F.sum("ga"), F.lit(0)).cast("long").alias("goals_against"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("points"),
    )


def result_distribution(history: DataFrame) -> DataFrame:
    """Home win, draw and away win shares per (Div, season)."""
    n = F.count(F.lit(1))
    return history.groupBy("Div", "season").agg(
        n.alias("n"),
        (F.count_if(F.col("FTR") == "H") / n).alias("share_H"),
        (F.count_if(F.col("FTR") == "D") / n).alias("share_D"),
        (F.count_if(F.col("FTR") == "A") / n).alias("share_A"),
    )


def latest_season_value(history: DataFrame) -> Column:
    """The greatest non-null season as a scalar subquery column."""
    return history.select(F.max("season")).scalar()


def latest_season(history: DataFrame) -> DataFrame:
    """The latest season and its matches, counted season by season in one pass."""
    sizes = history.where(F.col("season").isNotNull()).groupBy("season").agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(F.max("season").alias("season"),
                     F.coalesce(F.max_by("n", "season"), F.lit(0).cast("long")).alias("n_matches"))


def chronological_preview(history: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` matches in (date, home, away) order: a per-partition
    top-n merged by Spark's TakeOrderedAndProject, no full sort."""
    return history.orderBy(*MATCH_KEY).limit(n)
