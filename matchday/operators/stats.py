"""Per-player statistics, histories and per-match summaries.

All per-user and per-match figures are aggregations with map-side partial
aggregation, so a very active user or a final that draws a large share of
predictions is combined before the shuffle.  Ordered per-user outputs (history
lines, running totals) are numbered with :mod:`matchday.operators.ordering`,
which splits a hot user across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.labels import (
    EM_DASH,
    HISTORY_DATE,
    ISO_DAY,
    fixture_line,
    guess_line,
    result_line,
)
from matchday.functions.parsing import is_true_text
from matchday.functions.scoring import is_finished
from matchday.operators.ordering import number_rows, running_total
from matchday.operators.standings import day0_lit, kickoffs, players
from matchday.schema import DIFF_POINTS, EXACT_POINTS, WRONG_POINTS

OUTCOME_LABELS = ("Exact (2pts)", "Goal Diff (1pt)", "Wrong (0pts)")


def user_figures(
    accounts: DataFrame, predictions: DataFrame, fixtures: DataFrame, as_of=None
) -> DataFrame:
    """One row per account with every per-user figure in a single aggregation.

    ``total``, ``today``, ``scored``, ``exact``, ``diff``, ``wrong``.  Each
    prediction is joined to its kickoff once; today's points count scored
    matches kicking off at or after ``as_of``'s midnight.
    """
    pts = F.col("points_earned")
    recent = kickoffs(fixtures).filter(F.col("kickoff_utc") >= day0_lit(as_of)).select(
        "match_id", F.lit(True).alias("_recent")
    )
    per_user = (
        predictions.select("user_id", "match_id", "points_earned")
        .join(recent, on="match_id", how="left")
        .groupBy("user_id")
        .agg(
            F.sum(pts).alias("earned"),
            F.sum(F.when(F.col("_recent"), pts)).alias("today"),
            F.count(pts).alias("scored"),
            F.count_if(pts == EXACT_POINTS).alias("exact"),
            F.count_if(pts == DIFF_POINTS).alias("diff"),
            F.count_if(pts == WRONG_POINTS).alias("wrong"),
        )
    )
    zero = F.lit(0)
    return accounts.select(F.col("id").alias("user_id"), "imported_points").join(
        per_user, on="user_id", how="left"
    ).select(
        "user_id",
        (F.coalesce(F.col("imported_points").cast("bigint"), zero) + F.coalesce("earned", zero))
        .cast("bigint")
        .alias("total"),
        F.coalesce("today", zero).cast("bigint").alias("today"),
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("scored", "exact", "diff", "wrong")],
    )


def exact_rate(exact: str, scored: str):
    """Exact over scored, times 100, rounded half to even; null when nothing is scored."""
    return F.bround(F.try_divide(F.col(exact).cast("double"), F.col(scored)) * 100, 0).cast("int")


def player_kpis(
    accounts: DataFrame, predictions: DataFrame, fixtures: DataFrame, as_of=None
) -> DataFrame:
    """Per account: total, today's points, scored, exact and the exact-score rate."""
    figures = user_figures(accounts, predictions, fixtures, as_of)
    rate = exact_rate("exact", "scored")
    return figures.select(
        "user_id",
        "total",
        "today",
        "scored",
        "exact",
        rate.alias("exact_rate"),
        F.coalesce(F.concat(rate.cast("string"), F.lit("%")), F.lit(EM_DASH)).alias("rate_label"),
    )


def outcome_counts(accounts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per account: scored predictions and how many were exact, right difference, wrong."""
    pts = F.col("points_earned")
    per_user = predictions.groupBy("user_id").agg(
        F.count(pts).alias("scored"),
        F.count_if(pts == EXACT_POINTS).alias("exact"),
        F.count_if(pts == DIFF_POINTS).alias("diff"),
        F.count_if(pts == WRONG_POINTS).alias("wrong"),
    )
    zero = F.lit(0).cast("bigint")
    return accounts.select(F.col("id").alias("user_id")).join(
        per_user, on="user_id", how="left"
    ).select(
        "user_id",
        *[F.coalesce(c, zero).alias(c) for c in ("scored", "exact", "diff", "wrong")],
    )


def outcome_breakdown(accounts: DataFrame, predictions: DataFrame) -> DataFrame:
    """:func:`outcome_counts` as three labelled rows per account with anything scored."""
    counts = outcome_counts(accounts, predictions).filter(F.col("scored") > 0)
    return counts.unpivot(
        "user_id", ["exact", "diff", "wrong"], "category", "count"
    ).select(
        "user_id",
        F.when(F.col("category") == "exact", F.lit(OUTCOME_LABELS[0]))
        .when(F.col("category") == "diff", F.lit(OUTCOME_LABELS[1]))
        .otherwise(F.lit(OUTCOME_LABELS[2]))
        .alias("category"),
        F.col("count").cast("bigint").alias("count"),
    )


def _imported(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        F.col("id").alias("user_id"),
        F.coalesce(F.col("imported_points").cast("bigint"), F.lit(0)).alias("imported"),
    )


def cumulative_points(accounts: DataFrame, predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Each account's running total over its scored predictions in kickoff order.

    Null kickoffs come last; ties go by match id, then prediction id.  The
    running total starts from the account's imported points.
    """
    scored = predictions.filter(F.col("points_earned").isNotNull()).join(
        kickoffs(fixtures), on="match_id", how="inner"
    )
    order = [F.asc_nulls_last("kickoff_utc"), F.asc("match_id"), F.asc("id")]
    steps = running_total(
        scored,
        F.col("points_earned").cast("bigint"),
        order,
        by=["user_id"],
        name="_earned_so_far",
        number="step",
    )
    return steps.join(_imported(accounts), on="user_id", how="left").select(
        "user_id",
        "step",
        F.col("id").alias("prediction_id"),
        "match_id",
        F.coalesce(F.date_format("kickoff_utc", ISO_DAY), F.lit("")).alias("day"),
        F.col("points_earned").alias("points"),
        (F.coalesce("imported", F.lit(0)) + F.col("_earned_so_far")).alias("running"),
    )


def points_by_day(accounts: DataFrame, predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Each account's points per kickoff date with a running total from imported points.

    A user has at most one row per calendar day, so the running window per
    user is bounded by the length of the contest.
    """
    dated = kickoffs(fixtures).filter(F.col("kickoff_utc").isNotNull()).select(
        "match_id", F.to_date("kickoff_utc").alias("day")
    )
    per_day = (
        predictions.filter(F.col("points_earned").isNotNull())
        .join(dated, on="match_id", how="inner")
        .groupBy("user_id", "day")
        .agg(
            F.sum("points_earned").cast("bigint").alias("points"),
            F.count(F.lit(1)).alias("predictions"),
        )
    )
    so_far = Window.partitionBy("user_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_day.join(_imported(accounts), on="user_id", how="left").select(
        "user_id",
        "day",
        "points",
        "predictions",
        (F.coalesce("imported", F.lit(0)) + F.sum("points").over(so_far)).alias("running"),
    )


def _history_lines(joined: DataFrame) -> DataFrame:
    order = [F.desc_nulls_last("kickoff_utc"), F.asc("match_id"), F.asc("id")]
    return number_rows(joined, order, by=["user_id"], name="row_no")


def _result_text():
    return F.when(
        F.col("home_goals").isNotNull(), result_line("home_goals", "away_goals")
    ).otherwise(F.lit(EM_DASH))


def match_history(predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Every account's predictions on finished matches as history lines, newest first."""
    finished = fixtures.filter(is_finished("status")).select(
        F.col("id").alias("match_id"),
        "kickoff_utc",
        "competition",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
    )
    joined = predictions.join(finished, on="match_id", how="inner")
    return _history_lines(joined).select(
        "user_id",
        "row_no",
        F.col("id").alias("prediction_id"),
        "match_id",
        F.coalesce(F.date_format("kickoff_utc", HISTORY_DATE), F.lit(EM_DASH)).alias("date"),
        "competition",
        fixture_line("home_team", "away_team").alias("fixture"),
        guess_line("predicted_home", "predicted_away").alias("prediction"),
        _result_text().alias("result"),
        F.col("points_earned").alias("points"),
    )


def prediction_audit(accounts: DataFrame, predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Every player's predictions on matches of any status, newest kickoff first."""
    known = fixtures.select(
        F.col("id").alias("match_id"),
        "kickoff_utc",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
    )
    player_ids = players(accounts).select(F.col("id").alias("user_id"))
    joined = predictions.join(player_ids, on="user_id", how="left_semi").join(
        known, on="match_id", how="inner"
    )
    return _history_lines(joined).select(
        "user_id",
        "row_no",
        F.col("id").alias("prediction_id"),
        "match_id",
        "kickoff_utc",
        fixture_line("home_team", "away_team").alias("fixture"),
        guess_line("predicted_home", "predicted_away").alias("prediction"),
        _result_text().alias("result"),
        F.col("points_earned").alias("points"),
    )


def match_prediction_summary(predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Per predicted match: how many predicted, which outcome they picked, how they scored."""
    ph, pa, pts = F.col("predicted_home"), F.col("predicted_away"), F.col("points_earned")
    both = ph.isNotNull() & pa.isNotNull()
    per_match = predictions.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(both & (ph > pa)).alias("home_win"),
        F.count_if(both & (ph == pa)).alias("draw"),
        F.count_if(both & (ph < pa)).alias("away_win"),
        F.count(pts).alias("scored"),
        F.count_if(pts == EXACT_POINTS).alias("exact"),
        F.avg(pts).alias("avg_points"),
    )
    ids = fixtures.select(F.col("id").alias("match_id"), F.lit(True).alias("_known"))
    return per_match.join(ids, on="match_id", how="left").select(
        "match_id",
        F.coalesce("_known", F.lit(False)).alias("known"),
        "predictions",
        "users",
        "home_win",
        "draw",
        "away_win",
        "scored",
        "exact",
        F.col("avg_points").cast("double").alias("avg_points"),
    )


def crowd_consensus(predictions: DataFrame) -> DataFrame:
    """Per match, the most often predicted score (ties to smaller home, then away) and its share."""
    pairs = (
        predictions.filter(F.col("predicted_home").isNotNull() & F.col("predicted_away").isNotNull())
        .groupBy("match_id", "predicted_home", "predicted_away")
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    best = F.max(
        F.struct(
            F.col("votes"),
            (-F.col("predicted_home").cast("bigint")).alias("nh"),
            (-F.col("predicted_away").cast("bigint")).alias("na"),
            F.col("predicted_home").alias("h"),
            F.col("predicted_away").alias("a"),
        )
    )
    per_match = pairs.groupBy("match_id").agg(best.alias("best"), F.sum("votes").alias("rows"))
    return per_match.select(
        "match_id",
        F.col("best.h").alias("top_home"),
        F.col("best.a").alias("top_away"),
        F.col("best.votes").alias("votes"),
        (F.col("best.votes") / F.col("rows")).alias("share"),
    )


def late_submissions_by_match(submissions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Per submitted match: distinct submissions and how many came at or after kickoff."""
    distinct = submissions.dropDuplicates(["seq"])
    joined = distinct.join(kickoffs(fixtures), on="match_id", how="left")
    at, ko = F.col("submitted_at"), F.col("kickoff_utc")
    return joined.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.bool_or(ko.isNull()).alias("unknown"),
        F.count_if(at >= ko).alias("locked"),
        F.count_if(at == ko).alias("at_kickoff"),
    )


def approx_distinct_predictors(submissions: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per submitted match, an HLL estimate of its distinct submitting users.

    The sketches are mergeable, so each task folds its rows into one small
    sketch per match before the shuffle; small counts stay exact because the
    sketch lists distinct values until it fills.
    """
    return submissions.groupBy("match_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("users")
    )


def orphan_predictions(predictions: DataFrame, accounts: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Stored predictions pointing at an account or match that does not exist."""
    users = accounts.select(F.col("id").alias("user_id"), F.lit(True).alias("_user"))
    matches = fixtures.select(F.col("id").alias("match_id"), F.lit(True).alias("_match"))
    joined = predictions.select("id", "user_id", "match_id").join(
        users, on="user_id", how="left"
    ).join(matches, on="match_id", how="left")
    no_user, no_match = F.col("_user").isNull(), F.col("_match").isNull()
    return joined.filter(no_user | no_match).select(
        "id",
        "user_id",
        "match_id",
        F.when(no_user & no_match, F.lit("both"))
        .when(no_user, F.lit("user"))
        .otherwise(F.lit("match"))
        .alias("missing"),
    )


def _repeated(df: DataFrame, keys: list[str], id_col: str = "id") -> DataFrame:
    """Keys held by more than one row, with the count and the ids ascending.

    Repeated keys are found with a count first, so ids are gathered only for
    those keys.
    """
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    held = df.join(repeated.select(*keys), on=keys, how="left_semi")
    return held.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(id_col)).alias("ids")
    )


def duplicate_predictions(predictions: DataFrame) -> DataFrame:
    """User and match pairs stored more than once, with their ids ascending."""
    return _repeated(predictions, ["user_id", "match_id"])


def duplicate_usernames(accounts: DataFrame) -> DataFrame:
    """Usernames (exact text; null and empty left out) held by more than one account."""
    named = accounts.filter(F.col("username").isNotNull() & (F.col("username") != ""))
    return _repeated(named, ["username"])


def user_roster(accounts: DataFrame) -> DataFrame:
    """Every account with its role and whether it may be deleted."""
    return accounts.select(
        "id",
        "username",
        F.when(is_true_text("is_admin"), F.lit("Admin")).otherwise(F.lit("User")).alias("role"),
        (~F.col("username").eqNullSafe(F.lit("admin"))).alias("deletable"),
    )


def player_dashboard(
    accounts: DataFrame, predictions: DataFrame, fixtures: DataFrame, as_of=None
) -> DataFrame:
    """One dashboard row per player: figures, both board positions and today's match counts.

    The two match counts are single aggregated numbers, the same on every row.
    """
    from matchday.operators import schedule, standings

    kpis = player_kpis(accounts, predictions, fixtures, as_of)
    overall = standings.overall_leaderboard(accounts, predictions).select(
        "user_id", "username", "position", "medal"
    )
    daily = standings.daily_leaderboard(accounts, predictions, fixtures, as_of).select(
        "user_id", F.col("position").alias("daily_position")
    )
    today_matches = schedule.matches_today(fixtures, as_of).count()
    upcoming = schedule.upcoming_matches(fixtures, as_of).count()
    return (
        overall.join(kpis, on="user_id", how="inner")
        .join(daily, on="user_id", how="inner")
        .select(
            "user_id",
            "username",
            "total",
            "today",
            "exact_rate",
            "rate_label",
            "position",
            "medal",
            "daily_position",
            F.lit(today_matches).cast("bigint").alias("today_matches"),
            F.lit(upcoming).cast("bigint").alias("upcoming"),
        )
    )
