"""Read-only reports over a folder of stored tables.

Each function takes a Spark session and the folder holding the stored tables
(``<folder>/<table>.parquet``) and returns the report as a DataFrame.
Reports that depend on the day take ``as_of`` (UTC, default
``2026-07-10 12:00:00``) instead of reading the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.operators import fair_play, feed, forecasts, lookups, schedule, scoring, stats, typed
from matchday.plans.store import Store

DEFAULT_FEED_DATE = "2026-07-09"


# Players and their figures


def player_kpis(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Per account: total, today's points and the exact-score rate."""
    s = Store(spark, folder)
    return stats.player_kpis(s.accounts, s.predictions, s.fixtures, as_of)


def outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: exact, right-difference and wrong scored predictions."""
    s = Store(spark, folder)
    return stats.outcome_counts(s.accounts, s.predictions)


def outcome_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counts as three labelled rows per account."""
    s = Store(spark, folder)
    return stats.outcome_breakdown(s.accounts, s.predictions)


def cumulative_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's running points over its scored predictions in kickoff order."""
    s = Store(spark, folder)
    return stats.cumulative_points(s.accounts, s.predictions, s.fixtures)


def points_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's points per kickoff date with a running total."""
    s = Store(spark, folder)
    return stats.points_by_day(s.accounts, s.predictions, s.fixtures)


def match_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's predictions on finished matches, newest first."""
    s = Store(spark, folder)
    return stats.match_history(s.predictions, s.fixtures)


def prediction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's predictions on matches of any status, newest first."""
    s = Store(spark, folder)
    return stats.prediction_audit(s.accounts, s.predictions, s.fixtures)


def user_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Every account with its role and whether it may be deleted."""
    return stats.user_roster(Store(spark, folder).accounts)


def duplicate_usernames(spark: SparkSession, folder: str) -> DataFrame:
    """Usernames held by more than one account."""
    return stats.duplicate_usernames(Store(spark, folder).accounts)


# Predictions and matches


def scored_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored predictions that carry points, zero included."""
    return scoring.scored_predictions(Store(spark, folder).predictions)


def finished_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fixtures whose status marks them finished."""
    return scoring.finished_matches(Store(spark, folder).fixtures)


def scoring_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Finished matches whose stored points disagree with their result."""
    s = Store(spark, folder)
    return scoring.scoring_gaps(s.fixtures, s.predictions)


def match_prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per predicted match: counts, picked outcomes and scoring."""
    s = Store(spark, folder)
    return stats.match_prediction_summary(s.predictions, s.fixtures)


def crowd_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """Per match, the most often predicted score and its share."""
    return stats.crowd_consensus(Store(spark, folder).predictions)


def orphan_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored predictions pointing at a missing account or match."""
    s = Store(spark, folder)
    return stats.orphan_predictions(s.predictions, s.accounts, s.fixtures)


def duplicate_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """User and match pairs stored more than once."""
    return stats.duplicate_predictions(Store(spark, folder).predictions)


def copied_predictions(spark: SparkSession, folder: str, min_same: int = 3, min_share: float = 0.5) -> DataFrame:
    """Pairs of players whose predictions agree suspiciously often, and who saved them first."""
    s = Store(spark, folder)
    return fair_play.copied_predictions(s.accounts, s.predictions, min_same, min_share)


def forecast_tips(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The score to tip for every open match, from team strengths learnt from all results."""
    return forecasts.forecast_tips(Store(spark, folder).fixtures, as_of)


def late_submissions_by_match(spark: SparkSession, folder: str) -> DataFrame:
    """Per match, how many submissions came at or after kickoff."""
    s = Store(spark, folder)
    return stats.late_submissions_by_match(s.submissions, s.fixtures)


def approx_distinct_predictors(spark: SparkSession, folder: str) -> DataFrame:
    """Per match, an estimate of its distinct submitting users."""
    return stats.approx_distinct_predictors(Store(spark, folder).submissions)


def lookup_users(spark: SparkSession, folder: str) -> DataFrame:
    """Names in uploaded score files resolved to account ids."""
    s = Store(spark, folder)
    return lookups.lookup_users(s.score_imports, s.accounts)


def lookup_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Feed ids seen in the feed resolved to stored fixtures."""
    s = Store(spark, folder)
    return lookups.lookup_matches(feed.parse_feed(s.feed_responses), s.fixtures)


def lookup_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The stored prediction of every submitted user and match pair."""
    s = Store(spark, folder)
    return lookups.lookup_predictions(s.submissions, s.predictions)


# Fixtures and schedule


def unparsed_kickoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Fixtures whose kickoff text is present but unreadable."""
    return typed.unparsed_kickoffs(Store(spark, folder).raw_fixtures)


def match_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """All fixtures with a one-line label."""
    return schedule.match_catalog(Store(spark, folder).fixtures)


def match_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Per fixture, the score line, state and kickoff text of its card."""
    return schedule.match_cards(Store(spark, folder).fixtures)


def matches_today(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Fixtures kicking off on as_of's date."""
    return schedule.matches_today(Store(spark, folder).fixtures, as_of)


def prediction_window(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Fixtures open or recently closed for predictions."""
    return schedule.prediction_window(Store(spark, folder).fixtures, as_of)


def upcoming_matches(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The next six fixtures of the coming week."""
    return schedule.upcoming_matches(Store(spark, folder).fixtures, as_of)


def matches_by_day(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The prediction window grouped by kickoff date."""
    return schedule.matches_by_day(Store(spark, folder).fixtures, as_of)


def prediction_slate(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Every player against every prediction-window fixture."""
    s = Store(spark, folder)
    return schedule.prediction_slate(s.accounts, s.predictions, s.fixtures, as_of)


# Feed


def parse_feed(spark: SparkSession, folder: str) -> DataFrame:
    """One normalised record per usable match object of the landed responses."""
    return feed.parse_feed(Store(spark, folder).feed_responses)


def feed_response_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed response classified and counted."""
    return feed.feed_response_outcomes(Store(spark, folder).feed_responses)


def select_feed(spark: SparkSession, folder: str, query_date: str = DEFAULT_FEED_DATE) -> DataFrame:
    """Records of the live responses requested for one date."""
    return feed.select_feed(Store(spark, folder).feed_responses, query_date)


def feed_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """The latest state the feed reports for each feed id."""
    return feed.feed_latest_state(feed.parse_feed(Store(spark, folder).feed_responses))


def feed_goal_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Live-feed matches whose goals changed after their first finished record."""
    live = feed.live_responses(Store(spark, folder).feed_responses)
    return feed.feed_goal_corrections(feed.parse_feed(live))


def player_dashboard(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """One dashboard row per player: figures, both positions and today's match counts."""
    s = Store(spark, folder)
    return stats.player_dashboard(s.accounts, s.predictions, s.fixtures, as_of)


def prediction_reminders(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Whom to remind: players with open matches not yet predicted, and their next deadline."""
    s = Store(spark, folder)
    return schedule.prediction_reminders(s.accounts, s.fixtures, s.predictions, as_of)
