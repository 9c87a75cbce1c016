"""Table layouts and contest constants.

Stored tables arrive the way the application keeps them: flags, kickoffs and
timestamps of accounts are unparsed text.  ``RAW_*`` describe the stored
layout, ``TYPED_*`` the layout every report works on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Point values of the scoring rule: exact score, same goal difference, wrong.
EXACT_POINTS = 2
DIFF_POINTS = 1
WRONG_POINTS = 0

# Status codes that mark a match as finished, and those shown as live.
FINISHED_STATUSES = ("FT", "AET", "PEN")
LIVE_STATUSES = ("1H", "2H", "HT", "ET", "P")

# Status codes an admin may set by hand when correcting a match.
EDITABLE_STATUSES = ("NS", "1H", "HT", "2H", "FT", "AET", "PEN")

# Feed status words (lower-cased, stripped) and the short code each maps to.
FEED_STATUS_CODES = {
    "upcoming": "NS",
    "scheduled": "NS",
    "tbd": "NS",
    "live": "1H",
    "in_play": "1H",
    "halftime": "HT",
    "finished": "FT",
    "completed": "FT",
    "aet": "AET",
    "pen": "PEN",
    "postponed": "PST",
    "cancelled": "CANC",
    "suspended": "SUSP",
}

# Competition label used when a feed record names no league.
DEFAULT_COMPETITION = "World Cup"

# The account that can never be deleted.
PROTECTED_USERNAME = "admin"

# Bounds of a valid prediction and of a goal count set by an admin.
MAX_PREDICTED_GOALS = 20
MAX_EDITED_GOALS = 30


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


RAW_ACCOUNTS = _schema(
    ("id", T.LongType()),
    ("username", T.StringType()),
    ("password_hash", T.StringType()),
    ("is_admin", T.StringType()),
    ("imported_points", T.IntegerType()),
    ("created_at", T.StringType()),
)
RAW_FIXTURES = _schema(
    ("id", T.LongType()),
    ("api_fixture_id", T.StringType()),
    ("home_team", T.StringType()),
    ("away_team", T.StringType()),
    ("home_logo", T.StringType()),
    ("away_logo", T.StringType()),
    ("kickoff_utc", T.StringType()),
    ("competition", T.StringType()),
    ("status", T.StringType()),
    ("home_goals", T.IntegerType()),
    ("away_goals", T.IntegerType()),
    ("scores_updated", T.StringType()),
)
PREDICTIONS = _schema(
    ("id", T.LongType()),
    ("user_id", T.LongType()),
    ("match_id", T.LongType()),
    ("predicted_home", T.IntegerType()),
    ("predicted_away", T.IntegerType()),
    ("points_earned", T.IntegerType()),
    ("submitted_at", T.TimestampType()),
)
SUBMISSIONS = _schema(
    ("seq", T.LongType()),
    ("user_id", T.LongType()),
    ("match_id", T.LongType()),
    ("predicted_home", T.IntegerType()),
    ("predicted_away", T.IntegerType()),
    ("submitted_at", T.TimestampType()),
)
FEED_RESPONSES = _schema(
    ("response_id", T.LongType()),
    ("endpoint", T.StringType()),
    ("league_id", T.StringType()),
    ("season_id", T.StringType()),
    ("query_date", T.StringType()),
    ("received_at", T.TimestampType()),
    ("body", T.StringType()),
)
SCORE_IMPORTS = _schema(
    ("import_id", T.LongType()),
    ("line_no", T.LongType()),
    ("username", T.StringType()),
    ("total_points", T.StringType()),
)
MATCH_EDITS = _schema(
    ("edit_id", T.LongType()),
    ("edited_at", T.TimestampType()),
    ("action", T.StringType()),
    ("match_id", T.LongType()),
    ("api_fixture_id", T.StringType()),
    ("home_team", T.StringType()),
    ("away_team", T.StringType()),
    ("competition", T.StringType()),
    ("status", T.StringType()),
    ("home_goals", T.IntegerType()),
    ("away_goals", T.IntegerType()),
    ("kickoff_utc", T.TimestampType()),
)
ACCOUNT_REQUESTS = _schema(
    ("request_id", T.LongType()),
    ("requested_at", T.TimestampType()),
    ("action", T.StringType()),
    ("user_id", T.LongType()),
    ("username", T.StringType()),
    ("password_hash", T.StringType()),
    ("is_admin", T.BooleanType()),
)

TYPED_ACCOUNTS = _schema(
    ("id", T.LongType()),
    ("username", T.StringType()),
    ("password_hash", T.StringType()),
    ("is_admin", T.BooleanType()),
    ("imported_points", T.IntegerType()),
    ("created_at", T.TimestampType()),
)
TYPED_FIXTURES = _schema(
    ("id", T.LongType()),
    ("api_fixture_id", T.StringType()),
    ("home_team", T.StringType()),
    ("away_team", T.StringType()),
    ("home_logo", T.StringType()),
    ("away_logo", T.StringType()),
    ("kickoff_utc", T.TimestampType()),
    ("competition", T.StringType()),
    ("status", T.StringType()),
    ("home_goals", T.IntegerType()),
    ("away_goals", T.IntegerType()),
    ("scores_updated", T.BooleanType()),
)

# Stored layouts by table name, used to conform any input by column name.
STORED = {
    "accounts": RAW_ACCOUNTS,
    "fixtures": RAW_FIXTURES,
    "predictions": PREDICTIONS,
    "submissions": SUBMISSIONS,
    "feed_responses": FEED_RESPONSES,
    "score_imports": SCORE_IMPORTS,
    "match_edits": MATCH_EDITS,
    "account_requests": ACCOUNT_REQUESTS,
    "account_deliveries": ACCOUNT_REQUESTS,
}

FIXTURE_COLUMNS = [f.name for f in TYPED_FIXTURES.fields]
ACCOUNT_COLUMNS = [f.name for f in TYPED_ACCOUNTS.fields]
PREDICTION_COLUMNS = [f.name for f in PREDICTIONS.fields]
