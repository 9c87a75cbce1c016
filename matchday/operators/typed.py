"""Turning stored text tables into typed tables.

The store keeps every value as text.  Typing parses each value exactly once:
empty text becomes null, only the exact text ``True`` is a true flag, and
every kickoff form becomes one UTC timestamp.  Text columns are otherwise kept
exactly, spaces and case included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions.parsing import (
    blank_to_null,
    is_true_text,
    parse_iso_timestamp,
    parse_kickoff,
)
from matchday.schema import RAW_ACCOUNTS, RAW_FIXTURES
from matchday.sources.tables import conform


def type_accounts(accounts: DataFrame) -> DataFrame:
    """Stored accounts to typed users, one row per stored row."""
    a = conform(accounts, RAW_ACCOUNTS)
    return a.select(
        F.col("id"),
        blank_to_null("username").alias("username"),
        blank_to_null("password_hash").alias("password_hash"),
        is_true_text("is_admin").alias("is_admin"),
        F.col("imported_points"),
        parse_iso_timestamp("created_at").alias("created_at"),
    )


def type_fixtures(fixtures: DataFrame) -> DataFrame:
    """Stored matches to typed fixtures, parsing every kickoff once to UTC."""
    f = conform(fixtures, RAW_FIXTURES)
    text = ["api_fixture_id", "home_team", "away_team", "home_logo", "away_logo"]
    return f.select(
        F.col("id"),
        *[blank_to_null(c).alias(c) for c in text],
        parse_kickoff("kickoff_utc").alias("kickoff_utc"),
        blank_to_null("competition").alias("competition"),
        blank_to_null("status").alias("status"),
        F.col("home_goals"),
        F.col("away_goals"),
        is_true_text("scores_updated").alias("scores_updated"),
    )


def unparsed_kickoffs(fixtures: DataFrame) -> DataFrame:
    """Stored fixtures whose kickoff text is present but is not a readable time."""
    f = conform(fixtures, RAW_FIXTURES)
    text = F.col("kickoff_utc")
    return f.filter(
        text.isNotNull() & (text != F.lit("")) & parse_kickoff(text).isNull()
    ).select("id", text.alias("kickoff_text"))


def store_accounts(users: DataFrame) -> DataFrame:
    """Typed users in the stored layout, from which :func:`type_accounts` gives the same users again."""
    return users.withColumns({
        "is_admin": _flag_text("is_admin"),
        "created_at": F.date_format("created_at", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"),
    })


def store_fixtures(fixtures: DataFrame) -> DataFrame:
    """Typed fixtures in the stored layout, from which :func:`type_fixtures` gives the same fixtures again."""
    return fixtures.withColumns({
        "scores_updated": _flag_text("scores_updated"),
        "kickoff_utc": F.date_format("kickoff_utc", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"),
    })


def _flag_text(name: str) -> Column:
    return F.when(F.col(name), F.lit("True")).otherwise(F.lit("False"))
