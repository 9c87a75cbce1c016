"""Merging feed records and admin changes into the fixtures table.

Every change log here is applied "one row at a time, in order".  Instead of
looping, each merge reduces the log per key with ordered aggregations:
``max(struct(order, value))`` takes the value of the last change and
``min(struct(order, ...))`` the first.  They combine map-side, so a match that
appears in very many records is never gathered into one task.  The reduced
changes (one row per key) are then joined to the stored rows.

New rows get consecutive ids after the largest stored id, in the order of
their first change, numbered across the cluster by
:func:`matchday.operators.ordering.number_rows`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions.parsing import blank_to_null
from matchday.functions.scoring import is_finished, prediction_points
from matchday.operators.ordering import number_rows
from matchday.operators.scoring import score_against
from matchday.schema import EDITABLE_STATUSES, FIXTURE_COLUMNS, MAX_EDITED_GOALS

FEED_FIELDS = [
    "home_team", "away_team", "home_logo", "away_logo", "kickoff_utc", "competition", "status",
]


def largest_id(table: DataFrame) -> int:
    """The largest id of ``table``, 0 when it is empty (one aggregated value)."""
    value = table.agg(F.max("id")).first()[0]
    return int(value or 0)


def with_new_ids(new_rows: DataFrame, order: list[Column], after: int, name: str = "id") -> DataFrame:
    """Give ``new_rows`` consecutive ids ``after + 1 ...`` in ``order``."""
    numbered = number_rows(new_rows, order, name="_n", kind="bigint")
    return numbered.withColumn(name, (F.lit(after) + F.col("_n")).cast("bigint")).drop("_n")


def _order() -> Column:
    return F.struct("response_id", "pos")


def _last(c: str) -> Column:
    """Value of ``c`` in the last record (nulls included)."""
    return F.max(F.struct(_order().alias("o"), F.col(c).alias("v")))["v"]


def _last_filled(c: str) -> Column:
    """Value of ``c`` in the last record where it is not null."""
    return F.max(F.when(F.col(c).isNotNull(), F.struct(_order().alias("o"), F.col(c).alias("v"))))[
        "v"
    ]


def _first(c: str) -> Column:
    return F.min(F.struct(_order().alias("o"), F.col(c).alias("v")))["v"]


def sync_fixtures(fixtures: DataFrame, records: DataFrame) -> DataFrame:
    """Merge fixture-page feed records into typed fixtures; nothing is scored.

    Every stored row holding a record's feed id takes the last record's
    teams, logos, kickoff, competition and status (nulls included) and each
    goal only from records where it is not null.  A feed id nobody holds
    becomes a new row with a false latch.
    """
    changes = records.groupBy("api_fixture_id").agg(
        F.min(_order()).alias("_first"),
        *[_last(c).alias(f"_new_{c}") for c in FEED_FIELDS],
        _last_filled("home_goals").alias("_new_home_goals"),
        _last_filled("away_goals").alias("_new_away_goals"),
    )
    joined = fixtures.join(changes, on="api_fixture_id", how="left")
    hit = F.col("_first").isNotNull()
    updated = joined.select(
        *[
            F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            if c in FEED_FIELDS
            else F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c)
            if c in ("home_goals", "away_goals")
            else F.col(c)
            for c in FIXTURE_COLUMNS
        ]
    )
    fresh = changes.join(
        fixtures.filter(F.col("api_fixture_id").isNotNull()).select("api_fixture_id"),
        on="api_fixture_id",
        how="left_anti",
    )
    added = with_new_ids(fresh, [F.asc("_first")], largest_id(fixtures)).select(
        *[
            F.col(f"_new_{c}").alias(c)
            if c in FEED_FIELDS or c in ("home_goals", "away_goals")
            else F.lit(False).alias(c)
            if c == "scores_updated"
            else F.col(c)
            for c in FIXTURE_COLUMNS
        ]
    )
    return updated.unionByName(added)


@dataclass
class LiveResult:
    """Outcome of applying live feed records: next tables and the latch count."""

    fixtures: DataFrame
    predictions: DataFrame
    latched: DataFrame  # one row per match whose latch closed: match_id, _home, _away


def stored_targets(fixtures: DataFrame) -> DataFrame:
    """``(api_fixture_id, id)``: the row that feed records of each feed id change, the one with the lowest id."""
    held = fixtures.filter(F.col("api_fixture_id").isNotNull())
    return held.groupBy("api_fixture_id").agg(F.min("id").alias("id"))


def apply_live_results(fixtures: DataFrame, predictions: DataFrame, records: DataFrame) -> LiveResult:
    """Apply live feed records in ``(response_id, pos)`` order to fixtures and predictions.

    A feed id no stored row holds is first added from its first record.  Then
    only the lowest-id row holding the feed id changes: status from each
    record, each goal only when the record's is not null.  The first finished
    record seen while that row's latch is open scores the match's predictions
    with the goals as they stand just after that record (when both are known)
    and closes the latch; later records never change points.
    """
    per_key = records.groupBy("api_fixture_id").agg(
        F.min(_order()).alias("_first"),
        *[_first(c).alias(f"_first_{c}") for c in [*FEED_FIELDS, "home_goals", "away_goals"]],
        _last("status").alias("_last_status"),
        _last_filled("home_goals").alias("_last_home"),
        _last_filled("away_goals").alias("_last_away"),
        F.min(F.when(is_finished("status"), _order())).alias("_finish"),
    )
    # Goals as they stand just after the first finished record.
    at_finish = (
        records.join(
            per_key.filter(F.col("_finish").isNotNull()).select("api_fixture_id", "_finish"),
            on="api_fixture_id",
            how="inner",
        )
        .filter(_order() <= F.col("_finish"))
        .groupBy("api_fixture_id")
        .agg(
            _last_filled("home_goals").alias("_fin_home"),
            _last_filled("away_goals").alias("_fin_away"),
        )
    )
    changes = per_key.join(at_finish, on="api_fixture_id", how="left")

    targets = stored_targets(fixtures)
    fresh = changes.join(targets, on="api_fixture_id", how="left_anti")
    added = with_new_ids(fresh, [F.asc("_first")], largest_id(fixtures)).select(
        *[
            F.col(f"_first_{c}").alias(c)
            if c in FEED_FIELDS or c in ("home_goals", "away_goals")
            else F.lit(False).alias(c)
            if c == "scores_updated"
            else F.col(c)
            for c in FIXTURE_COLUMNS
        ]
    )
    # Added rows take the same changes as stored ones from here on.
    base = fixtures.unionByName(added)
    target_changes = targets.unionByName(added.select("api_fixture_id", "id")).join(
        changes, on="api_fixture_id", how="inner"
    ).drop("api_fixture_id")
    joined = base.join(target_changes, on="id", how="left")
    hit = F.col("_first").isNotNull()
    closes = hit & ~F.col("scores_updated") & F.col("_finish").isNotNull()
    fin_home = F.coalesce(F.col("_fin_home"), F.col("home_goals"))
    fin_away = F.coalesce(F.col("_fin_away"), F.col("away_goals"))
    staged = joined.select(
        *FIXTURE_COLUMNS,
        hit.alias("_hit"),
        closes.alias("_closes"),
        F.col("_last_status"),
        F.col("_last_home"),
        F.col("_last_away"),
        fin_home.alias("_fin_home"),
        fin_away.alias("_fin_away"),
    )
    next_fixtures = staged.select(
        *[
            F.when(F.col("_hit"), F.col("_last_status")).otherwise(F.col("status")).alias(c)
            if c == "status"
            else F.coalesce(F.col("_last_home"), F.col("home_goals")).alias(c)
            if c == "home_goals"
            else F.coalesce(F.col("_last_away"), F.col("away_goals")).alias(c)
            if c == "away_goals"
            else (F.col("scores_updated") | F.col("_closes")).alias(c)
            if c == "scores_updated"
            else F.col(c)
            for c in FIXTURE_COLUMNS
        ]
    )
    latched = staged.filter("_closes").select(
        F.col("id").alias("match_id"), F.col("_fin_home").alias("_home"), F.col("_fin_away").alias("_away")
    )
    results = latched.filter(F.col("_home").isNotNull() & F.col("_away").isNotNull())
    return LiveResult(next_fixtures, score_against(predictions, results), latched)


def _edit_reason(fixture_ids: DataFrame) -> tuple[DataFrame, Column]:
    return fixture_ids, (
        F.when(F.col("match_id").isNull() | F.col("_known").isNull(), F.lit("unknown_match"))
        .when(
            F.col("status").isNull() | ~F.col("status").isin(*EDITABLE_STATUSES), F.lit("bad_status")
        )
        .when(
            F.col("home_goals").isNull()
            | F.col("away_goals").isNull()
            | ~F.col("home_goals").between(0, MAX_EDITED_GOALS)
            | ~F.col("away_goals").between(0, MAX_EDITED_GOALS),
            F.lit("bad_goals"),
        )
        .when(F.col("kickoff_utc").isNull(), F.lit("no_kickoff"))
    )


def classify_edits(fixtures: DataFrame, edits: DataFrame) -> DataFrame:
    """Admin ``edit`` rows with ``reason``: the first rule broken, or null when valid."""
    ids = fixtures.select(F.col("id").alias("match_id"), F.lit(True).alias("_known"))
    _, reason = _edit_reason(ids)
    return (
        edits.filter(F.col("action") == "edit")
        .join(ids, on="match_id", how="left")
        .withColumn("reason", reason)
        .drop("_known")
    )


def edit_rejects(fixtures: DataFrame, edits: DataFrame) -> DataFrame:
    """Admin corrections refused by :func:`edit_matches`, with the first rule each breaks."""
    return classify_edits(fixtures, edits).filter(F.col("reason").isNotNull()).select(
        "edit_id", "match_id", "status", "reason"
    )


@dataclass
class EditResult:
    fixtures: DataFrame
    predictions: DataFrame


def edit_matches(fixtures: DataFrame, predictions: DataFrame, edits: DataFrame) -> EditResult:
    """Apply valid admin corrections in edit_id order.

    The last valid edit of a match decides its teams, competition, status,
    goals and kickoff.  Any valid finished edit closes the latch, and the last
    one rescores the match's predictions on its goals; a later unfinished
    edit resets neither.
    """
    valid = classify_edits(fixtures, edits).filter(F.col("reason").isNull())
    fields = ["home_team", "away_team", "competition", "status", "home_goals", "away_goals", "kickoff_utc"]
    last = valid.groupBy("match_id").agg(
        F.max(F.struct("edit_id", *fields)).alias("_e"),
        F.max(
            F.when(is_finished("status"), F.struct("edit_id", "home_goals", "away_goals"))
        ).alias("_f"),
    )
    joined = fixtures.join(last.withColumnRenamed("match_id", "id"), on="id", how="left")
    hit = F.col("_e").isNotNull()
    text = ("home_team", "away_team", "competition")
    next_fixtures = joined.select(
        *[
            F.when(hit, blank_to_null(F.col(f"_e.{c}")) if c in text else F.col(f"_e.{c}"))
            .otherwise(F.col(c))
            .alias(c)
            if c in fields
            else (F.col(c) | F.col("_f").isNotNull()).alias(c)
            if c == "scores_updated"
            else F.col(c)
            for c in FIXTURE_COLUMNS
        ]
    )
    results = last.filter(F.col("_f").isNotNull()).select(
        "match_id", F.col("_f.home_goals").alias("_home"), F.col("_f.away_goals").alias("_away")
    )
    return EditResult(next_fixtures, score_against(predictions, results))


def correction_awards(fixtures: DataFrame, predictions: DataFrame, edits: DataFrame) -> DataFrame:
    """Points that finished corrections award, as ``(id, points)`` of each prediction on their matches.

    The last valid finished edit of a match counts; a later unfinished one takes nothing back.
    """
    valid = classify_edits(fixtures, edits).filter(F.col("reason").isNull() & is_finished("status"))
    last = valid.groupBy("match_id").agg(F.max(F.struct("edit_id", "home_goals", "away_goals")).alias("_e"))
    results = last.select("match_id", F.col("_e.home_goals").alias("_home"), F.col("_e.away_goals").alias("_away"))
    points = prediction_points("predicted_home", "predicted_away", "_home", "_away")
    return predictions.join(results, "match_id").select("id", points.alias("points"))


def finalize_scores(fixtures: DataFrame, edits: DataFrame) -> DataFrame:
    """Set final goals and status from finished edits and close the latch, scoring nothing.

    The last such edit of a known match sets both goals (nulls included,
    no range check) and the status.
    """
    ids = fixtures.select(F.col("id").alias("match_id"))
    final = (
        edits.filter((F.col("action") == "edit") & is_finished("status"))
        .join(ids, on="match_id", how="left_semi")
        .groupBy("match_id")
        .agg(F.max(F.struct("edit_id", "status", "home_goals", "away_goals")).alias("_e"))
    )
    joined = fixtures.join(final.withColumnRenamed("match_id", "id"), on="id", how="left")
    hit = F.col("_e").isNotNull()
    return joined.select(
        *[
            F.when(hit, F.col(f"_e.{c}")).otherwise(F.col(c)).alias(c)
            if c in ("status", "home_goals", "away_goals")
            else (F.col(c) | hit).alias(c)
            if c == "scores_updated"
            else F.col(c)
            for c in FIXTURE_COLUMNS
        ]
    )


@dataclass
class AddResult:
    fixtures: DataFrame
    refused: DataFrame  # edit_id, api_fixture_id, reason


def add_matches(fixtures: DataFrame, edits: DataFrame) -> AddResult:
    """Append hand-entered matches, refusing empty or already used feed ids.

    The first add of a feed id that no stored fixture holds is accepted; it
    gets the next id in edit_id order, status ``NS``, no goals or logos and
    an open latch.
    """
    adds = edits.filter(F.col("action") == "add")
    stored = fixtures.filter(F.col("api_fixture_id").isNotNull()).select(
        "api_fixture_id", F.lit(True).alias("_stored")
    ).distinct()
    firsts = (
        adds.filter(F.col("api_fixture_id").isNotNull() & (F.col("api_fixture_id") != ""))
        .groupBy("api_fixture_id")
        .agg(F.min("edit_id").alias("_first"))
    )
    checked = adds.join(stored, on="api_fixture_id", how="left").join(
        firsts, on="api_fixture_id", how="left"
    ).withColumn(
        "reason",
        F.when(
            F.col("api_fixture_id").isNull() | (F.col("api_fixture_id") == ""), F.lit("no_feed_id")
        )
        .when(F.col("_stored").isNotNull(), F.lit("feed_id_taken"))
        .when(F.col("edit_id") != F.col("_first"), F.lit("feed_id_taken")),
    )
    accepted = checked.filter(F.col("reason").isNull())
    added = with_new_ids(accepted, [F.asc("edit_id")], largest_id(fixtures)).select(
        "id",
        "api_fixture_id",
        blank_to_null("home_team").alias("home_team"),
        blank_to_null("away_team").alias("away_team"),
        F.lit(None).cast("string").alias("home_logo"),
        F.lit(None).cast("string").alias("away_logo"),
        "kickoff_utc",
        blank_to_null("competition").alias("competition"),
        F.lit("NS").alias("status"),
        F.lit(None).cast("int").alias("home_goals"),
        F.lit(None).cast("int").alias("away_goals"),
        F.lit(False).alias("scores_updated"),
    )
    refused = checked.filter(F.col("reason").isNotNull()).select("edit_id", "api_fixture_id", "reason")
    return AddResult(fixtures.unionByName(added), refused)


def patch_matches(fixtures: DataFrame, patches: DataFrame, order: str = "seq", names: str = "names") -> DataFrame:
    """Overwrite single columns of fixtures by match id, in the order of ``order``.

    ``patches`` holds ``id``, ``order``, any fixture columns, and in ``names`` the list of
    those that the row sets, nulls included.  Every column ends with the last patch that
    names it, or stays as it is.  Without a column ``names``, each row sets all the
    fixture columns that ``patches`` has.  Unknown ids change nothing.
    """
    given = [c for c in patches.columns if c in FIXTURE_COLUMNS and c != "id"]
    sparse = names in patches.columns

    def last(c: str) -> Column:
        patch = F.struct(F.col(order).alias("o"), F.col(c).alias("v"))
        return F.max(F.when(F.array_contains(names, c), patch) if sparse else patch).alias(f"_new_{c}")

    if not given:
        return fixtures.select(*FIXTURE_COLUMNS)
    changes = patches.groupBy("id").agg(*[last(c) for c in given])
    return fixtures.join(changes, on="id", how="left").select(
        *[
            F.when(F.col(f"_new_{c}").isNotNull(), F.col(f"_new_{c}.v")).otherwise(F.col(c)).alias(c)
            if c in given
            else F.col(c)
            for c in FIXTURE_COLUMNS
        ]
    )
