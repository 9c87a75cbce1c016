"""Players whose predictions agree suspiciously often.

Pairs are found, thinned out and only then compared guess by guess.

Players who agree on ``min_same`` matches agree on at least one that is not among the
``min_same - 1`` most predicted ones. So pairs are looked for on all other matches only, and a
final that everybody predicts never brings all its players together. Each player's
few guesses on the most predicted matches travel along and are compared there.

Two busy players agree on many matches by chance, and differ on far more. To look up every match of
a player for each of these pairs would take ever more lookups per prediction as a contest grows.
So a player asks each match about the others of the pairs or, where that is less, about everybody
who predicted it and is busier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.standings import players
from matchday.session import shared_dir


def counting_predictions(accounts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Each player's lowest-id prediction of a match, where both of its values are known."""
    guess = F.struct("predicted_home", "predicted_away", "submitted_at")
    first = (
        predictions.join(players(accounts).select(F.col("id").alias("user_id")), "user_id", "left_semi")
        .groupBy("user_id", "match_id")
        .agg(F.min_by(guess, "id").alias("guess"))
    )
    return first.select("user_id", "match_id", "guess.*").dropna(subset=["predicted_home", "predicted_away"])


def _moved(lists: DataFrame) -> DataFrame:
    """Lists brought together by player; there are more tasks than usual, as lists grow when they are taken apart."""
    return lists.repartition(2 * int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fewer")


def _agreeing(others: DataFrame, popular: list[str], min_same: int) -> DataFrame:
    """Pairs with the same score on ``min_same`` matches: who has ``fewer`` predictions, who has ``more``, and ``same``."""
    same_guess = ["match_id", "predicted_home", "predicted_away"]
    dealt = others.repartition(*same_guess)
    together = dealt.groupBy(*same_guess).agg(F.collect_list(F.struct("busier", "user_id", *popular)).alias("together"))
    ahead = F.filter("together", lambda other: other.busier < F.col("busier"))
    lists = dealt.join(together, same_guess).select(F.col("user_id").alias("fewer"), ahead.alias("ahead"), *popular)
    also = F.transform("ahead", lambda other: sum((F.coalesce(other[c] == F.col(c), F.lit(False)).cast("int") for c in popular), F.lit(0)))
    found = _moved(lists.where(F.size("ahead") > 0).select("fewer", F.col("ahead.user_id").alias("more"), also.alias("also")))
    pairs = found.select("fewer", F.explode(F.arrays_zip("more", "also")).alias("pair")).select("fewer", "pair.*")
    return pairs.groupBy("fewer", "more").agg((F.count(F.lit(1)) + F.max("also")).alias("same")).where(F.col("same") >= min_same)


def _questions(others: DataFrame, asked: DataFrame) -> DataFrame:
    """Whom each player asks each match about; null for all busier ones, where that is less."""
    each = others.groupBy(F.col("user_id").alias("fewer")).agg(F.collect_list("match_id").alias("matches"), F.sum("busier").alias("busier"))
    less = F.size("asked").cast("bigint") * F.size("matches") <= F.col("busier")
    return each.join(asked, "fewer").select("fewer", F.when(less, F.col("asked")).alias("asked"), F.explode("matches").alias("match_id"))


def _meetings(others: DataFrame, pairs: DataFrame) -> DataFrame:
    """The matches that both players of each pair have a prediction of, one row each."""
    asked = pairs.groupBy("fewer").agg(F.collect_list("more").alias("asked"))
    by_match = others.groupBy("match_id").agg(F.sort_array(F.collect_list(F.struct("busier", "user_id"))).user_id.alias("everybody"))
    ahead = F.slice("everybody", F.lit(1), F.array_position("everybody", F.col("fewer")).cast("int") - 1)
    found = F.when(F.col("asked").isNull(), ahead).otherwise(F.array_intersect("everybody", "asked"))
    answers = _questions(others, asked).join(by_match, "match_id").select("fewer", "match_id", found.alias("found")).where(F.size("found") > 0)
    return _moved(answers).join(asked, "fewer").select("fewer", "match_id", F.explode(F.array_intersect("found", "asked")).alias("more"))


def copied_predictions(accounts: DataFrame, predictions: DataFrame, min_same: int = 3, min_share: float = 0.5) -> DataFrame:
    """Pairs of players with the same score on ``min_same`` matches and on ``min_share`` of those both predicted.

    ``a_first`` and ``b_first`` count the equal predictions that one of them saved strictly
    earlier. The work grows with the pairs that agree on a match outside the most
    predicted ones, and for players with many such pairs with all whom they meet there.
    """
    if min_same < 1:
        raise ValueError("min_same must be at least 1")
    shared_dir(predictions.sparkSession)
    by_demand = predictions.dropna(subset=["match_id"]).groupBy("match_id").count().orderBy(F.desc("count"), "match_id")
    matches = [row.match_id for row in by_demand.limit(min_same - 1).collect()]

    score, player = F.struct("predicted_home", "predicted_away"), Window.partitionBy("user_id")
    popular = {f"popular_{i}": F.max(F.when(F.col("match_id") == match, score)).over(player) for i, match in enumerate(matches)}
    guesses = counting_predictions(accounts, predictions).withColumns({"n": F.count(F.lit(1)).over(player), **popular}).checkpoint()
    busiest_first = Window.partitionBy("match_id").orderBy(F.desc("n"), "user_id")
    others = (
        guesses.where(~F.col("match_id").isin(matches))
        .withColumn("busier", F.row_number().over(busiest_first) - 1)
        .drop("n", "submitted_at")
        .checkpoint()
    )
    agreeing = _agreeing(others, list(popular), min_same).checkpoint()
    met = _meetings(others, agreeing).groupBy("fewer", "more").agg(F.count(F.lit(1)).alias("met"))
    enough = F.col("same") >= F.lit(float(min_share)) * F.col("met")
    pairs = agreeing.join(met, ["fewer", "more"]).where(enough).select("fewer", "more").checkpoint()

    # What is left is compared on all matches.
    shared = _meetings(others, pairs).select("fewer", "more", "match_id")
    for match in matches:
        shared = shared.union(pairs.withColumn("match_id", F.lit(match)))
    guess = F.struct("predicted_home", "predicted_away", "submitted_at")
    sides = [guesses.select(F.col("user_id").alias(who), "match_id", guess.alias(f"{who}_guess")) for who in ("fewer", "more")]
    swapped = F.col("fewer") > F.col("more")
    a, b = (F.when(swapped, F.col(x)).otherwise(F.col(y)) for x, y in (("more_guess", "fewer_guess"), ("fewer_guess", "more_guess")))
    equal = (a.predicted_home == b.predicted_home) & (a.predicted_away == b.predicted_away)
    return (
        shared.join(sides[0], ["fewer", "match_id"])
        .join(sides[1], ["more", "match_id"])
        .groupBy(F.least("fewer", "more").alias("user_a"), F.greatest("fewer", "more").alias("user_b"))
        .agg(
            F.count(F.lit(1)).alias("shared"),
            F.count_if(equal).alias("same"),
            F.count_if(equal & (a.submitted_at < b.submitted_at)).alias("a_first"),
            F.count_if(equal & (b.submitted_at < a.submitted_at)).alias("b_first"),
        )
        .where(F.col("same") >= F.lit(float(min_share)) * F.col("shared"))
    )
