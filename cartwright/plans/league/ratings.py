"""Team ratings adjusted for strength of schedule."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.jobs import job
from cartwright.operators.joins import fits_broadcast, join_dimension
from cartwright.plans.league.scoring import load_contested_matches, explode_team_games
from cartwright.sources.scratch import materialize, release

OPPONENT_WEIGHT = 0.5
STEPS_PER_CHECK = 6


@job
def team_strength_ratings(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Rate each team as its points per match plus half the mean rating of its opponents.

    The equations are solved by fixed-point iteration, which at least halves the maximum error each
    step. The change over several steps therefore bounds the remaining error, and iteration stops
    once that error is within `tolerance` relative to the smallest rating.
    """
    schedule = materialize(
        explode_team_games(load_contested_matches(spark, data_dir))
        .groupBy("team_id", "opponent_id")
        .agg(F.count("*").alias("games"), F.sum("points").alias("points")),
        "schedule",
    )
    league_mean = schedule.agg(F.sum("points") / F.sum("games")).first()[0] or 0.0
    initial_schedule = schedule.withColumn(
        "opponent_rating", F.lit(league_mean / (1 - OPPONENT_WEIGHT))
    )
    ratings = materialize(_compute_ratings(initial_schedule), "ratings")
    steps = STEPS_PER_CHECK
    while steps > 0:
        previous_ratings = ratings
        ratings = materialize(_refine_ratings(schedule, ratings, steps), "ratings")
        steps = _estimate_remaining_steps(previous_ratings, ratings, steps, tolerance)
        release(previous_ratings)
    return ratings


def _refine_ratings(schedule: DataFrame, ratings: DataFrame, steps: int) -> DataFrame:
    """Run `steps` iterations. The row count stays constant, so one broadcast check is enough."""
    can_broadcast = fits_broadcast(ratings)
    for _ in range(steps):
        opponents = ratings.select("team_id", "rating").toDF(
            "opponent_id", "opponent_rating"
        )
        if can_broadcast:
            ratings = _compute_ratings(
                schedule.join(F.broadcast(opponents), "opponent_id")
            )
        else:
            ratings = _compute_ratings(
                join_dimension(schedule, opponents, "opponent_id", spread_by="team_id")
            )
    return ratings


def _compute_ratings(schedule: DataFrame) -> DataFrame:
    games_played = F.sum("games")
    points_per_match = F.sum("points") / games_played
    mean_opponent_rating = (
        F.sum(F.col("games") * F.col("opponent_rating")) / games_played
    )
    return schedule.groupBy("team_id").agg(
        games_played.alias("played"),
        points_per_match.alias("points_per_match"),
        (points_per_match + OPPONENT_WEIGHT * mean_opponent_rating).alias("rating"),
    )


def _estimate_remaining_steps(
    previous_ratings: DataFrame, ratings: DataFrame, steps: int, tolerance: float
) -> int:
    joined = ratings.join(
        previous_ratings.select("team_id", F.col("rating").alias("before")), "team_id"
    )
    delta = F.abs(F.col("rating") - F.col("before"))
    max_delta, min_rating = joined.agg(F.max(delta), F.min("rating")).first()
    if not max_delta:
        return 0
    contraction_factor = OPPONENT_WEIGHT**steps
    error_bound = max_delta * contraction_factor / (1 - contraction_factor)
    allowed_error = tolerance * min_rating / (1 + tolerance)
    return min(
        math.ceil(math.log(allowed_error / error_bound, OPPONENT_WEIGHT)),
        STEPS_PER_CHECK,
    )
