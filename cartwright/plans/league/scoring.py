"""Scoring rules and match points."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.jobs import job
from cartwright.sources.feeds import MATCHES


@dataclass(frozen=True)
class ScoringRules:
    """Points per result. A match with a null score counts as a loss for both teams."""

    win: int = 3
    draw: int = 1
    loss: int = 0

    def points(self, scored_col: str, conceded_col: str) -> Column:
        scored = F.col(scored_col)
        conceded = F.col(conceded_col)
        return (
            F.when(scored > conceded, self.win)
            .when(scored == conceded, self.draw)
            .otherwise(self.loss)
        )


STANDARD_SCORING = ScoringRules()


def score_matches(
    matches: DataFrame, scoring: ScoringRules = STANDARD_SCORING
) -> DataFrame:
    """Add `home_points` and `away_points`."""
    return matches.withColumns(
        {
            "home_points": scoring.points("home_goals", "away_goals"),
            "away_points": scoring.points("away_goals", "home_goals"),
        }
    )


def explode_team_games(
    matches: DataFrame, scoring: ScoringRules = STANDARD_SCORING
) -> DataFrame:
    """Explode each match into one row per team, in a single pass over the matches."""

    def build_team_struct(side: str, opponent_side: str) -> Column:
        return F.struct(
            F.col(f"{side}_id").alias("team_id"),
            F.col(f"{opponent_side}_id").alias("opponent_id"),
            F.col(f"{side}_goals").alias("scored"),
            F.col(f"{opponent_side}_goals").alias("conceded"),
            scoring.points(f"{side}_goals", f"{opponent_side}_goals").alias("points"),
        )

    games = matches.select(
        "*",
        F.inline(
            F.array(
                build_team_struct("home", "away"), build_team_struct("away", "home")
            )
        ),
    )
    return games.drop("home_id", "away_id", "home_goals", "away_goals")


def load_contested_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned matches, keeping only those between two different teams."""
    return MATCHES.load(spark, data_dir).filter(F.col("home_id") != F.col("away_id"))


@job
def match_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' points for every match: three for a win and one for a draw."""
    return score_matches(MATCHES.load(spark, data_dir).drop("batch_no"))
