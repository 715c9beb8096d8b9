"""League standings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwright.functions.numbers import zero_if_null
from cartwright.jobs import job
from cartwright.operators.running import running_count, with_running_aggregates
from cartwright.plans.league.scoring import (
    STANDARD_SCORING,
    ScoringRules,
    explode_team_games,
)
from cartwright.sources.feeds import MATCHES, TEAMS, enforce_not_null
from cartwright.sources.lakehouse import GOLD, SILVER, Lakehouse
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import replace_table

STANDINGS_SCHEMA = "team_id bigint, team_name string, points bigint"


def compute_standings(
    teams: DataFrame,
    matches: DataFrame,
    include_idle: bool = True,
    scoring: ScoringRules = STANDARD_SCORING,
) -> DataFrame:
    """Sum each team's home and away points.

    Teams with no matches get 0 points if `include_idle` is true and are dropped otherwise.
    """
    totals = (
        explode_team_games(matches, scoring)
        .groupBy("team_id")
        .agg(F.sum("points").alias("points"))
    )
    return teams.join(totals, "team_id", "left" if include_idle else "inner").select(
        "team_id", "team_name", zero_if_null("points").alias("points")
    )


@job
def league_standings(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    include_idle: bool = True,
) -> DataFrame:
    """Write teams and matches to silver, publish the standings and return them by points descending."""
    lake = lake or Lakehouse.scratch(spark)
    teams = lake.save_managed(
        enforce_not_null(TEAMS.read(spark, data_dir)), SILVER, "teams"
    )
    cleaned_matches = MATCHES.clean(enforce_not_null(MATCHES.read(spark, data_dir)))
    matches = lake.save_external(cleaned_matches, SILVER, "matches")

    table_name = lake.table_name(GOLD, "league_standings")
    table_path = lake.path(GOLD, "league_standings")
    replace_table(
        spark, table_name, StructType.fromDDL(STANDINGS_SCHEMA), table_path, lake.fmt
    )
    compute_standings(teams, matches, include_idle).write.insertInto(
        table_name, overwrite=True
    )
    return spark.table(table_name).orderBy(F.desc("points"), "team_id")


@job
def league_full_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return position, results, goals and points for each team in the teams feed that has played."""
    scored = F.col("scored")
    conceded = F.col("conceded")
    team_stats = (
        explode_team_games(MATCHES.load(spark, data_dir))
        .groupBy("team_id")
        .agg(
            F.count("*").alias("played"),
            F.count_if(scored > conceded).alias("wins"),
            F.count_if(scored == conceded).alias("draws"),
            F.count_if(scored < conceded).alias("losses"),
            F.sum(scored).alias("goals_for"),
            F.sum(conceded).alias("goals_against"),
            F.sum("points").alias("points"),
        )
    )
    standings = materialize(
        TEAMS.read(spark, data_dir).join(team_stats, "team_id"), "league-table"
    )
    ranked = with_running_aggregates(
        standings, [], [-F.col("points"), "team_id"], position=running_count()
    )
    return ranked.select("team_id", "team_name", "position", *team_stats.columns[1:])
