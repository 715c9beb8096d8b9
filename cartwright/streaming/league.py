"""Streaming job that updates the league standings as match results arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.jobs import job
from cartwright.plans.league.scoring import explode_team_games
from cartwright.sources.feeds import MATCHES, TEAMS
from cartwright.sources.incremental import SIGN, KeyedTable
from cartwright.sources.lakehouse import GOLD, STATE, Lakehouse
from cartwright.streaming.runner import read_feed_stream, process_available


@job
def stream_league_standings(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Incrementally update games played and points per team, counting each match once.

    If an earlier delivery of a match arrives late, the previously counted result is retracted.
    A batch updates only the teams that played in it. The current team list is joined at read time,
    so teams with no games are included and late-registered teams keep their earlier games.
    """
    lake = lake or Lakehouse.scratch(spark)
    name = "live_standings"
    matches = KeyedTable(
        spark, lake.path(STATE, f"{name}/matches"), MATCHES.schema, [MATCHES.key]
    )
    standings = KeyedTable(
        spark,
        lake.path(GOLD, name),
        "team_id bigint, played bigint, points bigint",
        ["team_id"],
    )
    aggregates = [F.sum(column).alias(column) for column in ("played", "points")]

    def process_batch(batch_id: int, df: DataFrame) -> None:
        games = explode_team_games(matches.merge_versions(batch_id, MATCHES, df))
        deltas = games.withColumns(
            {"played": F.col(SIGN), "points": F.col(SIGN) * F.col("points")}
        )
        standings.accumulate(batch_id, deltas, *aggregates)

    process_available(
        read_feed_stream(spark, data_dir, MATCHES), lake, name, process_batch
    )
    return (
        TEAMS.read(spark, data_dir).join(standings.read(), "team_id", "left").fillna(0)
    )
