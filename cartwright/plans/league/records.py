"""Head-to-head records and points progression for each team."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from cartwright.functions.numbers import zero_if_null
from cartwright.jobs import job
from cartwright.operators.running import (
    BlockCarry,
    OrderedBlocks,
    fold_preceding_blocks,
)
from cartwright.plans.league.scoring import (
    STANDARD_SCORING,
    load_contested_matches,
    explode_team_games,
)
from cartwright.sources.scratch import materialize

FORM_LENGTH = 5


@job
def league_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record of each pair of opponents, home and away combined."""
    return (
        explode_team_games(load_contested_matches(spark, data_dir))
        .filter(F.col("team_id") < F.col("opponent_id"))
        .groupBy(F.col("team_id").alias("team1"), F.col("opponent_id").alias("team2"))
        .agg(
            F.count("*").alias("played"),
            F.count_if(F.col("scored") == F.col("conceded")).alias("draws"),
            F.sum("points").alias("team1_points"),
            F.sum(STANDARD_SCORING.points("conceded", "scored")).alias("team2_points"),
            F.sum("scored").alias("team1_goals"),
            F.sum("conceded").alias("team2_goals"),
            F.max("match_id").alias("last_match_id"),
        )
    )


@job
def team_points_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's cumulative points, last five results and unbeaten run after each match."""
    scored = F.col("scored")
    conceded = F.col("conceded")
    result = F.when(scored > conceded, "W").when(scored == conceded, "D").otherwise("L")
    games = explode_team_games(load_contested_matches(spark, data_dir)).select(
        "team_id", "match_id", "points", result.alias("result")
    )
    game_blocks = OrderedBlocks.cut(
        materialize(games, "games"), ["team_id"], ["match_id"]
    )
    is_loss = F.col("result") == "L"
    blocks_with_totals = (
        game_blocks.with_columns(
            block_games=F.row_number().over(game_blocks.window),
            block_points=F.sum("points").over(game_blocks.so_far),
            block_form=F.concat(
                _preceding_form(F.col("result"), game_blocks.window), "result"
            ),
        )
        .with_columns(
            block_loss=F.max(F.when(is_loss, F.col("block_games"))).over(
                game_blocks.so_far
            )
        )
        .with_carried(
            earlier_games=BlockCarry(F.count("*"), fold_preceding_blocks(F.sum)),
            earlier_points=BlockCarry(F.sum("points"), fold_preceding_blocks(F.sum)),
            earlier_form=BlockCarry(
                F.max_by("block_form", "match_id"), _preceding_form
            ),
            earlier_loss=BlockCarry(
                F.max("block_loss"),
                fold_preceding_blocks(lambda pos: F.max(_game_number(pos))),
            ),
        )
    )
    last_loss = F.coalesce(_game_number(F.col("block_loss")), "earlier_loss", F.lit(0))
    return blocks_with_totals.rows().select(
        "team_id",
        "match_id",
        "points",
        (zero_if_null("earlier_points") + F.col("block_points")).alias(
            "running_points"
        ),
        F.right(
            F.concat_ws("", "earlier_form", "block_form"), F.lit(FORM_LENGTH)
        ).alias("form"),
        (_game_number(F.col("block_games")) - last_loss).alias("unbeaten_run"),
    )


def _game_number(position_in_block: Column) -> Column:
    return zero_if_null("earlier_games") + position_in_block


def _preceding_form(results: Column, window: WindowSpec) -> Column:
    """Concatenate the results of the previous `FORM_LENGTH - 1` rows, oldest first."""
    lagged_results = (
        F.lag(results, offset).over(window) for offset in range(FORM_LENGTH - 1, 0, -1)
    )
    return F.concat_ws("", *lagged_results)
