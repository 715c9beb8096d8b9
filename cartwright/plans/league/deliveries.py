"""Ingest match batches and run data quality checks before they reach the standings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.jobs import job
from cartwright.operators.joins import join_dimension
from cartwright.sources.feeds import (
    MATCHES,
    TEAMS,
    list_batch_numbers,
    with_origin_salt,
)
from cartwright.sources.lakehouse import SILVER, Lakehouse
from cartwright.sources.tables import insert_new_keys


@job
def insert_new_matches(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Load the batches into a silver table in order, inserting only new match ids."""
    lake = lake or Lakehouse.scratch(spark)
    raw_matches = MATCHES.read(spark, data_dir)
    table = lake.register(SILVER, "delivered_matches", raw_matches.schema)
    for batch_no in list_batch_numbers(raw_matches):
        insert_new_keys(
            raw_matches.filter(F.col("batch_no") == batch_no), table, MATCHES.key
        )
    return spark.table(table)


@job
def match_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match and failed data quality check.

    Checks for conflicting rows, self-matches, unknown teams and negative goals.
    """
    raw_matches = MATCHES.read(spark, data_dir)
    teams = TEAMS.read(spark, data_dir)
    matches = with_origin_salt(raw_matches)
    salt = F.hash("match_id", "origin")
    for side in ("home", "away"):
        known_teams = teams.select("team_id", F.lit(True)).toDF(
            f"{side}_id", f"{side}_listed"
        )
        matches = join_dimension(
            matches, known_teams, f"{side}_id", spread_by=salt, key_usage=raw_matches
        )
    result = F.struct("home_id", "away_id", "home_goals", "away_goals")
    fault_conditions = {
        "conflict": F.min(result) != F.max(result),
        "self_match": F.bool_or(F.col("home_id") == F.col("away_id")),
        "unknown_team": F.bool_or(F.isnull("home_listed") | F.isnull("away_listed")),
        "negative_goals": F.min(F.least("home_goals", "away_goals")) < 0,
    }
    detected_faults = F.array_compact(
        F.array(
            *(F.when(condition, fault) for fault, condition in fault_conditions.items())
        )
    )
    return (
        matches.groupBy("match_id")
        .agg(
            detected_faults.alias("faults"),
            F.count("*").alias("row_count"),
            F.min("batch_no").alias("first_batch"),
        )
        .select(
            "match_id", F.explode("faults").alias("fault"), "row_count", "first_batch"
        )
    )
