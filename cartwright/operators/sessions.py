"""Sessionize events per key based on inactivity gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.times import seconds_interval, time_bucket
from cartwright.operators.joins import join_dimension


def with_session_start(
    events: DataFrame, key: str, time_col: str, gap_seconds: int
) -> DataFrame:
    """Add the session start time as `started_at`. Only a gap above `gap_seconds` ends a session.

    Events are pre-aggregated into time buckets of `gap_seconds`, within which all events share a
    session. The window therefore sees at most one row per bucket, however many events a key has.
    """
    bucketed = events.withColumn("_slot", time_bucket(F.col(time_col), gap_seconds))
    window = Window.partitionBy(key).orderBy("_slot")
    gap = F.col("_first") - F.lag("_last").over(window)
    is_new_session = F.coalesce(gap > seconds_interval(gap_seconds), F.lit(True))
    session_starts = (
        bucketed.groupBy(key, "_slot")
        .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
        .withColumn("_start", F.when(is_new_session, F.col("_first")))
        .select(key, "_slot", F.max("_start").over(window).alias("started_at"))
    )
    return join_dimension(
        bucketed, session_starts, [key, "_slot"], spread_by=F.struct(events.columns)
    ).drop("_slot")
