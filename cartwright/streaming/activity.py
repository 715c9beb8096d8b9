"""Streaming cart activity jobs: zero-priced entries, sessionization and first-hour entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.times import seconds_interval, seconds_between, time_bucket
from cartwright.jobs import job
from cartwright.operators.cleaning import filter_not_null
from cartwright.operators.joins import join_dimension
from cartwright.operators.sessions import with_session_start
from cartwright.plans.shop.model import is_zero_priced
from cartwright.sources.feeds import CARTS, ENTRIES, Feed
from cartwright.sources.incremental import SIGN, AppendTable, KeyedTable
from cartwright.sources.lakehouse import GOLD, STATE, Lakehouse
from cartwright.streaming.runner import read_feed_stream, process_available

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"
IDLE_SECONDS = 30 * 60
FIRST_HOUR_SECONDS = 3600
_BY_CART = ("cart_id", "entry_id")


def _read_version_stream(
    spark: SparkSession, data_dir: str, feed: Feed, *cols: str
) -> DataFrame:
    """Stream the key and `cols` of every valid record version, dropping rows with nulls in them."""
    return filter_not_null(
        feed.typed(feed.valid(read_feed_stream(spark, data_dir, feed)), *cols), *cols
    )


@job
def stream_zero_priced_windows(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Count distinct zero-priced entries per product in 24-hour windows sliding every 6 hours.

    Each version is windowed by its own event time. A membership table tracks which entries are new
    to a window, so the counts only need to be incremented.
    """
    lake = lake or Lakehouse.scratch(spark)
    name = "zero_priced_windows"
    versions = _read_version_stream(
        spark, data_dir, ENTRIES, "modified_ts", "product_id", "entry_total_unrounded"
    )
    events = versions.filter(is_zero_priced()).select(
        F.window("modified_ts", WINDOW_LENGTH, WINDOW_SLIDE)["start"].alias(
            "window_start"
        ),
        "product_id",
        "entry_id",
        F.col("modified_ts").alias("last_seen"),
    )
    window_key = ["window_start", "product_id"]
    members = KeyedTable(
        spark,
        lake.path(STATE, f"{name}/members"),
        events.schema,
        [*window_key, "entry_id"],
    )
    counts = KeyedTable(
        spark,
        lake.path(GOLD, name),
        "window_start timestamp_ntz, product_id bigint, "
        "entry_count bigint, last_seen timestamp_ntz",
        window_key,
    )
    last_seen = F.max("last_seen").alias("last_seen")

    def process_batch(batch_id: int, df: DataFrame) -> None:
        changes = members.accumulate(batch_id, df, last_seen).withColumnRenamed(
            SIGN, "entry_count"
        )
        counts.accumulate(
            batch_id, changes, F.sum("entry_count").alias("entry_count"), last_seen
        )

    process_available(events, lake, name, process_batch)
    return counts.read()


@job
def stream_cart_idle_sessions(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Sessionize each cart's actions, ending a session after more than 30 minutes of inactivity.

    Sessions are recomputed for carts with new actions, since a late action can merge two sessions.
    """
    lake = lake or Lakehouse.scratch(spark)
    name = "cart_sessions"
    stream = _read_version_stream(spark, data_dir, ENTRIES, "cart_id", "modified_ts")
    actions = AppendTable(
        spark, lake.path(STATE, f"{name}/actions"), stream.schema, _BY_CART
    )
    sessions = KeyedTable(
        spark,
        lake.path(GOLD, name),
        "cart_id bigint, started_at timestamp_ntz, last_action_at timestamp_ntz, "
        "action_count bigint, entry_count bigint",
        ["cart_id", "started_at"],
    )

    def process_batch(batch_id: int, df: DataFrame) -> None:
        new_actions = actions.add_unseen(batch_id, df)
        cart_ids = new_actions.select("cart_id").distinct()
        action = F.struct("entry_id", "modified_ts")
        history = join_dimension(
            actions.near(new_actions, before=batch_id),
            cart_ids,
            "cart_id",
            action,
            how="inner",
        )
        recomputed = _aggregate_sessions(history.unionByName(new_actions))
        sessions.merge(
            batch_id, cart_ids, lambda _stored, _incoming: recomputed, on=["cart_id"]
        )

    process_available(stream, lake, name, process_batch)
    return sessions.read()


def _aggregate_sessions(actions: DataFrame) -> DataFrame:
    return (
        with_session_start(actions, "cart_id", "modified_ts", IDLE_SECONDS)
        .groupBy("cart_id", "started_at")
        .agg(
            F.max("modified_ts").alias("last_action_at"),
            F.count("*").alias("action_count"),
            F.count_distinct("entry_id").alias("entry_count"),
        )
    )


@job
def stream_cart_entry_match(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Join the cart and entry streams to find entries created within an hour after their cart.

    Each side stores its creation times in a state table. A match is appended in the batch where
    its second side arrives, so either side may arrive first and each match is written only once.
    """
    lake = lake or Lakehouse.scratch(spark)
    name = "first_hour_entries"
    cart_stream = _read_version_stream(spark, data_dir, CARTS, "created_ts")
    cart_stream = cart_stream.withColumnRenamed("created_ts", "cart_created_ts")
    entry_stream = _read_version_stream(
        spark, data_dir, ENTRIES, "cart_id", "created_ts"
    )
    entry_stream = entry_stream.withColumnRenamed("created_ts", "entry_created_ts")
    carts = AppendTable(spark, lake.path(STATE, f"{name}/carts"), cart_stream.schema)
    entries = AppendTable(
        spark, lake.path(STATE, f"{name}/entries"), entry_stream.schema, _BY_CART
    )
    matches = AppendTable(
        spark,
        lake.path(GOLD, name),
        "cart_id bigint, entry_id bigint, cart_created_ts timestamp_ntz, "
        "entry_created_ts timestamp_ntz, delay_seconds bigint",
    )

    def process_batch(batch_id: int, df: DataFrame) -> None:
        new_carts = carts.add_unseen(batch_id, df.filter(F.isnull("entry_id")))
        new_entries = entries.add_unseen(batch_id, df.filter(F.isnotnull("entry_id")))
        new_matches = _join_first_hour_entries(
            carts.near(new_entries), new_entries
        ).unionByName(
            _join_first_hour_entries(
                new_carts, entries.near(new_carts, before=batch_id)
            )
        )
        matches.append(batch_id, new_matches)

    combined_stream = cart_stream.unionByName(entry_stream, allowMissingColumns=True)
    process_available(combined_stream, lake, name, process_batch)
    return matches.read()


def _join_first_hour_entries(carts: DataFrame, entries: DataFrame) -> DataFrame:
    """Run the range join as an equi-join: a cart's first hour spans its hour bucket and the next."""
    cart_ts = F.col("cart_created_ts")
    entry_ts = F.col("entry_created_ts")
    hour_bucket = time_bucket(cart_ts, FIRST_HOUR_SECONDS)
    return (
        join_dimension(
            entries.withColumn("hour", time_bucket(entry_ts, FIRST_HOUR_SECONDS)),
            carts.withColumn("hour", F.explode(F.array(hour_bucket, hour_bucket + 1))),
            ["cart_id", "hour"],
            spread_by="entry_id",
            how="inner",
        )
        .filter(
            entry_ts.between(cart_ts, cart_ts + seconds_interval(FIRST_HOUR_SECONDS))
        )
        .withColumn("delay_seconds", seconds_between(cart_ts, entry_ts))
    )
