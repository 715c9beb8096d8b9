"""Utilities to read feeds as streams and process them in resumable micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwright.sources.feeds import Feed
from cartwright.sources.lakehouse import STATE, Lakehouse
from cartwright.sources.scratch import materialize, release

MAX_BYTES_PER_BATCH = 256 * 2**30


def read_feed_stream(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the feed's files as a stream using its declared schema."""
    # A streaming source path cannot be a single file, but a glob can match a file or a folder.
    pattern = f"{data_dir}/{{{feed.name}.parquet}}"
    reader = spark.readStream.schema(feed.schema).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    return reader.parquet(pattern)


def process_available(
    stream: DataFrame,
    lake: Lakehouse,
    name: str,
    handler: Callable[[int, DataFrame], None],
) -> None:
    """Call `handler` with the batch ID and DataFrame of each pending micro-batch.

    On restart, Spark replays the uncommitted batch with the same ID and rows, so tables that commit
    by batch ID ingest every row exactly once. The stream's checkpoint and its tables must stay in
    sync: to start from scratch, use a new lakehouse.
    """

    def process_batch(df: DataFrame, batch_id: int) -> None:
        # Handlers read the batch several times and need accurate size statistics to plan joins.
        materialized_df = materialize(df, "batch")
        handler(batch_id, materialized_df)
        release(materialized_df)

    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", lake.path(STATE, f"{name}/progress"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
