"""Streaming jobs that update the silver entries table and the daily report from raw entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.jobs import job
from cartwright.operators.cleaning import LOAD_TIMESTAMP_COLUMN, add_audit_column
from cartwright.operators.joins import semi_join
from cartwright.operators.skipping import cluster_by_keys, prune_by_key_ranges
from cartwright.plans.shop.live_report import Batch, IncrementalDailyReport
from cartwright.plans.shop.model import LINE_COLUMNS
from cartwright.plans.shop.silver import TYPED_ENTRY_COLUMNS
from cartwright.sources.feeds import CARTS, ENTRIES
from cartwright.sources.incremental import KeyedTable
from cartwright.sources.lakehouse import SILVER, Lakehouse
from cartwright.sources.scratch import materialize
from cartwright.streaming.runner import read_feed_stream, process_available


@job
def stream_silver_entries(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Upsert incoming entries with a load timestamp. Late-arriving stale versions are ignored."""
    lake = lake or Lakehouse.scratch(spark)
    schema = f"{ENTRIES.narrow_schema(*TYPED_ENTRY_COLUMNS)}, {LOAD_TIMESTAMP_COLUMN} timestamp"
    table = KeyedTable(spark, lake.path(SILVER, "live_entries"), schema, [ENTRIES.key])

    def upsert_batch(batch_id: int, df: DataFrame) -> None:
        table.merge_versions(batch_id, ENTRIES, add_audit_column(df))

    stream = ENTRIES.narrow(
        read_feed_stream(spark, data_dir, ENTRIES), *TYPED_ENTRY_COLUMNS
    )
    process_available(stream, lake, "live_entries", upsert_batch)
    return ENTRIES.typed(table.read(), *TYPED_ENTRY_COLUMNS)


@job
def stream_daily_report(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Incrementally update the daily report as entries and corrections arrive. Carts are static."""
    lake = lake or Lakehouse.scratch(spark)
    report = IncrementalDailyReport(lake, "live_daily_report")
    carts = CARTS.clean(CARTS.narrow(CARTS.read(spark, data_dir), "cart_id"))
    carts = materialize(cluster_by_keys(carts, [CARTS.key]), "carts")

    def process_batch(batch_id: int, df: DataFrame) -> None:
        cart_keys = df.select(F.col("p_order").alias(CARTS.key))
        matched_carts = semi_join(
            prune_by_key_ranges(carts, cart_keys, CARTS.key), cart_keys
        )
        report.apply([Batch(batch_id, matched_carts, df, label=batch_id)])

    stream = ENTRIES.narrow(read_feed_stream(spark, data_dir, ENTRIES), *LINE_COLUMNS)
    process_available(stream, lake, "live_daily_report", process_batch)
    return report.read().drop("last_batch")
