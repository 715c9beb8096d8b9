"""Incremental jobs that apply batches of new, late-arriving and corrected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.numbers import cents, zero_if_null
from cartwright.jobs import job
from cartwright.operators.cleaning import dedup_order
from cartwright.operators.ranking import first_per_key
from cartwright.operators.running import (
    BlockCarry,
    OrderedBlocks,
    fold_preceding_blocks,
)
from cartwright.plans.shop.live_report import Batch, IncrementalDailyReport
from cartwright.sources.deliveries import plan_pending_batches
from cartwright.sources.feeds import CARTS, ENTRIES
from cartwright.sources.incremental import KeyedTable
from cartwright.sources.lakehouse import SILVER, STATE, Lakehouse
from cartwright.sources.scratch import materialize

_TRACKED_COLUMNS = ("modified_ts", "cart_total", "address_id", "payment_mode_id")


@job
def upsert_carts(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Upsert each pending batch into the cart table, ignoring stale versions.

    `first_batch` is the batch that inserted a cart and `last_batch` supplied its current version.
    A batch that has gained rows since it was merged is reprocessed.
    """
    lake = lake or Lakehouse.scratch(spark)
    raw_carts = CARTS.read(spark, data_dir)
    schema = f"{CARTS.schema}, first_batch int"
    table = KeyedTable(spark, lake.path(SILVER, "merged_carts"), schema, [CARTS.key])
    plan_path = lake.path(STATE, "merged_carts/intakes")
    for batch in plan_pending_batches(plan_path, [raw_carts], table.last_commit()):
        updates = batch.rows_of(raw_carts).withColumn("first_batch", F.col("batch_no"))
        table.merge_versions(batch.commit, CARTS, updates, insert_only=["first_batch"])
    last_batch = F.col("batch_no").alias("last_batch")
    carts = table.read().select(
        *CARTS.plain_columns(*_TRACKED_COLUMNS), "first_batch", last_batch
    )
    return carts.withColumn("cart_total", cents(F.col("cart_total")))


@job
def cart_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 cart history with a version number and validity interval per row."""
    valid = CARTS.valid(CARTS.narrow(CARTS.read(spark, data_dir), *_TRACKED_COLUMNS))
    deduped = first_per_key(
        valid, [CARTS.key, "modifiedts"], dedup_order(valid, CARTS.key)
    )
    versions = materialize(CARTS.typed(deduped, *_TRACKED_COLUMNS), "cart-versions")
    history = OrderedBlocks.cut(versions, ["cart_id"], ["modified_ts"])
    return (
        history.with_carried(
            earlier_versions=BlockCarry(F.count("*"), fold_preceding_blocks(F.sum)),
            next_block=BlockCarry(
                F.min("modified_ts"), lambda ts, window: F.lead(ts).over(window)
            ),
        )
        .with_columns(
            version_no=zero_if_null("earlier_versions")
            + F.row_number().over(history.window),
            next_version=F.lead("modified_ts").over(history.window),
        )
        .rows()
        .select(
            "cart_id",
            F.col("version_no").cast("int"),
            F.col("modified_ts").alias("valid_from"),
            F.coalesce("next_version", "next_block").alias("valid_to"),
            cents(F.col("cart_total")).alias("cart_total"),
            "address_id",
            "payment_mode_id",
        )
    )


@job
def daily_report_refresh(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Refresh the daily report incrementally, one batch at a time, restating past days.

    A batch that has gained rows since it was ingested is reprocessed.
    """
    lake = lake or Lakehouse.scratch(spark)
    name = "refreshed_daily_report"
    report = IncrementalDailyReport(lake, name)
    feeds = CARTS.read(spark, data_dir), ENTRIES.read(spark, data_dir)
    pending = plan_pending_batches(
        lake.path(STATE, f"{name}/intakes"), feeds, report.days.last_commit()
    )
    report.apply(
        [Batch(b.commit, *map(b.rows_of, feeds), label=b.batch_no) for b in pending]
    )
    return report.read()
