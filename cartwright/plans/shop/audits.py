"""Data-quality checks that surface problems in the shop feeds and rows excluded from the reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.concurrency import run_concurrently
from cartwright.functions.numbers import cents, zero_if_null
from cartwright.jobs import job
from cartwright.operators.cleaning import mark_survivors, filter_not_null
from cartwright.operators.joins import join_dimension
from cartwright.operators.profiling import profile_columns
from cartwright.plans.shop.model import aggregate_entries
from cartwright.sources.feeds import (
    ADDRESSES,
    CARTS,
    ENTRIES,
    PAYMENT_INFOS,
    PAYMENT_MODES,
    REGIONS,
    SITES,
    USERS,
    Feed,
    with_origin_salt,
)
from cartwright.sources.lakehouse import QUARANTINE, SILVER, Lakehouse
from cartwright.sources.scratch import materialize

# Each child feed, with a mapping from its foreign keys to the parent feeds they reference.
FOREIGN_KEYS = (
    (ENTRIES, {"cart_id": CARTS}),
    (
        CARTS,
        {
            "user_id": USERS,
            "site_id": SITES,
            "address_id": ADDRESSES,
            "payment_mode_id": PAYMENT_MODES,
            "payment_info_id": PAYMENT_INFOS,
        },
    ),
    (ADDRESSES, {"region_id": REGIONS}),
)


@job
def quarantine_cart_entries(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Split the raw entries into accepted and quarantine tables, and return the quarantined rows.

    `reason` is the first match among `null_key`, `null_time`, `repeat` (a superseded version or a
    duplicate) and `no_cart`. Every input row is written to exactly one of the two tables.
    """
    lake = lake or Lakehouse.scratch(spark)
    raw = ENTRIES.read(spark, data_dir)
    null_reason = F.when(F.isnull(ENTRIES.key), "null_key")
    for timestamp_col in ENTRIES.times:
        null_reason = null_reason.when(F.isnull(timestamp_col), "null_time")

    valid = filter_not_null(with_origin_salt(raw), ENTRIES.key, *ENTRIES.times)
    carts = CARTS.load(spark, data_dir, "cart_id").select(
        F.col("cart_id").alias("p_order"), F.lit(True).alias("has_cart")
    )
    flagged = mark_survivors(valid, ENTRIES.key, ENTRIES.raw_order(raw), salt="origin")
    reason = F.when(~F.col("is_survivor"), "repeat").when(
        F.isnull("has_cart"), "no_cart"
    )
    classified = materialize(
        join_dimension(
            flagged,
            carts,
            "p_order",
            spread_by=F.hash(ENTRIES.key, "origin"),
            key_usage=valid,
        )
        .select(*raw.columns, reason.alias("reason"))
        .unionByName(filter_not_null(raw.withColumn("reason", null_reason), "reason")),
        "classified-entries",
    )
    outputs = (
        (filter_not_null(classified, "reason"), QUARANTINE, ENTRIES.name),
        (
            classified.filter(F.isnull("reason")).drop("reason"),
            SILVER,
            f"accepted_{ENTRIES.name}",
        ),
    )
    quarantined, _ = run_concurrently(
        spark, lambda output: lake.save_external(*output), outputs
    )
    return quarantined.select(
        *ENTRIES.plain_columns("cart_id", "modified_ts"), "batch_no", "reason"
    )


@job
def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the large feeds, distinguishing exact duplicates, versions and conflicts.

    A conflict is two different rows with the same key and modification time. The batch number is
    ignored when comparing rows.
    """
    feeds = (CARTS, ENTRIES, ADDRESSES)
    audits = (_find_duplicate_keys(feed, feed.read(spark, data_dir)) for feed in feeds)
    return reduce(DataFrame.unionByName, audits)


def _find_duplicate_keys(feed: Feed, raw: DataFrame) -> DataFrame:
    parsed = filter_not_null(feed.parse(raw), feed.key).drop("batch_no")
    version_count = F.count_distinct("modifiedts")
    return (
        parsed.groupBy(parsed.columns)
        .count()
        .groupBy(F.lit(feed.name).alias("table_name"), feed.key)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            version_count.alias("version_count"),
            (F.count("modifiedts") > version_count).alias("has_conflict"),
        )
        .filter(F.col("row_count") > 1)
    )


@job
def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, updated, resent and stale keys in each batch of carts and entries.

    Each key's latest version in a batch is compared with its latest across all earlier batches.
    A high stale count means that the source sends its extracts out of order.
    """
    audits = (
        _summarize_keys_by_batch(feed, feed.read(spark, data_dir))
        for feed in (CARTS, ENTRIES)
    )
    return reduce(DataFrame.unionByName, audits)


def _summarize_keys_by_batch(feed: Feed, raw: DataFrame) -> DataFrame:
    key_window = Window.partitionBy(feed.key).orderBy("batch_no")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    batch_max_ts = F.col("newest")
    prior_max_ts = F.col("known")
    return (
        feed.valid(raw)
        .groupBy(feed.key, "batch_no")
        .agg(F.count("*").alias("rows"), F.max("modifiedts").alias("newest"))
        .withColumn("known", F.max(batch_max_ts).over(preceding_window))
        .groupBy(F.lit(feed.name).alias("table_name"), "batch_no")
        .agg(
            F.sum("rows").alias("valid_rows"),
            F.count_if(F.isnull(prior_max_ts)).alias("new_keys"),
            F.count_if(batch_max_ts > prior_max_ts).alias("updated_keys"),
            F.count_if(batch_max_ts == prior_max_ts).alias("resent_keys"),
            F.count_if(batch_max_ts < prior_max_ts).alias("stale_keys"),
        )
    )


@job
def broken_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and dangling references for each foreign key between the cleaned feeds.

    All child and parent keys are unioned and aggregated together, which avoids skewed joins.
    """
    key_occurrences = []
    for child, parents in FOREIGN_KEYS:
        fk_labels = {key: F.lit(f"{child.name}.{child.plain[key]}") for key in parents}
        keys_by_label = F.map_from_arrays(
            F.array(*fk_labels.values()), F.array(*fk_labels)
        )
        child_keys = child.load(spark, data_dir, *parents)
        key_occurrences.append(child_keys.select(F.explode(keys_by_label), F.lit(1)))
        for key, parent in parents.items():
            # The extra null key affects no counts, but guarantees an output row for empty feeds.
            parent_keys = parent.load_any(spark, data_dir, key).union(
                spark.sql("SELECT NULL")
            )
            key_occurrences.append(parent_keys.select(fk_labels[key], key, F.lit(0)))
    key_stats = (
        reduce(DataFrame.union, key_occurrences)
        .toDF("link", "key", "is_child")
        .groupBy("link", "key")
        .agg(
            F.sum("is_child").alias("rows"),
            (F.min("is_child") == 0).alias("has_parent"),
        )
    )
    is_dangling = F.isnotnull("key") & ~F.col("has_parent")
    return key_stats.groupBy("link").agg(
        F.sum("rows").alias("child_rows"),
        zero_if_null(F.sum(F.when(F.isnull("key"), F.col("rows")))).alias("null_rows"),
        zero_if_null(F.sum(F.when(is_dangling, F.col("rows")))).alias("dangling_rows"),
        F.count_if(is_dangling).alias("dangling_keys"),
    )


@job
def cart_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each cart and entry column: null count, distinct count and frequency of the mode."""
    profiles = (
        profile_columns(feed.parse(feed.read(spark, data_dir))).select(
            F.lit(feed.name).alias("table_name"), "*"
        )
        for feed in (CARTS, ENTRIES)
    )
    return reduce(DataFrame.unionByName, profiles)


@job
def cart_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each cart's total (used in exports) with the sum of its entries (used in reports)."""
    entry_sums = aggregate_entries(
        ENTRIES.load(spark, data_dir, "cart_id", "entry_total"), "cart_id"
    )
    cart_total = cents(F.col("cart_total"))
    entries_total = cents(F.col("entry_total"))
    difference = cents(cart_total - entries_total)
    status = (
        F.when(F.isnull("entry_count"), "no_entries")
        .when(F.isnull(difference), "unknown")
        .when(difference == 0, "equal")
        .when(difference < 0, "below")
        .otherwise("above")
    )
    return (
        CARTS.load(spark, data_dir, "cart_total")
        .join(entry_sums, "cart_id", "left")
        .select(
            "cart_id",
            cart_total.alias("cart_total"),
            entries_total.alias("entries_total"),
            difference.alias("difference"),
            status.alias("status"),
        )
    )
