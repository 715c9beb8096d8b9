"""User-level abandonment reports: remarketing audiences and repeat abandonment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.functions.numbers import cents, zero_if_null
from cartwright.functions.times import seconds_interval, time_bucket
from cartwright.jobs import job
from cartwright.plans.shop.model import (
    GUEST_UID,
    join_cart_totals,
    load_cart_products,
    load_member_carts,
)
from cartwright.sources.feeds import CARTS, ENTRIES, USERS

REPEAT_WITHIN_SECONDS = 30 * 24 * 3600


@job
def remarketing_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-guest users with their abandonment totals and their latest cart's products."""
    entries = ENTRIES.load(spark, data_dir, "cart_id", "product_id", "entry_total")
    latest_cart = F.max(F.struct("created_ts", "cart_id"))
    user_totals = (
        join_cart_totals(CARTS.load(spark, data_dir, "created_ts", "user_id"), entries)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("cart_count"),
            cents(zero_if_null(F.sum("entry_total"))).alias("unbilled_value"),
            latest_cart["cart_id"].alias("last_cart_id"),
            latest_cart["created_ts"].alias("last_cart_ts"),
        )
    )
    registered_users = USERS.load(spark, data_dir, "uid").filter(
        F.col("uid") != GUEST_UID
    )
    audience = registered_users.join(user_totals, "user_id")
    products = entries.select(
        F.col("cart_id").alias("last_cart_id"), "product_id"
    ).distinct()
    return (
        audience.join(products, "last_cart_id")
        .groupBy(audience.columns)
        .agg(F.sort_array(F.collect_list("product_id")).alias("product_ids"))
    )


@job
def repeat_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, count the carts in which the same user abandoned it again within 30 days.

    Carts are pre-aggregated into 30-day buckets, within which all but the first are repeats. The
    window sorts only those buckets, so even a user with millions of carts needs only a few rows.
    """
    cart_products = load_cart_products(
        spark, data_dir, load_member_carts(spark, data_dir, "created_ts")
    )
    bucket = time_bucket(F.col("created_ts"), REPEAT_WITHIN_SECONDS).alias("slot")
    bucket_stats = cart_products.groupBy("user_id", "product_id", bucket).agg(
        F.count("*").alias("carts"),
        F.min("created_ts").alias("first"),
        F.max("created_ts").alias("last"),
    )
    window = Window.partitionBy("user_id", "product_id").orderBy("slot")
    first_is_repeat = F.col("first") - F.lag("last").over(window) <= seconds_interval(
        REPEAT_WITHIN_SECONDS
    )
    return (
        bucket_stats.withColumn(
            "repeats", F.col("carts") - F.when(first_is_repeat, 0).otherwise(1)
        )
        .groupBy("user_id", "product_id")
        .agg(F.sum("carts").alias("carts"), F.sum("repeats").alias("repeats"))
        .groupBy("product_id")
        .agg(
            F.sum("carts").alias("cart_count"),
            F.sum("repeats").alias("repeat_carts"),
            F.count_if(F.col("repeats") > 0).alias("repeat_users"),
        )
    )
