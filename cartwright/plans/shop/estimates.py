"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.times import month_number, format_month
from cartwright.jobs import job
from cartwright.operators.cleaning import filter_not_null
from cartwright.sources.feeds import CARTS, ENTRIES
from cartwright.sources.lakehouse import GOLD, Lakehouse

# 2**14 entries or registers give a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


@job
def approx_product_cart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct carts per product and month from the raw entry feed in a single shuffle.

    A theta sketch retains the smallest hashes, so it is exact for all but the largest groups
    and is unaffected by duplicates or row order.
    """
    entries = ENTRIES.load_versions(
        spark, data_dir, "created_ts", "cart_id", "product_id"
    )
    cart_estimate = F.theta_sketch_estimate(F.theta_sketch_agg("cart_id", SKETCH_BITS))
    return (
        filter_not_null(entries, "cart_id", "product_id")
        .groupBy("product_id", month_number("created_ts").alias("month"))
        .agg(F.count("*").alias("row_count"), cart_estimate.alias("cart_estimate"))
        .withColumn("month", format_month(F.col("month")))
    )


def daily_shopper_sketches(carts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of user IDs (`shoppers`) per site and `day`."""
    return (
        filter_not_null(carts, "site_id", "user_id")
        .groupBy("site_id", F.to_date("created_ts").alias("day"))
        .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("shoppers"))
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate each site's distinct shoppers by month, year and `all`."""
    day = F.col("day").cast("string")
    periods = F.array(
        F.substring_index(day, "-", 2), F.substring_index(day, "-", 1), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("site_id", "period")
        .agg(
            F.count("*").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("shoppers")).alias("user_estimate"),
        )
    )


@job
def approx_shopper_reach(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish daily sketches per site and use them to estimate distinct shoppers per period."""
    lake = lake or Lakehouse.scratch(spark)
    carts = CARTS.load_versions(spark, data_dir, "created_ts", "site_id", "user_id")
    sketches = lake.publish(
        daily_shopper_sketches(carts), GOLD, "daily_shopper_sketches"
    )
    return estimate_reach_by_period(sketches)


@job
def approx_cart_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of cart value per site and month."""
    carts = CARTS.load(spark, data_dir, "created_ts", "cart_total_unrounded", "site_id")
    cart_total = F.col("cart_total_unrounded")
    quantiles = F.percentile_approx(
        cart_total, list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        carts.filter(cart_total > 0)
        .groupBy("site_id", month_number("created_ts").alias("month"))
        .agg(
            F.count("*").alias("cart_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
        .withColumn("month", format_month(F.col("month")))
    )
