"""Month-over-month abandonment trends for each product, starting from its launch.

Windows run over a product's monthly totals, so each partition has at most one row per month.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.functions.times import month_number, format_month
from cartwright.jobs import job
from cartwright.operators.cleaning import filter_not_null
from cartwright.operators.joins import join_dimension
from cartwright.operators.ranking import first_per_key
from cartwright.plans.shop.model import join_cart_entries
from cartwright.sources.feeds import CARTS, ENTRIES
from cartwright.sources.scratch import materialize

MIN_STREAK_MONTHS = 3


def count_entries_by_month(carts: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute `entry_count` by product and `month`, the month number of the cart's creation."""
    return (
        join_cart_entries(carts, entries.select("entry_id", "cart_id", "product_id"))
        .groupBy("product_id", month_number("created_ts").alias("month"))
        .agg(F.count("*").alias("entry_count"))
    )


def find_months_with_increase(monthly_counts: DataFrame) -> DataFrame:
    """Return the months with an `increase` in entries over the product's `previous_month`.

    `previous_month` is the last month with entries and need not be adjacent. It is null for a
    product's first month, which is compared against zero.
    """
    window = Window.partitionBy("product_id").orderBy("month")
    return monthly_counts.withColumns(
        {
            "previous_month": F.lag("month").over(window),
            "increase": F.col("entry_count")
            - F.lag("entry_count", default=0).over(window),
        }
    ).filter(F.col("increase") > 0)


def compute_monthly_increases(carts: DataFrame, entries: DataFrame) -> DataFrame:
    """Apply `find_months_with_increase` to monthly entry counts and sort by product and month."""
    return (
        find_months_with_increase(count_entries_by_month(carts, entries))
        .select(
            "product_id", format_month(F.col("month")).alias("month_year"), "increase"
        )
        .orderBy("product_id", "month_year")
    )


def summarize_launch_months(entries: DataFrame) -> DataFrame:
    """Count entries and carts in each product's first month, sorted by entry count descending."""
    monthly_counts = (
        filter_not_null(entries, "product_id")
        .groupBy("product_id", month_number("created_ts").alias("first_month"))
        .agg(
            F.count("*").alias("entry_count"),
            F.count_distinct("cart_id").alias("cart_count"),
        )
    )
    return (
        first_per_key(monthly_counts, ["product_id"], [F.asc("first_month")])
        .withColumn("first_month", format_month(F.col("first_month")))
        .orderBy(F.desc("entry_count"), "product_id")
    )


def _load_trend_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        CARTS.load(spark, data_dir, "created_ts"),
        ENTRIES.load(spark, data_dir, "cart_id", "product_id"),
    )


@job
def abandonment_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a product had more entries than in its previous observed month."""
    return compute_monthly_increases(*_load_trend_inputs(spark, data_dir))


@job
def abandonment_growth_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's streaks of three or more consecutive months of increasing entry counts."""
    monthly_counts = filter_not_null(
        count_entries_by_month(*_load_trend_inputs(spark, data_dir)), "product_id"
    )
    window = Window.partitionBy("product_id").orderBy("month")
    month = F.col("month")
    count = F.col("entry_count")
    continues_streak = (F.lag(month).over(window) == month - 1) & (
        F.lag(count).over(window) < count
    )
    return (
        monthly_counts.withColumn(
            "start", F.when(continues_streak, None).otherwise(month)
        )
        .withColumn("start", F.max("start").over(window))
        .groupBy("product_id", "start")
        .agg(
            format_month(F.min(month)).alias("start_month"),
            format_month(F.max(month)).alias("end_month"),
            F.count("*").cast("int").alias("month_count"),
            F.min(count).alias("start_count"),
            F.max(count).alias("end_count"),
        )
        .filter(F.col("month_count") >= MIN_STREAK_MONTHS)
        .drop("start")
    )


@job
def launch_month_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's abandoned entries and carts in the month it first appears."""
    return summarize_launch_months(
        ENTRIES.load(spark, data_dir, "created_ts", "cart_id", "product_id")
    )


@job
def launch_cohort_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into cohorts by launch month and report each cohort's monthly activity.

    Every product is active in its launch month, so the cohort size is the maximum active count.
    """
    entries = ENTRIES.load(spark, data_dir, "created_ts", "cart_id", "product_id")
    entries_with_month = filter_not_null(entries, "product_id").select(
        "entry_id", "product_id", "cart_id", month_number("created_ts").alias("month")
    )
    entries_with_month = materialize(entries_with_month, "dated-entries")
    monthly_counts = materialize(
        entries_with_month.groupBy("product_id", "month")
        .count()
        .withColumn("launch", F.min("month").over(Window.partitionBy("product_id"))),
        "product-months",
    )
    launch_months = monthly_counts.filter(F.col("month") == F.col("launch")).select(
        "product_id", "launch"
    )
    cart_counts = (
        join_dimension(
            entries_with_month, launch_months, "product_id", spread_by="entry_id"
        )
        .groupBy("launch", "month")
        .agg(F.count_distinct("cart_id").alias("cart_count"))
    )
    cohort_metrics = (
        monthly_counts.groupBy("launch", "month")
        .agg(F.count("*").alias("active_products"), F.sum("count").alias("entry_count"))
        .join(cart_counts, ["launch", "month"])
    )
    return cohort_metrics.select(
        format_month(F.col("launch")).alias("first_month"),
        (F.col("month") - F.col("launch")).alias("months_since"),
        F.max("active_products")
        .over(Window.partitionBy("launch"))
        .alias("cohort_size"),
        "active_products",
        "entry_count",
        "cart_count",
    )
