"""Daily and monthly reports of abandoned carts, items and unbilled value."""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.functions.numbers import cents, zero_if_null
from cartwright.functions.text import money_text
from cartwright.functions.times import month_number, format_month
from cartwright.jobs import job
from cartwright.operators.cleaning import filter_not_null
from cartwright.plans.shop.model import (
    LINE_COLUMNS,
    join_cart_products,
    join_cart_totals,
)
from cartwright.sources.feeds import CARTS, ENTRIES
from cartwright.sources.lakehouse import GOLD, Lakehouse
from cartwright.sources.scratch import materialize

TRAILING_CART_DAYS = 7
TRAILING_USER_DAYS = 28


def _build_aggregations() -> list[Column]:
    return [
        F.count("*").alias("abandoned_carts"),
        F.sum("quantity").alias("items_abandoned"),
        cents(F.sum("entry_total")).alias("unbilled_value"),
    ]


def with_formatted_unbilled_value(report: DataFrame) -> DataFrame:
    """Add `unbilled_text`, the unbilled value formatted for display."""
    return report.withColumn("unbilled_text", money_text(F.col("unbilled_value")))


def totals_by_day(carts: DataFrame, entries: DataFrame) -> DataFrame:
    """Aggregate the report metrics by cart creation date. Carts without entries are excluded."""
    date = F.to_date("created_ts").alias("date")
    return join_cart_totals(carts, entries).groupBy(date).agg(*_build_aggregations())


def aggregate_by_month_and_product(
    carts: DataFrame,
    entries: DataFrame,
    grain: Literal["month_of_year", "year_month"] = "month_of_year",
) -> DataFrame:
    """Aggregate the report metrics by cart creation month and product.

    `month` is 1 to 12 across all years, or yyyy-MM for the `year_month` grain. Result rows that
    contain a null are dropped.
    """
    month = {"month_of_year": F.month, "year_month": month_number}[grain]("created_ts")
    cart_products = join_cart_products(carts, entries)
    totals = cart_products.groupBy(month.alias("month"), "product_id").agg(
        *_build_aggregations()
    )
    if grain == "year_month":
        totals = totals.withColumn("month", format_month(F.col("month")))
    return totals.dropna()


def _load_report_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        CARTS.load(spark, data_dir, "created_ts"),
        ENTRIES.load(spark, data_dir, *LINE_COLUMNS),
    )


@job
def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report abandoned carts, items and unbilled value for each day."""
    return with_formatted_unbilled_value(
        totals_by_day(*_load_report_inputs(spark, data_dir))
    )


@job
def monthly_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report abandoned carts, items and unbilled value by product and month, combining all years."""
    return with_formatted_unbilled_value(
        aggregate_by_month_and_product(*_load_report_inputs(spark, data_dir))
    )


@job
def year_month_product_report(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the year-month product report to the gold layer, partitioned by month for pruning."""
    lake = lake or Lakehouse.scratch(spark)
    report = aggregate_by_month_and_product(
        *_load_report_inputs(spark, data_dir), grain="year_month"
    )
    return lake.publish(
        report, GOLD, "year_month_product_report", partition_by=["month"]
    )


@job
def rolling_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily carts, rolling 7-day carts and value, and rolling 28-day distinct users.

    The output has no date gaps. A user's visit counts for 28 days or until their next visit, so
    each user is counted at most once per day. This turns the rolling distinct count into a sum,
    and only daily aggregates are exploded across dates.
    """
    carts = join_cart_totals(
        CARTS.load(spark, data_dir, "created_ts", "user_id"),
        ENTRIES.load(spark, data_dir, "cart_id", "entry_total"),
    )
    visits = materialize(
        carts.groupBy(F.to_date("created_ts").alias("day"), "user_id").agg(
            F.count("*").alias("carts"), F.sum("entry_total").alias("value")
        ),
        "daily-visits",
    )
    daily_totals = visits.groupBy("day").agg(
        F.sum("carts").alias("carts"), F.sum("value").alias("value")
    )
    next_visit = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    user_counts = (
        filter_not_null(visits, "user_id")
        .withColumn(
            "span", F.least(F.datediff(next_visit, "day"), F.lit(TRAILING_USER_DAYS))
        )
        .groupBy("day", "span")
        .agg(F.count("*").alias("users"))
    )
    exploded_totals = (
        daily_totals.withColumn("span", F.lit(TRAILING_CART_DAYS))
        .unionByName(user_counts, allowMissingColumns=True)
        .withColumn(
            "date", F.explode(F.sequence("day", F.date_add("day", F.col("span") - 1)))
        )
    )
    date_spine = daily_totals.agg(F.sequence(F.min("day"), F.max("day")).alias("dates"))
    is_same_day = F.col("day") == F.col("date")
    return (
        date_spine.select(F.explode("dates").alias("date"))
        .join(exploded_totals, "date", "left")
        .groupBy("date")
        .agg(
            zero_if_null(F.sum(F.when(is_same_day, F.col("carts")))).alias(
                "abandoned_carts"
            ),
            zero_if_null(F.sum("carts")).alias("carts_7d"),
            cents(zero_if_null(F.sum("value"))).alias("value_7d"),
            zero_if_null(F.sum("users")).alias("users_28d"),
        )
    )
