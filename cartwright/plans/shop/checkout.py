"""Checkout funnel and payment-term breakdown for abandoned carts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.numbers import cents
from cartwright.functions.times import month_number, format_month
from cartwright.jobs import job
from cartwright.plans.shop.model import aggregate_entries
from cartwright.sources.feeds import CARTS, ENTRIES, PAYMENT_INFOS, PAYMENT_MODES

# Checkout steps in order, each mapped to the column that is non-null once the step is complete.
FUNNEL_STEPS = {
    "with_entries": "entry_count",
    "with_address": "address_id",
    "with_payment_mode": "payment_mode_id",
    "with_payment_info": "payment_info_id",
}


@job
def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the carts that completed each checkout step and all prior steps, per site and month."""
    carts = CARTS.load(
        spark,
        data_dir,
        "created_ts",
        "site_id",
        "address_id",
        "payment_mode_id",
        "payment_info_id",
    )
    step_counts, is_completed = [], F.lit(True)
    for step, column in FUNNEL_STEPS.items():
        is_completed &= F.isnotnull(column)
        step_counts.append(F.count_if(is_completed).alias(step))
    entry_counts = aggregate_entries(
        ENTRIES.load(spark, data_dir, "cart_id"), "cart_id"
    )
    return (
        carts.join(entry_counts, "cart_id", "left")
        .groupBy("site_id", month_number("created_ts").alias("month"))
        .agg(F.count("*").alias("cart_count"), *step_counts)
        .withColumn("month", format_month(F.col("month")))
    )


@job
def abandonment_by_payment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cart count and value by payment mode and number of installments, including nulls.

    Carts are pre-aggregated before each join to avoid skew from the many without payment details.
    """
    carts = CARTS.load(
        spark, data_dir, "cart_total", "payment_mode_id", "payment_info_id"
    )
    subtotals = carts.groupBy("payment_mode_id", "payment_info_id").agg(
        F.count("*").alias("cart_count"),
        F.count("cart_total").alias("priced_carts"),
        F.sum("cart_total").alias("total_value"),
        F.max("cart_total").alias("largest_value"),
    )
    agg_exprs = [
        F.sum(name).alias(name)
        for name in ("cart_count", "priced_carts", "total_value")
    ]
    agg_exprs.append(F.max("largest_value").alias("largest_value"))
    return (
        subtotals.join(PAYMENT_INFOS.load(spark, data_dir), "payment_info_id", "left")
        .groupBy("payment_mode_id", "installments")
        .agg(*agg_exprs)
        .join(
            PAYMENT_MODES.load(spark, data_dir, "payment_code"),
            "payment_mode_id",
            "left",
        )
        .groupBy("payment_code", "installments")
        .agg(*agg_exprs)
        .withColumns(
            {name: cents(F.col(name)) for name in ("total_value", "largest_value")}
        )
    )
