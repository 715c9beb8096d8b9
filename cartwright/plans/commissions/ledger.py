"""Per-seller payment ledgers with running totals and monthly statements."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.functions.numbers import cents, zero_if_null
from cartwright.functions.times import month_number, format_month
from cartwright.jobs import job
from cartwright.operators.running import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from cartwright.sources.feeds import PAYMENTS


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all payments, with amounts exact to the cent and malformed dates parsed as null."""
    return PAYMENTS.typed(PAYMENTS.read(spark, data_dir))


def build_ledger(payments: DataFrame) -> DataFrame:
    """Add `payment_no` and `running_total` per seller, ordered by date (nulls first), then id."""
    ledger = with_running_aggregates(
        payments,
        ["seller"],
        ["paid_on", "payment_id"],
        payment_no=running_count(),
        running_total=running_sum(F.col("amount")),
    )
    return ledger.withColumn("running_total", cents(F.col("running_total")))


@job
def seller_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its sequence number and running total in the seller's ledger."""
    return build_ledger(load_payments(spark, data_dir).drop("buyer"))


@job
def seller_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute receipts, refunds and balance per seller and month.

    Undated payments are grouped under a null month, which sorts first.
    """
    amount = F.col("amount")
    monthly_totals = (
        load_payments(spark, data_dir)
        .groupBy("seller", month_number("paid_on").alias("month"))
        .agg(
            F.count("*").alias("payment_count"),
            F.count_distinct("buyer").alias("buyer_count"),
            cents(zero_if_null(F.sum(F.when(amount > 0, amount)))).alias("received"),
            cents(zero_if_null(F.sum(F.when(amount < 0, -amount)))).alias("refunded"),
        )
    )
    cumulative_window = Window.partitionBy("seller").orderBy(F.asc_nulls_first("month"))
    balance = F.sum(F.col("received") - F.col("refunded")).over(cumulative_window)
    return monthly_totals.withColumns(
        {"balance": cents(balance), "month": format_month(F.col("month"))}
    )
