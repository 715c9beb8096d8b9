"""Commission eligibility under two interpretations of "1024 in up to three payments".

The running-total rule counts the payments at which the seller's running total is at or above the
threshold, and passes if there are one to three. The largest-payments rule passes if the three
largest payments sum to at least the threshold.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.numbers import cents, zero_if_null
from cartwright.jobs import job
from cartwright.operators.cleaning import filter_not_null
from cartwright.operators.ranking import top_n_per_group
from cartwright.plans.commissions.ledger import build_ledger, load_payments
from cartwright.sources.lakehouse import GOLD, Lakehouse

THRESHOLD = Decimal(1024)
MAX_PAYMENTS = 3
PAYMENTS_VIEW = "typed_payments"


def find_sellers_at_threshold(
    payments: DataFrame,
    threshold: Decimal = THRESHOLD,
    max_payments: int = MAX_PAYMENTS,
) -> DataFrame:
    """Return the sellers who pass the running-total rule."""
    at_threshold = build_ledger(payments).filter(F.col("running_total") >= threshold)
    counts = at_threshold.groupBy("seller").count()
    return counts.filter(F.col("count") <= max_payments).select("seller")


def find_min_transfers(
    payments: DataFrame,
    threshold: Decimal = THRESHOLD,
    max_payments: int = MAX_PAYMENTS,
) -> DataFrame:
    """Return sellers who pass the largest-payments rule, with the minimum `transfers` needed."""
    transfers = transfers_needed(threshold, max_payments).alias("transfers")
    sellers = collect_largest_amounts(payments, max_payments).select(
        "seller", transfers
    )
    return filter_not_null(sellers, "transfers")


def collect_largest_amounts(payments: DataFrame, n: int = MAX_PAYMENTS) -> DataFrame:
    """Collect each seller's top `n` positive amounts into `largest`, a descending array."""
    top_payments = top_n_per_group(
        payments.filter(F.col("amount") > 0), ["seller"], [F.desc("amount")], n
    )
    sorted_amounts = F.sort_array(F.collect_list("amount"), asc=False)
    return top_payments.groupBy("seller").agg(sorted_amounts.alias("largest"))


def sum_of_largest(n: int = MAX_PAYMENTS) -> Column:
    """Return the sum of the first `n` amounts in `largest`, or 0 if there are none."""
    return cents(sum(zero_if_null(F.get("largest", index)) for index in range(n)))


def transfers_needed(threshold: Decimal = THRESHOLD, n: int = MAX_PAYMENTS) -> Column:
    """Count the amounts in `largest` needed to reach `threshold`; null if `n` are not enough."""
    return F.coalesce(
        *(F.when(sum_of_largest(k) >= threshold, k) for k in range(1, n + 1))
    )


@job
def sellers_running_threshold(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    threshold: Decimal = THRESHOLD,
    max_payments: int = MAX_PAYMENTS,
) -> DataFrame:
    """Publish the sellers who earn a commission under the running-total rule.

    The typed payments stay available to SQL in this session as the temp view `typed_payments`.
    """
    lake = lake or Lakehouse.scratch(spark)
    load_payments(spark, data_dir).createOrReplaceTempView(PAYMENTS_VIEW)
    sellers = find_sellers_at_threshold(
        spark.table(PAYMENTS_VIEW), threshold, max_payments
    )
    return lake.publish(sellers, GOLD, "commissioned_sellers").orderBy("seller")


@job
def sellers_min_transfers(
    spark: SparkSession,
    data_dir: str,
    threshold: Decimal = THRESHOLD,
    max_payments: int = MAX_PAYMENTS,
) -> DataFrame:
    """Return sellers who reach `threshold` within `max_payments`, and the minimum number needed."""
    return find_min_transfers(load_payments(spark, data_dir), threshold, max_payments)


@job
def seller_threshold_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the payment at which each seller's running total first reached 1024.

    `fell_back` flags sellers whose total later dropped below the threshold due to refunds.
    """
    meets_threshold = F.col("running_total") >= THRESHOLD
    payment = F.struct("payment_no", "payment_id", "paid_on", "running_total")
    sellers = (
        build_ledger(load_payments(spark, data_dir))
        .groupBy("seller")
        .agg(
            F.min(F.when(meets_threshold, payment)).alias("crossing"),
            F.max(F.when(~meets_threshold, F.col("payment_no"))).alias("last_below"),
        )
    )
    return filter_not_null(sellers, "crossing").select(
        "seller",
        "crossing.payment_id",
        F.col("crossing.paid_on").alias("crossed_on"),
        F.col("crossing.payment_no").alias("payments_needed"),
        "crossing.running_total",
        (zero_if_null("last_below") > F.col("crossing.payment_no")).alias("fell_back"),
    )


@job
def commission_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the two commission rules each seller passes."""
    payments = load_payments(spark, data_dir)
    counts = (
        build_ledger(payments)
        .groupBy("seller")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_if(F.col("running_total") >= THRESHOLD).alias("rows_at_threshold"),
        )
    )
    passes_running_rule = F.col("rows_at_threshold").between(1, MAX_PAYMENTS)
    passes_largest_rule = F.col("best_three") >= THRESHOLD
    verdict = (
        F.when(passes_running_rule & passes_largest_rule, "both")
        .when(passes_running_rule, "running_only")
        .when(passes_largest_rule, "largest_only")
        .otherwise("neither")
    )
    return (
        _left_join_on_seller(counts, collect_largest_amounts(payments))
        .select(*counts.columns, sum_of_largest().alias("best_three"))
        .withColumn("verdict", verdict)
    )


@job
def duplicate_payment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sellers with suspected duplicate payments and the effect on their commission.

    Duplicates have the same buyer, seller, date and amount. `transfers` and
    `transfers_deduplicated` are the largest-payments rule's results before and after deduplication.
    """
    payments = load_payments(spark, data_dir)
    distinct_payments = payments.groupBy("buyer", "seller", "paid_on", "amount").agg(
        (F.count("*") - 1).alias("duplicates")
    )
    duplicate_totals = (
        distinct_payments.filter(F.col("duplicates") > 0)
        .groupBy("seller")
        .agg(
            F.sum("duplicates").alias("duplicate_count"),
            cents(zero_if_null(F.sum(F.col("duplicates") * F.col("amount")))).alias(
                "duplicate_amount"
            ),
        )
    )
    deduplicated_transfers = find_min_transfers(distinct_payments).toDF(
        "seller", "transfers_deduplicated"
    )
    return _left_join_on_seller(
        _left_join_on_seller(duplicate_totals, find_min_transfers(payments)),
        deduplicated_transfers,
    )


def _left_join_on_seller(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join two DataFrames with one row per seller, using null-safe equality on `seller`."""
    renamed_right = right.withColumnRenamed("seller", "_seller")
    return left.join(renamed_right, F.equal_null("seller", "_seller"), "left").drop(
        "_seller"
    )
