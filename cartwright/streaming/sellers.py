"""Streaming job that tracks sellers' commission qualification from the payment stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.numbers import cents, zero_if_null
from cartwright.jobs import job
from cartwright.plans.commissions.rules import (
    MAX_PAYMENTS,
    collect_largest_amounts,
    sum_of_largest,
    transfers_needed,
)
from cartwright.sources.feeds import PAYMENTS
from cartwright.sources.incremental import KeyedTable
from cartwright.sources.lakehouse import GOLD, Lakehouse
from cartwright.streaming.runner import read_feed_stream, process_available


@job
def stream_seller_qualification(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Track which sellers have received at least 1024 in at most three payments.

    State per seller is bounded: a payment count, a total and the three largest amounts.
    """
    lake = lake or Lakehouse.scratch(spark)
    sellers = KeyedTable(
        spark,
        lake.path(GOLD, "live_sellers"),
        "seller string, payment_count bigint, total_amount decimal(18,2), "
        "best_three decimal(18,2), transfers int, largest array<decimal(18,2)>",
        ["seller"],
        null_keys=True,
    )

    def process_batch(batch_id: int, payments: DataFrame) -> None:
        sellers.merge(batch_id, payments, _merge_payment_aggregates)

    stream = PAYMENTS.typed(read_feed_stream(spark, data_dir, PAYMENTS)).select(
        "seller", "amount"
    )
    process_available(stream, lake, "live_sellers", process_batch)
    return sellers.read().drop("largest")


def _merge_payment_aggregates(stored: DataFrame, payments: DataFrame) -> DataFrame:
    totals = payments.groupBy("seller").agg(
        F.count("*").alias("payment_count"), F.sum("amount").alias("total_amount")
    )
    sorted_amounts = F.sort_array(F.flatten(F.collect_list("largest")), asc=False)
    return (
        stored.unionByName(totals, allowMissingColumns=True)
        .unionByName(collect_largest_amounts(payments), allowMissingColumns=True)
        .groupBy("seller")
        .agg(
            F.sum("payment_count").alias("payment_count"),
            cents(zero_if_null(F.sum("total_amount"))).alias("total_amount"),
            F.slice(sorted_amounts, 1, MAX_PAYMENTS).alias("largest"),
        )
        .withColumns({"best_three": sum_of_largest(), "transfers": transfers_needed()})
    )
