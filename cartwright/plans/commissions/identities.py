"""Entity resolution for sellers whose payments are split across several spellings of their name."""

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.jobs import job
from cartwright.operators.cleaning import filter_not_null
from cartwright.operators.joins import join_dimension
from cartwright.plans.commissions.ledger import load_payments
from cartwright.plans.commissions.rules import (
    find_min_transfers,
    collect_largest_amounts,
    transfers_needed,
)
from cartwright.sources.scratch import materialize


def normalize_name(name: Column) -> Column:
    """Trim, lowercase and NFC-normalize a name. Uses a UDF as Spark lacks Unicode normalization."""
    normalize_udf = F.udf(
        lambda text: text and unicodedata.normalize("NFC", text.lower()), useArrow=True
    )
    return normalize_udf(F.trim(name))


@job
def seller_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve name spellings to one seller and report how the variants affect their commission.

    `commission` is `none` if the resolved seller fails the largest-payments rule. Otherwise it is
    `missed`, `once` or `repeated` when zero, one or several spellings qualify individually.
    Payments are aggregated to one row per spelling before names are normalized.
    """
    payments = filter_not_null(load_payments(spark, data_dir), "seller")
    counts = payments.groupBy("seller").agg(F.count("*").alias("payment_count"))
    spellings = counts.join(collect_largest_amounts(payments), "seller", "left")
    spellings = spellings.withColumn("person", normalize_name(F.col("seller")))
    spellings = materialize(spellings, "spellings")

    resolved_payments = spellings.select(
        F.col("person").alias("seller"), F.explode("largest").alias("amount")
    )
    most_frequent_spelling = F.min_by(
        "seller", F.struct(-F.col("payment_count"), "seller")
    )
    identities = spellings.groupBy("person").agg(
        most_frequent_spelling.alias("main_spelling"),
        F.count("*").alias("spelling_count"),
        F.count(transfers_needed()).alias("qualify_alone"),
    )
    qualified = find_min_transfers(resolved_payments).withColumnRenamed(
        "seller", "person"
    )
    commission = (
        F.when(F.isnull("transfers"), "none")
        .when(F.col("qualify_alone") == 0, "missed")
        .when(F.col("qualify_alone") == 1, "once")
        .otherwise("repeated")
    )
    return join_dimension(
        spellings, identities.join(qualified, "person", "left"), "person", "seller"
    ).select(
        "seller",
        "payment_count",
        "main_spelling",
        "spelling_count",
        commission.alias("commission"),
    )
