"""Cart abandonment metrics by delivery state."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.functions.numbers import cents
from cartwright.functions.times import month_number, format_month
from cartwright.jobs import job
from cartwright.operators.cleaning import filter_not_null
from cartwright.operators.ranking import top_n_per_group
from cartwright.plans.shop.model import (
    join_address_states,
    load_address_states,
    load_carts_with_state,
    load_cart_products,
)
from cartwright.sources.feeds import ADDRESSES, CARTS, REGIONS


def count_carts_by_state(
    carts: DataFrame, addresses: DataFrame, regions: DataFrame
) -> DataFrame:
    """Count carts per state in descending order, excluding unknown addresses and regions."""
    return (
        carts.groupBy("address_id")
        .count()
        .join(join_address_states(addresses, regions), "address_id")
        .groupBy("state_code")
        .agg(F.sum("count").alias("cart_count"))
        .orderBy(F.desc("cart_count"), "state_code")
    )


@job
def abandonment_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count abandoned carts per delivery state."""
    return count_carts_by_state(
        CARTS.load(spark, data_dir, "address_id"),
        ADDRESSES.load(spark, data_dir, "region_id"),
        REGIONS.load(spark, data_dir, "state_code"),
    )


@job
def top_products_per_state(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top `n` products by cart count for each delivery state."""
    carts = filter_not_null(load_carts_with_state(spark, data_dir), "state_code")
    counts = (
        load_cart_products(spark, data_dir, carts)
        .groupBy("state_code", "product_id")
        .agg(F.count("*").alias("cart_count"))
    )
    ranked = top_n_per_group(
        counts, ["state_code"], [F.desc("cart_count"), F.asc("product_id")], n
    )
    return ranked.select("state_code", "position", "product_id", "cart_count")


@job
def state_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled monthly cart counts per state with MoM and YoY changes."""
    monthly = (
        CARTS.load(spark, data_dir, "created_ts", "address_id")
        .groupBy("address_id", month_number("created_ts").alias("observed"))
        .count()
        .join(load_address_states(spark, data_dir), "address_id")
        .groupBy("state_code", "observed")
        .agg(F.sum("count").alias("carts"))
    )
    state_window = Window.partitionBy("state_code")
    gap_end = F.coalesce(
        F.lead("observed").over(state_window.orderBy("observed")) - 1, "observed"
    )
    month_spine = monthly.withColumn("gap_end", gap_end).withColumn(
        "number", F.explode(F.sequence("observed", "gap_end"))
    )
    cart_count = F.when(F.col("number") == F.col("observed"), F.col("carts")).otherwise(
        0
    )
    month_window = state_window.orderBy("number")
    return month_spine.select(
        "state_code",
        format_month(F.col("number")).alias("month"),
        cart_count.alias("cart_count"),
        (cart_count - F.lag(cart_count, 1).over(month_window)).alias("month_change"),
        (cart_count - F.lag(cart_count, 12).over(month_window)).alias("year_change"),
    )


@job
def abandonment_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate carts, distinct shoppers and value over a cube of state, site and year.

    `totalled_over` is the grouping ID bitmask (4 = state, 2 = site, 1 = year), which distinguishes
    subtotals from null dimension values.
    """
    carts = load_carts_with_state(
        spark, data_dir, "created_ts", "cart_total", "user_id", "site_id"
    )
    dimensions = ("state_code", "site_id", "year")
    per_user = (
        carts.withColumn("year", F.year("created_ts"))
        .groupBy(*dimensions, "user_id")
        .agg(F.count("*").alias("carts"), F.sum("cart_total").alias("value"))
    )
    return (
        per_user.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("totalled_over"),
            F.sum("carts").alias("cart_count"),
            F.count_distinct("user_id").alias("user_count"),
            cents(F.sum("value")).alias("total_value"),
        )
        .select("totalled_over", *dimensions, "cart_count", "user_count", "total_value")
    )
