"""Rankings of abandoned products by quantity, cart count and value."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.numbers import cents
from cartwright.jobs import job
from cartwright.operators.cleaning import filter_not_null
from cartwright.operators.joins import join_dimension
from cartwright.operators.running import (
    running_count,
    running_max,
    running_sum,
    with_running_aggregates,
)
from cartwright.plans.shop.model import (
    join_cart_entries,
    is_zero_priced,
    load_cart_products,
)
from cartwright.sources.feeds import CARTS, ENTRIES
from cartwright.sources.scratch import materialize

CLASS_A_SHARE = Decimal("0.80")
CLASS_B_SHARE = Decimal("0.95")


def sum_quantity_by_product(
    entries: DataFrame, is_abandoned: Column | None = None
) -> DataFrame:
    """Sum abandoned quantity per product, descending. `is_abandoned` defaults to zero-priced."""
    return (
        entries.filter(is_zero_priced() if is_abandoned is None else is_abandoned)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("total_quantity"))
        .orderBy(F.desc_nulls_last("total_quantity"), "product_id")
    )


@job
def top_abandoned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their total quantity in zero-priced entries."""
    entries = ENTRIES.load(
        spark, data_dir, "product_id", "quantity", "entry_total_unrounded"
    )
    return sum_quantity_by_product(entries)


@job
def products_by_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by cart count, with their share of all carts that contain a product.

    Ranks are computed over the distinct counts, so a long tail of tied products takes one row.
    """
    carts = CARTS.load(spark, data_dir, "cart_id")
    cart_products = materialize(
        load_cart_products(spark, data_dir, carts, "quantity"), "held-products"
    )
    products = materialize(
        cart_products.groupBy("product_id").agg(
            F.count("*").alias("cart_count"), F.sum("quantity").alias("total_quantity")
        ),
        "product-carts",
    )
    tie_counts = products.groupBy("cart_count").agg(F.count("*").alias("tied"))
    ranks = with_running_aggregates(
        tie_counts, [], [-F.col("cart_count")], ranked=running_sum(F.col("tied"))
    )
    total_carts = cart_products.agg(F.count_distinct("cart_id")).scalar()
    ranked = join_dimension(
        products, materialize(ranks, "ranks"), "cart_count", spread_by="product_id"
    )
    return ranked.select(
        "product_id",
        "cart_count",
        "total_quantity",
        (F.col("cart_count") / total_carts).alias("cart_share"),
        (F.col("ranked") - F.col("tied") + 1).alias("cart_rank"),
    )


@job
def product_value_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of unbilled value.

    A product is A if those ranked above it make up under 80% of the value, and B if under 95%.
    """
    carts = CARTS.load(spark, data_dir, "cart_id")
    entries = ENTRIES.load(spark, data_dir, "cart_id", "product_id", "entry_total")
    cart_entries = join_cart_entries(carts, filter_not_null(entries, "product_id"))
    value = F.col("unbilled_value")
    products = cart_entries.groupBy("product_id").agg(
        cents(F.sum("entry_total")).alias("unbilled_value")
    )
    products = materialize(products.filter(value > 0), "product-values")
    ranked = with_running_aggregates(
        products,
        [],
        [-value, "product_id"],
        position=running_count(),
        cumulative=running_sum(value),
    ).withColumn("total", products.agg(F.sum(value)).scalar())
    preceding_sum = F.col("cumulative") - value
    total = F.col("total")
    return ranked.select(
        "product_id",
        "unbilled_value",
        "position",
        (F.col("cumulative").cast("double") / total.cast("double")).alias(
            "cumulative_share"
        ),
        F.when(preceding_sum < total * CLASS_A_SHARE, "A")
        .when(preceding_sum < total * CLASS_B_SHARE, "B")
        .otherwise("C")
        .alias("value_class"),
    )


@job
def zero_priced_value_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zero-priced entry's value from its product's latest unit price at that time.

    The as-of join is a single ordered scan over each product's priced and zero-priced entries.
    Priced entries sort first when timestamps tie.
    """
    entries = ENTRIES.load(
        spark, data_dir, "created_ts", "product_id", "quantity", "entry_total_unrounded"
    )
    price = F.col("entry_total_unrounded")
    quantity = F.col("quantity")
    has_unit_price = (price > 0) & (quantity > 0)
    eligible_entries = filter_not_null(entries, "product_id").filter(
        has_unit_price | is_zero_priced()
    )
    price_record = F.struct(
        "created_ts", "entry_id", (price / quantity).alias("unit_price")
    )
    price_history = with_running_aggregates(
        materialize(eligible_entries, "priced-entries"),
        ["product_id"],
        ["created_ts", is_zero_priced(), "entry_id"],
        quote=running_max(F.when(has_unit_price, price_record)),
    )
    return price_history.filter(is_zero_priced()).select(
        "entry_id",
        "product_id",
        F.col("quote.entry_id").alias("price_entry_id"),
        "quote.unit_price",
        (F.col("quote.unit_price") * quantity).alias("estimated_value"),
    )
