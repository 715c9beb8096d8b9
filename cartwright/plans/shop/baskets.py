"""Market basket analysis of abandoned carts. A basket is the set of non-null products in a cart."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.times import month_number, format_month
from cartwright.jobs import job
from cartwright.operators.cleaning import filter_not_null
from cartwright.operators.components import connected_components
from cartwright.operators.itemsets import find_frequent_itemsets
from cartwright.operators.joins import join_dimension
from cartwright.operators.pairs import (
    Baskets,
    count_pairs,
    find_frequent_pairs,
    find_rising_pairs,
    find_top_cooccurring_items,
)
from cartwright.operators.similarity import find_similar_items
from cartwright.plans.shop.model import is_zero_priced
from cartwright.sources.feeds import CARTS, ENTRIES
from cartwright.sources.scratch import materialize

MIN_SHARED_BASKETS = 3
MIN_FREQUENT_BASKETS = 5
BASKETS_PER_FREQUENT_SET = 10_000
BASKETS_PER_FREQUENT_PAIR = 2_000
MAX_BASKETS_PER_COOCCURRENCE = 20

_SHOP_COLUMN_NAMES = {
    "item": "product_id",
    "item1": "product1",
    "item2": "product2",
    "partner": "companion_id",
    "baskets": "cart_count",
}


def basket_items(entries: DataFrame) -> DataFrame:
    """Return one row per cart (`basket`) and product (`item`), even if the carts feed lacks the cart."""
    valid_entries = filter_not_null(entries, "cart_id", "product_id")
    return (
        valid_entries.select("cart_id", "product_id").toDF("basket", "item").distinct()
    )


def count_product_pairs(entries: DataFrame) -> DataFrame:
    """Count the carts for each co-occurring product pair, sorted by count descending."""
    pairs = count_pairs(Baskets.of(basket_items(entries))).withColumnsRenamed(
        _SHOP_COLUMN_NAMES
    )
    return pairs.orderBy(F.desc("cart_count"), "product1", "product2")


def _load_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_items(ENTRIES.load(spark, data_dir, "cart_id", "product_id"))


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return Baskets.stored(_load_items(spark, data_dir))


def _compute_min_support(baskets: Baskets, support_divisor: int) -> int:
    return max(MIN_FREQUENT_BASKETS, math.ceil(baskets.count() / support_divisor))


@job
def abandoned_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the carts containing each product pair, regardless of price."""
    return count_product_pairs(ENTRIES.load(spark, data_dir, "cart_id", "product_id"))


@job
def zero_priced_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the carts in which both products of a pair appear as zero-priced entries."""
    entries = ENTRIES.load(
        spark, data_dir, "cart_id", "product_id", "entry_total_unrounded"
    )
    baskets = Baskets.of(basket_items(entries.filter(is_zero_priced())))
    return count_pairs(baskets).withColumnsRenamed(_SHOP_COLUMN_NAMES)


@job
def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for pairs in three or more carts, to separate affinity from popularity."""
    baskets = _load_baskets(spark, data_dir)
    pair_support, support1, support2 = (
        F.col(name).cast("double") for name in ("baskets", "support1", "support2")
    )
    return (
        find_frequent_pairs(baskets, MIN_SHARED_BASKETS)
        .select(
            "item1",
            "item2",
            "baskets",
            (pair_support / support1).alias("confidence_1_to_2"),
            (pair_support / support2).alias("confidence_2_to_1"),
            (pair_support * baskets.count() / (support1 * support2)).alias("lift"),
        )
        .withColumnsRenamed(_SHOP_COLUMN_NAMES)
    )


@job
def product_companions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the top `n` co-occurring products for each product."""
    top_items = find_top_cooccurring_items(_load_baskets(spark, data_dir), n)
    return top_items.select(
        "item", "position", "partner", "baskets"
    ).withColumnsRenamed(_SHOP_COLUMN_NAMES)


@job
def rising_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs whose cart count increased from a nonzero count in the previous calendar month."""
    cart_months = CARTS.load(spark, data_dir, "created_ts").select(
        F.col("cart_id").alias("basket"), month_number("created_ts").alias("month")
    )
    baskets = Baskets.stored(_load_items(spark, data_dir).join(cart_months, "basket"))
    rising_pairs = find_rising_pairs(baskets, "month").withColumn(
        "month", format_month(F.col("month"))
    )
    return rising_pairs.withColumnsRenamed(_SHOP_COLUMN_NAMES)


@job
def product_bundle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the co-occurrence graph.

    Two products have an edge if they share three or more carts and their Jaccard similarity is at
    least 1/20. Each group is identified by its lowest product id.
    """
    pair_support = F.col("baskets")
    edges = find_frequent_pairs(
        _load_baskets(spark, data_dir), MIN_SHARED_BASKETS
    ).filter(
        pair_support * MAX_BASKETS_PER_COOCCURRENCE
        >= F.col("support1") + F.col("support2") - pair_support
    )
    members = connected_components(edges, "item1", "item2").toDF(
        "product_id", "group_id"
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    members_with_size = join_dimension(
        members, group_sizes, "group_id", spread_by="product_id"
    )
    return members_with_size.select("product_id", "group_id", "group_size")


@job
def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two or more products in at least 1 in 10,000 baskets (minimum five baskets)."""
    baskets = _load_baskets(spark, data_dir)
    min_support = _compute_min_support(baskets, BASKETS_PER_FREQUENT_SET)
    return find_frequent_itemsets(baskets, min_support).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_set"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("cart_count"),
    )


@job
def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that appear in at least 1 in 2,000 baskets (minimum five baskets).

    Products below the minimum support are pruned before pairing, which leaves at most 2,000 times
    the average basket size, regardless of feed size. The remaining pairs are cheap to count, so
    `cart_estimate` needs no sampling and is exact.
    """
    baskets = _load_baskets(spark, data_dir)
    pairs = find_frequent_pairs(
        baskets, _compute_min_support(baskets, BASKETS_PER_FREQUENT_PAIR)
    )
    estimates = pairs.select("item1", "item2", F.col("baskets").alias("cart_estimate"))
    return estimates.withColumnsRenamed(_SHOP_COLUMN_NAMES)


@job
def approx_similar_products(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find bundle candidates: product pairs with a Jaccard similarity of at least `threshold`.

    Only products in five or more carts are considered. Similarities are exact, but up to about one
    in a thousand qualifying pairs may be missed.
    """
    items = materialize(_load_items(spark, data_dir), "basket-items")
    return find_similar_items(
        items, threshold, MIN_FREQUENT_BASKETS
    ).withColumnsRenamed(_SHOP_COLUMN_NAMES)
