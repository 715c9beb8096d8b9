"""Joins and loaders that relate carts to their entries, delivery states and users."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.operators.cleaning import filter_not_null
from cartwright.operators.joins import join_dimension
from cartwright.sources.feeds import ADDRESSES, CARTS, ENTRIES, REGIONS, USERS
from cartwright.sources.scratch import materialize

GUEST_UID = "anonymous"
HOT_CART_SAMPLE_FRACTION = 0.01
LINE_COLUMNS = ("cart_id", "product_id", "quantity", "entry_total")


def is_zero_priced() -> Column:
    """Match entries whose unrounded price is exactly zero. Null prices do not match."""
    return F.col("entry_total_unrounded") == 0


def aggregate_entries(entries: DataFrame, *keys: str) -> DataFrame:
    """Compute `entry_count` per key, and sum `quantity` and `entry_total` if present."""
    sum_columns = [
        name for name in ("quantity", "entry_total") if name in entries.columns
    ]
    sum_exprs = (F.sum(name).alias(name) for name in sum_columns)
    return entries.groupBy(*keys).agg(F.count("*").alias("entry_count"), *sum_exprs)


def join_cart_totals(carts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per non-empty cart, with its entry totals.

    Entries are aggregated before the join, so very large carts cannot skew it, and the row count
    of the result equals the distinct cart count.
    """
    return aggregate_entries(entries, "cart_id").join(carts, "cart_id")


def join_cart_products(carts: DataFrame, entries: DataFrame) -> DataFrame:
    """Like `join_cart_totals`, but return one row per cart and product. Null products are kept.

    Even the largest cart sends at most one row per product to its task, which streams those rows.
    """
    return aggregate_entries(entries, "cart_id", "product_id").join(carts, "cart_id")


def join_cart_entries(carts: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each entry to its cart, for reports that do not need distinct cart counts.

    This avoids the pre-aggregation shuffle in `join_cart_products`. Hot cart keys are detected
    from a sample, which affects only how evenly the join is partitioned.
    """
    sample = entries.select("cart_id").sample(HOT_CART_SAMPLE_FRACTION, seed=0)
    return join_dimension(
        entries, carts, "cart_id", spread_by="entry_id", how="inner", key_usage=sample
    )


def load_cart_products(
    spark: SparkSession, data_dir: str, carts: DataFrame, *sum_columns: str
) -> DataFrame:
    """Load entries with a non-null product and apply `join_cart_products`, summing `sum_columns`."""
    entries = ENTRIES.load(spark, data_dir, "cart_id", "product_id", *sum_columns)
    return join_cart_products(carts, filter_not_null(entries, "product_id"))


def join_address_states(
    addresses: DataFrame, regions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join addresses to their regions to add `state_code`."""
    joined = join_dimension(
        addresses, regions, "region_id", spread_by="address_id", how=how
    )
    return joined.drop("region_id")


def load_address_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `address_id` and `state_code` for current addresses with a non-null state."""
    regions = filter_not_null(REGIONS.load(spark, data_dir, "state_code"), "state_code")
    return join_address_states(ADDRESSES.load(spark, data_dir, "region_id"), regions)


def load_carts_with_state(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load current carts with the given columns and `state_code`, which is null if unknown."""
    return join_dimension(
        CARTS.load(spark, data_dir, "address_id", *columns),
        load_address_states(spark, data_dir),
        "address_id",
        spread_by="cart_id",
        key_usage=CARTS.load_any(spark, data_dir, "address_id"),
    )


def load_member_carts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load current carts of identified users, excluding any user that was ever a guest account."""
    users = USERS.typed(USERS.read(spark, data_dir), "uid")
    guests = users.filter(F.col("uid") == GUEST_UID).select("user_id")
    guests = materialize(guests.distinct(), "guests")
    carts = filter_not_null(CARTS.load(spark, data_dir, "user_id", *columns), "user_id")
    return carts.join(guests, "user_id", "left_anti")
