"""Cart and line item listings, enriched with dimension attributes or nested entries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.numbers import cents
from cartwright.jobs import job
from cartwright.operators.cleaning import filter_not_null
from cartwright.operators.joins import is_in_ids, join_dimension
from cartwright.operators.ranking import top_n_per_group, top_n_rows
from cartwright.plans.shop.model import LINE_COLUMNS, join_address_states
from cartwright.sources.feeds import (
    ADDRESSES,
    CARTS,
    ENTRIES,
    PAYMENT_INFOS,
    PAYMENT_MODES,
    REGIONS,
    SITES,
    USERS,
)
from cartwright.sources.lakehouse import GOLD, Lakehouse
from cartwright.sources.scratch import take_as_literal_df

LISTED_ROWS = 50
# Over-fetch top-N candidates by this factor to allow for stale and orphaned rows.
SHORTLIST_FACTOR = 10
CART_FOREIGN_KEYS = (
    "user_id",
    "payment_mode_id",
    "payment_info_id",
    "site_id",
    "address_id",
)
CART_DETAILS = {
    "uid": USERS,
    "payment_code": PAYMENT_MODES,
    "installments": PAYMENT_INFOS,
    "site_name": SITES,
    "postal_code": ADDRESSES,
}


def top_lines_by_price(
    carts: DataFrame,
    entries: DataFrame,
    dimensions: Iterable[DataFrame],
    n: int = LISTED_ROWS,
    candidate_entries: DataFrame | None = None,
) -> DataFrame:
    """Return the `n` highest-priced lines. An empty cart counts as one line with a null price.

    A shortlist of the highest-priced `candidate_entries` usually contains the result. All entries
    are joined only if too few of those match a cart. Each dimension has its join key first, then
    the attributes to add. Lines are selected before enrichment, so dimensions are filtered to at
    most `n` keys and broadcast instead of shuffled.
    """
    by_price = [
        F.desc_nulls_last("entry_total_unrounded"),
        F.asc("cart_id"),
        F.asc("entry_id"),
    ]
    if candidate_entries is None:
        candidate_entries = filter_not_null(entries, "entry_total_unrounded")
    shortlist = take_as_literal_df(
        candidate_entries.orderBy(*by_price), SHORTLIST_FACTOR * n
    )
    matched_carts = carts.filter(
        is_in_ids("cart_id", (row.cart_id for row in shortlist.collect()))
    )
    candidates = matched_carts.join(F.broadcast(shortlist), "cart_id")
    top_per_cart = top_n_per_group(entries, ["cart_id"], by_price, n).drop("position")
    lines = top_n_rows(
        carts.join(top_per_cart, "cart_id", "left"), by_price, n, candidates
    )

    enriched = lines
    detail_cols = []
    line_rows = lines.collect()
    for dimension in dimensions:
        join_key, *attribute_cols = dimension.columns
        lookup = dimension.filter(
            is_in_ids(join_key, (row[join_key] for row in line_rows))
        )
        enriched = enriched.join(F.broadcast(lookup), join_key, "left")
        detail_cols += attribute_cols
    return enriched.select(
        "position",
        "cart_id",
        "created_ts",
        cents(F.col("entry_total")).alias("entry_total"),
        *detail_cols,
        "quantity",
    ).orderBy("position")


@job
def top_cart_lines(
    spark: SparkSession, data_dir: str, n: int = LISTED_ROWS
) -> DataFrame:
    """Return the `n` highest-priced cart lines with shopper, payment, site and address details."""
    raw_entries = ENTRIES.read_any(spark, data_dir)
    price_col = "entry_total_unrounded"
    output_cols = ("cart_id", "quantity", "entry_total")
    return top_lines_by_price(
        CARTS.load(spark, data_dir, "created_ts", *CART_FOREIGN_KEYS),
        ENTRIES.current(raw_entries, price_col, *output_cols),
        [feed.load(spark, data_dir, column) for column, feed in CART_DETAILS.items()],
        n,
        ENTRIES.leaders(raw_entries, price_col, SHORTLIST_FACTOR * n, *output_cols),
    )


@job
def enriched_carts(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish one wide row per cart with its shopper, payment, site and delivery details."""
    lake = lake or Lakehouse.scratch(spark)
    addresses = ADDRESSES.load(spark, data_dir, "region_id", "postal_code")
    # Each join may shuffle the rows, so join dimensions with long string columns last.
    dimensions = (
        PAYMENT_INFOS.load(spark, data_dir),
        join_address_states(
            addresses, REGIONS.load(spark, data_dir, "state_code"), how="left"
        ),
        USERS.load(spark, data_dir, "uid"),
        PAYMENT_MODES.load(spark, data_dir, "payment_code"),
        SITES.load(spark, data_dir),
    )
    carts = CARTS.load(spark, data_dir, "created_ts", "cart_total", *CART_FOREIGN_KEYS)
    versions = CARTS.load_any(spark, data_dir, *CART_FOREIGN_KEYS)
    for dimension in dimensions:
        join_key = dimension.columns[0]
        carts = join_dimension(
            carts, dimension, join_key, spread_by="cart_id", key_usage=versions
        )
    total = cents(F.col("cart_total")).alias("cart_total")
    enriched = carts.select("cart_id", "created_ts", total, *CART_DETAILS, "state_code")
    return lake.publish(enriched, GOLD, "enriched_carts")


def nest_entries(carts: DataFrame, entries: DataFrame) -> DataFrame:
    """Add each cart's `total_quantity`, `count_entries` and `entries`, all null for empty carts.

    A cart's entries are collected into one array, sorted by entry ID. For carts too large to fit
    in one row, `build_export_lines` returns the same content as one row per entry.
    """
    line = F.struct(
        "product_id", "quantity", cents(F.col("entry_total")).alias("entry_total")
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("entry_id", line.alias("line")))
    )
    matched_entries = entries.join(carts.select("cart_id"), "cart_id", "left_semi")
    nested = matched_entries.groupBy("cart_id").agg(
        F.sum("quantity").alias("total_quantity"),
        F.count("*").alias("count_entries"),
        sorted_entries["line"].alias("entries"),
    )
    return carts.join(nested, "cart_id", "left")


@job
def cart_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested record per cart with its entries and their totals."""
    carts = CARTS.load(spark, data_dir, "created_ts", "cart_total")
    entries = ENTRIES.load(spark, data_dir, *LINE_COLUMNS)
    return nest_entries(
        carts.withColumn("cart_total", cents(F.col("cart_total"))), entries
    )
