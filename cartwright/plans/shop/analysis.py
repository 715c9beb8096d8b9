"""End-to-end cart pipeline, from raw feeds to silver tables, gold tables and the text export."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.concurrency import run_concurrently
from cartwright.jobs import job
from cartwright.plans.shop import (
    baskets,
    export,
    geography,
    listings,
    products,
    reports,
    trends,
)
from cartwright.plans.shop.silver import receive_all, store_silver
from cartwright.sources.feeds import ADDRESSES, CARTS, ENTRIES, REGIONS, Feed
from cartwright.sources.lakehouse import EXPORTS, GOLD, Lakehouse


@job
def abandoned_cart_analysis(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Clean the eight feeds, then write five analyses, two reports, a listing and the text export.

    The feeds are cleaned once, and every output is built from the stored silver tables. Each step
    overwrites its previous output, so the job is idempotent and can be rerun after an interruption.
    Returns the number of rows read back from each output.
    """
    lake = lake or Lakehouse.scratch(spark)
    silver_tables = store_silver(receive_all(data_dir, lake), lake)

    def read_silver(feed: Feed, *columns: str) -> DataFrame:
        return feed.typed(silver_tables[feed.name], *columns)

    carts = read_silver(CARTS)
    entries = read_silver(ENTRIES)
    undated_entries = entries.drop("created_ts", "modified_ts")
    dimensions = [
        read_silver(feed, column) for column, feed in listings.CART_DETAILS.items()
    ]
    table_builders: dict[str, Callable[[], DataFrame]] = {
        "top_abandoned_products": lambda: products.sum_quantity_by_product(entries),
        "abandoned_product_pairs": lambda: baskets.count_product_pairs(entries),
        "abandonment_increase": lambda: trends.compute_monthly_increases(
            carts, entries
        ),
        "launch_month_carts": lambda: trends.summarize_launch_months(entries),
        "abandonment_by_state": lambda: geography.count_carts_by_state(
            carts,
            read_silver(ADDRESSES, "region_id"),
            read_silver(REGIONS, "state_code"),
        ),
        "monthly_product_report": lambda: reports.with_formatted_unbilled_value(
            reports.aggregate_by_month_and_product(carts, entries)
        ),
        "daily_report": lambda: reports.with_formatted_unbilled_value(
            reports.totals_by_day(carts, entries)
        ),
        "top_cart_lines": lambda: listings.top_lines_by_price(
            carts, undated_entries, dimensions
        ),
    }

    def write_output(name: str) -> DataFrame:
        if name in table_builders:
            table = lake.save_external(table_builders[name](), GOLD, name)
            row_count = table.agg(F.count("*").alias("row_count"))
        else:
            row_count = _write_export(carts, entries, lake.path(EXPORTS, "top_carts"))
        return row_count.select(F.lit(name).alias("output_name"), "row_count")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, write_output, ["export_top_carts", *table_builders]),
    )


def _write_export(carts: DataFrame, entries: DataFrame, output_dir: str) -> DataFrame:
    export.write_records(
        export.build_cart_records(export.top_carts_by_total(carts), entries), output_dir
    )
    return export.count_records(carts.sparkSession, output_dir)
