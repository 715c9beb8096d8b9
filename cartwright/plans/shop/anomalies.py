"""Detect anomalies in daily cart counts per site, such as campaigns, checkout errors and feed outages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.jobs import job
from cartwright.sources.feeds import CARTS
from cartwright.sources.scratch import materialize


@job
def daily_abandonment_anomalies(
    spark: SparkSession, data_dir: str, weeks: int = 8, tolerance: float = 5.0
) -> DataFrame:
    """Flag days on which a site's cart count deviates from its baseline for that weekday.

    `usual_count` is the median for the same weekday over the previous `weeks` weeks, and `spread`
    is the median absolute deviation (MAD), so earlier anomalies do not mask later ones. A day is a
    spike or a slump when it deviates by more than `tolerance * max(spread, 1)`. Missing days are
    zero-filled up to the latest cart date across all sites. Windows run over daily totals, so
    partition size is bounded by the number of days.
    """
    carts = CARTS.load(spark, data_dir, "created_ts", "site_id")
    daily_counts = carts.groupBy(
        "site_id", F.to_date("created_ts").alias("day")
    ).count()
    daily_counts = materialize(daily_counts, "site-days")
    next_active_day = F.lead("day").over(Window.partitionBy("site_id").orderBy("day"))
    range_end = F.coalesce(
        F.date_sub(next_active_day, 1), daily_counts.agg(F.max("day")).scalar()
    )
    date_ranges = daily_counts.withColumn("until", range_end)
    date_spine = date_ranges.withColumn("date", F.explode(F.sequence("day", "until")))
    cart_count = F.when(F.col("date") == F.col("day"), F.col("count")).otherwise(0)

    site_window = Window.partitionBy("site_id").orderBy("date")
    lagged_counts = F.array(
        *(F.lag(cart_count, 7 * week).over(site_window) for week in range(1, weeks + 1))
    )
    has_history = F.element_at("earlier", -1).isNotNull()
    deviation = cart_count - F.col("usual_count")
    threshold = tolerance * F.greatest("spread", F.lit(1.0))
    status = F.when(~has_history, "too_early").when(deviation > threshold, "spike")
    return (
        date_spine.withColumn("earlier", lagged_counts)
        .withColumn(
            "usual_count", F.when(has_history, _median(F.col("earlier"), weeks))
        )
        .withColumn(
            "distances",
            F.transform("earlier", lambda n: F.abs(n - F.col("usual_count"))),
        )
        .withColumn("spread", _median(F.col("distances"), weeks))
        .withColumn(
            "status", status.when(-deviation > threshold, "slump").otherwise("normal")
        )
        .select(
            "site_id",
            "date",
            cart_count.alias("cart_count"),
            "usual_count",
            "spread",
            "status",
        )
    )


def _median(values: Column, size: int) -> Column:
    sorted_values = F.sort_array(values)
    return (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) / 2
