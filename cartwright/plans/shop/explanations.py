"""Root cause analysis of product abandonment increases by state, site, payment mode and price."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.times import month_number, format_month
from cartwright.jobs import job
from cartwright.operators.cleaning import filter_not_null
from cartwright.operators.joins import join_dimension
from cartwright.plans.shop.model import is_zero_priced, load_carts_with_state
from cartwright.plans.shop.trends import find_months_with_increase
from cartwright.sources.feeds import ENTRIES
from cartwright.sources.scratch import materialize

DIMENSIONS = ("state_code", "site_id", "payment_mode_id", "price_band")
REGULAR_PRICE_MARGIN = 0.1
CELLS_PER_TASK = 25_000
# The product ID is wrapped in a struct to make the join key null-safe.
_SPIKE_KEY = ("product", "month")


@job
def abandonment_increase_drivers(
    spark: SparkSession, data_dir: str, min_z: float = 3.0
) -> DataFrame:
    """Attribute each monthly increase in a product's abandonment to significant segments, if any.

    A segment fixes any subset of state, site, payment mode and price band. `dimensions` lists the
    fixed ones, distinguishing a null value from an unconstrained dimension. `z_score` is the
    segment's increase divided by its Poisson standard error. It peaks at the true driver: a broader
    segment adds only noise, and a narrower one loses part of the increase.

    Disjoint segments are selected greedily by descending z-score. Both their growth and their share
    gain over the residual must have a z-score of at least `min_z`. The residual gets its own row,
    with `cause` set to `across_the_board`, or `launch` in a product's first month, so contributions
    always sum to the increase. `is_evident` is false where a contribution could be noise.
    """
    cells = materialize(_load_base_cells(spark, data_dir), "abandonment-cells")
    causes = _rank_causes(_find_growing_segments(cells, min_z), min_z)
    fixed_dims = (
        F.when(_is_dimension_fixed(F.col("fixed"), dim), dim) for dim in DIMENSIONS
    )
    cause = F.when(F.col("fixed") > 0, "segment").when(
        F.isnull("previous_month"), "launch"
    )
    contribution = F.col("entry_count") - F.col("previous_count")
    z_score = _growth_z_score(F.col("previous_count"), F.col("entry_count"))
    return causes.select(
        "product.product_id",
        format_month(F.col("month")).alias("month_year"),
        format_month(F.col("previous_month")).alias("previous_month"),
        "increase",
        (F.col("place") + 1).alias("position"),
        cause.otherwise("across_the_board").alias("cause"),
        F.concat_ws(",", *fixed_dims).alias("dimensions"),
        *DIMENSIONS,
        "previous_count",
        "entry_count",
        contribution.alias("contribution"),
        (contribution / F.col("increase")).alias("share_of_increase"),
        z_score.alias("z_score"),
        (F.abs(z_score) >= min_z).alias("is_evident"),
    )


def _is_dimension_fixed(mask: Column, dimension: str) -> Column:
    return F.getbit(mask, F.lit(DIMENSIONS.index(dimension))) == 1


def _growth_z_score(previous: Column, current: Column) -> Column:
    return (current - previous) / F.sqrt(current + previous)


def _load_base_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries at the finest grain: product, month and all dimensions."""
    entries = ENTRIES.load(
        spark,
        data_dir,
        "cart_id",
        "product_id",
        "quantity",
        "entry_total",
        "entry_total_unrounded",
    )
    banded_entries = _with_price_band(
        materialize(filter_not_null(entries, "cart_id"), "entries")
    )
    carts = load_carts_with_state(
        spark, data_dir, "created_ts", "site_id", "payment_mode_id"
    )
    return (
        banded_entries.groupBy("cart_id", "product_id", "price_band")
        .count()
        .join(carts, "cart_id")
        .groupBy("product_id", month_number("created_ts").alias("month"), *DIMENSIONS)
        .agg(F.sum("count").alias("entry_count"))
    )


def _with_price_band(entries: DataFrame) -> DataFrame:
    """Add `price_band` by comparing each entry's unit price with its product's weighted average."""
    total = F.col("entry_total")
    quantity = F.col("quantity")
    is_priced = (total > 0) & (quantity > 0)
    avg_prices = (
        entries.filter(is_priced)
        .groupBy("product_id")
        .agg((F.sum(total).cast("double") / F.sum(quantity)).alias("usual_price"))
    )
    price_ratio = F.when(
        is_priced, total.cast("double") / quantity / F.col("usual_price")
    )
    price_band = (
        F.when(is_zero_priced(), "zero")
        .when(price_ratio < 1 - REGULAR_PRICE_MARGIN, "low")
        .when(price_ratio > 1 + REGULAR_PRICE_MARGIN, "high")
        .when(is_priced, "regular")
    )
    joined = join_dimension(
        entries,
        materialize(avg_prices, "usual-prices"),
        "product_id",
        spread_by="entry_id",
    )
    return joined.withColumn("price_band", price_band)


def _find_growing_segments(cells: DataFrame, min_z: float) -> DataFrame:
    """Return both months' counts for each spike (`fixed` = 0) and its segments with z >= `min_z`.

    A segment's z-score is bounded by that of growing from zero to the month's total. Segment
    expansion is skipped for spikes where this upper bound is below `min_z`.
    """
    product = F.struct("product_id").alias("product")
    monthly = cells.groupBy("product_id", "month").agg(
        F.sum("entry_count").alias("entry_count")
    )
    may_have_segments = F.isnotnull("previous_month") & (
        _growth_z_score(F.lit(0), F.col("entry_count")) >= min_z
    )
    max_mask = (
        F.when(may_have_segments, 2 ** len(DIMENSIONS) - 1).otherwise(0).alias("finest")
    )
    spikes = find_months_with_increase(monthly).select(
        product, "month", "previous_month", "increase", max_mask
    )
    spike_cells = spikes.withColumn(
        "cell_month", F.explode(F.array("previous_month", "month"))
    ).join(
        cells.select(
            product, F.col("month").alias("cell_month"), *DIMENSIONS, "entry_count"
        ),
        ["product", "cell_month"],
    )
    is_current = (F.col("cell_month") == F.col("month")).cast("int")
    mask = F.col("fixed")
    # Repartition by spike first so the 16x explode stays within each partition. Set the count
    # explicitly: Spark would size partitions before the explode, and the aggregation would spill.
    num_partitions = cells.count() // CELLS_PER_TASK + 1
    return (
        spike_cells.repartition(num_partitions, *_SPIKE_KEY)
        .withColumn("fixed", F.explode(F.sequence(F.lit(0), "finest")))
        .withColumns(
            {
                dim: F.when(_is_dimension_fixed(mask, dim), F.col(dim))
                for dim in DIMENSIONS
            }
        )
        .groupBy(*_SPIKE_KEY, "previous_month", "increase", "fixed", *DIMENSIONS)
        .agg(
            F.sum(F.col("entry_count") * (1 - is_current)).alias("previous_count"),
            F.sum(F.col("entry_count") * is_current).alias("entry_count"),
        )
        .filter(
            (mask == 0)
            | (_growth_z_score(F.col("previous_count"), F.col("entry_count")) >= min_z)
        )
    )


def _rank_causes(segments: DataFrame, min_z: float) -> DataFrame:
    """Return each spike's significant segments followed by its residual, ranked by `place`.

    The number of candidates per spike is bounded by the combinations of dimension values. They are
    scanned once by descending z-score. The accumulator's first element is the residual, which is
    initialized to the spike's total.
    """

    def add_if_cause(acc: Column, candidate: Column) -> Column:
        residual = acc[0]
        selected = F.slice(acc, 2, F.size(acc))
        is_cause = F.forall(selected, lambda other: _are_disjoint(candidate, other)) & (
            _share_gain_z_score(candidate, residual) >= min_z
        )
        for field in ("previous_count", "entry_count"):
            residual = residual.withField(field, residual[field] - candidate[field])
        updated = F.concat(F.array(residual), selected, F.array(candidate))
        return F.when(is_cause, updated).otherwise(acc)

    segment = F.struct("fixed", *DIMENSIONS, "previous_count", "entry_count")
    is_total = F.col("fixed") == 0
    z_score = _growth_z_score(F.col("previous_count"), F.col("entry_count"))
    sort_key = F.struct(-z_score, F.bit_count("fixed"), segment.alias("segment"))
    candidates = F.collect_list(F.when(~is_total, sort_key))
    spikes = segments.groupBy(*_SPIKE_KEY, "previous_month", "increase").agg(
        F.max(F.when(is_total, segment)).alias("whole"),
        F.sort_array(candidates).alias("ranked"),
    )
    attributed = spikes.withColumn(
        "causes", F.aggregate("ranked.segment", F.array("whole"), add_if_cause)
    )
    residual_last = F.array_append(
        F.slice("causes", 2, F.size("causes")), F.col("causes")[0]
    )
    causes = attributed.select("*", F.posexplode(residual_last).alias("place", "cause"))
    return causes.select(
        *_SPIKE_KEY, "previous_month", "increase", "place", "cause.*"
    ).filter(F.col("entry_count") != F.col("previous_count"))


def _are_disjoint(left: Column, right: Column) -> Column:
    """Return whether two segments fix any dimension to different values."""
    shared_mask = left.fixed.bitwiseAND(right.fixed)
    return reduce(
        or_,
        (
            _is_dimension_fixed(shared_mask, d) & ~F.equal_null(left[d], right[d])
            for d in DIMENSIONS
        ),
    )


def _share_gain_z_score(segment: Column, total: Column) -> Column:
    """Return the two-proportion z-score of a segment's share gain, or null for zero variance."""
    previous = total.previous_count.cast("double")
    current = total.entry_count.cast("double")
    pooled_share = F.try_divide(
        segment.previous_count + segment.entry_count, previous + current
    )
    std_error = F.sqrt(
        pooled_share * (1 - pooled_share) * previous * current * (previous + current)
    )
    return F.try_divide(
        segment.entry_count * previous - segment.previous_count * current, std_error
    )
