"""Global ordering without a global window: keys are range-partitioned and sorted per range.

Range boundaries come from a sample of bounded size. They affect load balance, never the order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cartwright.operators.joins import get_shuffle_partitions

CUTS_PER_PARTITION = 6
SAMPLES_PER_CUT = 8


def with_rank(
    df: DataFrame, key: Column, spread_by: Column, row_count: int
) -> DataFrame:
    """Add a positive `rank` that sorts like `key`, and `may_repeat` to flag possible duplicates.

    A hot key, one that accounts for a large share of the rows, gets sampled as a range boundary.
    It then has its own rank that needs no sorting, so its rows are salted by `spread_by` to avoid
    skew.
    """
    salt = F.when(F.col("is_cut"), F.pmod(spread_by, F.lit(get_shuffle_partitions(df))))
    partitioned = _with_range_index(df, key, row_count).withColumns(
        {"range": 2 * F.col("passed") - F.col("is_cut").cast("int"), "salt": salt}
    )
    range_window = Window.partitionBy("range", "salt").orderBy("key")
    adjacent_keys = F.array(
        F.lag("key").over(range_window), F.lead("key").over(range_window)
    )
    may_repeat = F.coalesce(
        F.col("is_cut") | F.array_contains(adjacent_keys, F.col("key")), F.lit(False)
    )
    rank = _global_position("range", F.dense_rank().over(range_window))
    return partitioned.select(
        *df.columns, rank.alias("rank"), may_repeat.alias("may_repeat")
    )


def with_previous_value(
    df: DataFrame, key: Column, value: Column, row_count: int
) -> DataFrame:
    """Add a `slot` that sorts like the unique `key`, and the prior row's `value` as `previous`.

    A boundary row ends one range and is replicated as the first row of the next, so that the lag
    carries across ranges.
    """
    range_index = F.col("passed")
    ranges = F.when(F.col("is_cut"), F.array(range_index - 1, range_index)).otherwise(
        F.array(range_index)
    )
    partitioned = _with_range_index(df, key, row_count).withColumn(
        "range", F.explode(ranges)
    )
    range_window = Window.partitionBy("range").orderBy("key")
    slot = _global_position("range", F.row_number().over(range_window))
    ordered = partitioned.withColumns(
        {"slot": slot, "previous": F.lag(value).over(range_window)}
    )
    is_replica = F.col("is_cut") & (F.col("range") == range_index)
    return ordered.filter(~is_replica).select(*df.columns, "slot", "previous")


def _global_position(range_column: str, local_position: Column) -> Column:
    return F.shiftleft(F.col(range_column).cast("bigint"), 32) + local_position


def _with_range_index(df: DataFrame, key: Column, row_count: int) -> DataFrame:
    """Add `key`, `passed` (the number of boundaries <= key) and `is_cut` (key is a boundary)."""
    keyed, key = df.withColumn("key", key), F.col("key")
    sample_size = SAMPLES_PER_CUT * CUTS_PER_PARTITION * get_shuffle_partitions(df)
    sample = keyed.select(key).sample(sample_size / max(row_count, sample_size), seed=0)
    quantiles = F.filter(
        F.sort_array(F.collect_list(key)), lambda _, i: i % SAMPLES_PER_CUT == 0
    )
    boundaries_df = sample.agg(F.array_distinct(quantiles).alias("cuts"))
    boundaries_json, n_boundaries = boundaries_df.select(
        F.to_json("cuts"), F.size("cuts")
    ).first()

    # Use a literal so that all tasks and their retries search the same boundaries.
    boundaries = F.from_json(
        F.lit(boundaries_json), ArrayType(keyed.schema["key"].dataType)
    )

    def binary_search_step(index: Column, bit: Column) -> Column:
        candidate = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(boundaries, candidate - 1) <= key, candidate).otherwise(
            index
        )

    bits = F.sequence(F.lit(max(n_boundaries.bit_length() - 1, 0)), F.lit(0))
    indexed = keyed.withColumn(
        "passed", F.aggregate(bits, F.lit(0), binary_search_step)
    )
    return indexed.withColumn(
        "is_cut", F.equal_null(F.get(boundaries, F.col("passed") - 1), key)
    )
