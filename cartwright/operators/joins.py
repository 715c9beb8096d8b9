"""Many-to-one joins that stay parallel when the join key is skewed or mostly null."""

from collections.abc import Iterable, Sequence
from operator import eq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 10_000
SALTS_PER_PARTITION = 8
MAX_SPLIT_GROUPS = 100_000
ROW_COUNT_COLUMN = "_rows"
SPLIT_COUNT_COLUMN = "_parts"


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions for `df` before AQE coalesces them."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def compute_group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's row count in `ROW_COUNT_COLUMN`."""
    return df.groupBy(*keys).agg(F.count("*").alias(ROW_COUNT_COLUMN))


def plan_skew_splits(
    sizes: DataFrame, keys: Sequence[str], rows_per_split: int
) -> DataFrame:
    """Return the skewed groups and their `SPLIT_COUNT_COLUMN`, with a broadcast hint.

    `sizes` comes from `compute_group_sizes`. Only the largest `MAX_SPLIT_GROUPS` groups are
    included. Any group beyond that limit is not split, and has less than 1/100,000 of the rows.
    """
    skewed_groups = sizes.filter(F.col(ROW_COUNT_COLUMN) > rows_per_split)
    largest_groups = skewed_groups.orderBy(F.desc(ROW_COUNT_COLUMN), *keys).limit(
        MAX_SPLIT_GROUPS
    )
    num_splits = F.ceil(F.col(ROW_COUNT_COLUMN) / rows_per_split).cast("int")
    return F.broadcast(
        largest_groups.select(*keys, num_splits.alias(SPLIT_COUNT_COLUMN))
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    spread_by: Column | str,
    how: str = "left",
    key_usage: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension with one or a few rows per key, as a `left` or an `inner` join.

    A side within the broadcast threshold is broadcast. Otherwise the join is salted: a hot key's
    fact rows are distributed by the hash of `spread_by`, a column that distinguishes them, and only
    that key's dimension rows are replicated. Null keys never match, so their salt is unbounded.

    Hot keys are detected from `key_usage`, which defaults to `facts`. Any cheaper DataFrame with a
    similar key distribution works, because it affects only partition balance, never the result.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), keys, how)
    if fits_broadcast(facts):
        filtered_dim = dimension.join(
            F.broadcast(facts.select(*keys)), keys, "left_semi"
        )
        return facts.join(filtered_dim, keys, how)

    sizes = compute_group_sizes(facts if key_usage is None else key_usage, keys)
    hot_keys = plan_skew_splits(sizes, keys, ROWS_PER_SALT)
    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(facts)
    num_salts = F.least(F.coalesce(SPLIT_COUNT_COLUMN, F.lit(1)), F.lit(max_salts))
    salt_hash = F.hash(spread_by)
    has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
    salted_facts = facts.join(hot_keys, keys, "left").withColumn(
        "_salt", F.when(has_null_key, salt_hash).otherwise(F.pmod(salt_hash, num_salts))
    )
    replicated_dim = dimension.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_facts.drop(SPLIT_COUNT_COLUMN)
        .join(replicated_dim.drop(SPLIT_COUNT_COLUMN), [*keys, "_salt"], how)
        .drop("_salt")
    )


def is_in_ids(name: str, ids: Iterable[int | None]) -> Column:
    """Build an IN filter for a small set of ids. Unlike a join, this allows predicate pushdown."""
    id_literals = ", ".join(f"{int(value)}L" for value in ids if value is not None)
    return F.expr(f"{name} IN ({id_literals or 'NULL'})")


def semi_join(
    df: DataFrame, filter_keys: DataFrame, match_nulls: bool = False
) -> DataFrame:
    """Return the rows of `df` that match a row of `filter_keys` on all of its columns.

    Handles skew in `filter_keys`. If `df` may be skewed, use an inner `join_dimension` instead.
    """
    renamed_keys = filter_keys.toDF(
        *(f"_wanted_{name}" for name in filter_keys.columns)
    )
    renamed_keys = (
        F.broadcast(renamed_keys)
        if fits_broadcast(renamed_keys)
        else renamed_keys.distinct()
    )
    equals = F.equal_null if match_nulls else eq
    join_conditions = [
        equals(F.col(name), F.col(f"_wanted_{name}")) for name in filter_keys.columns
    ]
    return df.join(renamed_keys, join_conditions, "left_semi")
