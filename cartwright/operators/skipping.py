"""Cluster rows by key range so that key lookups benefit from Parquet data skipping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from cartwright.operators.cleaning import filter_not_null
from cartwright.operators.joins import fits_broadcast

MAX_RANGES = 128


def cluster_by_keys(
    df: DataFrame, keys: Sequence[str], size_of: DataFrame | None = None
) -> DataFrame:
    """Sort rows by `keys` so that each file, row group and page covers a narrow key range.

    Small inputs skip the shuffle. `size_of` is a DataFrame whose known size bounds that of `df`.
    """
    is_small = fits_broadcast(df if size_of is None else size_of)
    return (df if is_small else df.repartitionByRange(*keys)).sortWithinPartitions(
        *keys
    )


def prune_by_key_ranges(df: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Filter a table written with `cluster_by_keys` to the key ranges covering `lookup_keys`.

    Keeps all rows whose `key` matches or is null, and possibly other rows within those ranges.
    A table that is small enough to broadcast is returned unfiltered.
    """
    if fits_broadcast(df):
        return df
    key_type = df.schema[key].dataType
    ranges = _compute_key_ranges(
        filter_not_null(lookup_keys, key).select(F.col(key).alias("key")), key_type
    )
    range_filters = [
        F.col(key).between(*(F.lit(bound).cast(key_type) for bound in bounds))
        for bounds in ranges
    ]
    return df.filter(_any_of([F.isnull(key), *range_filters]))


def _compute_key_ranges(keys: DataFrame, key_type: DataType) -> list[tuple[str, str]]:
    """Return at most `MAX_RANGES` ranges that cover all keys.

    Bounds are strings to avoid time zone conversion. With few keys, each gets its own range.
    Otherwise, the key span is split into equal-width buckets and adjacent non-empty buckets are
    merged, so late-arriving keys do not force a scan of everything between them and recent keys.
    """
    distinct_keys = (
        keys.distinct().select(F.col("key").cast("string")).take(MAX_RANGES + 1)
    )
    if len(distinct_keys) <= MAX_RANGES:
        return [(key, key) for (key,) in distinct_keys]
    numeric_key = _to_numeric_key(F.col("key"), key_type)
    min_key, max_key = keys.agg(F.min(numeric_key), F.max(numeric_key)).first()
    bucket = F.floor((numeric_key - min_key) / ((max_key - min_key) or 1) * MAX_RANGES)
    bounds = (agg("key").cast("string") for agg in (F.min, F.max))
    ranges, previous_bucket_id = [], None
    for bucket_id, lower, upper in sorted(keys.groupBy(bucket).agg(*bounds).collect()):
        ranges.append(
            (ranges.pop()[0] if bucket_id - 1 == previous_bucket_id else lower, upper)
        )
        previous_bucket_id = bucket_id
    return ranges


def _to_numeric_key(key: Column, key_type: DataType) -> Column:
    """Map a numeric, string, date or timestamp key to a monotonically non-decreasing double."""
    if isinstance(key_type, StringType):
        key = F.conv(F.rpad(F.hex(key), 12, "0"), 16, 10)
    elif not isinstance(key_type, NumericType):
        key = F.unix_date(key.cast("date"))
    return key.cast("double")


def _any_of(conditions: Sequence[Column]) -> Column:
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )
