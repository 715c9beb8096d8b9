"""Validation, deduplication and audit columns for keyed tables."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.operators.ranking import first_per_key

LOAD_TIMESTAMP_COLUMN = "load_timestamp"


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows predicate pushdown."""
    return df.filter(reduce(and_, map(F.isnotnull, columns)))


def dedup_order(
    df: DataFrame, key: str, order_by: Sequence[Column] = ()
) -> list[Column]:
    """Return `order_by` plus the non-key columns as tiebreakers, in order, ascending, nulls last."""
    return [*order_by, *(F.asc_nulls_last(name) for name in df.columns if name != key)]


def clean_table(
    df: DataFrame,
    key: str,
    required: Sequence[str] = (),
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Drop rows with a null key or required column, then deduplicate by key.

    Keeps the entire first row in `dedup_order`, so the result is independent of partitioning and
    input order.
    """
    valid_rows = filter_not_null(df, key, *required)
    if df.columns == [key]:
        return valid_rows.distinct()
    return first_per_key(valid_rows, [key], dedup_order(df, key, order_by))


def mark_survivors(
    df: DataFrame, key: str, order_by: Sequence[Column], salt: str
) -> DataFrame:
    """Keep every row, and set `is_survivor` on exactly one per key: the first in `order_by`.

    Rows are first ranked by key and `salt`, a non-null column. Only the top row of each salt is
    then ranked by key, so the duplicates of a hot key are never shuffled to a single task.
    """
    salted_window = Window.partitionBy(key, salt).orderBy(*order_by)
    final_window = Window.partitionBy(key, "_lost_in").orderBy(*order_by)
    return (
        df.withColumn(
            "_lost_in", F.when(F.row_number().over(salted_window) > 1, F.col(salt))
        )
        .withColumn(
            "is_survivor",
            F.isnull("_lost_in") & (F.row_number().over(final_window) == 1),
        )
        .drop("_lost_in")
    )


def add_audit_column(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add a constant `load_timestamp` column set to `loaded_at`, or to the time of this call."""
    return df.withColumn(LOAD_TIMESTAMP_COLUMN, F.lit(loaded_at or datetime.now(UTC)))
