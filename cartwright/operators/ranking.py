"""Top-N selection, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.sources.scratch import take_as_literal_df


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default), Spark also
    applies the limit before the shuffle, so each task shuffles at most `n` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order`."""
    return top_n_per_group(df, keys, order, 1, "_position").drop("_position")


def top_n_rows(
    df: DataFrame,
    order: Sequence[Column],
    n: int,
    top_candidates: DataFrame | None = None,
) -> DataFrame:
    """Return the top `n` rows with their `position`, computed once. Each task keeps only `n` rows.

    `top_candidates` is a fast path for an expensive `df` and must be a prefix of its sorted rows,
    of any length. If it has at least `n` rows, `df` is never evaluated.
    """

    def take_top_n(source_df: DataFrame) -> DataFrame:
        position = F.row_number().over(Window.orderBy(*order))
        return take_as_literal_df(
            source_df.orderBy(*order).limit(n).withColumn("position", position), n
        )

    if (
        top_candidates is not None
        and len((top_rows := take_top_n(top_candidates)).select("position").collect())
        == n
    ):
        return top_rows
    return take_top_n(df)
