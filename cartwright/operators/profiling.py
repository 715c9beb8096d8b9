"""Exact column statistics from a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.functions.numbers import zero_if_null


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts and the count of its most frequent value.

    Each row is unpivoted into one struct per column. The struct has a field for each data type in
    the table, so values are compared in their native type and never cast to strings.
    """
    field_by_type = {
        dtype: f"value_{index}"
        for index, dtype in enumerate(dict.fromkeys(dict(df.dtypes).values()))
    }

    def build_cell(index: int, name: str, dtype: str) -> Column:
        values = (
            (
                F.col(name) if field_type == dtype else F.lit(None).cast(field_type)
            ).alias(field_name)
            for field_type, field_name in field_by_type.items()
        )
        return F.struct(F.lit(index).alias("at"), *values)

    cells = F.array(
        *(build_cell(index, *column) for index, column in enumerate(df.dtypes))
    )
    unpivoted = df.select(F.inline(cells))
    has_value = F.array_contains(
        F.array(*map(F.isnotnull, field_by_type.values())), True
    )
    frequency = F.col("count")
    statistics = (
        unpivoted.groupBy(unpivoted.columns)
        .count()
        .groupBy("at")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(~has_value, frequency)).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.max(F.when(has_value, frequency)).alias("top_count"),
        )
    )
    column_names = df.sparkSession.tvf.posexplode(F.lit(df.columns)).toDF(
        "at", "column_name"
    )
    counts = (zero_if_null(name).alias(name) for name in statistics.columns[1:])
    return column_names.join(statistics, "at", "left").select("column_name", *counts)
