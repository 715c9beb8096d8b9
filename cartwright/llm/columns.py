"""Column helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2 << 20


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return `text_or_empty` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def document_key() -> dict[str, Column]:
    """Return the composite key that identifies and sorts documents: id, then text hash."""
    return {
        "doc_id": F.col("doc_id").cast("bigint"),
        "variant": F.hash(text_or_empty()),
    }


def slice_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterator[Batch],
) -> Iterator[Batch]:
    """Slice batches to about `SLICE_BYTES`, as processing text uses many times its size in memory."""
    for batch in batches:
        rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def apply_batch_udf(
    func: Callable[[list], list], column: Column, return_type: str
) -> Column:
    """Apply `func` to lists of values. It must return one result of SQL `return_type` per value."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in slice_batches(batches):
            yield pa.array(func(values.to_pylist()), arrow_type)

    # Mark the UDF nondeterministic, or the optimizer re-evaluates it in every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def apply_scalar_udf(func: Callable, column: Column, return_type: str) -> Column:
    """Apply `func` to each value of a column using `apply_batch_udf`."""
    return apply_batch_udf(
        lambda values: [func(value) for value in values], column, return_type
    )


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size with its class definition, to be cached by each worker."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles as the wrapped value. A plain broadcast would pickle its class only by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def nest_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `temp_columns` without name collisions."""
    aliased = (column.alias(name) for name, column in temp_columns.items())
    return df.select(F.struct("*").alias("row"), *aliased)


def unnest_columns(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Select the fields of `row` plus `new_columns`, which replace fields of the same name."""
    field_names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in field_names}
    columns |= {name: column.alias(name) for name, column in new_columns.items()}
    return df.select(*columns.values())
