"""Test helpers for comparing the schemas and rows of Spark and DuckDB results."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from cartwright.sources.feeds import ALL_FEEDS
from cartwright.specs import with_cleaned_feed_ctes


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB over the raw feeds in a folder, without spilling to disk."""
    with duckdb.connect(
        config={"temp_directory": "", "memory_limit": "6GB"}
    ) as connection:
        for feed in ALL_FEEDS:
            path = Path(data_dir, f"{feed.name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(feed.name)
        return pa.table(connection.sql(statement))


def query_cleaned(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB over the cleaned feeds."""
    return run_sql(with_cleaned_feed_ctes(query), data_dir)


def query_cleaned_rows(query: str, data_dir: str) -> list[tuple]:
    """Return the result of `query_cleaned` as plain tuples."""
    return list(
        zip(*(column.to_pylist() for column in query_cleaned(query, data_dir).columns))
    )


def get_query_plan(df: DataFrame) -> str:
    """Return the physical plan printed by `df.explain()`."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats approximately."""
    assert _normalize_type(actual.schema) == _normalize_type(expected.schema)
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (f.name, "ascending") for f in sort_fields if not pa.types.is_nested(f.type)
    ]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        if actual[field.name].equals(expected[field.name]):
            continue
        values = expected[field.name].to_pylist()
        expected_values = (
            pytest.approx(values, rel=1e-9)
            if pa.types.is_floating(field.type)
            else values
        )
        assert actual[field.name].to_pylist() == expected_values, field.name


def _normalize_type(dtype: pa.Schema | pa.DataType) -> list | str:
    """Strip nullability and list element names from a type, as they differ between engines."""
    if isinstance(dtype, pa.Schema) or pa.types.is_struct(dtype):
        return [(field.name, _normalize_type(field.type)) for field in dtype]
    return (
        [_normalize_type(dtype.value_type)] if pa.types.is_list(dtype) else str(dtype)
    )
