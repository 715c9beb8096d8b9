"""Readers and writers for pipe-delimited CSV and plain text files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.functions.text import DELIMITER
from cartwright.operators.joins import join_dimension
from cartwright.sources.files import rename_single_part_file
from cartwright.sources.scratch import materialize

# Preserve delimiters, quotes, backslashes, surrounding whitespace and line breaks on a round trip.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, output_dir: str, sep: str = DELIMITER) -> None:
    """Overwrite `output_dir` with CSV files that each have a header."""
    writer = df.write.options(
        **_CSV_DIALECT, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.csv(output_dir, mode="overwrite", sep=sep, quoteAll=True)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    sep: str = DELIMITER,
    infer_types: bool = True,
) -> DataFrame:
    """Read CSV files using `schema`, or using the header for column names if it is omitted.

    Without a schema, columns are strings unless `infer_types` is set, which costs an extra pass.
    Empty fields are null. The read fails if a file's header does not match the column names. Values
    may span lines, so files are not splittable: a large feed should arrive as many files.
    """
    reader = spark.read.options(**_CSV_DIALECT, sep=sep, multiLine=True)
    return reader.csv(path, schema, inferSchema=infer_types, enforceSchema=False)


def write_text_file(
    df: DataFrame,
    record: Column,
    order_by: Sequence[str],
    output_dir: str,
    file_name: str,
) -> None:
    """Overwrite `output_dir` with a single text file of sorted records. For small reports only."""
    sorted_df = df.repartition(1).sortWithinPartitions(*order_by)
    write_text_partitions(sorted_df.select(record), output_dir)
    rename_single_part_file(df.sparkSession, output_dir, file_name)


def write_text_partitions(lines: DataFrame, output_dir: str) -> None:
    """Overwrite `output_dir` with exactly one UTF-8 file per partition of single-column `lines`."""
    lines.write.mode("overwrite").option("maxRecordsPerFile", 0).text(output_dir)


def read_numbered_lines(
    spark: SparkSession, input_dir: str, *parsed_columns: Column
) -> DataFrame:
    """Read `parsed_columns` from each line (`value`), with its `file` and line number (`place`).

    Large files are read in parallel splits, each numbering its lines with an increasing id. The
    sizes of the preceding splits convert that id to a 1-based line number. `file_id` is a numeric
    surrogate key for the file name that is cheaper to shuffle and sort.
    """
    lines = spark.read.text(input_dir).select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"),
        *parsed_columns,
    )
    lines = materialize(lines, "text-lines")
    splits = lines.groupBy("file", "split").agg(
        F.count("*").alias("size"), F.max("id").alias("last")
    )
    window = Window.partitionBy("file").orderBy("split")
    offsets = splits.select(
        "file",
        "split",
        F.first("last").over(window).alias("file_id"),
        (F.sum("size").over(window) - F.col("last")).alias("shift"),
    )
    return (
        join_dimension(
            lines,
            materialize(offsets, "text-splits"),
            ["file", "split"],
            spread_by="id",
        )
        .withColumn("place", F.col("id") + F.col("shift"))
        .drop("split", "id", "shift")
    )
