"""Utilities to create, replace, append to and describe catalog tables."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwright.operators.cleaning import clean_table
from cartwright.operators.joins import fits_broadcast, semi_join
from cartwright.operators.skipping import cluster_by_keys, prune_by_key_ranges
from cartwright.sources.files import make_folder, qualify_path


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a schema if it does not exist, storing its managed tables under `location`."""
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION '{escaped_location}'")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def register_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    folder: str,
    fmt: str = "parquet",
) -> None:
    """Register a folder as an external table, or refresh the table if it is already registered."""
    if spark.catalog.tableExists(name):
        if _get_table_properties(spark, name)["Location"] != qualify_path(
            spark, folder
        ):
            raise ValueError(f"Table {name} already exists, but not over {folder}")
        spark.catalog.refreshTable(name)
    else:
        replace_table(spark, name, schema, folder, fmt)


def replace_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    folder: str | None = None,
    fmt: str = "parquet",
) -> None:
    """Create or replace a table: external if `folder` is given, otherwise managed and empty."""
    drop_table(spark, name)
    if folder is not None:
        make_folder(spark, folder)
    spark.catalog.createTable(name, folder, fmt, schema)


def save_managed_table(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Replace a managed table's definition and data, and return the table.

    The table is created before any data is written, so an interrupted run leaves no orphaned
    files that would block the next run.
    """
    replace_table(df.sparkSession, name, df.schema, fmt=fmt)
    df.write.insertInto(name, overwrite=True)
    return df.sparkSession.table(name)


def insert_new_keys(df: DataFrame, name: str, key: str) -> None:
    """Insert the smallest row for each key not yet in the table. Existing rows are never updated.

    The load is idempotent: rerunning it adds no duplicates and completes an interrupted append.
    Only the incoming key ranges are scanned. Concurrent writers are not supported.
    """
    target_df = df.sparkSession.table(name)
    existing_keys = target_df.select(key)
    if not fits_broadcast(existing_keys):
        existing_keys = semi_join(
            prune_by_key_ranges(existing_keys, df, key), df.select(key)
        )
    # Avoid an anti join: Spark would push it below the deduplication and shuffle every duplicate.
    existing_keys = existing_keys.withColumn("_is_stored", F.lit(True))
    new_rows = (
        clean_table(df, key)
        .join(existing_keys, key, "left")
        .filter(F.isnull("_is_stored"))
    )
    cluster_by_keys(
        new_rows.select(target_df.columns), [key], size_of=df
    ).write.insertInto(name)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Summarize a table in one row: type, row and column counts, format, location, file stats."""
    properties = _get_table_properties(spark, name)
    location = properties["Location"]
    table_df = spark.table(name)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    return (
        table_df.select(F.lit(None).cast("bigint").alias("length"))
        .unionByName(files_df.select("length"))
        .agg(
            F.lit(properties["Type"] == "MANAGED").alias("is_managed"),
            F.count_if(F.isnull("length")).alias("num_rows"),
            F.lit(len(table_df.columns)).alias("num_columns"),
            F.lit(properties["Provider"].lower()).alias("format"),
            F.lit(location).alias("location"),
            F.count("length").alias("num_files"),
            F.coalesce(F.sum("length"), F.lit(0)).alias("size_bytes"),
        )
    )


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    properties = dict(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name}").drop("comment").collect()
    )
    return {
        **properties,
        "Location": qualify_path(spark, unquote(properties["Location"])),
    }
