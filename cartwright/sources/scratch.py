"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cartwright.sources.files import TemporaryFolder

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)
_INTERMEDIATE_FOLDERS: ContextVar[list[TemporaryFolder]] = ContextVar(
    "copies_on_the_way"
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartwright-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a temporary folder in shared storage, deleted on application exit at the latest."""
    return TemporaryFolder(spark, get_checkpoint_folder(spark), f"cartwright-{label}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Use this when partitioning and ordering must be preserved."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_folder(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared storage as Parquet and return a DataFrame that reads it.

    This truncates lineage and survives executor loss. Unlike a checkpoint, the result supports
    column pruning and gives the optimizer accurate size statistics. The files are kept until
    `release` is called or the application exits.
    """
    folder = create_scratch_folder(df.sparkSession, label)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(folder.path, mode="append")
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    _INTERMEDIATE_FOLDERS.get([]).append(folder)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. They must no longer be in use."""
    for df in dfs:
        _MATERIALIZED_FOLDERS.pop(df).remove()


def replace_materialized(
    previous_df: DataFrame, next_df: DataFrame, label: str
) -> DataFrame:
    """`materialize` the next iteration's state, then `release` the state it was derived from."""
    materialized_df = materialize(next_df, label)
    release(previous_df)
    return materialized_df


def materialize_with_cleanup(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """`materialize` the result of `compute`, then delete its intermediate materializations."""
    token = _INTERMEDIATE_FOLDERS.set(intermediate_folders := [])
    try:
        result = compute()
    finally:
        _INTERMEDIATE_FOLDERS.reset(token)
    materialized_df = materialize(result, label)
    for folder in intermediate_folders:
        folder.remove()
    return materialized_df


def take_as_literal_df(df: DataFrame, n: int) -> DataFrame:
    """Collect the first `n` rows into a local relation that can be read without a Spark job."""
    spark = df.sparkSession
    limited_jdf = df.limit(n)._jdf
    jdf = spark._jsparkSession.createDataFrame(
        limited_jdf.collectAsList(), limited_jdf.schema()
    )
    return DataFrame(jdf, spark)
