"""File system utilities for operations that DataFrame readers and writers do not support.

They use the Hadoop FileSystem API, so they work on any storage that Spark can read and write.
"""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_HADOOP_PATH = "org.apache.hadoop.fs.Path"
_SPARK_PARQUET = "org.apache.spark.sql.execution.datasources.parquet"


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, _HADOOP_PATH)(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _uri_to_path(spark: SparkSession, uri: str):
    return getattr(spark._jvm, _HADOOP_PATH)(getattr(spark._jvm, "java.net.URI")(uri))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match a glob pattern."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def detect_format(spark: SparkSession, folder: str) -> str | None:
    """Return the format of a completed Spark write based on a part file's extension, or None."""
    if exists(spark, f"{folder}/_SUCCESS"):
        file_system, path = _get_fs_and_path(spark, folder)
        statuses = file_system.listStatusIterator(path)
        while statuses.hasNext():
            if (name := statuses.next().getPath().getName()).startswith("part-"):
                return name.rpartition(".")[2]
    return None


def read_parquet_schema(df: DataFrame) -> StructType:
    """Read the schema from the first input file's footer, avoiding a schema inference job."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not files:
        return df.schema
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(), _uri_to_path(spark, files[0])
    )
    converter = getattr(spark._jvm, f"{_SPARK_PARQUET}.ParquetToSparkSchemaConverter")
    convert = converter(spark._jsparkSession.sessionState().conf()).convert
    return StructType.fromJson(
        json.loads(convert(footer.getFileMetaData().getSchema()).json())
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the folders in `parent` that contain a `_SUCCESS` marker."""
    file_system, marker_pattern = _get_fs_and_path(spark, f"{parent}/*/_SUCCESS")
    statuses = file_system.globStatus(marker_pattern) or []
    return sorted(status.getPath().getParent().getName() for status in statuses)


def rename_single_part_file(spark: SparkSession, folder: str, name: str) -> None:
    """Rename the single part file in `folder` so that consumers have a predictable file name."""
    file_system, part_pattern = _get_fs_and_path(spark, f"{folder}/part-*")
    (part_file,) = file_system.globStatus(part_pattern)
    if not file_system.rename(
        part_file.getPath(), _get_fs_and_path(spark, f"{folder}/{name}")[1]
    ):
        raise OSError(f"Could not create {folder}/{name}")


class TemporaryFolder:
    """A temporary folder in `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._made = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)
