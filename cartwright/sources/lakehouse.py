"""Lakehouse layout for job output: one folder and one catalog schema per storage layer."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwright.sources.files import qualify_path
from cartwright.sources.scratch import get_checkpoint_folder
from cartwright.sources.tables import create_schema, register_table, save_managed_table

logger = logging.getLogger(__name__)

LANDING = "landing"
SILVER = "silver"
QUARANTINE = "quarantine"
TRUSTED = "trusted"
GOLD = "gold"
EXPORTS = "exports"
MODELS = "models"
RESULTS = "results"
STATE = "state"


@dataclass(frozen=True)
class Lakehouse:
    """Stores datasets in `<root>/<layer>/<name>` and names tables `<prefix><layer>.<name>`.

    `fmt` is any format that the session can read and write, such as `orc`, or `delta` if Delta Lake
    is installed.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    fmt: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lakehouse in the checkpoint folder, for runs with no output location."""
        run_id = uuid.uuid4().hex[:16]
        return cls(
            spark,
            f"{get_checkpoint_folder(spark)}/cartwright-run-{run_id}",
            f"run_{run_id}_",
        )

    def path(self, layer: str, name: str) -> str:
        """Return a dataset's qualified path, as the catalog resolves relative paths differently."""
        return qualify_path(self.spark, f"{self.root}/{layer}/{name}")

    def table_name(self, layer: str, name: str) -> str:
        """Return a table's qualified name, creating its schema if it does not exist.

        Each new schema gets a unique location to avoid conflicts with managed table files left
        behind by an earlier, transient catalog.
        """
        schema = f"{self.prefix}{layer}"
        create_schema(
            self.spark, schema, self.path(layer, f"managed-{uuid.uuid4().hex[:12]}")
        )
        return f"{schema}.{name}"

    def publish(
        self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a dataset, including all partitions, and return a DataFrame that reads it."""
        folder = self.path(layer, name)
        rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
        writer = rebalanced_df.write.option("partitionOverwriteMode", "static")
        writer.save(folder, self.fmt, "overwrite", list(partition_by))
        logger.info("Published %s", folder)
        return self.spark.read.load(folder, self.fmt, df.schema).select(df.columns)

    def register(self, layer: str, name: str, schema: StructType) -> str:
        """Register a dataset as an external table if needed, and return the table name."""
        table = self.table_name(layer, name)
        register_table(self.spark, table, schema, self.path(layer, name), self.fmt)
        return table

    def save_external(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Publish and register a dataset, and return its table."""
        self.publish(df, layer, name)
        return self.spark.table(self.register(layer, name, df.schema))

    def save_managed(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace a managed table and return it."""
        return save_managed_table(df, self.table_name(layer, name), self.fmt)
