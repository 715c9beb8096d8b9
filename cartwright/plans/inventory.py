"""Metadata reports for stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.jobs import job
from cartwright.sources.feeds import EMPLOYEES, MATCHES
from cartwright.sources.lakehouse import LANDING, Lakehouse
from cartwright.sources.tables import describe_table


@job
def stored_table_detail(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Save raw matches as an external table and employees as a managed table, and describe both."""
    lake = lake or Lakehouse.scratch(spark)
    lake.save_external(MATCHES.read(spark, data_dir), LANDING, MATCHES.name)
    lake.save_managed(EMPLOYEES.read(spark, data_dir), LANDING, EMPLOYEES.name)

    def describe(name: str) -> DataFrame:
        detail = describe_table(spark, lake.table_name(LANDING, name))
        return detail.select(F.lit(name).alias("table_name"), "*")

    return describe(MATCHES.name).unionByName(describe(EMPLOYEES.name))
