"""Span-of-control metrics, aggregated bottom-up without building the transitive closure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.numbers import zero_if_null
from cartwright.jobs import job
from cartwright.operators.ancestry import aggregate_subtrees
from cartwright.operators.cleaning import filter_not_null
from cartwright.operators.joins import join_dimension
from cartwright.operators.running import running_max, with_running_aggregates
from cartwright.plans.org.structure import find_reporting_line_ends
from cartwright.sources.feeds import EMPLOYEES
from cartwright.sources.scratch import materialize


@job
def manager_span_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headcount, payroll and number of levels under each manager."""
    return spans(EMPLOYEES.read(spark, data_dir))


def spans(employees: DataFrame) -> DataFrame:
    """Compute `direct_reports`, `all_reports`, `payroll` and `levels_below` for each manager.

    Only managers of at least one other employee are included. Each cycle is broken by removing the
    edge from its lowest id to that employee's manager, which leaves a forest. The cycle becomes the
    path from that root down to its former manager, the cycle's tail (`to_foot` is the distance to it).
    """
    endpoints = find_reporting_line_ends(employees)
    nodes = materialize(
        employees.drop("employee_name").join(endpoints, "employee_id"), "people"
    )
    is_root = F.col("employee_id") == F.col("end")
    cycle_tails = filter_not_null(nodes.filter(is_root), "ring_length")
    cycle_tails = cycle_tails.selectExpr("manager_id AS employee_id", "0 AS to_foot")
    forest = nodes.join(cycle_tails, "employee_id", "left").select(
        F.col("employee_id").alias("node"),
        F.when(~is_root, F.col("manager_id")).alias("parent"),
        F.lit(1).cast("bigint").alias("headcount"),
        zero_if_null("salary").cast("bigint").alias("pay"),
        F.lit(0).alias("height"),
        "to_foot",
    )
    totals = aggregate_subtrees(
        forest, sums=["headcount", "pay"], distances=["height", "to_foot"]
    )
    subtrees = nodes.join(
        totals.withColumnRenamed("node", "employee_id"), "employee_id"
    )
    subtrees = materialize(subtrees, "subtrees")

    reports = subtrees.filter(F.col("manager_id") != F.col("employee_id"))
    team_stats = reports.groupBy(F.col("manager_id").alias("employee_id")).agg(
        F.count("*").alias("direct_reports"),
        zero_if_null(F.max(F.when(F.isnull("to_foot"), F.col("height") + 1))).alias(
            "side_height"
        ),
    )
    managers = materialize(subtrees.join(team_stats, "employee_id"), "managers")
    cycle_managers = _adjust_cycle_totals(filter_not_null(managers, "to_foot")).select(
        managers.columns
    )
    return cycle_managers.union(managers.filter(F.isnull("to_foot"))).select(
        F.col("employee_id").alias("manager_id"),
        "direct_reports",
        (F.col("headcount") - 1).alias("all_reports"),
        (F.col("pay") - zero_if_null("salary")).alias("payroll"),
        F.col("height").cast("int").alias("levels_below"),
    )


def _adjust_cycle_totals(members: DataFrame) -> DataFrame:
    """Assign each cycle member its root's totals, and include wraparound paths in its height.

    Employees in a higher member's subtree reach a lower member via the cycle's root and tail.
    """
    root_totals = members.filter(F.col("employee_id") == F.col("end")).select(
        "end", "headcount", "pay"
    )
    distance_to_tail = F.col("side_height") + F.col("ring_length") - F.col("to_foot")
    max_distances = with_running_aggregates(
        members, ["end"], [-F.col("to_foot")], far=running_max(distance_to_tail)
    )
    max_distances = max_distances.select(
        "end", (F.col("to_foot") - 1).alias("to_foot"), "far"
    )
    return (
        join_dimension(
            members.drop("headcount", "pay"),
            root_totals,
            "end",
            spread_by="employee_id",
        )
        .join(max_distances, ["end", "to_foot"], "left")
        .withColumn("height", F.greatest("height", F.col("far") + F.col("to_foot")))
    )
