"""Org hierarchy structure: reporting lines, transitive closure and integrity checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.numbers import zero_if_null
from cartwright.jobs import job
from cartwright.operators.ancestry import (
    CYCLIC,
    ORPHANED,
    ROOTED,
    build_ancestor_paths,
    line_ends,
)
from cartwright.operators.joins import join_dimension
from cartwright.sources.feeds import EMPLOYEES
from cartwright.sources.scratch import materialize


def build_reporting_lines(employees: DataFrame) -> DataFrame:
    """Build each employee's reporting line with `build_ancestor_paths`."""
    paths = build_ancestor_paths(employees, "employee_id", "manager_id")
    return paths.withColumnRenamed("node", "employee_id")


def find_reporting_line_ends(employees: DataFrame) -> DataFrame:
    """Find the endpoint of each employee's reporting line with `line_ends`."""
    endpoints = line_ends(employees, "employee_id", "manager_id")
    return endpoints.withColumnRenamed("node", "employee_id")


def _explode_with_depth(path: Column, output_col: str) -> Column:
    return F.posexplode(path).alias("depth", output_col)


def find_all_managers(employees: DataFrame) -> DataFrame:
    """Return every `ancestor_id` of each employee with its `depth`, including unknown managers."""
    path_with_unknown = F.array_append("line", F.col("beyond"))
    path = F.when(F.col("status") == ORPHANED, path_with_unknown).otherwise(
        F.col("line")
    )
    ancestors = build_reporting_lines(employees).select(
        "employee_id", _explode_with_depth(path, "ancestor_id")
    )
    return ancestors.filter(F.col("depth") > 0).select(
        "employee_id", "ancestor_id", "depth"
    )


@job
def hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive closure: each employee's direct and indirect managers, with depth."""
    return find_all_managers(EMPLOYEES.read(spark, data_dir))


@job
def hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's depth and top-down path, both null if the path leads into a cycle."""
    employees = EMPLOYEES.read(spark, data_dir)
    classified = employees.join(find_reporting_line_ends(employees), "employee_id")
    classified = materialize(
        classified.select("employee_id", "manager_id", "status"), "line-ends"
    )
    is_cyclic = F.col("status") == CYCLIC
    paths = build_reporting_lines(classified.filter(~is_cyclic)).select(
        "employee_id",
        "status",
        F.element_at("line", -1).alias("top_id"),
        (F.size("line") - 1).alias("depth"),
        F.reverse("line").alias("path"),
    )
    cyclic = classified.filter(is_cyclic).select("employee_id", "status")
    return paths.unionByName(cyclic, allowMissingColumns=True)


@job
def hierarchy_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cycle and unknown manager, with the number of employees it leaves without a root."""
    fault_type = F.when(F.col("status") == CYCLIC, "cycle").otherwise("unknown_manager")
    return (
        line_ends(EMPLOYEES.read(spark, data_dir), "employee_id", "manager_id")
        .filter(F.col("status") != ROOTED)
        .groupBy(
            F.col("end").alias("employee_id"),
            fault_type.alias("fault"),
            F.col("ring_length").cast("int").alias("cycle_length"),
        )
        .agg(F.count("*").alias("affected_count"))
    )


@job
def pay_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headcount, salaries and pay inversions by root and depth.

    `above_direct_boss` counts employees paid more than their direct manager, and `above_all_bosses`
    those paid more than every manager above them. Null salaries are excluded from the comparisons.
    """
    employees = EMPLOYEES.read(spark, data_dir)
    endpoints = line_ends(employees, "employee_id", "manager_id", peak_of="salary")
    managers = endpoints.filter(F.col("status") == ROOTED).withColumnRenamed(
        "node", "manager_id"
    )
    manager_salaries = employees.selectExpr(
        "employee_id AS manager_id", "salary AS boss_salary"
    )
    salary = F.col("salary")
    depth = zero_if_null("length").cast("int")
    return (
        join_dimension(
            employees,
            managers.join(manager_salaries, "manager_id"),
            "manager_id",
            spread_by="employee_id",
        )
        .filter(F.isnull("manager_id") | F.isnotnull("end"))
        .groupBy(F.coalesce("end", "employee_id").alias("top_id"), depth.alias("depth"))
        .agg(
            F.count("*").alias("headcount"),
            zero_if_null(F.sum(salary)).alias("payroll"),
            F.min(salary).alias("lowest_salary"),
            F.max(salary).alias("highest_salary"),
            F.count_if(salary > F.col("boss_salary")).alias("above_direct_boss"),
            F.count_if(salary > F.col("peak")).alias("above_all_bosses"),
        )
    )
