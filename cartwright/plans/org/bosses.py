"""Find each employee's direct manager, or an ancestor who meets a salary threshold."""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.jobs import job
from cartwright.operators.ancestry import build_ancestor_tiers
from cartwright.operators.joins import join_dimension
from cartwright.operators.running import running_min, with_running_aggregates
from cartwright.sources.feeds import EMPLOYEES
from cartwright.sources.lakehouse import TRUSTED, Lakehouse
from cartwright.sources.scratch import materialize

SALARY_RATIO = 2.0

type Pick = Literal["min_id", "nearest"]


def find_higher_paid_manager(
    employees: DataFrame, ratio: float = SALARY_RATIO, pick: Pick = "min_id"
) -> DataFrame:
    """Find each employee's lowest-id or nearest manager earning at least `ratio` times their salary.

    Returns `boss_id`, `depth` and `boss_salary`, all null if no manager qualifies. A null salary
    never qualifies, but does not stop the search. The first, short segment of each reporting line
    is scanned directly. In very deep hierarchies, the longer segments above use a sort-based search.
    """
    employee_struct = F.struct(F.col("employee_id").alias("id"), "salary")
    base_tier, *upper_tiers = build_ancestor_tiers(
        employees, "employee_id", "manager_id", employee_struct
    )

    def build_candidate_key(manager: Column, depth: Column) -> Column:
        qualifies = (manager.id != F.col("node")) & (manager.salary >= F.col("needed"))
        return F.when(qualifies, _manager_sort_key(manager, depth, pick))

    search_state = base_tier.withColumn(
        "needed", F.col("stretch")[0].salary.cast("bigint") * ratio
    ).select(
        F.col("node").alias("employee_id"),
        "needed",
        F.array_min(F.transform("stretch", build_candidate_key)).alias("best"),
        F.size("stretch").alias("passed"),
        "beyond",
    )
    for tier in upper_tiers:
        search_state = _search_tier(materialize(search_state, "searches"), tier, pick)
    return search_state.selectExpr(
        "employee_id",
        "best.boss.id AS boss_id",
        "best.depth",
        "best.boss.salary AS boss_salary",
    )


def _manager_sort_key(manager: Column, depth: Column, pick: Pick) -> Column:
    """Wrap a manager and their depth in a struct that sorts the preferred manager first."""
    rank = {"min_id": manager.id, "nearest": depth}[pick]
    return F.struct(rank.alias("rank"), depth.alias("depth"), manager.alias("boss"))


def _search_tier(search_state: DataFrame, tier: DataFrame, pick: Pick) -> DataFrame:
    """Advance each search through the path segment at `beyond`, without copying it per employee.

    A segment's managers and the employees searching it are sorted together by descending salary
    (required salary for employees), so each employee's match is the running minimum sort key.

    In a cycle that match may be the employee, so the runner-up is tracked too: the best candidate
    that lost a comparison. This takes two rows per manager, one to compare against the running
    minimum and one to update it. `nearest` needs no runner-up, because every manager past the
    employee has already been visited.
    """
    needs_runner_up = pick == "min_id"
    managers = tier.select("node", F.posexplode("stretch").alias("depth", "boss"))
    candidates = managers.filter("boss.salary IS NOT NULL").select(
        F.col("node").alias("beyond"),
        F.col("boss.salary").alias("needed"),
        _manager_sort_key(F.col("boss"), F.col("depth"), pick).alias("offer"),
        F.explode(F.lit([False, True] if needs_runner_up else [True])).alias(
            "has_entered"
        ),
    )
    combined = materialize(
        candidates.unionByName(search_state, allowMissingColumns=True), "queue"
    )
    order_by = [-F.col("needed"), "employee_id", "offer", "has_entered"]
    active_key = F.when(F.col("has_entered"), F.col("offer"))
    ranked = with_running_aggregates(
        combined, ["beyond"], order_by, first=running_min(active_key)
    ).filter(active_key.isNull())
    if needs_runner_up:
        losing_key = F.expr(
            "IF(offer.boss.id != first.boss.id, greatest(offer, first), NULL)"
        )
        ranked = with_running_aggregates(
            materialize(ranked, "queue"),
            ["beyond"],
            order_by,
            second=running_min(losing_key),
        )
    search_results = ranked.filter(F.isnull("offer"))

    segment_links = tier.selectExpr(
        "node AS beyond", "beyond AS next", "size(stretch) AS length"
    )
    runner_up = F.col("second") if needs_runner_up else None
    tier_best = F.when(
        F.expr("first.boss.id != employee_id"), F.col("first")
    ).otherwise(runner_up)
    adjusted_key = F.when(
        tier_best.isNotNull(),
        _manager_sort_key(tier_best.boss, tier_best.depth + F.col("passed"), pick),
    )
    return join_dimension(
        search_results,
        segment_links,
        "beyond",
        spread_by="employee_id",
        key_usage=search_state,
    ).select(
        "employee_id",
        "needed",
        F.least("best", adjusted_key).alias("best"),
        (F.col("passed") + F.col("length")).alias("passed"),
        F.col("next").alias("beyond"),
    )


def with_manager_name(employees: DataFrame) -> DataFrame:
    """Return each employee with their direct manager's name, or null if there is no manager."""
    manager_names = employees.select("employee_id", "employee_name").toDF(
        "manager_id", "boss_name"
    )
    joined = join_dimension(
        employees, manager_names, "manager_id", spread_by="employee_id"
    )
    return joined.select("employee_id", "employee_name", "boss_name")


@job
def direct_boss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the name of each employee's direct manager."""
    return with_manager_name(EMPLOYEES.read(spark, data_dir))


@job
def qualifying_boss(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    ratio: float = SALARY_RATIO,
) -> DataFrame:
    """Publish each employee's lowest-id manager earning at least `ratio` times their salary."""
    lake = lake or Lakehouse.scratch(spark)
    managers = find_higher_paid_manager(EMPLOYEES.read(spark, data_dir), ratio)
    published = lake.publish(
        managers.select("employee_id", "boss_id"), TRUSTED, "qualifying_bosses"
    )
    return lake.save_managed(published, TRUSTED, "qualifying_bosses").orderBy(
        "employee_id"
    )


@job
def nearest_qualifying_boss(
    spark: SparkSession, data_dir: str, ratio: float = SALARY_RATIO
) -> DataFrame:
    """Find each employee's nearest manager earning at least `ratio` times their salary."""
    return find_higher_paid_manager(
        EMPLOYEES.read(spark, data_dir), ratio, pick="nearest"
    )
