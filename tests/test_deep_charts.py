"""Tests for correctness and shuffle size on org hierarchies with very long chains or cycles."""

from random import Random

import numpy as np
import pytest

from cartwright.concurrency import run_concurrently
from cartwright.operators import ancestry
from cartwright.plans.org.bosses import find_higher_paid_manager
from cartwright.plans.org.spans import spans
from cartwright.plans.org.structure import hierarchy_paths, pay_by_level
from cartwright.sources.feeds import EMPLOYEES
from tests.comparison import rows_of
from tests.feeds import write_feed
from tests.scaling import measured_work

NUM_EMPLOYEES = 10_000


def write_employees(data_dir, managers, salaries) -> str:
    rows = [
        (n, None, salary, manager_id)
        for n, (salary, manager_id) in enumerate(zip(salaries, managers))
    ]
    return write_feed(data_dir, EMPLOYEES, rows)


def reference_hierarchy_results(managers, salaries) -> dict[str, list]:
    """Compute expected results by traversing ancestors level by level until a root or cycle."""
    size = len(managers)
    parents = np.array(
        [
            size if manager_id is None else min(manager_id, size)
            for manager_id in managers
        ]
    )
    salary_array = np.array(salaries, float)
    visited = np.eye(size, size + 1, dtype=bool)
    visited[:, size] = True
    best_matches = {
        strategy: np.full((size, 2), size) for strategy in ("min_id", "nearest")
    }
    direct_reports, total_reports, payroll, levels = np.zeros((4, size), int)
    employees = ancestors = np.arange(size)
    for depth in range(1, size):
        ancestors = parents[ancestors]
        employees, ancestors = np.stack([employees, ancestors])[
            :, ~visited[employees, ancestors]
        ]
        visited[employees, ancestors], levels[ancestors] = True, depth
        np.add.at(direct_reports, ancestors, int(depth == 1))
        np.add.at(total_reports, ancestors, 1)
        np.add.at(
            payroll, ancestors, np.nan_to_num(salary_array[employees]).astype(int)
        )
        for strategy, matches in best_matches.items():
            current_ids = matches[employees, 0]
            is_better = (
                ancestors < current_ids if strategy == "min_id" else current_ids == size
            )
            mask = is_better & (salary_array[ancestors] >= 2 * salary_array[employees])
            matches[employees[mask], 0], matches[employees[mask], 1] = (
                ancestors[mask],
                depth,
            )
    results = {
        strategy: [
            (
                (n, None, None, None)
                if manager_id == size
                else (n, manager_id, depth, salaries[manager_id])
            )
            for n, (manager_id, depth) in enumerate(matches.tolist())
        ]
        for strategy, matches in best_matches.items()
    }
    totals = zip(range(size), direct_reports, total_reports, payroll, levels)
    return results | {"spans": [row for row in totals if row[2]]}


def assert_matches_reference(spark, data_dir, managers, salaries):
    employees_df = EMPLOYEES.read(spark, write_employees(data_dir, managers, salaries))
    expected = reference_hierarchy_results(managers, salaries)

    def check_query(name):
        with measured_work(spark) as metrics:
            result_df = (
                spans(employees_df)
                if name == "spans"
                else find_higher_paid_manager(employees_df, pick=name)
            )
            assert sorted(rows_of(result_df)) == expected[name]
        assert metrics["shuffled_bytes"] < 40e6

    run_concurrently(spark, check_query, list(expected))


def test_branching_cycles_and_missing_salaries_across_tiers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ancestry, "PASSES_WITHOUT_TIERS", 2)
    monkeypatch.setattr(ancestry, "NODES_PER_LANDMARK", 4)
    rng = Random(1)
    managers = [*range(1, 60), 0, 60, None, 999, 64, 63]
    managers += [
        rng.choice([n - 1, n - 1, rng.randrange(n)]) for n in range(len(managers), 300)
    ]
    salaries = [
        0,
        *(rng.choice([None, 0, -5, rng.randint(1, 1000)]) for _ in managers[1:]),
    ]
    assert_matches_reference(spark, tmp_path, managers, salaries)


@pytest.mark.parametrize("top", [None, 0], ids=["chain", "ring"])
def test_single_chain_or_cycle_spanning_all_employees(spark, tmp_path, top):
    managers = [*range(1, NUM_EMPLOYEES), top]
    salaries = list(range(NUM_EMPLOYEES))
    assert_matches_reference(spark, tmp_path, managers, salaries)
    with measured_work(spark) as metrics:
        if top is None:
            salary_by_depth = enumerate(reversed(salaries))
            levels = [
                (NUM_EMPLOYEES - 1, depth, 1, pay, pay, pay, 0, 0)
                for depth, pay in salary_by_depth
            ]
            assert sorted(rows_of(pay_by_level(spark, str(tmp_path)))) == levels
        else:
            paths = [(n, "cyclic", None, None, None) for n in range(NUM_EMPLOYEES)]
            assert sorted(rows_of(hierarchy_paths(spark, str(tmp_path)))) == paths
    assert metrics["shuffled_bytes"] < 40e6
