"""Compare every job that has an exact result with its reference SQL query, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from cartwright.jobs import get_all_jobs
from cartwright.specs import load_specs
from tests.comparison import assert_same_rows, get_query_plan, run_sql
from tests.scaling import huge_data_paths

JOBS = get_all_jobs()
SPECS = load_specs()

# Sort keys for the jobs that guarantee their output order.
SORT_ORDERS = {
    "abandoned_product_pairs": [("cart_count", "descending")],
    "abandonment_by_state": [("cart_count", "descending")],
    "abandonment_increase": [("product_id", "ascending"), ("month_year", "ascending")],
    "launch_month_carts": [("entry_count", "descending")],
    "league_standings": [("points", "descending"), ("team_id", "ascending")],
    "qualifying_boss": [("employee_id", "ascending")],
    "sellers_running_threshold": [("seller", "ascending")],
    "top_abandoned_products": [("total_quantity", "descending")],
}
CROSS_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
UNSCALABLE_OPERATORS = (*CROSS_JOINS, "EvalPython")


def run_selected_jobs(request, spark, data_dir):
    """Run the jobs for all selected tests that use the requesting fixture.

    Jobs run concurrently because a single job leaves cores idle. Streaming jobs run one at a
    time, because PySpark does not expect two streaming queries to start simultaneously.
    """

    def run_job(name):
        result_df = JOBS[name](spark, data_dir)
        return result_df, result_df.toArrow()

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        return {
            n: (stream_pool if n.startswith("stream_") else batch_pool).submit(
                run_job, n
            )
            for n in names
        }


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    """Run jobs on the sample data, failing any that writes a DataFrame with an unscalable plan."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not [
            operator
            for operator in (*CROSS_JOINS, "BatchEvalPython")
            if operator in plan
        ]
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        return run_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward_dir):
    with huge_data_paths(spark):
        return run_selected_jobs(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


@pytest.mark.parametrize("name", SPECS)
def test_job_matches_reference_sql_on_sample_data(sample_runs, sample_dir, name):
    result_df, actual = sample_runs[name].result()
    assert actual.num_rows > 0
    assert_same_rows(actual, run_sql(SPECS[name], sample_dir))
    if name in SORT_ORDERS:
        sort_keys = actual.select(
            [column for column, _ in SORT_ORDERS[name]]
        ).drop_null()
        assert sort_keys.equals(sort_keys.sort_by(SORT_ORDERS[name]))
    plan = get_query_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", SPECS)
def test_job_matches_reference_sql_on_edge_case_data(awkward_runs, awkward_dir, name):
    _, actual = awkward_runs[name].result()
    assert actual.num_rows > 0
    assert_same_rows(actual, run_sql(SPECS[name], awkward_dir))


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_feeds(empty_runs, empty_dir, name):
    _, actual = empty_runs[name].result()
    if name in SPECS:
        assert_same_rows(actual, run_sql(SPECS[name], empty_dir))
