"""Tests for file storage, catalog tables, scratch storage and job idempotency."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from cartwright import cli
from cartwright.jobs import get_all_jobs
from cartwright.plans.inventory import stored_table_detail
from cartwright.plans.shop import analysis
from cartwright.sources import tables
from cartwright.sources.delimited import read_csv
from cartwright.sources.feeds import EMPLOYEES, MATCHES, PAYMENTS, TEAMS
from cartwright.sources.lakehouse import GOLD, SILVER, Lakehouse
from cartwright.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    release,
    get_checkpoint_folder,
)
from cartwright.specs import load_specs
from tests.comparison import assert_same_rows, rows_of, run_sql
from tests.feeds import write_feed


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "modes.csv").write_text("pk;code\n31000000000001;card\n")
    modes_df = read_csv(spark, str(tmp_path), sep=";")
    assert modes_df.dtypes == [("pk", "bigint"), ("code", "string")]


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3), "numbers")
    assert all(
        urlparse(get_checkpoint_folder(spark)).path in file for file in df.inputFiles()
    )
    assert sorted(rows_of(df)) == [(0,), (1,), (2,)]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
@pytest.mark.parametrize("save", [Lakehouse.save_external, Lakehouse.save_managed])
def test_save_overwrites_existing_table(spark, lake, save, fmt):
    lake = Lakehouse(spark, f"{lake.root}/bob's lake", lake.prefix, fmt)
    assert save(lake, spark.range(5), GOLD, "numbers").count() == 5
    assert save(lake, spark.range(2), GOLD, "numbers").count() == 2
    detail = tables.describe_table(spark, lake.table_name(GOLD, "numbers")).first()
    assert (detail.format, detail.num_rows) == (fmt, 2)
    assert detail.is_managed == (save is Lakehouse.save_managed)


def test_save_rejects_table_registered_at_different_location(spark, lake, tmp_path):
    lake.save_external(spark.range(1), GOLD, "numbers")
    with pytest.raises(ValueError, match="already exists"):
        Lakehouse(spark, str(tmp_path), lake.prefix).save_external(
            spark.range(1), GOLD, "numbers"
        )


def test_inserts_only_new_keys(spark, lake):
    def make_batch(*rows):
        return spark.createDataFrame(rows, "value string, id int")

    table = lake.register(SILVER, "values", make_batch().schema)
    tables.insert_new_keys(make_batch(("b", 1), ("a", 1), ("c", None)), table, "id")
    for _ in range(2):
        tables.insert_new_keys(make_batch(("changed", 1), ("new", 2)), table, "id")
    assert sorted(rows_of(spark.table(table))) == [("a", 1), ("new", 2)]


def test_table_details_match_data_files(spark, awkward_dir, lake):
    details_df = stored_table_detail(spark, awkward_dir, lake)
    details_by_table = {row.table_name: row for row in details_df.collect()}
    for feed in (MATCHES, EMPLOYEES):
        detail = details_by_table[feed.name]
        table_dir = Path(urlparse(detail.location).path)
        file_sizes = [file.stat().st_size for file in table_dir.glob("part-*")]
        assert (detail.num_files, detail.size_bytes) == (
            len(file_sizes),
            sum(file_sizes),
        )
        assert detail.num_rows == feed.read(spark, awkward_dir).count()
        assert detail.num_columns == len(feed.layout)
        assert detail.is_managed == (feed is EMPLOYEES)


@pytest.mark.parametrize(
    "name", ["league_standings", "qualifying_boss", "insert_new_matches"]
)
def test_job_is_idempotent(awkward_dir, lake, name):
    cli.run_job(name, awkward_dir, lake)
    rerun_df = cli.run_job(name, awkward_dir, lake)
    assert_same_rows(rerun_df.toArrow(), run_sql(load_specs()[name], awkward_dir))


def test_interrupted_analysis_completes_on_rerun(spark, awkward_dir, lake, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(analysis.reports, "totals_by_day", interrupt)
        analysis.abandoned_cart_analysis(spark, awkward_dir, lake)
    row_counts = dict(
        rows_of(analysis.abandoned_cart_analysis(spark, awkward_dir, lake))
    )
    assert row_counts.pop("export_top_carts") == 50
    for name in row_counts:
        actual = spark.table(lake.table_name(GOLD, name)).toArrow()
        assert_same_rows(actual, run_sql(load_specs()[name], awkward_dir))


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_all_jobs())
    path_args = ["--input", awkward_dir, "--output", str(tmp_path)]
    cli.main(["run", "top_cart_lines", "--option", "n", "7", *path_args])
    assert "top_cart_lines: 7 rows" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "results" / "top_cart_lines")).count() == 7
    with pytest.raises(ValueError, match="direct_boss has no option n"):
        cli.main(["run", "direct_boss", "--option", "n", "7", *path_args])


def test_only_materialized_dataframes_can_be_released(spark, awkward_dir):
    materialized_df = materialize(spark.range(3), "numbers")
    scratch_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
    release(materialized_df)
    assert not scratch_dir.exists()
    with pytest.raises(KeyError):
        release(MATCHES.read(spark, awkward_dir))


def test_materialize_with_cleanup_deletes_intermediate_files(spark):
    dfs = [materialize(spark.range(3), "input")]

    def compute():
        dfs.append(materialize(dfs[0].union(dfs[0]), "step"))
        return dfs[1].distinct()

    assert materialize_with_cleanup(compute, "result").count() == dfs[0].count() == 3
    assert not any(Path(urlparse(file).path).exists() for file in dfs[1].inputFiles())


def test_job_options_configure_business_rules(tmp_path, lake):
    write_feed(tmp_path, EMPLOYEES, [(1, "a", 150, None), (2, "b", 100, 1)])
    write_feed(tmp_path, TEAMS, [(1, "A"), (2, "Idle")])
    write_feed(tmp_path, MATCHES, [(1, 1, 9, 1, 0, 1)])
    write_feed(tmp_path, PAYMENTS, [(n, "x", "Ana", None, 256.0) for n in range(7)])
    for name, options, expected in [
        ("qualifying_boss", {"ratio": "1.5"}, [(1, None), (2, 1)]),
        ("league_standings", {"include_idle": "false"}, [(1, "A", 3)]),
        ("sellers_running_threshold", {"max_payments": "4"}, [("Ana",)]),
        ("sellers_min_transfers", {"max_payments": "4"}, [("Ana", 4)]),
    ]:
        assert (
            sorted(rows_of(cli.run_job(name, str(tmp_path), lake, options))) == expected
        )
