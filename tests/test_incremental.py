"""Tests for commit-based incremental tables and the streaming and batch jobs that load them."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartwright.jobs import get_all_jobs
from cartwright.operators.skipping import prune_by_key_ranges
from cartwright.plans.shop.deliveries import daily_report_refresh, upsert_carts
from cartwright.sources import incremental
from cartwright.sources.feeds import CARTS, ENTRIES, MATCHES, PAYMENTS, TEAMS
from cartwright.sources.incremental import AppendTable, KeyedTable
from cartwright.sources.tables import insert_new_keys
from cartwright.specs import load_specs
from cartwright.streaming.league import stream_league_standings
from tests.comparison import assert_same_rows, rows_of, run_sql
from tests.feeds import NOON, DST_GAP_TIME, cart, entry, write_feed
from tests.scaling import measured_work

STREAMED_FEEDS = {
    "stream_silver_entries": [ENTRIES],
    "stream_daily_report": [ENTRIES],
    "stream_zero_priced_windows": [ENTRIES],
    "stream_cart_idle_sessions": [ENTRIES],
    "stream_cart_entry_match": [CARTS, ENTRIES],
    "stream_league_standings": [MATCHES],
    "stream_seller_qualification": [PAYMENTS],
}


@pytest.fixture
def stock(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), "item string, units int", ["item"], null_keys=True
    )


def set_stock(table, commit_id, *rows):
    """Upsert the unit counts of the given items, deleting any item with no units left."""
    updates_df = table.spark.createDataFrame(rows, table.schema)
    return table.merge(
        commit_id, updates_df, lambda _, new_df: new_df.filter(F.col("units") > 0)
    )


def test_commit_contains_only_changed_rows(stock):
    assert rows_of(stock.read()) == []
    set_stock(stock, 1, ("kept", 1), ("gone", 2), (None, 3), ("untouched", 4))
    changes_df = set_stock(stock, 2, ("kept", 1), ("gone", 0), (None, 5), ("new", 6))
    assert set(rows_of(changes_df)) == {
        ("gone", 2, -1),
        (None, 3, -1),
        (None, 5, 1),
        ("new", 6, 1),
    }
    assert dict(rows_of(stock.read())) == {"kept": 1, None: 5, "untouched": 4, "new": 6}
    assert dict(rows_of(stock.read(before=2)))["gone"] == 2


def test_commits_are_idempotent_and_ordered(stock):
    set_stock(stock, 5, ("a", 1))
    set_stock(stock, 5, ("a", 2))
    assert rows_of(stock.read()) == [("a", 1)]
    with pytest.raises(ValueError, match="cannot take 4"):
        set_stock(stock, 4, ("a", 3))


def test_incomplete_commit_is_ignored_and_rewritten_on_retry(stock):
    set_stock(stock, 1, ("a", 1))
    set_stock(stock, 2, ("a", 2), ("b", 2))
    Path(stock.folder, "commit_2", "_SUCCESS").unlink()
    assert rows_of(stock.read()) == [("a", 1)]
    set_stock(stock, 2, ("a", 3))
    assert rows_of(stock.read()) == [("a", 3)]


def test_read_scans_only_latest_snapshot_and_later_commits(stock, monkeypatch):
    monkeypatch.setattr(incremental, "COMMITS_PER_SNAPSHOT", 2)
    for n in range(1, 5):
        set_stock(stock, n, ("a", n), (f"item {n}", 1), (f"item {n - 2}", 0))
    assert dict(rows_of(stock.read())) == {"a": 4, "item 3": 1, "item 4": 1}
    scanned_dirs = {Path(file).parent.name for file in stock.read().inputFiles()}
    assert scanned_dirs == {"snapshot_3", "commit_4"}


def test_append_deduplicates_within_and_across_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "seen"), "id bigint")
    table.add_unseen(0, spark.range(3).union(spark.range(2)))
    assert sorted(rows_of(table.add_unseen(1, spark.range(1, 5)))) == [(3,), (4,)]
    assert table.read().count() == 5


def fail_before_gold_commit(patch, failing_commit_id):
    """Inject a failure after the state tables commit a batch but before the result table does."""
    original_write = incremental._CommittedTable._write

    def failing_write(table, df, kind, commit_id):
        if commit_id == failing_commit_id and "/state/" not in table.folder:
            raise InterruptedError("stopped by the test")
        original_write(table, df, kind, commit_id)

    patch.setattr(incremental._CommittedTable, "_write", failing_write)


@pytest.mark.parametrize("name", ["upsert_carts", "daily_report_refresh"])
def test_incremental_load_resumes_after_failure(
    spark, awkward_dir, lake, monkeypatch, name
):
    job = get_all_jobs()[name]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_gold_commit(patch, 2)
        job(spark, awkward_dir, lake)
    files_before_retry = set(Path(lake.root).rglob("part-*"))
    expected = run_sql(load_specs()[name], awkward_dir)
    for _ in range(2):
        assert_same_rows(job(spark, awkward_dir, lake).toArrow(), expected)
    assert files_before_retry < set(Path(lake.root).rglob("part-*"))


def test_incremental_load_continues_after_old_commits_expire(
    spark, tmp_path, lake, monkeypatch
):
    monkeypatch.setattr(incremental, "COMMITS_PER_SNAPSHOT", 1)
    upsert_carts(
        spark,
        write_feed(tmp_path, CARTS, [cart(n, batch_no=n) for n in (1, 2, 3)]),
        lake,
    )
    (oldest_commit_dir,) = Path(lake.root, "silver").rglob("commit_1")
    (oldest_commit_dir / "_SUCCESS").unlink()
    write_feed(tmp_path, CARTS, [cart(1, modified=DST_GAP_TIME, batch_no=4)], part=1)
    df = upsert_carts(spark, str(tmp_path), lake).select(
        "cart_id", "first_batch", "last_batch"
    )
    assert sorted(rows_of(df)) == [(1, 1, 4), (2, 2, 2), (3, 3, 3)]


def test_corrections_restate_only_affected_days(spark, tmp_path):
    day1, day2, day3, day4 = (NOON.replace(day=day) for day in (1, 2, 3, 4))
    correction = {"modified": DST_GAP_TIME, "batch_no": 2}
    carts = [cart(1, day1), cart(1, day2, **correction), cart(2, day3), cart(3, day4)]
    entries = [
        entry(1, order=1),
        entry(2, order=2),
        entry(2, order=2, totalprice=10.001, **correction),
        entry(3, order=3),
        entry(3, order=3, totalprice=None, **correction),
    ]
    write_feed(tmp_path, CARTS, carts)
    report_df = daily_report_refresh(spark, write_feed(tmp_path, ENTRIES, entries))
    assert sorted(rows_of(report_df)) == [
        (day2.date(), 1, 1, 10, 2),
        (day3.date(), 1, 1, 10, 1),
        (day4.date(), 1, 1, None, 2),
    ]


def test_late_arriving_files_and_batches_are_ingested(
    spark, tmp_path, lake, monkeypatch
):
    monkeypatch.setattr(incremental, "COMMITS_PER_SNAPSHOT", 1)
    arrivals = [{1: 2}, {2: 2, 3: 3}, {4: 1}]
    for part, batch_by_pk in enumerate(arrivals):
        write_feed(
            tmp_path,
            CARTS,
            [cart(pk, batch_no=n) for pk, n in batch_by_pk.items()],
            part,
        )
        entries = [entry(pk, pk, batch_no=n) for pk, n in batch_by_pk.items()]
        write_feed(tmp_path, ENTRIES, entries, part)
        carts_df = upsert_carts(spark, str(tmp_path), lake)
        report_df = daily_report_refresh(spark, str(tmp_path), lake)
    assert dict(rows_of(carts_df.select("cart_id", "first_batch"))) == {
        1: 2,
        2: 2,
        3: 3,
        4: 1,
    }
    assert rows_of(report_df) == [(NOON.date(), 4, 4, 40, 1)]


def test_out_of_order_commit_is_rejected_after_snapshot(stock, monkeypatch):
    monkeypatch.setattr(incremental, "COMMITS_PER_SNAPSHOT", 1)
    set_stock(stock, 2, ("a", 1))
    set_stock(stock, 3, ("a", 2))
    with pytest.raises(ValueError, match="cannot take 1"):
        set_stock(stock, 1, ("b", 1))


def test_standings_list_teams_before_first_match_file_arrives(spark, tmp_path):
    (tmp_path / "league_matches.parquet").mkdir()
    standings_df = stream_league_standings(
        spark, write_feed(tmp_path, TEAMS, [(1, "A"), (2, "B")])
    )
    assert sorted(rows_of(standings_df)) == [(1, "A", 0, 0), (2, "B", 0, 0)]


@pytest.mark.parametrize("kind", ["keyed", "appended", "catalog"])
def test_small_batch_avoids_full_table_scan(spark, lake, settings, kind):
    settings("spark.sql.autoBroadcastJoinThreshold", "100k")
    num_rows = 1_000_003
    existing_df = spark.range(num_rows).select(
        (F.col("id") * 7_919 % num_rows).alias("id")
    )
    batch_df = spark.range(num_rows - 1_000, num_rows + 1).union(
        spark.range(7, num_rows, 500_000)
    )
    keyed = KeyedTable(spark, lake.path("state", "keyed"), "id bigint", ["id"])
    append_only = AppendTable(spark, lake.path("state", "appended"), "id bigint")
    name = lake.register("silver", "ids", batch_df.schema)
    write_batch, read_table = {
        "keyed": (
            lambda commit_id, df: keyed.merge(commit_id, df, lambda _, new: new),
            keyed.read,
        ),
        "appended": (append_only.add_unseen, append_only.read),
        "catalog": (
            lambda _, df: insert_new_keys(df, name, "id"),
            lambda: spark.table(name),
        ),
    }[kind]
    write_batch(1, existing_df)
    with measured_work(spark) as metrics:
        write_batch(2, batch_df)
    assert 0 < metrics["read_rows"] < num_rows / 5
    assert read_table().count() == num_rows + 1


@pytest.mark.parametrize(
    "key",
    [
        "id * 4611686018427387 - 9223372036854775807",
        "concat(IF(id % 2 = 0, 'é', ''), id)",
        "DATE '2023-01-01' + int(id)",
        "TIMESTAMP_NTZ '2023-03-12 02:00:00' + id * INTERVAL '600.000001' SECOND",
    ],
)
def test_key_range_pruning_keeps_all_requested_keys(spark, as_if_huge, key):
    table_df = spark.range(2_000).withColumn("key", F.expr(f"IF(id = 5, NULL, {key})"))
    lookup_ids = {0, 1, 2, 5, 700, 1_998, 1_999}
    pruned_df = prune_by_key_ranges(
        table_df, table_df.filter(F.col("id").isin(lookup_ids)), "key"
    )
    retained_ids = {row.id for row in pruned_df.collect()}
    assert lookup_ids <= retained_ids and len(retained_ids) < 500
    many_keys_df = table_df.filter("id < 100 OR id = 700 OR id > 1900")
    assert many_keys_df.exceptAll(
        prune_by_key_ranges(table_df, many_keys_df, "key")
    ).isEmpty()
