"""Tests for the cleaning rules and the silver layer built with them."""

import math
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cartwright.operators.cleaning import add_audit_column, clean_table
from cartwright.plans.shop.audits import quarantine_cart_entries
from cartwright.sources.feeds import CARTS, ENTRIES, enforce_not_null
from cartwright.sources.lakehouse import QUARANTINE, SILVER
from tests.comparison import assert_same_rows, get_query_plan, rows_of
from tests.feeds import NOON, entry

LATER = NOON + timedelta(hours=1)


def test_cleaning_is_idempotent_and_independent_of_partitioning(spark, awkward_dir):
    raw_df = ENTRIES.read(spark, awkward_dir)
    cleaned_df = ENTRIES.clean(raw_df)
    assert_same_rows(ENTRIES.clean(cleaned_df).toArrow(), cleaned_df.toArrow())
    assert_same_rows(
        ENTRIES.clean(raw_df.union(raw_df).repartition(5)).toArrow(),
        cleaned_df.toArrow(),
    )


def test_cleans_arbitrary_table_and_adds_audit_column(spark):
    rows = [(1, "b"), (1, "a"), (2, None), (None, "c")]
    df = spark.createDataFrame(rows, "id int, name string")
    loaded_at = datetime(2024, 1, 1, tzinfo=UTC)
    result_df = add_audit_column(
        clean_table(df, "id", ["name"], [F.desc("name")]), loaded_at
    )
    assert result_df.toArrow().to_pylist() == [
        {"id": 1, "name": "b", "load_timestamp": loaded_at}
    ]


def test_cleaning_prunes_columns_and_deduplicates_before_shuffle(spark, sample_dir):
    plan = get_query_plan(CARTS.load(spark, sample_dir, "created_ts"))
    assert (
        "ReadSchema: struct<pk:bigint,createdts:timestamp_ntz,modifiedts:timestamp_ntz>"
        in plan
    )
    assert (
        "PushedFilters: [IsNotNull(pk), IsNotNull(createdts), IsNotNull(modifiedts)]"
        in plan
    )
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_enforce_not_null_raises_on_null(spark):
    teams_df = spark.createDataFrame([(1, None)], "team_id bigint, team_name string")
    with pytest.raises(SparkRuntimeException, match="team_name must not be null"):
        enforce_not_null(teams_df).collect()


def test_quarantined_and_accepted_rows_reconcile_with_source(spark, awkward_dir, lake):
    quarantine_cart_entries(spark, awkward_dir, lake)
    rejected_df = spark.table(lake.table_name(QUARANTINE, "cart_entries")).drop(
        "reason"
    )
    accepted_df = spark.table(lake.table_name(SILVER, "accepted_cart_entries"))
    stored_df = rejected_df.unionByName(accepted_df)
    source_df = ENTRIES.read(spark, awkward_dir)
    assert Counter(map(repr, stored_df.collect())) == Counter(
        map(repr, source_df.collect())
    )
