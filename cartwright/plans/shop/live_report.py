"""Incrementally maintained daily report, used by both batch and streaming jobs."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.concurrency import run_pipelined
from cartwright.functions.numbers import cents, zero_if_null
from cartwright.operators.cleaning import filter_not_null
from cartwright.plans.shop.model import LINE_COLUMNS
from cartwright.sources.feeds import CARTS, ENTRIES
from cartwright.sources.incremental import SIGN, KeyedTable
from cartwright.sources.lakehouse import GOLD, STATE, Lakehouse


class Batch(NamedTuple):
    """Raw cart and entry rows ingested as one commit. Changed days get `label` as `last_batch`."""

    number: int
    carts: DataFrame
    entries: DataFrame
    label: int


class IncrementalDailyReport:
    """Daily report maintained by applying deltas instead of a full recompute.

    A changed entry retracts its old version's contribution to its cart and adds the new one. Cart
    changes propagate to daily totals in the same way, so a batch's cost scales with the rows it
    changes, regardless of their age. Each sum is stored with its non-null count so that it can
    revert to null when its last value is retracted.
    """

    TALLIES = {
        "entry_count": "bigint",
        "quantity_count": "bigint",
        "quantity_sum": "bigint",
        "value_count": "bigint",
        "value_sum": "decimal(28,4)",
    }

    def __init__(self, lake: Lakehouse, name: str):
        metrics_ddl = ", ".join(
            f"{metric} {dtype}" for metric, dtype in self.TALLIES.items()
        )
        self.entries = KeyedTable(
            lake.spark,
            lake.path(STATE, f"{name}/entries"),
            ENTRIES.narrow_schema(*LINE_COLUMNS),
            [ENTRIES.key],
        )
        self.carts = KeyedTable(
            lake.spark,
            lake.path(STATE, f"{name}/carts"),
            f"cart_id bigint, version struct<age: interval day to second, date: date>, {metrics_ddl}",
            ["cart_id"],
        )
        self.days = KeyedTable(
            lake.spark,
            lake.path(GOLD, name),
            "date date, abandoned_carts bigint, items_abandoned bigint, "
            f"unbilled_value decimal(18,2), last_batch int, cart_count bigint, {metrics_ddl}",
            ["date"],
        )

    def apply(self, batches: Sequence[Batch]) -> None:
        """Apply batches to the report in order, skipping any that are already committed."""
        steps = (self._merge_entries, self._merge_carts, self._merge_days)
        pending = [batch for batch in batches if not self.days.has_commit(batch.number)]
        run_pipelined(self.days.spark, steps, pending)

    def read(self) -> DataFrame:
        """Return the stored report, including the `last_batch` that changed each row."""
        return self.days.read().drop("cart_count", *self.TALLIES)

    def _merge_entries(self, batch: Batch) -> None:
        self.entries.merge_versions(batch.number, ENTRIES, batch.entries)

    def _merge_carts(self, batch: Batch) -> None:
        deltas = self._entry_differences(self.entries.changes(batch.number))
        updates = deltas.unionByName(
            self._cart_versions(batch.carts), allowMissingColumns=True
        )
        self.carts.accumulate(
            batch.number,
            updates,
            F.min("version").alias("version"),
            *_sums(*self.TALLIES),
        )

    def _merge_days(self, batch: Batch) -> None:
        deltas = self._cart_differences(self.carts.changes(batch.number))
        self.days.merge(batch.number, deltas, partial(self._update_days, batch.label))

    @staticmethod
    def _entry_differences(changes: DataFrame) -> DataFrame:
        entries = changes.select(*ENTRIES.plain_columns(*LINE_COLUMNS), SIGN)
        sign = F.col(SIGN)
        return filter_not_null(entries, "cart_id").select(
            "cart_id",
            sign.alias("entry_count"),
            F.when(F.isnotnull("quantity"), sign).alias("quantity_count"),
            (sign * F.col("quantity")).alias("quantity_sum"),
            F.when(F.isnotnull("entry_total"), sign).alias("value_count"),
            (sign * F.col("entry_total")).alias("value_sum"),
        )

    @staticmethod
    def _cart_versions(raw_carts: DataFrame) -> DataFrame:
        """Build a `version` sort key whose minimum identifies a cart's current version.

        Versions sort by latest modification time, then earliest creation date.
        """
        age = F.expr("TIMESTAMP_NTZ '2000-01-01 00:00:00'") - F.col("modified_ts")
        version = F.struct(age.alias("age"), F.to_date("created_ts").alias("date"))
        carts = CARTS.typed(CARTS.valid(raw_carts), "created_ts", "modified_ts")
        return carts.select("cart_id", version.alias("version"))

    def _cart_differences(self, changes: DataFrame) -> DataFrame:
        reportable = filter_not_null(changes, "version").filter(
            F.col("entry_count") > 0
        )
        signed_metrics = (
            (F.col(SIGN) * F.col(metric)).alias(metric) for metric in self.TALLIES
        )
        return reportable.select(
            "version.date", F.col(SIGN).alias("cart_count"), *signed_metrics
        )

    def _update_days(
        self, label: int, existing: DataFrame, deltas: DataFrame
    ) -> DataFrame:
        report_cols = {
            "abandoned_carts": F.col("cart_count"),
            "items_abandoned": F.when(
                F.col("quantity_count") > 0, F.col("quantity_sum")
            ),
            "unbilled_value": F.when(
                F.col("value_count") > 0, cents(F.col("value_sum"))
            ),
        }
        is_unchanged = F.least(
            *(F.equal_null(name, expr) for name, expr in report_cols.items())
        )
        existing_values = (
            F.max(name).alias(name) for name in (*report_cols, "last_batch")
        )
        return (
            existing.unionByName(deltas, allowMissingColumns=True)
            .groupBy("date")
            .agg(*existing_values, *_sums("cart_count", *self.TALLIES))
            .filter(F.col("cart_count") > 0)
            .withColumn(
                "last_batch", F.when(is_unchanged, F.col("last_batch")).otherwise(label)
            )
            .withColumns(report_cols)
        )


def _sums(*names: str) -> list[Column]:
    return [zero_if_null(F.sum(name)).alias(name) for name in names]
