"""Running totals and other cumulative aggregates over groups of any size.

A plain window sends a whole group to one task. This module splits large groups into consecutive
blocks, evaluates windows within each block and propagates state between blocks through a summary
table with one row per block. Block boundaries affect load balancing, never the result.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cartwright.functions.numbers import add_known
from cartwright.operators.joins import get_shuffle_partitions

ROWS_PER_BLOCK = 5_000
MIN_BOUNDARIES = 4
CUTS_PER_PARTITION = 8
SAMPLES_PER_CUT = 20
_BLOCK_COLUMN = "_block"
_IS_BOUNDARY_COLUMN = "_is_cut"
_POSITION_COLUMN = "_position"
_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

type Aggregate = Callable[[Column], Column]
type Fold = Callable[[Column, WindowSpec], Column]


class BlockCarry(NamedTuple):
    """A value propagated between blocks.

    `summary` aggregates a block's rows. `fold` takes that summary and a window over the group's
    blocks, and returns the value carried into the current block.
    """

    summary: Column
    fold: Fold


def fold_preceding_blocks(aggregate: Aggregate) -> Fold:
    """Return a fold that aggregates the summaries of all preceding blocks."""

    def fold(summary: Column, window: WindowSpec) -> Column:
        return aggregate(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return fold


class RunningAggregate(NamedTuple):
    """A running `aggregate` of `value`; `combine` merges two partial aggregates."""

    value: Column
    aggregate: Aggregate
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum that ignores nulls and is null until the first non-null value."""
    return RunningAggregate(value, F.sum, add_known)


def running_count() -> RunningAggregate:
    """Return a running count, i.e. the 1-based row number within the group."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum that ignores nulls.

    To get the latest value, pass a struct whose leading fields are the sort columns.
    """
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Return a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class OrderedBlocks:
    """Ordered groups of rows, with large groups split into blocks that each fit in one task."""

    blocked: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def cut(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> Self:
        """Split groups that would fill a significant share of a shuffle partition into blocks.

        `order` sorts ascending with nulls first and must be unique within a group. Without keys,
        the table is one group. `df` is scanned several times, so materialize it if it is expensive.
        """
        position = F.struct(
            F.xxhash64(F.lit(0), *keys).alias("group"), F.struct(*order)
        )
        with_position = df.withColumn(_POSITION_COLUMN, position)
        boundaries = _sample_boundaries(with_position.select(_POSITION_COLUMN))
        groups_sql = ", ".join(map(str, boundaries.groups)) or "NULL"
        blocked = with_position.withColumns(
            {
                _IS_BOUNDARY_COLUMN: F.expr(
                    f"{_POSITION_COLUMN}.group IN ({groups_sql})"
                ),
                _BLOCK_COLUMN: F.lit(0),
            }
        )
        # A row's block index is the number of boundaries before it. The binary search is unrolled
        # because a higher-order function would be interpreted instead of using codegen.
        for bit in reversed(range(boundaries.size.bit_length())):
            candidate_block = F.col(_BLOCK_COLUMN) + (1 << bit)
            is_past_boundary = F.col(_IS_BOUNDARY_COLUMN) & (
                F.get(boundaries.positions, candidate_block - 1)
                < F.col(_POSITION_COLUMN)
            )
            blocked = blocked.withColumn(
                _BLOCK_COLUMN,
                F.when(is_past_boundary, candidate_block).otherwise(
                    F.col(_BLOCK_COLUMN)
                ),
            )
        # Each step references the previous one three times. Spark inlines them all when tracing a
        # join key's lineage and runs out of memory. A generator (explode) stops the tracing.
        blocked = blocked.drop(_POSITION_COLUMN).withColumn(
            _BLOCK_COLUMN, F.explode(F.array(_BLOCK_COLUMN))
        )
        return cls(blocked, keys, order)

    @property
    def window(self) -> WindowSpec:
        """The ordered window over the rows of the current block."""
        return Window.partitionBy(*self.keys, _BLOCK_COLUMN).orderBy(*self.order)

    @property
    def so_far(self) -> WindowSpec:
        """The window frame from the start of the block through the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def with_columns(self, **columns: Column) -> Self:
        """Add columns, which may be computed over `window`."""
        return replace(self, blocked=self.blocked.withColumns(columns))

    def with_carried(self, **carries: BlockCarry) -> Self:
        """Add the values carried into each row's block; null for groups that were not split.

        A fold may reference earlier carries. Each call rescans the split groups, so request all
        values at once. The broadcast has at most two rows per boundary, regardless of input size.
        """
        key_aliases = {name: f"_of_{name}" for name in (*self.keys, _BLOCK_COLUMN)}
        summaries = (carry.summary.alias(name) for name, carry in carries.items())
        blocks = (
            self.blocked.filter(_IS_BOUNDARY_COLUMN)
            .groupBy(*key_aliases)
            .agg(*summaries)
        )
        group_window = Window.partitionBy(*self.keys).orderBy(_BLOCK_COLUMN)
        for name, carry in carries.items():
            blocks = blocks.withColumn(name, carry.fold(F.col(name), group_window))
        carried_values = F.broadcast(blocks.withColumnsRenamed(key_aliases))
        join_condition = [
            F.equal_null(name, alias) for name, alias in key_aliases.items()
        ]
        joined = self.blocked.join(carried_values, join_condition, "left")
        return replace(self, blocked=joined.drop(*key_aliases.values()))

    def rows(self) -> DataFrame:
        """Return the input rows and any added columns, without the internal block columns."""
        return self.blocked.drop(_BLOCK_COLUMN, _IS_BOUNDARY_COLUMN)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group, including the current row. See `OrderedBlocks.cut`."""
    blocks = OrderedBlocks.cut(df, keys, order)
    carries, totals = {}, {}
    for name, (value, aggregate, combine) in aggregates.items():
        carry_col = f"_before_{name}"
        carries[carry_col] = BlockCarry(
            aggregate(value), fold_preceding_blocks(aggregate)
        )
        totals[name] = combine(F.col(carry_col), F.col(name))
    block_aggregates = {
        name: agg.aggregate(agg.value).over(blocks.so_far)
        for name, agg in aggregates.items()
    }
    rows = blocks.with_carried(**carries).with_columns(**block_aggregates).rows()
    return rows.withColumns(totals).drop(*carries)


class _BlockBoundaries(NamedTuple):
    positions: Column
    size: int
    groups: list[int]


def _sample_boundaries(positions: DataFrame) -> _BlockBoundaries:
    """Pick evenly spaced boundaries from a sample, keeping those in groups with more than one.

    Boundaries are stored in a sorted literal so that all tasks and retries see the same values.
    They are serialized as JSON to avoid time zone conversion.
    """
    row_count = positions.count()
    max_boundaries = CUTS_PER_PARTITION * get_shuffle_partitions(positions)
    sample_size = SAMPLES_PER_CUT * min(
        max(row_count // ROWS_PER_BLOCK, MIN_BOUNDARIES), max_boundaries
    )
    sample = positions.sample(sample_size / max(row_count, sample_size), seed=0)
    sorted_positions = F.sort_array(F.collect_list(_POSITION_COLUMN))
    candidates = F.filter(
        sorted_positions, lambda _, index: index % SAMPLES_PER_CUT == 0
    )
    candidates_json = sample.agg(
        F.transform(
            candidates, lambda boundary: F.to_json(boundary, _TIMESTAMP_FORMAT_OPTIONS)
        )
    ).first()[0]

    group_by_boundary = {
        boundary: json.loads(boundary)["group"] for boundary in candidates_json
    }
    large_groups = {
        group
        for group, count in Counter(group_by_boundary.values()).items()
        if count > 1
    }
    boundaries_json = [
        boundary
        for boundary, group in group_by_boundary.items()
        if group in large_groups
    ]
    schema = ArrayType(positions.schema[_POSITION_COLUMN].dataType)
    literal = F.from_json(F.lit(f"[{','.join(boundaries_json)}]"), schema)
    return _BlockBoundaries(
        F.sort_array(literal), len(boundaries_json), sorted(large_groups)
    )
