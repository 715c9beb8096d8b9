"""Traversal of parent-child hierarchies of any depth using pointer jumping.

Each `node` holds a segment of its ancestor path, initially just itself, and a pointer `beyond` to
the parent of the segment's last node. Appending the segment of the `beyond` node makes segments
grow geometrically. `status` is null until the path resolves as rooted, orphaned or cyclic.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.functions.numbers import add_known
from cartwright.operators.joins import join_dimension
from cartwright.sources.scratch import materialize, replace_materialized

ROOTED = "rooted"
ORPHANED = "orphaned"
CYCLIC = "cyclic"
PASSES_WITHOUT_TIERS = 4
# A tier's segments store about this many values per node of the full table.
NODES_PER_LANDMARK = 8


def build_ancestor_paths(
    nodes: DataFrame, key: str, parent: str, attributes: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each `node`'s ancestor path as `line`: distinct existing nodes, starting with itself.

    `beyond` is null if `status` is rooted, the missing id if orphaned, and a node on the path if
    cyclic. `attributes` maps the names of extra arrays, aligned with `line`, to columns of `nodes`.
    Time and space grow with the sum of all depths, as for any transitive closure.
    """
    arrays = {
        name: F.array(column)
        for name, column in {"line": key, **(attributes or {})}.items()
    }
    return _run_pointer_jumping(
        nodes, key, parent, arrays, partial(_append_path, list(arrays))
    )


def build_ancestor_tiers(
    nodes: DataFrame, key: str, parent: str, value: Column
) -> list[DataFrame]:
    """Split all ancestor paths into tiers of segments, with near-linear total size at any depth.

    Each node in a tier has a segment of values (`stretch`), starting with its own, and a pointer
    `beyond` to the node whose segment continues the path in the next tier. The first tier contains
    all nodes, and is the only one unless a path is very long. In that case segments end just below
    landmarks, a hash-based sample of nodes that forms the next tier. A cyclic path may traverse its
    cycle more than once.
    """
    tiers = []
    nodes = nodes.select(key, F.array(value), parent).toDF("id", "own", "up")
    initial_state = {**_init_summary("id"), "stretch": F.col("own")}
    tier_cols = ["node", "stretch", "beyond"]
    append = partial(_merge_summaries, stretch=F.concat)
    while True:
        max_passes = 1 if tiers else PASSES_WITHOUT_TIERS
        if (
            paths := _run_pointer_jumping(
                nodes, "id", "up", initial_state, append, max_passes
            )
        ) is not None:
            return [*tiers, paths.select(tier_cols)]
        is_landmark = F.xxhash64(F.lit(len(tiers)), "node") % NODES_PER_LANDMARK == 0
        segments = _run_pointer_jumping(
            nodes, "id", "up", initial_state, append, hidden=is_landmark
        )
        tiers.append(materialize(segments.select(tier_cols), "tier"))
        nodes = tiers[-1].filter(is_landmark).toDF("id", "own", "up")


def line_ends(
    nodes: DataFrame, key: str, parent: str, peak_of: str | None = None
) -> DataFrame:
    """Return each `node`'s path `status` and `end`: its topmost ancestor, or its cycle's minimum id.

    Cyclic paths also get their cycle length as `ring_length`. With `peak_of`, each path gets that
    column's maximum as `peak`, and acyclic paths get their `length`. State per node is constant in
    size, so this scales even to a single chain or cycle spanning the whole table.
    """
    initial_state = {**_init_summary(key), "peak": F.col(peak_of or key)}
    summaries = _run_pointer_jumping(
        nodes, key, parent, initial_state, partial(_merge_summaries, peak=F.greatest)
    )
    measures = ["peak", "length"] if peak_of else []
    return summaries.select("node", "status", "end", "ring_length", *measures)


def aggregate_subtrees(
    forest: DataFrame, sums: Sequence[str], distances: Sequence[str]
) -> DataFrame:
    """Aggregate over each `node` of a forest and its descendants. A root's `parent` must be null.

    Columns in `sums` are summed. Columns in `distances` take the maximum of a node's value plus its
    depth within the subtree. In pass k, each node sends its partial aggregate, which covers 2^k
    levels, to its ancestor 2^k levels up.
    """
    state, hops = (
        materialize(forest.select("node", "parent", *sums, *distances), "subtrees"),
        1,
    )
    aggregates = [
        *(F.sum(c).alias(c) for c in sums),
        *(F.max(c).alias(c) for c in distances),
    ]
    while not (senders := state.filter(F.isnotnull("parent"))).isEmpty():
        shifted_distances = ((F.col(name) + hops).alias(name) for name in distances)
        messages = senders.select(
            F.col("parent").alias("node"), *sums, *shifted_distances
        )
        pointers = senders.select("node", "parent").toDF("parent", "above")
        next_state = (
            join_dimension(state, pointers, "parent", spread_by="node")
            .unionByName(messages, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.max("above").alias("parent"), *aggregates)
        )
        state, hops = replace_materialized(state, next_state, "subtrees"), 2 * hops
    return state.drop("parent")


def _run_pointer_jumping(
    nodes: DataFrame,
    key: str,
    parent: str,
    stretch: Mapping[str, Column],
    append: Callable[[DataFrame], DataFrame],
    max_passes: int | None = None,
    hidden: Column | None = None,
) -> DataFrame | None:
    """Triple the segment length until all paths are resolved, in about log3(depth) passes.

    `append` receives each row joined to its `beyond` node's row as the struct `upper`. Only parent
    nodes are iterated; leaves append their parent's resolved path at the end. A `hidden` node is
    treated as missing by its descendants. Returns None if not converged within `max_passes`.
    """
    initial_state = nodes.select(
        F.col(key).alias("node"),
        *(value.alias(name) for name, value in stretch.items()),
        F.col(parent).alias("beyond"),
        F.when(F.isnull(parent), ROOTED).alias("status"),
    )

    def extend_paths(rows: DataFrame, segments: DataFrame) -> DataFrame:
        next_segments = segments.select(
            "node", F.struct(*initial_state.columns[1:])
        ).toDF("beyond", "upper")
        return append(
            join_dimension(rows, next_segments, "beyond", spread_by="node")
        ).select(initial_state.columns)

    parents = initial_state.join(
        nodes.select(F.col(parent).alias("node")).distinct(), "node", "left_semi"
    )
    visible_parents = parents if hidden is None else parents.filter(~hidden)
    segments = unresolved = materialize(visible_parents, "parents")
    resolved_by_pass = []
    while len(resolved_by_pass) != max_passes:
        extended = materialize(
            extend_paths(extend_paths(unresolved, segments), segments), "ancestry"
        )
        segments = reduce(DataFrame.unionByName, resolved_by_pass, extended)
        unresolved = extended.filter(F.isnull("status"))
        if unresolved.isEmpty():
            return extend_paths(initial_state, segments)
        resolved_by_pass.append(extended.filter(F.isnotnull("status")))
    return None


def _append_path(arrays: list[str], rows: DataFrame) -> DataFrame:
    has_next_segment = F.isnotnull("upper")
    appended = rows.withColumns(
        {
            **{
                name: F.coalesce(F.concat(name, f"upper.{name}"), name)
                for name in arrays
            },
            "beyond": F.when(has_next_segment, F.col("upper.beyond")).otherwise(
                F.col("beyond")
            ),
        }
    )
    status = (
        F.when(F.isnull("beyond"), ROOTED)
        .when(~has_next_segment, ORPHANED)
        .when(F.array_contains("line", F.col("beyond")), CYCLIC)
        .otherwise(F.col("upper.status"))
    )
    # Once a path revisits a node, all later nodes are duplicates too.
    distinct_path = F.when(
        F.col("status") == CYCLIC, F.array_distinct("line")
    ).otherwise(F.col("line"))
    return appended.withColumn("status", status).withColumns(
        {
            **{name: F.slice(name, 1, F.size(distinct_path)) for name in arrays},
            "beyond": F.coalesce(F.get("line", F.size(distinct_path)), "beyond"),
        }
    )


def _init_summary(key: str) -> dict[str, Column]:
    """Return the summary columns that `_merge_summaries` needs, for a single-node segment."""
    return {
        "length": F.lit(1).cast("bigint"),
        "lowest": F.col(key),
        "lowest_at": F.lit(0).cast("bigint"),
        "end": F.col(key),
        "ring_length": F.lit(None).cast("bigint"),
    }


def _merge_summaries(
    rows: DataFrame, **combiners: Callable[[str, str], Column]
) -> DataFrame:
    """Merge the summaries of adjacent segments, detecting a cycle if their minimum ids are equal.

    `combiners` maps extra columns to functions that merge an unresolved segment's value with that
    of the next segment (`upper`).
    """
    can_extend = F.isnull("status") & F.isnotnull("upper")
    combined_cols = (
        F.when(can_extend, combine(name, f"upper.{name}"))
        .otherwise(F.col(name))
        .alias(name)
        for name, combine in combiners.items()
    )
    min_id = F.col("lowest")
    next_min_id = F.col("upper.lowest")
    next_min_offset = F.col("length") + F.col("upper.lowest_at")

    def build_outcome(status: Column, end: Column, cycle_length: Column) -> Column:
        return F.struct(
            status.alias("status"), end.alias("end"), cycle_length.alias("ring_length")
        )

    terminal_outcome = build_outcome(
        F.coalesce("status", F.lit(ORPHANED)), F.col("end"), F.col("ring_length")
    )
    cycle_outcome = build_outcome(
        F.lit(CYCLIC), min_id, next_min_offset - F.col("lowest_at")
    )
    inherited_outcome = build_outcome(
        F.col("upper.status"), F.col("upper.end"), F.col("upper.ring_length")
    )
    return rows.select(
        "node",
        add_known(F.col("length"), F.col("upper.length")).alias("length"),
        *combined_cols,
        F.least(min_id, next_min_id).alias("lowest"),
        F.coalesce(F.when(next_min_id < min_id, next_min_offset), "lowest_at").alias(
            "lowest_at"
        ),
        F.nvl2("upper", "upper.beyond", "beyond").alias("beyond"),
        F.when(~can_extend, terminal_outcome)
        .when(F.isnull("upper.status") & (next_min_id == min_id), cycle_outcome)
        .otherwise(inherited_outcome)
        .alias("outcome"),
    ).select("*", "outcome.*")
