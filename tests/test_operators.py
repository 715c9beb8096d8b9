"""Test skew-resistant operators against brute-force results and check their partition balance."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from hypothesis import HealthCheck, example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwright.operators import joins, pairs, running
from cartwright.operators.ancestry import (
    CYCLIC,
    ORPHANED,
    ROOTED,
    build_ancestor_paths,
    line_ends,
)
from cartwright.operators.components import connected_components
from cartwright.operators.itemsets import find_frequent_itemsets
from cartwright.operators.pairs import Baskets
from cartwright.operators.running import (
    running_count,
    running_max,
    running_sum,
    with_running_aggregates,
)
from cartwright.operators.similarity import find_similar_items
from cartwright.sources.scratch import materialize
from tests.comparison import assert_same_rows, get_query_plan, rows_of

few_examples = hypothesis_settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and a third have a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END")
    value = F.when(F.col("id") % 7 > 1, F.hash("id") % 100)
    return spark.range(300_000).withColumns({"key": key, "value": value})


@pytest.fixture
def fixed_partitions(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_balances_hot_and_null_keys(
    spark, skewed, fixed_partitions, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    dimension_df = spark.range(300).select(
        F.col("id").alias("key"), F.hex("id").alias("label")
    )
    salted_df = joins.join_dimension(
        skewed, dimension_df, "key", spread_by="id", how=how
    )
    unsalted_df = skewed.join(dimension_df, "key", how)
    assert_same_rows(salted_df.toArrow(), unsalted_df.toArrow())
    assert (
        largest_partition_share(salted_df)
        < 0.2
        < 0.33
        < largest_partition_share(unsalted_df)
    )


def test_join_broadcasts_only_small_side(spark, skewed, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "10000")
    small_df, large_df = (
        spark.range(n).select(F.col("id").alias("key")) for n in (10, 100_000)
    )
    assert joins.fits_broadcast(small_df) and not joins.fits_broadcast(large_df)
    assert "SortMergeJoin" not in get_query_plan(
        joins.join_dimension(skewed, small_df, "key", "id")
    )
    assert "SortMergeJoin" in get_query_plan(
        joins.join_dimension(skewed, large_df, "key", "id")
    )
    assert joins.join_dimension(small_df, large_df, "key", "key", "inner").count() == 10


def test_join_keeps_all_rows_when_hot_keys_exceed_limit(
    spark, skewed, as_if_huge, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_SPLIT_GROUPS", 3)
    dimension_df = spark.range(500).select(F.col("id").alias("key"))
    assert (
        joins.join_dimension(skewed, dimension_df, "key", "id", "inner").count()
        == 200_000
    )


@pytest.mark.parametrize("keys", [["key"], [], ["id"]])
def test_running_aggregates_match_window_functions(skewed, fixed_partitions, keys):
    value = F.col("value")
    order_by = [F.nullif(F.col("id") % 5, F.lit(2)), F.col("id")]
    aggs = {
        "place": running_count(),
        "total": running_sum(value),
        "best": running_max(value),
    }
    result_df = with_running_aggregates(skewed, keys, order_by, **aggs)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    window_aggs = {"place": F.count("*"), "total": F.sum(value), "best": F.max(value)}
    expected_df = skewed.withColumns(
        {name: agg.over(window) for name, agg in window_aggs.items()}
    )
    assert_same_rows(result_df.toArrow(), expected_df.toArrow())
    assert largest_partition_share(result_df.filter(F.col("place") > 0)) < 0.25


def test_group_with_identical_timestamps_is_split_across_partitions(
    skewed, fixed_partitions
):
    events_df = skewed.withColumn(
        "time", F.expr("TIMESTAMP_NTZ '2023-03-12 02:30:00.000001'")
    )
    numbered_df = with_running_aggregates(
        events_df, [], ["time", "id"], place=running_count()
    )
    correctly_numbered_df = numbered_df.filter(F.col("place") == F.col("id") + 1)
    assert correctly_numbered_df.count() == skewed.count()
    assert largest_partition_share(correctly_numbered_df) < 0.25


def test_group_can_be_split_into_thousands_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_BLOCK", 4)
    monkeypatch.setattr(running, "CUTS_PER_PARTITION", 1_000)
    monkeypatch.setattr(running, "SAMPLES_PER_CUT", 1)
    df = spark.range(20_000)
    blocks = running.OrderedBlocks.cut(df, [], ["id"])
    block_rows_df = blocks.with_columns(place=F.row_number().over(blocks.window)).rows()
    assert block_rows_df.filter("place = 1").count() > 4_096
    numbered_df = with_running_aggregates(df, [], ["id"], place=running_count())
    assert sorted(rows_of(numbered_df)) == [(n, n + 1) for n in range(20_000)]


@pytest.fixture(scope="module")
def baskets():
    """Return many small baskets, a frequent four-item bundle and six oversized baskets."""
    rng = Random(1)
    small = [set(rng.sample(range(14), rng.randint(1, 4))) for _ in range(80)]
    large = [set(rng.sample(range(30), size)) for size in (20, 14, 12, 9, 8, 8)]
    return [*small, *large, *[{40, 41, 42, 43}] * 4, {40, 41}, {42, 7}, {42, 8}]


@pytest.fixture(scope="module")
def items(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return materialize(
        spark.createDataFrame(rows, "basket bigint, item bigint"), "items"
    )


def count_itemsets(baskets, size) -> Counter:
    return Counter(
        itemset for basket in baskets for itemset in combinations(sorted(basket), size)
    )


def test_tiling_generates_each_pair_once(items, baskets, as_if_huge):
    pair_counts = {
        (a, b): n for a, b, n in pairs.count_pairs(Baskets.of(items)).collect()
    }
    assert pair_counts == count_itemsets(baskets, 2)


def test_large_basket_pairs_are_distributed_across_partitions(spark, fixed_partitions):
    df = spark.range(1500).select(
        (F.col("id") * 0).alias("basket"), F.col("id").alias("item")
    )
    assert Baskets.of(df).pairs().count() == 1500 * 1499 // 2
    assert largest_partition_share(Baskets.of(df).pairs()) < 0.25


@pytest.mark.parametrize("min_count", [1, 3, 8])
def test_frequent_pair_counts_include_oversized_baskets(
    items, baskets, as_if_huge, min_count
):
    supports = count_itemsets(baskets, 1)
    assert sorted(rows_of(pairs.find_frequent_pairs(Baskets.of(items), min_count))) == [
        (a, b, supports[a,], supports[b,], n)
        for (a, b), n in sorted(count_itemsets(baskets, 2).items())
        if n >= min_count
    ]


def test_top_cooccurring_items_are_exact_with_oversized_baskets(
    items, baskets, as_if_huge
):
    cooccurrences = defaultdict(list)
    for (a, b), n in count_itemsets(baskets, 2).items():
        cooccurrences[a].append((-n, b))
        cooccurrences[b].append((-n, a))
    top_df = pairs.find_top_cooccurring_items(Baskets.of(items), 2)
    assert sorted(rows_of(top_df.select("item", "position", "partner", "baskets"))) == [
        (item, position, other_item, -n)
        for item in sorted(cooccurrences)
        for position, (n, other_item) in enumerate(sorted(cooccurrences[item])[:2], 1)
    ]


def test_disjoint_oversized_baskets_are_counted_without_enumerating_pairs(spark):
    large_df = spark.range(20_000).selectExpr("id div 2000 AS basket", "id AS item")
    small_df = spark.createDataFrame(
        [(b, i) for b in (90, 91) for i in (7, 8)], large_df.schema
    )
    baskets = Baskets.stored(large_df.union(small_df))
    assert baskets.candidate_pairs(2)[0].count() == 2
    assert rows_of(pairs.find_frequent_pairs(baskets, 3)) == [(7, 8, 3, 3, 3)]
    top = rows_of(
        pairs.find_top_cooccurring_items(baskets, 1).select(
            "item", "partner", "baskets"
        )
    )
    min_other_item = {i: (i - i % 2000 + (i % 2000 == 0), 1) for i in range(20_000)}
    assert {item: (other, n) for item, other, n in top} == min_other_item | {
        7: (8, 3),
        8: (7, 3),
    }


def test_finds_frequent_itemsets_of_every_size(items, baskets, as_if_huge):
    expected = {
        s: n
        for k in range(2, 9)
        for s, n in count_itemsets(baskets, k).items()
        if n >= 3
    }
    assert 4 <= max(map(len, expected)) < 8
    assert {
        tuple(s): n for s, n in find_frequent_itemsets(Baskets.of(items), 3).collect()
    } == expected


def test_finds_similar_items_with_exact_jaccard_similarity(items, baskets, as_if_huge):
    supports = count_itemsets(baskets, 1)
    similarities = {
        (a, b): n / (supports[a,] + supports[b,] - n)
        for (a, b), n in count_itemsets(baskets, 2).items()
        if min(supports[a,], supports[b,]) >= 2
    }
    expected = {pair: score for pair, score in similarities.items() if score >= 0.5}
    assert 0.5 in expected.values()
    assert {
        (a, b): score for a, b, score in find_similar_items(items, 0.5, 2).collect()
    } == expected


SHUFFLED_CHAIN = Random(2).sample(range(200), 200)


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(0, 25), st.integers(0, 25)), min_size=10, max_size=30
    )
)
@example(list(zip(SHUFFLED_CHAIN, SHUFFLED_CHAIN[1:])))
def test_connected_components_match_naive_set_merging(spark, edges):
    components = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [c for c in components if c & edge]
        components = [c for c in components if not c & edge] + [
            edge.union(*overlapping)
        ]
    result_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert sorted(rows_of(result_df)) == sorted(
        (node, min(c)) for c in components for node in c
    )


@few_examples
@given(st.lists(st.none() | st.integers(0, 22), min_size=15, max_size=20))
@example([None, *range(300)])
@example([*range(1, 37), 0, *range(36, 60)])
def test_ancestor_paths_match_naive_traversal(spark, parents):
    def traverse(node):
        path, next_node = [node], parents[node]
        while (
            next_node is not None and next_node < len(parents) and next_node not in path
        ):
            path.append(next_node)
            next_node = parents[next_node]
        status = (
            ROOTED if next_node is None else CYCLIC if next_node in path else ORPHANED
        )
        return node, path, [-path_node for path_node in path], next_node, status

    rows = [(node, parent, -node) for node, parent in enumerate(parents)]
    nodes_df = spark.createDataFrame(rows, "id int, parent int, weight int")
    paths_df = build_ancestor_paths(nodes_df, "id", "parent", {"weights": "weight"})
    assert sorted(rows_of(paths_df)) == [traverse(node) for node in range(len(parents))]

    def find_path_end(node):
        _, path, _, next_node, status = traverse(node)
        cycle = path[path.index(next_node) :] if status == CYCLIC else None
        return node, status, min(cycle) if cycle else path[-1], cycle and len(cycle)

    ends_df = line_ends(nodes_df, "id", "parent")
    assert sorted(rows_of(ends_df)) == [
        find_path_end(node) for node in range(len(parents))
    ]


def test_computes_length_of_cycle_spanning_most_nodes(spark):
    nodes_df = spark.range(30_000).withColumn("parent", (F.col("id") + 7) % 20_000)
    ends_df = (
        line_ends(nodes_df, "id", "parent")
        .groupBy("status", "end", "ring_length")
        .count()
    )
    assert rows_of(ends_df) == [(CYCLIC, 0, 20_000, 30_000)]
