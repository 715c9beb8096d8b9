"""Tests for cover trees and exact top-k search against a brute-force reference."""

from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwright.llm import queries
from cartwright.llm.cover_tree import LEAF_SIZE, CoverTree, DualTreeSearch, TopKResults
from cartwright.llm.top_k import quantize, top_inner_products
from tests.llm.corpora import with_conflicting_columns


def generate_clustered_vectors(
    seed: int, size: int, dim: int, spread: int
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.integers(-1_000, 1_000, (20, dim))
    return centroids[rng.integers(0, 20, size)] + rng.integers(
        -spread, spread + 1, (size, dim)
    )


def reference_top_k(query_rows, data_rows, k) -> list[tuple]:
    """Return the brute-force top-k matches as (query ID, rank, vector ID, score) tuples."""
    rows = []
    for query_id, query in sorted(query_rows):
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in data_rows
            if i != query_id
        ]
        rows += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def search(points: np.ndarray, every: int, k: int, data_trees: int = 1) -> list[int]:
    """Check a search against brute force and return the inner product count per data tree."""
    ids = np.arange(len(points))
    query_tree = CoverTree.build(ids[::every], points[::every])
    top_k = TopKResults(query_tree.ids, k)
    scored_counts = []
    for block_ids in np.array_split(ids, min(data_trees, len(ids)))[::-1]:
        searcher = DualTreeSearch(
            query_tree, CoverTree.build(block_ids, points[block_ids]), top_k
        )
        searcher.run()
        scored_counts.append(searcher.scored)
    rows = list(enumerate(points.tolist()))
    expected = [
        (query_id, i, score)
        for query_id, _, i, score in reference_top_k(rows[::every], rows, k)
    ]
    assert sorted(zip(*top_k.matches())) == sorted(expected)
    return scored_counts


def test_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(np.arange(600), generate_clustered_vectors(1, 600, 3, 60))
    points = tree.points.astype(float)
    assert sorted(tree.ids) == list(range(600))
    for node in np.flatnonzero(tree.stops - tree.starts > LEAF_SIZE):
        subtree = points[tree.starts[node] : tree.stops[node]]
        assert tree.radii[node] == pytest.approx(
            np.linalg.norm(subtree - subtree[0], axis=1).max()
        )
        scale = 2 ** (np.ceil(np.log2(tree.radii[node])) - 1)
        children = tree.children(np.array([node]))
        assert tree.starts[children[0]] == tree.starts[node]
        assert tree.radii[children].max() <= scale
        for point_a, point_b in combinations(points[tree.starts[children]], 2):
            assert np.linalg.norm(point_a - point_b) > scale


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 999),
    st.integers(1, 300),
    st.integers(1, 5),
    st.sampled_from([0, 1, 300]),
)
def test_dual_tree_search_is_exact_with_ties(seed, size, dim, spread):
    search(
        generate_clustered_vectors(seed, size, dim, spread), every=2, k=seed % 12 + 1
    )


@settings(deadline=None, max_examples=40)
@given(
    st.integers(0, 999),
    st.integers(1, 200),
    st.integers(2, 9),
    st.sampled_from([0, 1, 300]),
)
def test_top_k_is_exact_across_multiple_data_trees(seed, size, data_trees, spread):
    search(
        generate_clustered_vectors(seed, size, 3, spread),
        every=2,
        k=seed % 12 + 1,
        data_trees=data_trees,
    )


def test_later_data_trees_are_pruned_by_earlier_scores():
    scored_counts = search(
        generate_clustered_vectors(2, 2_000, 16, 20), every=10, k=30, data_trees=5
    )
    assert scored_counts[-1] < scored_counts[0]


def test_scores_beyond_double_precision_stay_exact():
    search(generate_clustered_vectors(1, 60, 2, 1) + 2**30, every=3, k=4)


def test_clustered_data_is_mostly_pruned():
    assert (
        search(generate_clustered_vectors(2, 2_000, 16, 20), every=10, k=10)[0]
        < 0.25 * 200 * 2_000
    )


def test_handles_edge_case_vectors_across_blocks(spark):
    valid_rows = [
        *enumerate(generate_clustered_vectors(3, 60, 3, 1).tolist()),
        (60, [0, 0, 0]),
        (61, [5]),
        (62, []),
    ]
    valid_rows += [valid_rows[4], (-7, [-1, -1, -1])]
    invalid_rows = [
        (70, None),
        (71, [1.0, None]),
        (72, [float("nan")]),
        (73, [float("-inf")]),
    ]
    rows = [(i, [x / 4 + 0.1 for x in vector]) for i, vector in valid_rows] + [
        *invalid_rows,
        (None, [9.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").coalesce(
        2
    )
    df = with_conflicting_columns(
        df.withColumn("vector", quantize(F.col("embedding"), 4))
    )
    result_df = top_inner_products(df, df, 5, queries_per_tree=6, points_per_tree=4)
    assert sorted(result_df.collect()) == reference_top_k(
        dict(valid_rows).items(), valid_rows, 5
    )


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    df = spark.createDataFrame(
        [(1, [2]), (2, [-3])], "vec_id bigint, vector array<int>"
    )
    assert sorted(top_inner_products(df, df).collect()) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert top_inner_products(df.limit(0), df).collect() == []
    assert top_inner_products(df, df.limit(0)).collect() == []


def test_nearest_vectors_matches_reference_sql(spark, large_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{large_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    assert sorted(queries.nearest_vectors(spark, large_dir).collect()) == sorted(
        expected
    )
