"""Exact top-k search by inner product, with cover trees over both the queries and the data.

Both inputs are partitioned into blocks of bounded size, and each block is indexed once. A dual-tree
search runs on every pair of query and data trees, and the partial results are merged per query.
Pairs are grouped into square tiles, so each tree is shuffled once per tile instead of once per
pair. Within a tile, a query tree reuses its kth-best scores across data trees and emits a single
set of top-k candidates.
"""

import math
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.arrays import pack_arrays, unpack_arrays
from cartwright.llm.cover_tree import CoverTree, DualTreeSearch, TopKResults
from cartwright.operators.joins import get_shuffle_partitions
from cartwright.sources.scratch import materialize

QUERIES_PER_TREE = 1_024
POINTS_PER_TREE = 2_048
MAX_TREES_PER_TILE_SIDE = 64


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x), or return null if any is null or not finite."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    queries_per_tree: int = QUERIES_PER_TREE,
    points_per_tree: int = POINTS_PER_TREE,
) -> DataFrame:
    """Return up to `k` best matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. A query never
    matches its own id, and ties go to the smaller id. Rows with a null id, vector or component are
    skipped. Short or empty vectors are zero-padded. Duplicate data rows are ranked separately. If
    several queries share an id, only the smallest vector is used.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = chain.from_iterable(
            zip(batch["asked"], batch["stored"]) for batch in batches
        )
        for serialized_tree, group in groupby(pairs, key=itemgetter(0)):
            query_tree = _deserialize_tree(serialized_tree)
            results = TopKResults(query_tree.ids, k)
            for _, data_tree in group:
                DualTreeSearch(query_tree, _deserialize_tree(data_tree), results).run()
            yield pa.record_batch(
                list(results.matches()), names=["query_id", "vec_id", "score"]
            )

    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    query_trees, n_query_blocks = _build_index(
        unique_queries, queries_per_tree, "asked"
    )
    data_trees, n_data_blocks = _build_index(
        _filter_valid_vectors(data), points_per_tree, "stored"
    )
    tile_key = ["row", "column"]
    n_partitions = get_shuffle_partitions(data)
    tile_size = min(
        math.isqrt(n_query_blocks * n_data_blocks // n_partitions // 4) or 1,
        MAX_TREES_PER_TILE_SIDE,
    )
    tile_index = F.floor(F.col("block") / tile_size)
    query_trees = query_trees.select(
        "asked",
        tile_index.alias("row"),
        _explode_range(n_data_blocks / tile_size).alias("column"),
    )
    data_trees = data_trees.select(
        "stored",
        tile_index.alias("column"),
        _explode_range(n_query_blocks / tile_size).alias("row"),
    )
    query_trees, data_trees = (
        trees.repartition(n_partitions, *tile_key)
        for trees in (query_trees, data_trees)
    )
    tiles = query_trees.join(data_trees.hint("merge"), tile_key)
    matches = tiles.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))


def _deserialize_tree(tree: pa.Scalar) -> CoverTree:
    return CoverTree(*unpack_arrays(tree.as_py()))


def _explode_range(limit: float) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(math.ceil(limit) - 1)))


def _build_index(
    vectors: DataFrame, vectors_per_tree: int, output_col: str
) -> tuple[DataFrame, int]:
    """Return one serialized cover tree per block in `output_col`, and the number of blocks."""

    def build_tree(key: tuple, block: pa.Table) -> pa.Table:
        block_vectors = block["vector"].combine_chunks()
        lengths = block_vectors.value_lengths().to_numpy()
        points = np.zeros((len(block_vectors), lengths.max()), np.int64)
        points[np.arange(lengths.max()) < lengths[:, None]] = (
            block_vectors.flatten().to_numpy()
        )
        tree = CoverTree.build(block["vec_id"].to_numpy(), points)
        return pa.table({"block": [key[0].as_py()], output_col: [pack_arrays(tree)]})

    vectors = materialize(vectors, "vectors")
    n_blocks = max(1, math.ceil(vectors.count() / vectors_per_tree))
    block_id = F.pmod(F.xxhash64("vec_id", "_metadata.row_index"), F.lit(n_blocks))
    grouped = vectors.withColumn("block", block_id).groupBy("block")
    return (
        grouped.applyInArrow(build_tree, f"block bigint, {output_col} binary"),
        n_blocks,
    )
