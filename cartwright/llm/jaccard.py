"""Exact Jaccard verification of bucketed sets, without enumerating all pairs in a bucket.

Each member is first compared with its bucket's centre. Matches are already connected through the
centre and need no pairwise comparison. Only the outsiders (members that do not match the centre)
are compared with all members, in tiles of bounded size. Two similar sets that share a bucket
therefore always end up connected, regardless of bucket size.

Boilerplate skews a bucket with outsiders that have nothing else in common. Such buckets are first
split using the prefix and positional filters of Xiao et al., "Efficient similarity joins for near
duplicate detection" (2008), which introduce no false negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.linking import EDGE_SCHEMA, compute_spanning_edges
from cartwright.operators.joins import join_dimension
from cartwright.sources.scratch import materialize_with_cleanup, materialize

SETS_PER_BLOCK = 128
ELEMENTS_PER_PRODUCT = 4_096
# Up to this limit, tiling replicates each bucket member only a few times.
OUTSIDERS_PER_BUCKET = 512


def find_similar_edges(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return `EDGE_SCHEMA` rows connecting bucket members with Jaccard similarity >= `threshold`.

    `members` has one row per `bucket` and `id`, with the id of the bucket's `centre`. `sets` holds
    the distinct `elements` of each `id`. Similar members of two different skewed buckets may also
    be connected.
    """
    edges, members = _compare_to_centres(members, sets, threshold)
    counts = (
        members.filter("is_outsider")
        .groupBy("bucket")
        .agg(F.count("*").alias("outsiders"))
    )
    skewed_buckets = materialize(
        counts.filter(F.col("outsiders") > OUTSIDERS_PER_BUCKET), "crowded"
    )
    if not skewed_buckets.isEmpty():
        flagged = join_dimension(members, skewed_buckets, "bucket", spread_by="id")
        skewed_members = flagged.filter(F.isnotnull("outsiders"))
        rebucketed = materialize_with_cleanup(
            lambda: _rebucket_by_prefix(skewed_members, sets, threshold), "regrouped"
        )
        rebucketed_edges, rebucketed = _compare_to_centres(rebucketed, sets, threshold)
        edges = edges.union(rebucketed_edges)
        members = (
            flagged.filter(F.isnull("outsiders"))
            .drop("outsiders")
            .unionByName(rebucketed)
        )

    tiles = _assign_tiles(members, sets).groupBy("bucket", "row", "column")
    tile_edges = tiles.applyInArrow(
        lambda tile: pa.table(_find_tile_edges(tile, threshold)), EDGE_SCHEMA
    )
    return edges.union(tile_edges)


def _compare_to_centres(
    members: DataFrame, sets: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the edges to matching centres, and the non-centre members with `is_outsider` added."""
    members = members.filter(F.col("id") != F.col("centre"))
    pairs = members.select("id", "centre").distinct().join(sets, "id")
    centres = sets.select(
        F.col("id").alias("centre"), F.col("elements").alias("at_centre")
    )
    pairs = join_dimension(
        pairs, centres, "centre", spread_by="id", how="inner", key_usage=members
    )
    pairs = pairs.withColumn(
        "common", F.size(F.array_intersect("elements", "at_centre"))
    )
    jaccard = F.col("common") / (
        F.size("elements") + F.size("at_centre") - F.col("common")
    )
    comparisons = pairs.select(
        "id", "centre", (jaccard < threshold).alias("is_outsider")
    )
    comparisons = materialize(comparisons, "spokes")
    edges = comparisons.filter("NOT is_outsider").selectExpr(
        "id AS one", "centre AS other"
    )
    return edges, materialize(members.join(comparisons, ["id", "centre"]), "members")


def _rebucket_by_prefix(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Rebucket each set by every element that could be the rarest it shares with a similar set.

    Buckets with no former outsider are dropped, as they have no pairs left to verify. The set with
    the highest `typicality` becomes the bucket's `centre`.
    """
    outsider_flags = members.select("id", "is_outsider").union(
        members.select("centre", F.lit(False))
    )
    member_sets = (
        outsider_flags.groupBy("id")
        .agg(F.max("is_outsider").alias("was_outsider"))
        .join(sets, "id")
    )
    prefixes = materialize(
        _explode_prefixes(materialize(member_sets, "crowd"), threshold), "prefixes"
    )

    size, max_overlap = F.col("size"), F.col("rest")
    bounds = prefixes.groupBy("bucket").agg(
        F.min(size).alias("smallest"), F.min(size - max_overlap).alias("fewest_rarer")
    )
    min_extra_elements = F.greatest("fewest_rarer", F.col("smallest") - max_overlap)
    with_bounds = join_dimension(
        prefixes, bounds, "bucket", spread_by="id", how="inner"
    )
    candidates = materialize(
        with_bounds.filter(max_overlap / (size + min_extra_elements) >= threshold),
        "viable",
    )

    buckets = candidates.groupBy("bucket").agg(
        F.max_by("id", F.struct("typicality", "id")).alias("centre"),
        F.max("was_outsider").alias("is_open"),
    )
    with_centres = join_dimension(
        candidates, buckets.filter("is_open"), "bucket", spread_by="id", how="inner"
    )
    return with_centres.select("bucket", "id", "centre")


def _explode_prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per prefix element of each set, with the element as `bucket`.

    A prefix element is one that could be the rarest element shared with a similar set. `rest`
    counts it and the set's more frequent elements, which is an upper bound on that pair's overlap.
    """
    with_size = sets.withColumn("size", F.size("elements"))
    exploded = with_size.withColumn("bucket", F.explode("elements")).drop("elements")
    frequencies = (
        exploded.groupBy("bucket")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    set_window = Window.partitionBy("id")
    return (
        join_dimension(
            exploded,
            materialize(frequencies, "shared"),
            "bucket",
            spread_by="id",
            how="inner",
        )
        .withColumn(
            "rest", F.row_number().over(set_window.orderBy(F.desc("holders"), "bucket"))
        )
        .withColumn("typicality", F.sum("holders").over(set_window) / F.sqrt("size"))
        .filter(F.col("rest") / F.col("size") >= threshold)
    )


def _assign_tiles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Split each bucket's comparison matrix into tiles: outsiders by row, all members by column."""

    def count_blocks(count: Column) -> Column:
        return F.ceil(count / SETS_PER_BLOCK).cast("int")

    def make_tile(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    def index_range(count_column: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_column) - 1)

    grids = members.groupBy("bucket").agg(
        count_blocks(F.count_if("is_outsider")).alias("rows"),
        count_blocks(F.count("*")).alias("columns"),
        F.count("*").alias("size"),
    )
    with_grid = join_dimension(
        members, grids.filter("rows > 0 AND size > 1"), "bucket", "id", how="inner"
    )
    row_index = F.pmod(F.hash("id"), "rows")
    column_index = F.pmod(F.hash("id"), "columns")
    target_tiles = F.transform(
        index_range("rows"), lambda row: make_tile(row, column_index)
    )
    probe_tiles = F.transform(
        index_range("columns"), lambda column: make_tile(row_index, column)
    )
    tiles = F.when(
        F.col("is_outsider"), F.array_union(target_tiles, probe_tiles)
    ).otherwise(target_tiles)
    return (
        with_grid.join(sets, "id")
        .select("*", F.inline(tiles))
        .withColumn("is_probe", F.col("is_outsider") & (F.col("row") == row_index))
        .select("bucket", "row", "column", "id", "elements", "is_probe")
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.RecordBatch:
    """Return spanning edges that connect a tile's probes to the sets similar to them.

    Intersection sizes are computed by matrix products over the elements that occur more than once.
    """
    sets = tile["elements"].combine_chunks()
    sizes = sets.value_lengths().to_numpy()
    ids = tile["id"].to_numpy()
    probes = np.flatnonzero(tile["is_probe"].to_numpy())
    _, element_ids, counts = np.unique(
        sets.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = counts[element_ids] > 1
    set_indices = np.repeat(np.arange(len(ids)), sizes)[is_shared]
    chunks, columns = np.divmod(
        (np.cumsum(counts > 1) - 1)[element_ids[is_shared]], ELEMENTS_PER_PRODUCT
    )
    overlaps = np.zeros((len(probes), len(ids)))
    for chunk in range(chunks.max(initial=-1) + 1):
        incidence = np.zeros((len(ids), columns.max() + 1), np.float32)
        incidence[set_indices[chunks == chunk], columns[chunks == chunk]] = 1
        overlaps += incidence[probes] @ incidence.T
    probe_idx, target_idx = np.nonzero(
        overlaps / (sizes[probes, None] + sizes - overlaps) >= threshold
    )
    return compute_spanning_edges(ids[probes[probe_idx]], ids[target_idx])
