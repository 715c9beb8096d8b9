"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

When split into r + 2 blocks, two fingerprints within Hamming distance r match on at least two
blocks. Each distinct fingerprint is therefore assigned to one shard per pair of blocks, keyed by
its bits in those blocks, and only needs to be looked up in those shards' trees. A skewed shard is
split into several trees of bounded size, all of which are searched. Trees are broadcast if they
pass the size check; otherwise a sort-merge join is used.
"""

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartwright.llm.arrays import pack_arrays, unpack_arrays
from cartwright.llm.bk_tree import BkTree
from cartwright.llm.columns import (
    document_key,
    apply_scalar_udf,
    nest_columns,
    text_bytes,
    unnest_columns,
)
from cartwright.llm.linking import EDGE_SCHEMA, find_components, compute_spanning_edges
from cartwright.operators.joins import fits_broadcast, join_dimension
from cartwright.operators.ranking import first_per_key
from cartwright.sources.scratch import materialize

HASH_SEED = 42
FINGERPRINTS_PER_SHARD = 512
FINGERPRINTS_PER_TREE = 8_192
PROBES_PER_SEARCH = 512
SHINGLES_PER_COUNT = 65_535


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words` words is
    a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def group_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, signed 64-bit `fingerprint` and `component_id`.

    Fingerprints within Hamming distance `max_bits` are connected, and each component is identified
    by its smallest id. Null, empty and blank texts have fingerprint zero, which is matched like any
    other. Duplicate rows and rows that share an id are each grouped by their own full text.
    `component_id` is null only if every id in the component is null. Other columns are ignored.
    """
    return _assign_components(docs, shingle_words, max_bits).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep exactly one full row per `group_near_copies` component, one with the smallest id."""
    key = document_key()
    candidates = _assign_components(docs, shingle_words, max_bits).filter(
        F.equal_null("doc_id", "component_id")
    )
    canonical_keys = (
        candidates.groupBy("component")
        .agg(F.min(F.struct(*key)).alias("key"))
        .select("key")
    )
    rows = nest_columns(
        docs, key=F.struct(*(column.alias(name) for name, column in key.items()))
    )
    # Duplicate rows are dropped before the shuffle, which the join then reuses.
    return unnest_columns(
        first_per_key(rows, ["key"], [F.asc("key")]).join(
            canonical_keys, "key", "left_semi"
        )
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Return `EDGE_SCHEMA` rows connecting all distinct fingerprints within `max_bits` bits."""

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probes, serialized in zip(batch["members"], batch["tree"]):
                tree, probes = (
                    BkTree(*unpack_arrays(serialized.as_py())),
                    probes.values.to_numpy(),
                )
                chunks = np.array_split(
                    probes, math.ceil(len(probes) / PROBES_PER_SEARCH)
                )
                pairs = [tree.within(chunk, max_bits) for chunk in chunks]
                yield compute_spanning_edges(*np.concatenate(pairs, axis=1))

    shard_trees = materialize(_build_shard_trees(fingerprints, max_bits), "trees")
    trees = shard_trees.select("shard", "part", "tree")
    parts_to_search = F.explode(F.sequence(F.lit(0), "part")).alias("part")
    lookups = shard_trees.select("shard", parts_to_search, "members").join(
        F.broadcast(trees) if fits_broadcast(shard_trees) else trees.hint("merge"),
        ["shard", "part"],
    )
    return lookups.select("members", "tree").mapInArrow(search_trees, EDGE_SCHEMA)


def _assign_components(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    fingerprint_col = apply_scalar_udf(
        lambda text: fingerprint(text, shingle_words), text_bytes(), "bigint"
    )
    rows = materialize(
        nest_columns(docs, **document_key(), fingerprint=fingerprint_col).drop("row"),
        "prints",
    )
    fingerprints = rows.groupBy("fingerprint").agg(
        F.min("doc_id").alias("component_id")
    )
    fingerprints = materialize(fingerprints, "distinct")
    components = find_components(
        find_near_duplicate_edges(fingerprints, max_bits)
    ).withColumnRenamed("node", "fingerprint")
    members = fingerprints.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    members = materialize(members, "members")
    component_ids = members.groupBy("component").agg(
        F.min("component_id").alias("component_id")
    )
    component_lookup = join_dimension(
        members.drop("component_id"),
        component_ids,
        "component",
        spread_by="fingerprint",
    )
    return join_dimension(rows, component_lookup, "fingerprint", spread_by="doc_id")


def _build_shard_trees(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Return the `members` and serialized `tree` for each `part` of each `shard`."""
    n_blocks = max_bits + 2
    blocks = [
        sum(1 << bit for bit in range(offset, 64, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = (
        np.array([a | b for a, b in combinations(blocks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )
    n_shards = max(1, math.ceil(fingerprints.count() / FINGERPRINTS_PER_SHARD))
    shard_ids = [
        F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), F.lit(n_shards))
        + table_index * n_shards
        for table_index, mask in enumerate(masks)
    ]
    sharded = fingerprints.select(
        "fingerprint", F.explode(F.array(*shard_ids)).alias("shard")
    )
    n_parts = F.ceil(F.count("*") / FINGERPRINTS_PER_TREE).alias("parts")
    skewed_shards = materialize(
        sharded.groupBy("shard").agg(n_parts).filter("parts > 1"), "crowded"
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1))).cast("int")

    def build_tree(members: list[int]) -> bytes:
        return pack_arrays(BkTree.build(np.array(members, np.int64)))

    return (
        join_dimension(sharded, skewed_shards, "shard", spread_by="fingerprint")
        .groupBy("shard", part.alias("part"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .withColumn("tree", apply_scalar_udf(build_tree, F.col("members"), "binary"))
    )
