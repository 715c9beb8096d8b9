"""Exact deduplication using a two-pass Bloom filter.

In the first pass, tasks set each text's bits in a `seen` filter, and record bits that were already
set in a `twice` filter. The filters are merged by segment, and only `twice` is broadcast. In the
second pass, rows that do not match it are guaranteed to be unique and skip the shuffle. The rest
are grouped by SHA-256 digest, so false positives affect performance but never correctness.

`seen` grows with the corpus and is never collected in full. `twice` is sparse, so if it is too
large to broadcast, it is compressed by combining adjacent words with a bitwise OR.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.columns import nest_columns, text_bytes, unnest_columns
from cartwright.operators.joins import join_dimension
from cartwright.operators.ranking import first_per_key
from cartwright.sources.scratch import materialize

BITS_PER_ROW = 16
NUM_PROBES = 4
WORDS_PER_SEGMENT = 4_096
MAX_FILTER_BYTES = 256 << 20


def find_exact_copies(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row.

    Among identical texts, the largest id is kept and null ids rank last. Null text is treated as
    empty. Duplicate rows each count toward the group size and get the same result. Texts are read
    once regardless of length, and other columns are ignored. The broadcast filter is limited to
    `max_filter_bytes`. Above roughly eight rows per byte, the false positive rate rises until all
    digests are shuffled as if there were no filter.
    """
    digests = materialize(
        docs.select("doc_id", _text_digest().alias("text_sha256")), "digests"
    )
    is_candidate = build_duplicate_filter(digests, max_filter_bytes)
    unique_df = digests.filter(~is_candidate).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("bigint")}
    )
    candidates = materialize(digests.filter(is_candidate), "suspects")
    groups = candidates.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    joined_df = join_dimension(
        candidates, materialize(groups, "groups"), "text_sha256", spread_by="doc_id"
    )
    is_kept = F.equal_null("doc_id", "keep_id").alias("kept")
    result_df = unique_df.unionByName(joined_df)
    return result_df.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_exact_copies(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return one full row per text, chosen as in `find_exact_copies` with ties broken arbitrarily."""
    nested_df = nest_columns(docs, text_sha256=_text_digest())
    is_candidate = build_duplicate_filter(nested_df, max_filter_bytes)
    deduped_df = first_per_key(
        nested_df.filter(is_candidate), ["text_sha256"], [F.desc("row.doc_id")]
    )
    return unnest_columns(nested_df.filter(~is_candidate).unionByName(deduped_df))


def build_duplicate_filter(
    digests: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Build a predicate matching every duplicate `text_sha256`, with few false positives."""
    num_words = max(1, math.ceil(digests.count() * BITS_PER_ROW / 64))
    fold_factor = math.ceil(num_words / max(1, max_bytes // 8))
    segment_size = fold_factor * WORDS_PER_SEGMENT
    hashes = F.xxhash64("text_sha256")

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_filter_segments(batch[0].to_numpy(), num_words, segment_size)
            for batch in batches
            if len(batch)
        )

    def merge_segment(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        folded = np.bitwise_or.reduce(
            _find_duplicate_bits(batches, segment_size).reshape(-1, fold_factor), axis=1
        )
        yield pa.record_batch(
            {"segment": [key[0].as_py()], "twice": [folded.tobytes()]}
        )

    segments_df = (
        digests.select(hashes)
        .mapInArrow(
            build_segments, "segment bigint, words binary, seen binary, twice binary"
        )
        .groupBy("segment")
        .applyInArrow(merge_segment, "segment bigint, twice binary")
    )
    duplicate_bits = np.zeros(
        (math.ceil(num_words / segment_size), WORDS_PER_SEGMENT), np.uint64
    )
    for segment, bits in segments_df.collect():
        duplicate_bits[segment] = np.frombuffer(bits, np.uint64)
    broadcast_filter = digests.sparkSession.sparkContext.broadcast(
        duplicate_bits.ravel()
    )

    def might_contain(batch: pa.Array) -> pa.Array:
        word_indices, bit_offsets = _compute_probes(batch.to_numpy(), num_words)
        return pa.array(
            (
                broadcast_filter.value[word_indices // fold_factor] >> bit_offsets & 1
            ).all(axis=0)
        )

    return F.arrow_udf(might_contain, "boolean")(hashes)


def _text_digest() -> Column:
    return F.sha2(text_bytes(), 256)


def _compute_probes(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and bit offsets in the filter.

    All probes for a hash fall in the same word, so a lookup needs only one memory read.
    """
    hashes = hashes.view(np.uint64)
    return hashes % words, np.stack(
        [hashes >> (58 - 6 * probe) & 63 for probe in range(NUM_PROBES)]
    )


def _build_filter_segments(
    hashes: np.ndarray, words: int, segment_size: int
) -> pa.RecordBatch:
    """Build sparse `seen` and `twice` filters for a batch, one row per non-empty segment."""
    word_indices, bit_offsets = _compute_probes(hashes, words)
    bit_positions, counts = np.unique(
        word_indices * 64 + bit_offsets, return_counts=True
    )
    unique_word_indices, word_starts = np.unique(bit_positions // 64, return_index=True)
    masks = np.uint64(1) << bit_positions % 64
    segments, segment_starts = np.unique(
        unique_word_indices // segment_size, return_index=True
    )
    arrays = {
        "words": (unique_word_indices % segment_size).astype(np.uint32),
        "seen": np.bitwise_or.reduceat(masks, word_starts),
        "twice": np.bitwise_or.reduceat(masks * (counts > 1), word_starts),
    }
    serialized = {
        name: [chunk.tobytes() for chunk in np.split(arr, segment_starts[1:])]
        for name, arr in arrays.items()
    }
    return pa.record_batch({"segment": segments.astype(np.int64), **serialized})


def _find_duplicate_bits(
    batches: Iterator[pa.RecordBatch], segment_size: int
) -> np.ndarray:
    """Return the bits of a segment that were set more than once, within or across batches."""
    seen_bits, duplicate_bits = np.zeros((2, segment_size), np.uint64)
    for batch in batches:
        for row in batch.to_pylist():
            word_indices = np.frombuffer(row["words"], np.uint32)
            bits = np.frombuffer(row["seen"], np.uint64)
            duplicate_bits[word_indices] |= (
                np.frombuffer(row["twice"], np.uint64) | seen_bits[word_indices] & bits
            )
            seen_bits[word_indices] |= bits
    return duplicate_bits
