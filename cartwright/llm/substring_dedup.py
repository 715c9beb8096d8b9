"""Deduplicate passages across documents using MinHash LSH on paragraphs.

Paragraphs that collide in a band are verified by exact Jaccard similarity and clustered by
connected components. Each cluster is kept in its earliest document and removed from the others.

A run of adjacent short lines counts as one paragraph, but only its duplicate lines are removed.

Paragraph matching misses passages pasted into the middle of a paragraph, so every sliding window
of `min_words` words is banded too. Identical windows always collide, and collisions are verified
word for word.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.llm.columns import (
    document_key,
    apply_scalar_udf,
    slice_batches,
    nest_columns,
    text_bytes,
    unnest_columns,
)
from cartwright.llm.jaccard import find_similar_edges
from cartwright.llm.linking import find_components
from cartwright.llm.minhash import LshBanding, WordBatch
from cartwright.operators.joins import join_dimension
from cartwright.operators.ranking import first_per_key
from cartwright.sources.scratch import materialize_with_cleanup, materialize

_DOCUMENT_KEY = ["doc_id", "variant"]
_SPAN_KEY = [*_DOCUMENT_KEY, "start", "stop"]
_CONTENT_KEY = [*_DOCUMENT_KEY, "content"]
_BANDED_SCHEMA = """doc_id bigint, variant int, start int, stop int, is_paragraph boolean,
    content bigint, bucket bigint, salt int, collides boolean"""
_LINES_SCHEMA = "array<struct<shift: int, words: int>>"
_REMOVAL_RESULT_SCHEMA = (
    "struct<text: binary, words: bigint, spans: array<struct<start: int, stop: int>>>"
)


class SimilarityConfig(NamedTuple):
    """Thresholds for duplicate passages, and the target recall at the similarity threshold."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.99


def remove_repeated_passages(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove passages from each `text` that also appear in a document with a smaller id.

    A duplicate passage is a paragraph of at least `min_words` words with similar word shingles, or
    any `min_words` consecutive identical words. Whitespace and ASCII case are ignored. A paragraph
    is a single line, or a whole run of adjacent lines shorter than `min_words`. Within a run, a
    line is removed if most of its words are covered by shingles of earlier near-duplicates. Repeats
    within a document are kept. Adds `removed_words`, `removed_spans` (zero-based word offsets) and
    `copied_from` (source document ids).

    Every row is returned, even if all of its text is removed. Null, empty and short texts are
    unchanged, and rows with a null id are excluded from matching. Duplicate rows count as one
    document. Different texts with the same id are ordered by hash.
    """
    if config.min_words < 2 * config.shingle_words:
        raise ValueError("A passage must be at least two shingles long")
    texts = (
        nest_columns(docs, **document_key(), text=text_bytes())
        .drop("row")
        .filter("doc_id IS NOT NULL")
    )
    with _shuffle_cleanup(docs.sparkSession):
        removals = materialize_with_cleanup(
            lambda: _find_spans_to_remove(texts, config), "cuts"
        )
    return _apply_removals(docs, removals)


def remove_word_spans(
    text: bytes, spans: list[tuple[int, int]]
) -> tuple[bytes, int, list[tuple]]:
    """Remove word spans and return the remaining text, removed word count and merged spans.

    Of the whitespace on either side of a removed span, the side with more newlines is kept.
    """
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, prev_stop = merged.pop()
            stop = max(stop, prev_stop)
        merged.append((start, stop))
    codes = np.frombuffer(text, np.uint8)
    in_word = (codes != 32) & ((codes < 9) | (codes > 13))
    word_starts, word_ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    chunks, position = [], 0
    for start, stop in merged:
        if start > 0:
            chunks.append(text[position : word_ends[start - 1]])
        position = word_starts[stop] if stop < len(word_starts) else len(text)
        if start > 0 and stop < len(word_starts):
            gaps = (
                text[word_ends[start - 1] : word_starts[start]],
                text[word_ends[stop - 1] : position],
            )
            chunks.append(max(gaps, key=lambda gap: gap.count(b"\n")))
    return (
        b"".join([*chunks, text[position:]]),
        sum(stop - start for start, stop in merged),
        merged,
    )


def _find_spans_to_remove(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the `spans` to remove and their `sources` for each document with duplicates."""
    candidates = materialize(_find_candidate_passages(texts, config), "units")
    # Verify identical passages only once, at their first occurrence.
    passages = candidates.groupBy("bucket", "content", "is_paragraph").agg(
        F.min(F.struct(*_SPAN_KEY)).alias("first"), F.count("*").alias("copies")
    )
    passages = materialize(passages, "forms")
    collisions = materialize(_with_bucket_centre(passages), "rivals")
    passage_hashes = materialize(
        _compute_passage_hashes(collisions, texts, config), "evidence"
    )

    clusters = materialize(
        _select_canonical_paragraphs(collisions, passage_hashes, config), "keepers"
    )
    single_lines = clusters.filter("NOT is_run").select("content", "keeper")
    canonical_spans = passages.join(single_lines, "content", "left")
    canonical_span = F.coalesce(
        F.when(F.col("is_paragraph"), F.col("keeper")), "first"
    ).alias("keeper")
    canonical_spans = canonical_spans.select("bucket", "content", canonical_span)
    duplicates = _filter_duplicate_spans(
        join_dimension(
            candidates, canonical_spans, ["bucket", "content"], spread_by="doc_id"
        )
    )
    partial_matches = _find_repeated_windows(passage_hashes, config.min_words)
    partial_matches = partial_matches.unionByName(
        _find_repeated_lines(clusters, passage_hashes, config.shingle_words)
    )
    duplicates = duplicates.select(*_SPAN_KEY, "source").unionByName(
        _expand_to_occurrences(partial_matches, candidates)
    )
    return duplicates.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"),
        F.sort_array(F.collect_set("source")).alias("sources"),
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files once a result is materialized, without waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, True)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def _find_candidate_passages(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return a row per paragraph or window range for each `bucket` in which it has a collision.

    Only one representative row per batch and bucket is checked against other batches. The remaining
    rows are already known to collide and are salted, so a hot bucket never lands in a single task.
    """

    def band_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_compute_band_keys(batch, config) for batch in slice_batches(batches))

    has_collision = F.count("*").over(Window.partitionBy("bucket", "salt")) > 1
    banded = texts.mapInArrow(band_batches, _BANDED_SCHEMA).withColumn(
        "collides", F.col("collides") | has_collision
    )
    return banded.filter("collides").drop("salt", "collides")


def _compute_band_keys(
    batch: pa.RecordBatch, config: SimilarityConfig
) -> pa.RecordBatch:
    words = WordBatch(batch["text"].to_pylist())
    banding = LshBanding.tuned(config.similarity, config.recall)
    paragraphs = words.paragraph_bands(config.min_words, config.shingle_words, banding)
    # With a single-row band, longer shingles keep common phrases from colliding.
    windows = words.window_bands(config.min_words, 2 * config.shingle_words)
    starts, stops, buckets = map(np.concatenate, zip(paragraphs, windows))
    _, first_indices, bucket_sizes = np.unique(
        buckets, return_index=True, return_counts=True
    )
    salts = np.arange(1, len(buckets) + 1, dtype=np.int32)
    collides = np.ones(len(buckets), bool)
    salts[first_indices], collides[first_indices] = 0, bucket_sizes > 1
    doc_indices = words.text_of(starts)
    return pa.record_batch(
        {
            **{name: batch[name].take(doc_indices) for name in _DOCUMENT_KEY},
            "start": (starts - words.text_starts[doc_indices]).astype(np.int32),
            "stop": (stops - words.text_starts[doc_indices]).astype(np.int32),
            "is_paragraph": np.arange(len(buckets)) < len(paragraphs.keys),
            "content": words.span_hashes(starts, stops).view(np.int64),
            "bucket": buckets.view(np.int64),
            "salt": salts,
            "collides": collides,
        }
    )


def _with_bucket_centre(passages: DataFrame) -> DataFrame:
    """Keep distinct passages that share a bucket, adding its most frequent one as `centre`."""
    buckets = passages.groupBy("bucket").agg(
        F.count("*").alias("size"), F.max_by("content", "copies").alias("centre")
    )
    # Materialize so that all consumers see the same centre when frequencies are tied.
    centres = materialize(buckets.filter("size > 1").drop("size"), "centres")
    return join_dimension(passages, centres, "bucket", spread_by="content", how="inner")


def _compute_passage_hashes(
    collisions: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute shingle `hashes` and line `borders` for paragraphs, and window `hashes` for ranges."""

    def hash_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, passages = (
                WordBatch(batch["text"].to_pylist()),
                batch["wanted"].flatten(),
            )
            doc_offsets = np.repeat(
                words.text_starts[:-1], batch["wanted"].value_lengths().to_numpy()
            )
            spans = (
                doc_offsets + passages.field("first").field(bound).to_numpy()
                for bound in _SPAN_KEY[2:]
            )
            hashes, line_offsets = [], []
            for *span, is_paragraph in zip(
                *spans, passages.field("is_paragraph").to_pylist()
            ):
                size = config.shingle_words if is_paragraph else config.min_words
                hashes.append(words.shingles(size, *span).view(np.int64))
                line_offsets.append(words.line_borders(*span) if is_paragraph else None)
            result = pa.RecordBatch.from_struct_array(passages)
            result = result.append_column("hashes", pa.array(hashes))
            yield result.append_column(
                "borders", pa.array(line_offsets, pa.list_(pa.int32()))
            )

    window_bucket = F.when(~F.col("is_paragraph"), F.col("bucket")).alias("bucket")
    passage_keys = collisions.select("first", "content", "is_paragraph", window_bucket)
    passages_by_doc = passage_keys.groupBy("first.doc_id", "first.variant").agg(
        F.collect_set(F.struct(*passage_keys.columns)).alias("wanted")
    )
    output_schema = passage_keys.withColumn("hashes", F.lit(None).cast("array<bigint>"))
    output_schema = output_schema.withColumn(
        "borders", F.lit(None).cast("array<int>")
    ).schema
    unique_texts = first_per_key(texts, _DOCUMENT_KEY, _DOCUMENT_KEY)
    return unique_texts.join(passages_by_doc, _DOCUMENT_KEY).mapInArrow(
        hash_passages, output_schema
    )


def _select_canonical_paragraphs(
    collisions: DataFrame, passage_hashes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each near-duplicate paragraph's `content` to its cluster's first occurrence, `keeper`."""
    paragraphs = passage_hashes.filter("is_paragraph").withColumn(
        "is_run", F.size("borders") > 2
    )
    members = collisions.filter("is_paragraph").select(
        "bucket", F.col("content").alias("id"), "centre"
    )
    shingle_sets = paragraphs.selectExpr(
        "content AS id", "array_distinct(hashes) AS elements"
    )
    clusters = find_components(
        find_similar_edges(members, shingle_sets, config.similarity)
    )
    clustered = clusters.withColumnRenamed("node", "content").join(
        paragraphs, "content"
    )
    clustered = materialize(
        clustered.select("content", "component", "first", "is_run"), "clusters"
    )
    canonical_spans = clustered.groupBy("component").agg(F.min("first").alias("keeper"))
    return join_dimension(clustered, canonical_spans, "component", spread_by="content")


def _find_repeated_lines(
    clusters: DataFrame, passage_hashes: DataFrame, shingle_words: int
) -> DataFrame:
    """Find lines in runs that are mostly covered by shingles of earlier documents in the cluster."""

    def find_duplicate_lines(run: dict) -> list[tuple]:
        line_offsets = np.array(run["borders"])
        is_shared = np.zeros(line_offsets[-1], np.int32)
        is_shared[np.add.outer(run["shifts"], np.arange(shingle_words))] = 1
        starts = line_offsets[:-1]
        lengths = np.diff(line_offsets)
        is_duplicate = 2 * np.add.reduceat(is_shared, starts) > lengths
        return list(zip(starts[is_duplicate].tolist(), lengths[is_duplicate].tolist()))

    runs = clusters.filter("is_run").select("first.*", "component", "keeper")
    duplicate_components = _filter_duplicate_spans(runs).select("component").distinct()
    members = join_dimension(
        clusters, duplicate_components, "component", spread_by="content", how="inner"
    )
    paragraphs = passage_hashes.filter("is_paragraph").drop("bucket")
    members = paragraphs.join(
        members.selectExpr("content", "component AS bucket"), "content"
    )
    members = materialize(members, "runs")
    shared_shingles = _find_previously_seen_hashes(members).groupBy(*_CONTENT_KEY)
    shared_shingles = shared_shingles.agg(
        F.collect_list("shift").alias("shifts"), F.min("source").alias("source")
    )
    shared_shingles = shared_shingles.join(
        members.select("content", "borders"), "content"
    )
    lines = apply_scalar_udf(
        find_duplicate_lines, F.struct("borders", "shifts"), _LINES_SCHEMA
    )
    return shared_shingles.withColumn("lines", lines).select(
        *_CONTENT_KEY, "source", F.inline("lines")
    )


def _find_repeated_windows(passage_hashes: DataFrame, min_words: int) -> DataFrame:
    """Find later occurrences of windows within ranges that collide but are not identical."""
    return _find_previously_seen_hashes(
        passage_hashes.filter("NOT is_paragraph")
    ).withColumn("words", F.lit(min_words))


def _find_previously_seen_hashes(passage_hashes: DataFrame) -> DataFrame:
    """Return the offset (`shift`) of each hash seen in an earlier document in the same `bucket`."""
    exploded = passage_hashes.select(
        "first.*", "bucket", "content", F.posexplode("hashes").alias("shift", "hash")
    )
    hash_stats = exploded.groupBy("bucket", "hash").agg(
        F.min(F.struct(*_DOCUMENT_KEY)).alias("keeper"), F.count("*").alias("copies")
    )
    repeated = join_dimension(
        exploded,
        hash_stats.filter("copies > 1"),
        ["bucket", "hash"],
        "doc_id",
        how="inner",
    )
    return _filter_duplicate_spans(repeated).select(*_CONTENT_KEY, "shift", "source")


def _expand_to_occurrences(
    partial_matches: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Convert (`shift`, `words`) to spans at each occurrence of a passage in its first document.

    The whole passage is removed from later documents, so frequent passages are not hot keys here.
    """
    start = F.col("start") + F.col("shift")
    spans = candidates.join(partial_matches, _CONTENT_KEY).withColumns(
        {"start": start, "stop": start + F.col("words")}
    )
    return spans.select(*_SPAN_KEY, "source")


def _filter_duplicate_spans(spans: DataFrame) -> DataFrame:
    is_duplicate = F.expr("doc_id != keeper.doc_id OR variant != keeper.variant")
    return spans.filter(is_duplicate).withColumn("source", F.col("keeper.doc_id"))


def _apply_removals(docs: DataFrame, removals: DataFrame) -> DataFrame:
    def remove_spans(row: dict | None) -> tuple:
        if row is None:
            return None, 0, []
        text, starts, stops = row.values()
        return remove_word_spans(text, list(zip(starts, stops)))

    joined = nest_columns(docs, **document_key()).join(removals, _DOCUMENT_KEY, "left")
    udf_input = F.struct(F.col("row.text").cast("binary"), "spans.start", "spans.stop")
    removal_result = apply_scalar_udf(
        remove_spans, F.when(F.isnotnull("spans"), udf_input), _REMOVAL_RESULT_SCHEMA
    )
    return unnest_columns(
        joined.withColumn("cut", removal_result),
        text=F.coalesce(F.col("cut.text").cast("string"), "row.text"),
        removed_words=F.col("cut.words"),
        removed_spans=F.col("cut.spans"),
        copied_from=F.coalesce("sources", F.array().cast("array<bigint>")),
    )
