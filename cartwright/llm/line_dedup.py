"""Deduplicate repeated runs of lines using only DataFrame operations.

Each distinct line gets an id. A unique line cannot be part of a repeat, so documents are split at
unique lines into sequences of ids, and a suffix array is built over those. An interval of the array
whose longest common prefixes (LCP) are all at least `min_lines` lists every occurrence of one run
of that length. The first occurrence is kept. The others merge into maximal runs, which are removed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.columns import document_key, nest_columns, unnest_columns
from cartwright.llm.key_ranges import with_rank
from cartwright.llm.suffix_array import POSITION_KEY, sequence_window, suffix_array
from cartwright.operators.running import running_max, with_running_aggregates
from cartwright.sources.scratch import materialize_with_cleanup, materialize

_DOCUMENT_KEY = ["doc_id", "variant"]


def remove_repeated_lines(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove from each `text` the runs of at least `min_lines` lines that occurred earlier.

    Occurrences are ordered by document id, then by position. Lines are split on line feeds and
    matched exactly, using a 128-bit hash. Blank lines are ignored for matching and never removed.
    Adds `removed_lines`, the zero-based numbers of the removed lines, and `longest_repeat`, the
    length of the longest run of lines that also occurs elsewhere.

    Every row is returned, even if all of its text is removed. Null text stays null, and rows with
    a null id are excluded from matching. Duplicate rows count as one document. Different texts
    with the same id are ordered by hash.
    """
    removals = materialize_with_cleanup(
        lambda: _find_lines_to_remove(docs, min_lines), "line-decisions"
    )
    has_removals = F.size("removed_lines") > 0
    rows = nest_columns(docs, **document_key()).join(removals, _DOCUMENT_KEY, "left")
    rows = rows.withColumn("lines", F.when(has_removals, F.split("row.text", "\n")))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    return unnest_columns(
        rows,
        text=F.when(has_removals, deduped_text).otherwise(F.col("row.text")),
        removed_lines=F.coalesce("removed_lines", F.array().cast("array<int>")),
        longest_repeat=F.coalesce("longest_repeat", F.lit(0)),
    )


def _build_line_sequences(docs: DataFrame) -> DataFrame:
    """Group candidate duplicate lines into sequences of consecutive lines.

    Each row has the line's `sequence`, its position `at`, its `line` number and its id as `symbol`.
    """
    line_hashes = F.transform(
        F.split(F.col("text").cast("string"), "\n"),
        lambda text, line_number: F.when(
            F.btrim(text, F.lit(" \t\r")) != "",
            F.struct(
                line_number.alias("line"),
                F.xxhash64(text).alias("high"),
                F.xxhash64(F.lit(1), text).alias("low"),
            ),
        ),
    )
    documents = nest_columns(
        docs, **document_key(), lines=F.array_compact(line_hashes)
    ).drop("row")
    documents = documents.filter(F.isnotnull("doc_id")).distinct()
    lines = documents.select(
        *_DOCUMENT_KEY, F.posexplode_outer("lines").alias("at", "hashed")
    )
    lines = materialize(
        lines.filter("at >= 0").select(*_DOCUMENT_KEY, "at", "hashed.*"), "lines"
    )

    ranked = with_rank(
        lines, F.struct("high", "low"), F.hash("doc_id", "at"), lines.count()
    )
    skipped = F.col("at") - F.row_number().over(
        Window.partitionBy(*_DOCUMENT_KEY).orderBy("at")
    )
    return ranked.filter("may_repeat").select(
        F.struct(*_DOCUMENT_KEY, skipped.alias("skipped")).alias("sequence"),
        "at",
        "line",
        F.col("rank").alias("symbol"),
    )


def _find_lines_to_remove(docs: DataFrame, min_lines: int) -> DataFrame:
    """Return `removed_lines` and `longest_repeat` per document with candidate duplicate lines."""
    suffixes = materialize(suffix_array(_build_line_sequences(docs)), "suffix-array")
    interval_start = F.when(F.col("lcp") < min_lines, F.col("slot"))
    intervals = with_running_aggregates(
        suffixes, [], ["slot"], interval=running_max(interval_start)
    )
    first_occurrences = intervals.groupBy("interval").agg(
        F.min_by("slot", F.struct(*POSITION_KEY)).alias("slot")
    )
    starts_duplicate = F.isnull("interval")
    is_duplicate = F.max(starts_duplicate).over(
        sequence_window().rowsBetween(1 - min_lines, 0)
    )
    flagged = suffixes.join(first_occurrences, "slot", "left").withColumn(
        "in_copy", is_duplicate
    )

    current = F.struct(
        "sequence", F.when(F.col("in_copy"), F.col("line")).alias("line")
    )
    neighbour = F.struct(
        F.col("neighbour").alias("sequence"), F.lit(None).cast("int").alias("line")
    )
    return (
        flagged.select("lcp", F.inline(F.array(current, neighbour)))
        .groupBy("sequence.doc_id", "sequence.variant")
        .agg(
            F.sort_array(F.collect_list("line")).alias("removed_lines"),
            F.max("lcp").alias("longest_repeat"),
        )
    )
