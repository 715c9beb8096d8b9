"""Build suffix and longest common prefix (LCP) arrays over many sequences using only DataFrames.

Suffixes are ranked by prefix doubling (Manber and Myers, 1993). LCP values are derived from the
ranks and the few irreducible LCP values (Kärkkäinen, Manzini and Puglisi, 2009).
"""

from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartwright.llm.key_ranges import with_previous_value, with_rank
from cartwright.sources.scratch import materialize

POSITION_KEY = ["sequence", "at"]
_END_SENTINEL = 0


def sequence_window() -> WindowSpec:
    """Return a window partitioned by sequence and ordered by position."""
    return Window.partitionBy("sequence").orderBy("at")


def suffix_array(symbols: DataFrame) -> DataFrame:
    """Add each suffix's array `slot`, its predecessor (`neighbour`) and their `lcp`.

    `symbols` must have one row with a positive `symbol` for each consecutive position `at` of each
    `sequence`. Slots are in lexicographic order but are not consecutive. `neighbour` is the
    sequence of the preceding suffix, and is null for the first slot.
    """
    window = sequence_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    initial_suffixes = symbols.withColumns(
        {
            "length": F.count("*").over(unbounded_window),
            "remaining": F.max("at").over(unbounded_window) - F.col("at") + 1,
            "before": F.lag("symbol").over(window),
            "ranks": F.array("symbol"),
            "next_rank": F.lead("symbol", 1, _END_SENTINEL).over(window),
        }
    )
    suffixes = materialize(initial_suffixes, "suffixes")
    active_count_exprs = (
        F.count_if(F.col("length") > 1 << level) for level in range(31)
    )
    n_rows, *active_counts = suffixes.agg(F.count("*"), *active_count_exprs).first()

    ranked = _run_prefix_doubling(suffixes, [count for count in active_counts if count])
    lag_value = F.struct(*POSITION_KEY, "ranks", "before", "remaining")
    sorted_suffixes = with_previous_value(
        ranked, F.struct("ranks", *POSITION_KEY), lag_value, n_rows
    )
    return _with_lcp(sorted_suffixes, suffixes).select(
        *symbols.columns, "slot", "lcp", "neighbour"
    )


def _run_prefix_doubling(suffixes: DataFrame, active_counts: list[int]) -> DataFrame:
    """Extend `ranks` to cover whole suffixes, where entry k ranks a suffix's first 2^k symbols.

    A sequence is finished once the prefix length covers it, so later passes process only long ones.
    """
    finished = []
    for level, n_rows in enumerate(active_counts):
        is_active = F.col("length") > 1 << level
        finished.append(suffixes.filter(~is_active))
        rank_pair = F.struct(F.col("ranks")[level].alias("rank"), "next_rank")
        ranked = with_rank(
            suffixes.filter(is_active), rank_pair, F.hash(*POSITION_KEY), n_rows
        )
        doubled = ranked.withColumns(
            {
                "ranks": F.array_append("ranks", F.col("rank")),
                "next_rank": F.lead("rank", 2 << level, _END_SENTINEL).over(
                    sequence_window()
                ),
            }
        )
        suffixes = materialize(doubled.select(suffixes.columns), "suffixes")
    return reduce(DataFrame.unionByName, finished, suffixes).drop("next_rank", "length")


def _with_lcp(sorted_suffixes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add the length of the prefix that each suffix shares with the `previous` one.

    If k ranks match, the LCP is in [2^(k-1), 2^k). If both suffixes are preceded by the same symbol,
    the LCP is reducible: one less than that of the suffixes starting at that symbol. Only
    irreducible pairs are compared symbol by symbol, for O(n log n) comparisons in total.
    """
    rank_matches = F.zip_with(
        "ranks", "previous.ranks", lambda rank, prev_rank: rank == prev_rank
    )
    n_matches = F.coalesce(
        F.array_size(F.filter(rank_matches, lambda is_match: is_match)), F.lit(0)
    )
    upper_bound = F.call_function("shiftleft", F.lit(1), n_matches)
    min_length = F.least("remaining", "previous.remaining")
    bounded = sorted_suffixes.withColumns(
        {
            "at_least": F.least(F.shiftright(upper_bound, 1), min_length),
            "at_most": F.least(upper_bound - 1, min_length),
            "is_reducible": F.coalesce(
                F.col("before") == F.col("previous.before"), F.lit(False)
            ),
            "neighbour": F.col("previous.sequence"),
            "neighbour_at": F.col("previous.at"),
        }
    )
    bounded = materialize(
        bounded.drop("ranks", "previous", "before", "remaining"), "neighbours"
    )

    is_unresolved = F.col("at_least") < F.col("at_most")
    offsets = F.explode(F.sequence("at_least", F.col("at_most") - 1))
    probes = bounded.filter(is_unresolved & ~F.col("is_reducible")).withColumn(
        "offset", offsets
    )
    probe_positions = [
        F.struct(
            F.col(sequence_col).alias("sequence"),
            (F.col(position_col) + F.col("offset")).alias("at"),
        )
        for sequence_col, position_col in (POSITION_KEY, ("neighbour", "neighbour_at"))
    ]
    mismatches = (
        probes.select("slot", "offset", F.inline(F.array(*probe_positions)))
        .join(symbols.select(*POSITION_KEY, "symbol"), POSITION_KEY)
        .repartition("slot")
        .groupBy("slot", "offset")
        .agg((F.min("symbol") != F.max("symbol")).alias("differs"))
        .filter("differs")
        .groupBy("slot")
        .agg(F.min("offset").alias("mismatch"))
    )
    is_known = ~(is_unresolved & F.col("is_reducible"))
    prefix_end = F.when(is_known, F.col("at") + F.coalesce("mismatch", "at_most"))
    lcp = F.last(prefix_end, ignorenulls=True).over(sequence_window()) - F.col("at")
    return bounded.join(mismatches, "slot", "left").withColumn("lcp", lcp)
