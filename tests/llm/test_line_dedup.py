"""Tests for the suffix array and line deduplication against brute-force references."""

import random
from collections import Counter
from itertools import pairwise, takewhile

import pytest
from pyspark.sql import functions as F

from cartwright.llm.key_ranges import with_rank
from cartwright.llm.line_dedup import remove_repeated_lines
from cartwright.llm.suffix_array import suffix_array
from tests.llm.corpora import assert_other_columns_preserved, make_corpus, generate_text


def common_prefix_length(left, right) -> int:
    return len(list(takewhile(lambda pair: pair[0] == pair[1], zip(left, right))))


def reference_line_dedup(texts: dict[int, str], min_lines: int) -> dict[int, tuple]:
    lines_by_doc = {
        doc_id: [(n, line) for n, line in enumerate(text.split("\n")) if line.strip()]
        for doc_id, text in sorted(texts.items())
    }
    suffixes = {
        (doc_id, offset): tuple(line for _, line in lines[offset:])
        for doc_id, lines in lines_by_doc.items()
        for offset in range(len(lines))
    }
    seen, results = set(), {}
    for doc_id, lines in lines_by_doc.items():
        removed, longest_repeat = set(), 0
        for offset in range(len(lines)):
            suffix = suffixes[doc_id, offset]
            others = (
                other
                for position, other in suffixes.items()
                if position != (doc_id, offset)
            )
            longest_repeat = max(
                [
                    longest_repeat,
                    *(common_prefix_length(suffix, other) for other in others),
                ]
            )
            if len(suffix) >= min_lines and suffix[:min_lines] in seen:
                removed.update(
                    line_no for line_no, _ in lines[offset : offset + min_lines]
                )
            seen.add(suffix[:min_lines])
        kept_lines = [
            line for n, line in enumerate(texts[doc_id].split("\n")) if n not in removed
        ]
        results[doc_id] = "\n".join(kept_lines), sorted(removed), longest_repeat
    return results


def test_with_rank_preserves_order_and_flags_duplicates_under_skew(spark):
    value = F.when(F.col("id") % 3 == 0, 500).otherwise(F.col("id") % 2_500)
    df = spark.range(3_000, numPartitions=3).withColumn("value", value)
    ranked = with_rank(df, F.col("value"), F.hash("id"), 3_000).collect()
    ranks = sorted({(row.value, row.rank) for row in ranked})
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(ranks))
    counts = Counter(row.value for row in ranked)
    assert all(row.may_repeat for row in ranked if counts[row.value] > 1)
    assert sum(row.may_repeat for row in ranked if counts[row.value] == 1) < 100


def test_suffix_array_is_sorted_with_exact_lcp_values(spark):
    rng = random.Random(3)
    sequences = [rng.choices([1, 2], [3, 1], k=rng.randint(1, 24)) for _ in range(40)]
    sequences += [
        [1] * 32,
        [1] * 16,
        [1] * 4,
        [1, 2] * 8,
        sequences[0],
        sequences[1][2:],
        [3],
    ]
    symbols = [
        (n, pos, s) for n, seq in enumerate(sequences) for pos, s in enumerate(seq, 5)
    ]
    symbols_df = spark.createDataFrame(symbols, "sequence int, at int, symbol bigint")
    rows = sorted(suffix_array(symbols_df).collect(), key=lambda row: row.slot)
    suffixes = [sequences[row.sequence][row.at - 5 :] for row in rows]
    assert sorted(row[:3] for row in rows) == symbols
    assert suffixes == sorted(suffixes)
    assert [row.lcp for row in rows] == [
        0,
        *(common_prefix_length(*pair) for pair in pairwise(suffixes)),
    ]
    assert [row.neighbour for row in rows] == [
        None,
        *(row.sequence for row in rows[:-1]),
    ]


@pytest.mark.parametrize("min_lines", [1, 3])
def test_line_dedup_matches_reference(spark, as_if_huge, min_lines):
    rng = random.Random(min_lines)
    texts = {
        doc_id: "\n".join(
            rng.choice(["a", "a", "b", "b ", "", " \t", f"only {doc_id} {line_no}"])
            for line_no in range(rng.randint(1, 8))
        )
        for doc_id in rng.sample(range(1_000), 60)
    }
    rows = remove_repeated_lines(
        make_corpus(spark, list(texts.items())), min_lines
    ).collect()
    actual = {
        row.doc_id: (row.text, row.removed_lines, row.longest_repeat) for row in rows
    }
    assert actual == reference_line_dedup(texts, min_lines)


def test_line_dedup_handles_edge_cases(spark):
    long_text = "\n".join(
        [generate_text(1, 50_000), *(f"line {n}" for n in range(20_000))]
    )
    cases = [
        (None, "menu\nfooter", "menu\nfooter"),
        (1, None, None),
        (2, "", ""),
        (3, "menu\n\nown\nfooter", "menu\n\nown\nfooter"),
        (3, "menu\n\nown\nfooter", "menu\n\nown\nfooter"),
        (4, "first\nmenu", "first"),
        (4, "menu\nsecond\nsecond\n", "second\n"),
        (5, "footer", ""),
        (6, f"menu\n{long_text}\nfooter", long_text),
    ]
    rows = remove_repeated_lines(
        make_corpus(spark, [case[:2] for case in cases])
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(case[::2] for case in cases)
    assert_other_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_corpus(spark, [])).collect() == []
