"""Tests for substring deduplication against a brute-force reference implementation."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby, pairwise, product

import pyarrow.parquet as pq
import pytest

from cartwright.llm import jaccard, queries
from cartwright.llm.jaccard import find_similar_edges
from cartwright.llm.minhash import LshBanding, WordBatch
from cartwright.llm.substring_dedup import remove_word_spans, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    make_corpus,
    find_connected_components,
    generate_text,
)
from tests.scaling import measured_work


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        "edit" if pos in positions else word for pos, word in enumerate(text.split())
    )


def reference_paragraphs(text: str) -> list[tuple[range, ...]]:
    """Return paragraphs of at least 50 words, each as one range of word positions per line.

    A paragraph is either a single long line or a run of consecutive short lines.
    """
    word_counts = (len(line.split()) for line in text.encode().split(b"\n"))
    lines, paragraphs = (
        range(*span) for span in pairwise(accumulate(word_counts, initial=0))
    ), []
    for is_long, run in groupby(lines, lambda line: len(line) >= 50):
        paragraphs += zip(run) if is_long else [tuple(run)]
    return [lines for lines in paragraphs if sum(map(len, lines)) >= 50]


def reference_removals(texts: dict[int, str]) -> dict[int, set[int]]:
    """Return the word positions that should be removed from each document."""
    removed = defaultdict(set)
    first_doc_by_hash = {}
    paragraphs = {}
    layouts = {}
    for doc_id, text in sorted(texts.items()):
        words = tuple(text.encode().lower().split())
        for pos in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(hash(words[pos : pos + 50]), doc_id)
                != doc_id
            ):
                removed[doc_id].update(range(pos, pos + 50))
        for lines in reference_paragraphs(text):
            start, stop = lines[0].start, lines[-1].stop
            shingles = {pos: words[pos : pos + 5] for pos in range(start, stop - 4)}
            paragraphs[doc_id, start, stop] = set(shingles.values())
            layouts[doc_id, start, stop] = lines, shingles
    inverted_index = defaultdict(list)
    for key, shingles in paragraphs.items():
        for shingle in shingles:
            inverted_index[shingle].append(key)
    candidate_pairs = {
        pair for keys in inverted_index.values() for pair in combinations(keys, 2)
    }
    similar_pairs = (
        (a, b)
        for a, b in candidate_pairs
        if len(paragraphs[a] & paragraphs[b]) / len(paragraphs[a] | paragraphs[b])
        >= 0.8
    )
    for (doc_id, start, stop), component in find_connected_components(
        paragraphs, similar_pairs
    ).items():
        if doc_id != min(component)[0]:
            lines, shingles = layouts[doc_id, start, stop]
            earlier_shingles = set().union(
                *(paragraphs[key] for key in component if key[0] < doc_id)
            )
            shared_positions = {
                pos + i
                for pos in shingles
                if shingles[pos] in earlier_shingles
                for i in range(5)
            }
            for line in lines:
                if len(line) >= 50 or 2 * len(
                    shared_positions.intersection(line)
                ) > len(line):
                    removed[doc_id].update(line)
    return removed


def test_tuned_lsh_banding_meets_target_recall_at_threshold():
    banding = LshBanding.tuned(0.8, 0.99)
    assert banding.recall(0.8) >= 0.99 and banding.recall(0.2) < 0.02
    originals = [generate_text(seed, 94) for seed in range(1_000)]
    words = WordBatch(
        [
            text.encode()
            for text in [*originals, *(replace_words(t, 20, 60) for t in originals)]
        ]
    )
    keys = words.paragraph_bands(50, 5, banding).keys.reshape(banding.bands, 2, -1)
    assert (keys[:, 0] == keys[:, 1]).any(axis=0).mean() >= 0.98


@pytest.mark.parametrize(
    ("spans", "expected"),
    [
        ([(0, 2)], b"c d\te "),
        ([(1, 2)], b" a\n\nc d\te "),
        ([(3, 4), (2, 3)], b" a b\n\ne "),
        ([(1, 5), (2, 3)], b" a"),
        ([(0, 5)], b""),
    ],
)
def test_span_removal_preserves_surrounding_line_breaks(spans, expected):
    assert remove_word_spans(b" a b\n\nc d\te ", spans)[0] == expected


def find_groups_in_bucket(spark, sets: list[set[int]], centre: int) -> dict:
    """Put all sets in one bucket and return the connected components of their similarity graph."""
    ids = range(len(sets))
    members = [(7, i, centre) for i in ids]
    edges = find_similar_edges(
        spark.createDataFrame(members, "bucket bigint, id bigint, centre bigint"),
        spark.createDataFrame(
            zip(ids, map(list, sets)), "id bigint, elements array<bigint>"
        ),
        0.8,
    )
    return find_connected_components(ids, edges.collect())


@pytest.mark.parametrize("outsiders_per_bucket", [0, 512], ids=["regrouped", "tiled"])
def test_connects_all_similar_sets_in_oversized_bucket(
    spark, as_if_huge, monkeypatch, outsiders_per_bucket
):
    monkeypatch.setattr(jaccard, "SETS_PER_BLOCK", 16)
    monkeypatch.setattr(jaccard, "ELEMENTS_PER_PRODUCT", 7)
    monkeypatch.setattr(jaccard, "OUTSIDERS_PER_BUCKET", outsiders_per_bucket)
    rng, sets = random.Random(5), [set(range(20))]
    for _ in range(80):
        sets.append(rng.choice(sets) ^ set(rng.sample(range(40), rng.randint(1, 7))))
    # Add nested and partially overlapping pairs exactly at the threshold and just below it.
    pair_specs = product([4, 12, 28], [(0, 0), (1, 0), (0, 1), (1, 1)])
    for pair_no, (overlap, (left_only, extra)) in enumerate(pair_specs, 1):
        start = 100 * pair_no
        stop = 100 * pair_no + overlap
        right_only = overlap // 4 - left_only + extra
        sets += [
            set(range(start - left_only, stop)),
            set(range(start, stop + right_only)),
        ]
    ids = range(len(sets))
    similar_pairs = [
        (a, b)
        for a, b in combinations(ids, 2)
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8
    ]
    assert find_groups_in_bucket(spark, sets, centre=3) == find_connected_components(
        ids, similar_pairs
    )


def test_boilerplate_bucket_has_bounded_shuffle_size(spark):
    rng = random.Random(6)

    def make_random_set(size: int) -> set[int]:
        return {rng.getrandbits(63) for _ in range(size)}

    boilerplate = make_random_set(40)
    sets = [boilerplate | make_random_set(6 + i % 20) for i in range(10_000)]
    similar_pairs = [(i, len(sets) + i) for i in range(1_000)]
    sets += [sets[i] | make_random_set(1) for i, _ in similar_pairs]
    with measured_work(spark) as metrics:
        assert find_groups_in_bucket(
            spark, sets, centre=0
        ) == find_connected_components(range(len(sets)), similar_pairs)
    assert metrics["shuffled_bytes"] < 10 * 8 * sum(map(len, sets))


def test_removes_duplicate_passages_and_handles_edge_cases(spark, as_if_huge):
    passage = generate_text(1, 50)
    paragraph = generate_text(2, 120)
    too_short = generate_text(3, 49)
    long_text = generate_text(4, 60_000)
    repeated_text = f"{generate_text(5, 60)}\n{generate_text(5, 60)}"
    multiline_passage = "\n".join(passage.split())
    cases = [
        *((doc_id, text, text, ()) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (None, passage, passage, ()),
        *[
            (
                10,
                f"one {passage} two\n{paragraph}",
                f"one {passage} two\n{paragraph}",
                (),
            )
        ]
        * 2,
        (
            11,
            f"{generate_text(6, 90)} {passage} end",
            f"{generate_text(6, 90)} end",
            (10,),
        ),
        (11, f"title\n{multiline_passage}", "title", (10,)),
        (12, f"head\n{replace_words(paragraph, 40, 80)}\nfoot", "head\nfoot", (10,)),
        (13, replace_words(paragraph, 20, 40, 80, 100), "", (10, 12)),
        (14, *[f"{generate_text(7, 30)} left {too_short} right"] * 2, ()),
        (15, *[f"{generate_text(8, 30)} up {too_short} down"] * 2, ()),
        (16, repeated_text, repeated_text, ()),
        (17, f"{long_text} {passage.replace('a', 'A')}", long_text, (10,)),
        (18, "echo " * 5_000, "echo " * 5_000, ()),
        (19, "echo " * 70 + "\nrest", "rest", (18,)),
    ]
    rows = remove_repeated_passages(
        make_corpus(spark, [case[:2] for case in cases])
    ).collect()
    actual = Counter((row.doc_id, row.text, tuple(row.copied_from)) for row in rows)
    assert actual == Counter(
        (doc_id, text, sources) for doc_id, _, text, sources in cases
    )
    assert_other_columns_preserved(rows)


def test_removes_every_occurrence_of_a_passage_from_later_documents(spark, as_if_huge):
    texts = {}
    for seed, length in enumerate([50, 55, 60, 90]):
        passage = generate_text(seed, length)
        line = (
            f"{generate_text(seed + 10, 60)} {passage} {generate_text(seed + 20, 60)}"
        )
        texts |= {
            seed: passage,
            seed + 10: "\n".join([line] * 3),
            seed + 20: f"{line}\n{line}",
        }
    repeat_unit = f"{generate_text(30, 70)} "
    texts |= {30: " ".join(repeat_unit.split()[:52]), 31: repeat_unit * 6}
    expected = reference_removals(texts)
    for row in remove_repeated_passages(
        make_corpus(spark, list(texts.items()))
    ).collect():
        assert {pos for span in row.removed_spans for pos in range(*span)} == expected[
            row.doc_id
        ]


def test_removes_near_duplicate_multiline_passages_and_keeps_unique_lines(spark):
    def insert_line_breaks(text: str, *positions: int) -> str:
        spans = pairwise([0, *positions, None])
        return "\n\n".join(" ".join(text.split()[start:stop]) for start, stop in spans)

    passage = generate_text(1, 96)
    paragraph = generate_text(2, 140)
    unique_line = generate_text(3, 70)
    lines = insert_line_breaks(replace_words(paragraph, 45, 90), 35, 70, 105)
    cases = [
        (1, *[insert_line_breaks(passage, 25, 73, 75)] * 2, []),
        (2, insert_line_breaks(replace_words(passage, 25, 46), 25, 73, 75), "", [1]),
        (3, paragraph, paragraph, []),
        (
            4,
            f"a new title\n{lines}\n{unique_line}\n" * 2,
            f"a new title\n{unique_line}\n" * 2,
            [3],
        ),
        (5, replace_words(passage, 30, 60), "", [1]),
        (
            6,
            *[insert_line_breaks(replace_words(passage, 20, 40, 70), 25, 73, 75)] * 2,
            [],
        ),
    ]
    rows = remove_repeated_passages(
        make_corpus(spark, [case[:2] for case in cases])
    ).collect()
    actual = sorted((row.doc_id, row.text, row.copied_from) for row in rows)
    assert actual == [(doc_id, text, sources) for doc_id, _, text, sources in cases]


def test_substring_dedup_matches_reference_on_sample(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    texts = dict(zip(table["doc_id"], table["text"]))
    expected = reference_removals(texts)
    rows = queries.repeated_passages(spark, sample_dir).collect()
    assert len(rows) == len(texts) and len(expected) > 50
    for row in rows:
        removed = {pos for span in row.removed_spans for pos in range(*span)}
        assert removed == expected[row.doc_id] and len(removed) == row.removed_words
        words = texts[row.doc_id].split()
        assert row.text.split() == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or row.text == texts[row.doc_id]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []
