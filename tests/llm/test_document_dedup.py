"""Tests for exact and SimHash deduplication against brute-force reference implementations."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64

from cartwright.llm import exact_dedup, linking, queries, simhash
from cartwright.llm.bk_tree import BkTree
from cartwright.llm.exact_dedup import (
    drop_exact_copies,
    find_exact_copies,
    build_duplicate_filter,
)
from cartwright.llm.linking import find_components, compute_spanning_edges
from cartwright.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_copies,
    find_near_duplicate_edges,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    make_corpus,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
)

SMALL_FINGERPRINTS = st.integers(-64, 64)
ROWS_WITH_DUPLICATES = [
    *make_edge_case_rows(),
    *((100 + n, f"text {n % 40 if n % 3 else 0}") for n in range(90)),
]


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_fingerprint_groups(fingerprints, max_bits) -> dict:
    edges = (
        p
        for p in combinations(fingerprints, 2)
        if ((p[0] ^ p[1]) % 2**64).bit_count() <= max_bits
    )
    return find_connected_components(fingerprints, edges)


def reference_components(rows) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_fingerprint_groups({fp for _, fp in fingerprints}, 2)

    def get_min_doc_id(group):
        return min(
            (i for i, fp in fingerprints if fp in group and i is not None), default=None
        )

    return Counter(
        (doc_id, fp, get_min_doc_id(groups[fp])) for doc_id, fp in fingerprints
    )


@pytest.mark.parametrize("filter_bytes", [8, 1 << 20])
def test_exact_dedup_handles_edge_cases_at_any_filter_size(
    spark, as_if_huge, filter_bytes
):
    expected = []
    for doc_id, text in ROWS_WITH_DUPLICATES:
        ids = [
            other_id
            for other_id, other_text in ROWS_WITH_DUPLICATES
            if (other_text or "") == (text or "")
        ]
        keep_id = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, len(ids), doc_id == keep_id, digest))
    actual = find_exact_copies(
        make_corpus(spark, ROWS_WITH_DUPLICATES), filter_bytes
    ).collect()
    assert Counter(actual) == Counter(expected)

    deduped = drop_exact_copies(
        make_corpus(spark, ROWS_WITH_DUPLICATES), filter_bytes
    ).collect()
    assert Counter(row.doc_id for row in deduped) == Counter(
        row[0] for row in set(expected) if row[3]
    )
    assert_other_columns_preserved(deduped)


@pytest.mark.parametrize(
    ("max_bytes", "false_alarms"),
    [(1 << 20, 0.01), (10_000, 0.1)],
    ids=["whole", "folded"],
)
def test_filter_flags_all_duplicates_with_few_false_positives(
    spark, monkeypatch, max_bytes, false_alarms
):
    monkeypatch.setattr(exact_dedup, "WORDS_PER_SEGMENT", 500)
    number = F.col("id") % 40_000
    digests = spark.range(41_000, numPartitions=4).select(
        number.alias("number"), F.sha2(number.cast("string"), 256).alias("text_sha256")
    )
    candidates = digests.filter(build_duplicate_filter(digests, max_bytes))
    num_duplicates, total = candidates.agg(
        F.count_if(F.col("number") < 1_000), F.count("*")
    ).first()
    assert num_duplicates == 2_000
    assert total - num_duplicates < false_alarms * 39_000


def test_exact_duplicates_match_reference_sql_on_sample(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(queries.exact_copies(spark, sample_dir).collect()) == sorted(expected)


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "a b c d", "x " * 70_000], ids=lambda t: repr(t)[:20]
)
def test_fingerprint_matches_reference(text):
    assert fingerprint((text or "").encode()) % 2**64 == reference_fingerprint(text)


@given(
    st.lists(SMALL_FINGERPRINTS, min_size=1),
    st.lists(SMALL_FINGERPRINTS),
    st.integers(0, 3),
)
def test_bk_tree_radius_search_matches_brute_force(members, probes, radius):
    actual = BkTree.build(np.array(members)).within(np.array(probes, np.int64), radius)
    expected = [
        (p, m)
        for p in probes
        for m in members
        if ((p ^ m) % 2**64).bit_count() <= radius
    ]
    assert sorted(zip(*actual)) == sorted(expected)


@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9))))
def test_spanning_edges_point_to_component_minimum(edges):
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    spanning_edges = compute_spanning_edges(
        *np.array(edges, np.int64).reshape(-1, 2).T
    ).to_pydict()
    expected = {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }
    assert dict(zip(spanning_edges["one"], spanning_edges["other"])) == expected


@pytest.mark.parametrize("max_bits", [2, 3])
def test_oversized_shards_preserve_connected_components(
    spark, as_if_huge, monkeypatch, max_bits
):
    monkeypatch.setattr(simhash, "FINGERPRINTS_PER_SHARD", 16)
    monkeypatch.setattr(simhash, "FINGERPRINTS_PER_TREE", 24)
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 400)
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(300):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = {fp - 2**63 for fp in fingerprints}
    edges = find_near_duplicate_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint bigint"), max_bits
    )
    groups = reference_fingerprint_groups(fingerprints, max_bits)
    expected = {fp: min(group) for fp, group in groups.items() if len(group) > 1}
    assert dict(find_components(edges).collect()) == expected


def test_simhash_dedup_handles_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        *((40 + n, f"{generate_text(1, 2_000)} end {n}") for n in range(4)),
    ]
    expected = reference_components(rows)
    actual = group_near_copies(make_corpus(spark, rows)).collect()
    assert Counter((i, fp % 2**64, group_id) for i, fp, group_id in actual) == expected

    deduped = drop_near_duplicates(make_corpus(spark, rows)).collect()
    expected_ids = (doc_id for doc_id, _, group_id in expected if doc_id == group_id)
    assert Counter(row.doc_id for row in deduped) == Counter(expected_ids)
    assert_other_columns_preserved(deduped)


def test_near_duplicates_match_reference_on_sample(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = reference_components(list(zip(table["doc_id"], table["text"])))
    actual = queries.near_copies(spark, sample_dir).collect()
    assert sorted(actual) == sorted(
        (i, f"{fp:016x}", group_id) for i, fp, group_id in expected
    )


@pytest.mark.parametrize(
    "operator", [find_exact_copies, drop_exact_copies, group_near_copies]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_corpus(spark, [])).collect() == []
