"""Tests for encoding, packing and token files, using the tokenizer libraries as the reference."""

import base64
import hashlib
import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from cartwright.llm import queries, token_files, word_table
from cartwright.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_ids,
    encode_and_decode,
    encode_texts,
)
from cartwright.llm.packing import (
    assemble_sequences,
    pack_minimum_slack,
    pack_documents,
)
from cartwright.llm.token_files import read_token_files, write_token_files
from cartwright.llm.word_tokens import DocumentEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    make_corpus,
    make_edge_case_rows,
    generate_text,
)

RANK_FILE = queries.get_tokenizer_path(queries.BYTE_RANKS_FILE)
WORD_FILE = queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE)
EDGE_CASE_CHAR_STRATEGY = st.sampled_from(sorted(set("".join(EDGE_CASE_TEXTS[1:]))))
EDGE_CASE_TEXT_STRATEGY = (
    st.text(EDGE_CASE_CHAR_STRATEGY) | st.text("aS'lé1 .,!") | st.text()
)


@pytest.fixture(scope="module")
def byte_library():
    lines = map(bytes.split, Path(RANK_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def chunking_codec():
    return ByteBpe(RANK_FILE, chunk_chars=12)


@pytest.fixture(scope="module")
def word_ids():
    tokenizer = Tokenizer.from_file(WORD_FILE)
    return lambda text, eos_id: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(WORD_FILE, 1)


@pytest.fixture(scope="module")
def sample_texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def pack_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text("as'tl 1.\n\t\r\u00a0\u2003\x1cé語😀", max_size=12)).map(" ".join)
)
def test_chunked_byte_bpe_matches_tiktoken(byte_library, chunking_codec, text):
    ids = chunking_codec.encode(text.encode())
    assert ids.tolist() == byte_library.encode_ordinary(text)
    assert chunking_codec.decode(ids) == text.encode()


def test_round_trips_text_without_safe_chunk_boundary(chunking_codec):
    for text in (b" " * 2_000_000 + b"a", b"ab" * 50_000, b"a1." * 30_000):
        assert chunking_codec.decode(chunking_codec.encode(text)) == text


def test_decode_returns_raw_bytes_for_partial_character(chunking_codec):
    text = "𓀀".encode()
    prefix = chunking_codec.decode(chunking_codec.encode(text)[:1])
    assert 0 < len(prefix) < len(text) and text.startswith(prefix)


def test_encodes_and_decodes_edge_case_rows(spark, byte_library):
    docs_df = make_corpus(spark, make_edge_case_rows())
    rows = encode_and_decode(docs_df, RANK_FILE).collect()
    assert rows == decode_ids(encode_texts(docs_df, RANK_FILE), RANK_FILE).collect()
    assert [(row.doc_id, row.text) for row in rows] == make_edge_case_rows()
    assert_other_columns_preserved(rows)
    for row in rows:
        assert row.token_ids == pack_ids(byte_library.encode_ordinary(row.text or ""))
        assert row.decoded == (row.text or "").encode()
    assert encode_and_decode(make_corpus(spark, []), RANK_FILE).collect() == []


def test_sample_round_trip_digests_match_reference(
    spark, sample_dir, sample_texts, byte_library
):
    expected = set()
    for doc_id, text in sample_texts.items():
        ids = byte_library.encode_ordinary(text)
        digests = (
            hashlib.sha256(value).hexdigest()
            for value in (pack_ids(ids), text.encode())
        )
        expected.add((doc_id, len(ids), *digests))
    assert set(queries.byte_bpe_round_trip(spark, sample_dir).collect()) == expected


@settings(deadline=None, max_examples=1000)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_word_cache_preserves_token_ids(encoder, word_ids, texts):
    encoded = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == [word_ids(text, 1) for text in texts]


def test_latin_characters_match_reference_tokenizer(encoder, word_ids):
    text = " ".join(
        f"{char} a{char} {char}a a{char}s {char}." for char in map(chr, range(0x400))
    )
    assert encoder.encode([text.encode()])[0].tolist() == word_ids(text, 1)


def test_word_cache_resets_when_full(word_ids, monkeypatch):
    monkeypatch.setattr(word_table, "SLOT_BITS", 8)
    text = " ".join(
        [
            generate_text(1, 2_000),
            *("a" * n + suffix for n in range(30) for suffix in "ab\0"),
        ]
    )
    assert DocumentEncoder(WORD_FILE, 1).encode([text.encode()])[
        0
    ].tolist() == word_ids(text, 1)


def test_whitespace_preserving_tokenizer_receives_unsplit_text():
    path = queries.get_tokenizer_path("byte_bpe_50k.json")
    text = EDGE_CASE_TEXTS[5]
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert DocumentEncoder(path, 7).encode([text.encode()])[0].tolist() == [
        *expected,
        7,
    ]


@given(st.lists(st.integers(1, 20), max_size=10))
def test_minimum_slack_packing_matches_brute_force(lengths):
    remaining = dict(enumerate(lengths))
    for longest, *others in pack_minimum_slack(lengths, 20):
        assert lengths[longest] == max(remaining.values())
        slack = 20 - remaining.pop(longest)
        sums = (
            sum(c)
            for size in range(len(remaining) + 1)
            for c in combinations(remaining.values(), size)
        )
        assert max(total for total in sums if total <= slack) == sum(
            map(remaining.pop, others)
        )
    assert not remaining


def assert_gapless(pieces, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def expected_pieces(rows, word_ids, capacity) -> Counter:
    pieces = Counter()
    for doc_id, text in rows:
        ids = word_ids(text, 1)
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            pieces[
                doc_id,
                piece_index,
                start,
                len(piece_ids),
                zlib.crc32(pack_ids(piece_ids)),
            ] += 1
    return pieces


def test_packs_edge_case_rows_losslessly_across_pools(spark, word_ids):
    rows = [*make_edge_case_rows(), (30, "a " * 511), (31, "a " * 512)]
    packed_df = pack_documents(
        make_corpus(spark, rows), WORD_FILE, 1, capacity=512, pieces_per_pool=40
    )
    pieces = packed_df.collect()
    assert Counter(piece[:5] for piece in pieces) == expected_pieces(
        rows, word_ids, 512
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert assert_gapless(pieces, 512) == len(sequences)
    for piece in pieces:
        ids = sequences[piece.sequence_id].token_ids[4 * piece.offset :][
            : 4 * piece.length
        ]
        assert zlib.crc32(ids) == piece.ids_crc32
    assert pack_documents(make_corpus(spark, []), WORD_FILE, 1).collect() == []


def test_sample_packs_into_minimum_sequence_count(
    spark, sample_dir, sample_texts, word_ids
):
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    assert Counter(p[:5] for p in pieces) == expected_pieces(
        sample_texts.items(), word_ids, 4096
    )
    assert assert_gapless(pieces, 4096) == math.ceil(
        sum(p.length for p in pieces) / 4096
    )


def test_token_files_store_edge_case_rows_in_order(
    spark, tmp_path, word_ids, settings, monkeypatch
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(token_files, "TOKENS_PER_READ", 16)
    output_dir = tmp_path / "token files"
    write_token_files(
        make_corpus(spark, make_edge_case_rows()), str(output_dir), WORD_FILE, 2
    )
    (output_dir / "shard-000000-lost.tokens").write_bytes(b"left by a failed attempt")

    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = [
        (doc_id, pack_ids(word_ids(text, 2))) for doc_id, text in make_edge_case_rows()
    ]
    assert Counter((row.doc_id, row.token_ids) for row in rows) == Counter(expected)
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    shards = pq.read_table(output_dir / "manifest").sort_by("base")["shard"].to_pylist()
    stored_ids = np.concatenate(
        [np.memmap(output_dir / f"{s}.tokens", "<u2", "r") for s in shards]
    )
    assert len(shards) > 1
    assert pack_ids(stored_ids) == b"".join(row.token_ids for row in rows)
    with pytest.raises(FileExistsError):
        write_token_files(make_corpus(spark, []), str(output_dir), WORD_FILE, 2)


def test_preserves_ids_above_uint16_and_detects_truncated_file(spark, tmp_path):
    write_token_files(make_corpus(spark, [(1, "")]), str(tmp_path), WORD_FILE, 70_000)
    assert read_token_files(spark, str(tmp_path)).collect() == [
        (1, 0, 1, pack_ids([70_000]))
    ]
    next(tmp_path.glob("*.tokens")).write_bytes(b"\0\0")
    with pytest.raises(PythonException, match="size that the manifest states"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_files(make_corpus(spark, []), str(tmp_path), WORD_FILE, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_token_file_index_matches_reference(
    spark, sample_dir, sample_texts, word_ids
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = word_ids(text, 2)
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_ids(ids))))
        start += len(ids)
    assert sorted(queries.token_file_index(spark, sample_dir).collect()) == expected
