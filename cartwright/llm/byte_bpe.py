"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers. No shuffle is
needed: each task processes its partition with a broadcast copy of the vocabulary.
"""

import base64
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.columns import (
    apply_scalar_udf,
    share,
    nest_columns,
    text_bytes,
    unnest_columns,
)

# Pre-tokenize into contractions, letters, digits, symbols and whitespace. Merges never span pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# No piece continues from non-whitespace into whitespace, so splitting there preserves the tokens.
SAFE_BOUNDARY = regex.compile(r"(?<=\P{White_Space})[ \t\r\n]")
CHUNK_CHARS = 32_768


class ByteBpe:
    """A byte-level BPE tokenizer defined by merge ranks, without special tokens."""

    def __init__(self, rank_file: str, chunk_chars: int = CHUNK_CHARS):
        entries = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        self.ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, entries)
        }
        self.chunk_chars = chunk_chars

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text as token ids. Invalid UTF-8 bytes are replaced with U+FFFD."""
        chunks = split_into_chunks(text.decode(errors="replace"), self.chunk_chars)
        return np.concatenate(
            [self._encode_chunk(chunk) for chunk in chunks], dtype="<u4"
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to raw bytes, which may begin or end inside a multi-byte character."""
        return self._by_pattern.decode_bytes(ids.tolist())

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self.chunk_chars:
            return self._by_pattern.encode_to_numpy(chunk, disallowed_special=())
        # tiktoken's regex engine overflows its stack on very long runs of whitespace.
        pieces = (match[0] for match in regex.finditer(SPLIT_PATTERN, chunk))
        ids = (
            token for piece in pieces for token in self._unsplit.encode_ordinary(piece)
        )
        return np.fromiter(ids, np.uint32)

    @cached_property
    def _by_pattern(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"[\s\S]+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def split_into_chunks(text: str, size: int) -> Iterator[str]:
    """Split text at the first safe boundary after every `size` characters."""
    start = 0
    while len(text) - start > size and (
        boundary := SAFE_BOUNDARY.search(text, start + size)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def encode_texts(
    docs: DataFrame, rank_file: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenize each row's full text into `token_ids`. Null or empty text produces no tokens.

    Long texts are encoded in chunks, and chunk size never affects the ids. Rows are independent, so
    duplicate rows and null ids need no special handling. Special-token strings are plain text.
    """
    tokenizer = share(docs.sparkSession, ByteBpe(rank_file, chunk_chars))
    ids = apply_scalar_udf(
        lambda text: tokenizer.value.encode(text).tobytes(), text_bytes(), "binary"
    )
    return docs.withColumn("token_ids", ids)


def decode_ids(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, empty for null. Unknown ids raise errors."""
    tokenizer = share(encoded_df.sparkSession, ByteBpe(rank_file))

    def decode(ids: bytes | None) -> bytes:
        return tokenizer.value.decode(np.frombuffer(ids or b"", "<u4"))

    return encoded_df.withColumn(
        "decoded", apply_scalar_udf(decode, F.col("token_ids"), "binary")
    )


def encode_and_decode(
    docs: DataFrame, rank_file: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Fuse `encode_texts` and `decode_ids` to use one Python worker per task instead of two."""
    tokenizer = share(docs.sparkSession, ByteBpe(rank_file, chunk_chars))

    def round_trip(text: bytes) -> tuple[bytes, bytes]:
        ids = tokenizer.value.encode(text)
        return ids.tobytes(), tokenizer.value.decode(ids)

    result = apply_scalar_udf(
        round_trip, text_bytes(), "struct<ids: binary, decoded: binary>"
    )
    return unnest_columns(
        nest_columns(docs, both=result),
        token_ids=F.col("both.ids"),
        decoded=F.col("both.decoded"),
    )
