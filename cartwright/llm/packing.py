"""Pack documents into training sequences using the minimum bin slack heuristic.

See Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem" (1999).
Pieces are hash-partitioned into pools of bounded size, each with the same length distribution, and
the pools are packed in parallel. The overhead is about one partially filled sequence per pool.
"""

import math
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.columns import apply_batch_udf, share, text_bytes
from cartwright.llm.word_tokens import DocumentEncoder
from cartwright.sources.scratch import materialize

PIECES_PER_POOL = 8_192
_PIECE_SCHEMA = (
    "piece int, start bigint, length bigint, ids_crc32 bigint, token_ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    keep_ids: bool = True,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Tokenize all documents and bin-pack them into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split, into full-length pieces and a remainder.
    Returns one row per piece: `doc_id`, `piece`, its `start` in the document, `length`,
    `ids_crc32`, `token_ids` (little-endian 32-bit), `sequence_id` and its `offset` in the sequence.
    If `keep_ids` is false, token ids are omitted and never shuffled, leaving only the layout.

    Null or empty text is encoded as just `end_id`. Every row is packed, including duplicates and
    rows with a null id. Pieces of equal length are taken in id order. Other columns are ignored.
    """
    encoder = share(docs.sparkSession, DocumentEncoder(tokenizer_path, end_id))

    def split_tokens(ids: np.ndarray) -> list[tuple]:
        chunks = (
            ids[start : start + capacity] for start in range(0, len(ids), capacity)
        )
        return [
            (
                i,
                i * capacity,
                len(chunk),
                zlib.crc32(chunk),
                chunk.tobytes() if keep_ids else None,
            )
            for i, chunk in enumerate(chunks)
        ]

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "ids_crc32")]
        )
        lengths = pool["length"].to_pylist()
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        for bin_index, piece_indices in enumerate(
            pack_minimum_slack(lengths, capacity)
        ):
            offset = 0
            for i in piece_indices:
                sequence_ids[i], offsets[i] = bin_index, offset
                offset += lengths[i]
        assigned = pool.append_column(
            "sequence_id", [sequence_ids * n_pools + key[0].as_py()]
        )
        return assigned.append_column("offset", [offsets]).drop_columns("pool")

    return_type = f"array<struct<{_PIECE_SCHEMA}>>"
    pieces_col = apply_batch_udf(
        lambda texts: list(map(split_tokens, encoder.value.encode(texts))),
        text_bytes(),
        return_type,
    )
    documents = docs.select(F.col("doc_id").cast("bigint"), pieces_col.alias("pieces"))
    pieces = materialize(documents.select("doc_id", F.inline("pieces")), "pieces")
    n_pools = max(1, math.ceil(pieces.count() / pieces_per_pool))
    # Include the materialized row index so that even identical rows are spread across pools.
    pool_hash = F.xxhash64("doc_id", "piece", "_metadata.row_index")
    packed = (
        pieces.withColumn("pool", F.pmod(pool_hash, F.lit(n_pools)))
        .groupBy("pool")
        .applyInArrow(
            pack_pool,
            f"doc_id bigint, {_PIECE_SCHEMA}, sequence_id bigint, offset bigint",
        )
    )
    return packed if keep_ids else packed.drop("token_ids")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def pack_minimum_slack(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the indices of the items in each bin.

    Each bin starts with the longest remaining item, as it is the hardest to place, and is then
    filled with the combination of other items that leaves the least slack.
    """
    items_by_length = defaultdict(list)
    for i in reversed(range(len(lengths))):
        items_by_length[lengths[i]].append(i)
    available_lengths = sorted(items_by_length)

    def pop_item(length: int) -> int:
        if len(items_by_length[length]) == 1:
            del available_lengths[bisect_left(available_lengths, length)]
        return items_by_length[length].pop()

    while available_lengths:
        slack = capacity - available_lengths[-1]
        longest = pop_item(available_lengths[-1])
        yield [
            longest,
            *map(pop_item, solve_subset_sum(available_lengths, items_by_length, slack)),
        ]


def solve_subset_sum(
    available_lengths: Sequence[int],
    items_by_length: Mapping[int, Sequence[int]],
    capacity: int,
) -> list[int]:
    """Return the available item lengths with the largest sum that does not exceed `capacity`.

    `sums` is a bitset where bit s is set if a subset of the items seen so far sums to s. Long items
    are tried first and the search stops at an exact fit, which saves short items for later bins.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for i in reversed(range(bisect_right(available_lengths, capacity))):
        length = available_lengths[i]
        for _ in items_by_length[length]:
            next_sums = (sums | sums << length) & capacity_mask
            if next_sums == sums:
                break
            steps.append((length, sums))
            sums = next_sums
        if sums >> capacity:
            break

    total, selected = sums.bit_length() - 1, []
    for length, previous_sums in reversed(steps):
        if not previous_sums >> total & 1:
            selected.append(length)
            total -= length
    return selected
