"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

A dataset is a folder of shards in ascending order of `doc_id`. All numbers are little-endian.

- `<shard>.tokens`: concatenated token ids, as uint16 if the vocabulary fits, otherwise uint32.
- `<shard>.offsets`: uint64 start offset of each document in the shard, plus the final end offset.
- `<shard>.ids`: int64 `doc_id`s. Documents with a null id come first and have no entry.
- `manifest/`: Parquet, one row per shard. `base` is the number of tokens in all earlier shards.

Each task attempt writes to unique file names, and the manifest is written last and lists only
successful attempts, so executor loss or speculative execution cannot corrupt a dataset.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.columns import share, slice_batches, text_bytes
from cartwright.llm.word_tokens import DocumentEncoder
from cartwright.operators.running import running_sum, with_running_aggregates
from cartwright.sources.files import exists, make_folder, qualify_path
from cartwright.sources.scratch import materialize

TOKENS_PER_READ = 1 << 20
_SHARD_SCHEMA = (
    "position int, shard string, id_bytes int, n_documents bigint, n_tokens bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, eos_token_id: int
) -> None:
    """Tokenize each text in full, append `eos_token_id`, and write the result as a new dataset.

    `folder` must be shared by all executors and must not already contain a dataset. A null or empty
    text produces only the EOS token. Every row is written: null ids come first, and rows with the
    same id are ordered by text hash. Empty input produces a dataset with no shards. Columns other
    than `doc_id` and `text` are ignored.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a dataset")
    make_folder(spark, folder)
    encoder = share(spark, DocumentEncoder(tokenizer_path, eos_token_id))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches)
        if (first := next(slices, None)) is not None:
            yield _write_shard(chain([first], slices), folder, encoder.value)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = materialize(
        sorted_texts.mapInArrow(write_partition, _SHARD_SCHEMA), "shards"
    )
    shard_ends = with_running_aggregates(
        shards, [], ["position"], end=running_sum(F.col("n_tokens"))
    )
    manifest = shard_ends.select(
        *shards.columns, (F.col("end") - F.col("n_tokens")).alias("base")
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global `start` offset, `n_tokens` and 32-bit `token_ids`."""
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(folder, shard)

    manifest = spark.read.parquet(f"{folder}/manifest")
    partitioned_by_shard = manifest.repartitionByRange(
        max(1, manifest.count()), "position"
    )
    return partitioned_by_shard.mapInArrow(read_partition, _DOCUMENT_SCHEMA)


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: DocumentEncoder
) -> pa.RecordBatch:
    partition_id = TaskContext.get().partitionId()
    shard = f"shard-{partition_id:06d}-{uuid.uuid4().hex}"
    id_bytes = 2 if encoder.largest_id < 1 << 16 else 4
    filesystem, path = _resolve_filesystem(f"{folder}/{shard}")
    n_documents = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}.tokens") as token_file,
        filesystem.open_output_stream(f"{path}.offsets") as offset_file,
        filesystem.open_output_stream(f"{path}.ids") as id_file,
    ):
        offset_file.write(np.zeros(1, "<u8").tobytes())
        for batch in batches:
            encoded = encoder.encode(batch["text"].to_pylist())
            end_offsets = n_tokens + np.cumsum([len(ids) for ids in encoded])
            token_file.write(np.concatenate(encoded).astype(f"<u{id_bytes}").tobytes())
            offset_file.write(end_offsets.astype("<u8").tobytes())
            id_file.write(
                batch["doc_id"].drop_null().to_numpy().astype("<i8").tobytes()
            )
            n_documents, n_tokens = n_documents + len(batch), int(end_offsets[-1])
    return pa.record_batch(
        {
            "position": pa.array([partition_id], pa.int32()),
            "shard": [shard],
            "id_bytes": pa.array([id_bytes], pa.int32()),
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


def _read_shard(folder: str, shard: dict) -> Iterator[pa.RecordBatch]:
    uri = f"{folder}/{shard['shard']}"
    id_bytes = shard["id_bytes"]
    with (
        _open_file(f"{uri}.offsets") as offset_file,
        _open_file(f"{uri}.ids") as id_file,
    ):
        offsets = np.frombuffer(offset_file.read(), "<u8").astype(np.int64)
        non_null_ids = pa.array(np.frombuffer(id_file.read(), "<i8"))
    doc_ids = pa.concat_arrays(
        [pa.nulls(shard["n_documents"] - len(non_null_ids), pa.int64()), non_null_ids]
    )
    with _open_file(f"{uri}.tokens") as token_file:
        if (
            len(offsets) != len(doc_ids) + 1
            or token_file.size() != shard["n_tokens"] * id_bytes
        ):
            raise OSError(f"{uri} does not have the size that the manifest states")
        batch_starts = np.unique(offsets[:-1] // TOKENS_PER_READ, return_index=True)[
            1
        ].tolist()
        for start, stop in zip(batch_starts, [*batch_starts[1:], len(doc_ids)]):
            bounds = offsets[start : stop + 1]
            token_file.seek(bounds[0] * id_bytes)
            buffer = token_file.read_buffer((bounds[-1] - bounds[0]) * id_bytes)
            token_ids = np.frombuffer(buffer, f"<u{id_bytes}").astype("<u4")
            documents = np.split(token_ids, bounds[1:-1] - bounds[0])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": shard["base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "token_ids": [document.tobytes() for document in documents],
                }
            )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _open_file(uri: str) -> pa.NativeFile:
    """Memory-map a file on a mounted volume, or open an object store file for range reads."""
    filesystem, path = _resolve_filesystem(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else filesystem.open_input_file(path)
