"""Corpus jobs, each of which applies one operator to a full table with its production settings.

A job takes a SparkSession and the directory holding the `documents`, `labels` and `embeddings`
tables. Tokenizer files are read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR
environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.byte_bpe import encode_and_decode
from cartwright.llm.exact_dedup import find_exact_copies
from cartwright.llm.line_dedup import remove_repeated_lines
from cartwright.llm.packing import pack_documents
from cartwright.llm.quality import score_quality, train_quality_model
from cartwright.llm.simhash import group_near_copies
from cartwright.llm.substring_dedup import remove_repeated_passages
from cartwright.llm.token_files import read_token_files, write_token_files
from cartwright.llm.top_k import quantize, top_inner_products
from cartwright.sources.scratch import create_scratch_folder

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 4096
PACKED_END_ID = 1
STORED_END_ID = 2

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id,
       score
FROM scores
QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file on the machine that submits the job."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out(id_column: str) -> Column:
    """Return whether a row is in the 20% holdout set, excluded from training for evaluation."""
    return (F.crc32(F.col(id_column).cast("string").cast("binary")) % 5).eqNullSafe(0)


def with_quality_score(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Add a `score` to `docs` using a model trained on the non-holdout labels in `data_dir`."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out("doc_id"))
    return score_quality(docs, train_quality_model(docs, labels))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return encode_and_decode(
        docs, get_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    ).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents in the holdout set."""
    scored = with_quality_score(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", predicted
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    docs = read_table(spark, data_dir, "documents")
    deduped = remove_repeated_passages(docs.select("doc_id", "text"))
    return deduped.withColumn("had_repeats", F.col("removed_words") > 0)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th embedding, ranked by quantized inner product."""
    vector = quantize(F.col("embedding"), 1024).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all documents into 4,096-token training sequences and return the layout."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    return pack_documents(
        docs, tokenizer_path, PACKED_END_ID, SEQUENCE_TOKENS, keep_ids=False
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id to keep and the size of each document's group of exact duplicates."""
    return find_exact_copies(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component at Hamming distance <= 2."""
    groups = group_near_copies(read_table(spark, data_dir, "documents"), 3, max_bits=2)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write the corpus as flat token files, read them back and return a per-document index.

    If `folder` is omitted, the files are kept in shared scratch storage until the application ends.
    """
    folder = folder or create_scratch_folder(spark, "tokens").path
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        folder,
        get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        STORED_END_ID,
    )
    stored = read_token_files(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
