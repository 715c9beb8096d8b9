"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input folder. All stages except the
last return the columns of `documents`, including any extra columns regardless of their names.

Empty input produces empty output. Null text is scored and packed as an empty string; other nulls
pass through. Ties are broken by smallest ID. Duplicate rows are treated identically until the
SimHash stage keeps one of them. No lines or passages are removed from rows with a null ID.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm import queries
from cartwright.llm.columns import nest_columns, unnest_columns
from cartwright.llm.line_dedup import remove_repeated_lines
from cartwright.llm.packing import pack_documents
from cartwright.llm.simhash import drop_near_duplicates
from cartwright.llm.substring_dedup import remove_repeated_passages
from cartwright.sources.scratch import materialize_with_cleanup, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Keep all if there are no labels."""
    scored = queries.with_quality_score(spark, _pack_rows(docs), sf_dir)
    return unnest_columns(scored.filter(F.col("score") >= queries.MIN_QUALITY))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank."""
    return _unpack_with_updated_text(remove_repeated_lines(_pack_rows(docs)))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per SimHash cluster. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in earlier documents, and drop documents that become blank."""
    return _unpack_with_updated_text(remove_repeated_passages(_pack_rows(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and its position in a training sequence."""
    tokenizer_path = queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    return pack_documents(
        docs, tokenizer_path, queries.PACKED_END_ID, queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each as Parquet in shared scratch storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for index, (name, stage) in enumerate(STAGES):
        stage_input = docs
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir), name)
        if index:
            release(stage_input)
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the ID and text, and nest the full row so operators cannot overwrite its columns."""
    return nest_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))


def _unpack_with_updated_text(df: DataFrame) -> DataFrame:
    """Unnest rows with updated text and length, dropping newly blank rows. Others keep their data."""
    is_unchanged = F.equal_null("text", "row.text")
    updates = {"text": F.col("text")}
    if "n_chars" in df.schema["row"].dataType.names:
        updates["n_chars"] = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            F.length("text")
        )
    return unnest_columns(
        df.filter(is_unchanged | (F.btrim("text", F.lit(" \t\r\n")) != "")), **updates
    )
