"""A quality classifier: an additive model over document-level text features."""

import math
import string
from collections import Counter
from operator import eq
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.additive_model import AdditiveModel, fit_additive_model
from cartwright.llm.columns import apply_batch_udf, apply_scalar_udf, text_bytes

MAX_TRAINING_ROWS = 50_000

# Byte classes for the ratio features: uppercase letters, digits, prose punctuation, other symbols.
_PROSE_PUNCTUATION = ".,;:'\"()-"
_SYMBOLS = "".join(
    char for char in string.punctuation if char not in _PROSE_PUNCTUATION
)
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in (
            string.ascii_uppercase,
            string.digits,
            _PROSE_PUNCTUATION,
            _SYMBOLS,
        )
    ],
    np.int64,
)


class TextFeatures(NamedTuple):
    """Model features for one text. Ratios are relative to its byte, word or line count."""

    log_words: float
    word_length: float
    log_line_words: float
    capitals: float
    digits: float
    prose_marks: float
    symbols: float
    short_words: float
    distinct_words: float
    commonest_word: float
    doubled_words: float
    distinct_word_pairs: float
    finished_lines: float
    distinct_lines: float


def text_features(text: bytes) -> TextFeatures:
    """Extract features from a full UTF-8 text. All features are zero for empty text."""
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    class_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return TextFeatures(
        math.log1p(len(words)),
        int(lengths.sum()) / n_words,
        math.log1p(len(words) / n_lines),
        *(class_counts / max(len(text), 1)).tolist(),
        short_words=np.count_nonzero(lengths <= 3) / n_words,
        distinct_words=len(counts) / n_words,
        commonest_word=max(counts.values(), default=0) / n_words,
        doubled_words=sum(map(eq, words, words[1:])) / n_words,
        distinct_word_pairs=len(set(map(hash, zip(words, words[1:]))))
        / max(n_words - 1, 1),
        finished_lines=sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines)
        / n_lines,
        distinct_lines=len(set(lines)) / n_lines,
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Train a model to predict each `doc_id`'s `quality` label (0 or 1) from its text alone.

    The model is fitted on the features of at most `max_rows` labelled documents, sampled by a hash
    of their id. Null, orphaned and conflicting labels are dropped, and duplicate rows count once.
    With no labels, every score is 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("int")).alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    hash_order = [F.xxhash64("doc_id"), "doc_id"]
    sample = F.broadcast(valid_labels.orderBy(*hash_order).limit(max_rows))
    features = apply_scalar_udf(text_features, text_bytes(), "array<double>").alias(
        "features"
    )
    examples = docs.select("doc_id", "text").join(sample, "doc_id")
    examples = examples.select("doc_id", "label", features).distinct()
    table = examples.orderBy(*hash_order, "features").limit(max_rows).toArrow()
    feature_values = table["features"].combine_chunks().flatten().to_numpy()
    return fit_additive_model(
        feature_values.reshape(-1, len(TextFeatures._fields)), table["label"].to_numpy()
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `score`, the probability that a row's quality is 1, based only on its full text.

    Null text is scored as empty text, and identical texts get identical scores. Needs no shuffle.
    """

    def score_batch(texts: list[bytes]) -> np.ndarray:
        return model.probabilities(np.array([text_features(text) for text in texts]))

    return docs.withColumn(
        "score", apply_batch_udf(score_batch, text_bytes(), "double")
    )
