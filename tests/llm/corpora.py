"""Small corpora for tests. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "variant",
        "lines",
        "cut",
        "spans",
        "bucket",
        "fingerprint",
        "pool",
        "label",
    ),
    *(
        "text_sha256",
        "features",
        "start",
        "both",
        "states",
        "block",
        "a.b",
        "odd `name",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "It's 12.5%, isn't it?!  WE'LL...\n\n\tİstanbul ΟΔΟΣ straße é ́x y\x1cz\x85",
    "日本語の文章。😀👍🏽 a\x00b",
    "spelled <|endoftext|> out and <|ENDOFTEXT|>.",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate one line of synthetic words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiouä"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case and very long texts, a duplicate, an ID with two texts, and null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(20, 30_000)),
        (21, generate_text(21, 30)),
        (21, generate_text(21, 30)),
        (22, generate_text(22, 30)),
        (22, generate_text(23, 30)),
        (-(2**62), generate_text(24, 30)),
        (None, generate_text(25, 30)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def make_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    return with_conflicting_columns(docs)


def assert_other_columns_preserved(rows: list) -> None:
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components
