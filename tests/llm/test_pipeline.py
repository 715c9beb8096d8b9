"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from tests.llm.corpora import generate_text

DOCUMENTS_SCHEMA = """doc_id bigint, text string, lang string, source string, n_chars bigint,
    score string, removed_lines string, copied_from string, row string"""


def write_tables(spark, data_dir, texts, labels) -> str:
    rows = [
        (doc_id, text, None, "web", len(text or ""), *["mine"] * 4)
        for doc_id, text in texts
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    labels.coalesce(1).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(
    spark, tmp_path
):
    clean = [(100 + n, generate_text(100 + n, 40 + 60 * n)) for n in range(30)]
    spam = [(200 + n, "BUY $$$ " * (20 + 30 * n)) for n in range(30)]
    long_text = generate_text(1, 20_000)
    passage = generate_text(2, 60)
    dedup_cases = [
        *[(1, f"{generate_text(3, 80)}\n{generate_text(4, 12)}")] * 2,
        (2, f"{generate_text(5, 80)}\n{generate_text(4, 12)}"),
        (3, f"{generate_text(3, 80)}\n{generate_text(4, 12)}"),
        (4, f"{long_text} mi"),
        (5, f"{long_text} mo"),
        (6, f"{generate_text(6, 70)} {passage} {generate_text(7, 70)}"),
        (7, f"{generate_text(8, 70)} {passage} {generate_text(9, 70)}"),
        (None, generate_text(10, 90)),
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in clean + spam]
    data_dir = write_tables(spark, tmp_path, clean + spam + dedup_cases, labels)

    expected = dict(clean + spam + dedup_cases)
    stage_changes = [
        (dict(spam), {}),
        ([3], {2: generate_text(5, 80)}),
        ([5], {}),
        ([], {7: f"{generate_text(8, 70)} {generate_text(9, 70)}"}),
    ]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    for (name, stage), (dropped_ids, updates) in zip(
        corpus_pipeline.STAGES, stage_changes
    ):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        expected = {
            i: text for i, text in expected.items() if i not in dropped_ids
        } | updates
        assert docs.dtypes == input_dtypes
        assert set(docs.collect()) == {
            (i, text, None, "web", len(text), *["mine"] * 4)
            for i, text in expected.items()
        }
    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
        .filter("piece = 0")
        .collect()
    )
    assert len(pieces) == len(expected) and {piece.doc_id for piece in pieces} == set(
        expected
    )


@pytest.mark.parametrize(
    ("texts", "packed"),
    [([], []), ([(1, None), (2, ""), (3, " \n"), (4, "word")], [(1, 1), (4, 2)])],
)
def test_pipeline_handles_empty_and_blank_input(spark, tmp_path, texts, packed):
    pieces = corpus_pipeline.run(spark, write_tables(spark, tmp_path, texts, []))
    assert sorted(pieces.select("doc_id", "length").collect()) == packed
