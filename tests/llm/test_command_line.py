"""Tests for running a corpus job from the command line."""

from cartwright.llm.__main__ import main
from cartwright.llm.token_files import read_token_files
from tests.llm.corpora import make_corpus


def test_writes_token_files_alongside_index(spark, tmp_path):
    make_corpus(spark, [(2, "b b"), (1, "a")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["token_file_index", "--input", str(tmp_path), "--output", f"{tmp_path}/out"])
    index_df = spark.read.parquet(f"{tmp_path}/out/token_file_index")
    for df in (index_df, read_token_files(spark, f"{tmp_path}/out/tokens")):
        assert sorted(row[:3] for row in df.collect()) == [(1, 0, 2), (2, 2, 3)]
