"""Run a corpus job over a folder of tables, and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from cartwright.llm import queries
from cartwright.session import build_session

JOBS = (
    queries.byte_bpe_round_trip,
    queries.quality_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_lines,
    queries.repeated_passages,
    queries.nearest_vectors,
    queries.packed_sequences,
    queries.token_file_index,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m cartwright.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--input", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="folder that gets a new folder per job"
    )
    args = parser.parse_args(argv)

    job = jobs[args.job]
    job_kwargs = (
        {"folder": f"{args.output}/tokens"} if job is queries.token_file_index else {}
    )
    job(build_session(), args.input, **job_kwargs).write.parquet(
        f"{args.output}/{args.job}"
    )


if __name__ == "__main__":
    main()
