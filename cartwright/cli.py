"""Run a job from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from cartwright.jobs import get_all_jobs
from cartwright.session import build_session
from cartwright.sources.lakehouse import RESULTS, Lakehouse


def run_job(
    name: str, data_dir: str, lake: Lakehouse, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Run a job and publish its output to the lakehouse under `results/<name>`.

    `options` overrides job parameters. Each string value is parsed as the type of its default.
    """
    job = get_all_jobs()[name]
    defaults = _get_job_options(job)
    job_kwargs = {"lake": lake} if "lake" in inspect.signature(job).parameters else {}
    for option, text in (options or {}).items():
        if option not in defaults:
            raise ValueError(f"{name} has no option {option}")
        option_type = type(defaults[option])
        job_kwargs[option] = {date: date.fromisoformat, bool: _parse_bool}.get(
            option_type, option_type
        )(text)
    return lake.publish(job(lake.spark, data_dir, **job_kwargs), RESULTS, name)


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"Expected true or false, not {text}")
    return text.lower() == "true"


def _get_job_options(job: Callable[..., DataFrame]) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.default not in (p.empty, None)}


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_all_jobs()
    parser = argparse.ArgumentParser(prog="cartwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")
    run_parser = subparsers.add_parser("run", help="run jobs, one after the other")
    run_parser.add_argument("jobs", nargs="+", choices=jobs, metavar="JOB")
    run_parser.add_argument("--input", required=True, help="folder of raw feeds")
    run_parser.add_argument(
        "--output", required=True, help="root folder of the lakehouse"
    )
    run_parser.add_argument(
        "--schema-prefix", default="", help="put before the names of catalog schemas"
    )
    run_parser.add_argument(
        "--format", default="parquet", help="storage format of published datasets"
    )
    run_parser.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="change one of the defaults that the list shows",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            defaults = "".join(
                f" [{option}={value}]"
                for option, value in _get_job_options(job).items()
            )
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}{defaults}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cartwright").setLevel(logging.INFO)
    lake = Lakehouse(build_session(), args.output, args.schema_prefix, args.format)
    for name in args.jobs:
        row_count = run_job(name, args.input, lake, dict(args.option)).count()
        print(f"{name}: {row_count} rows in {lake.path(RESULTS, name)}")
