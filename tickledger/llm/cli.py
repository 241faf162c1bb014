"""Command-line interface for corpus jobs: read an extract and write the result as Parquet."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tickledger import workspace
from tickledger.llm import queries
from tickledger.session import build_session

JOBS = (
    queries.language_id,
    queries.quality_classifier,
    queries.url_filter,
    queries.license_scan,
    queries.ngram_jaccard_join,
    queries.substring_dedup,
    queries.embedding_near_dedup,
    queries.exact_top_k,
    queries.source_mixing,
    queries.best_fit_packing,
)


def job_options() -> argparse.ArgumentParser:
    """Build a parent parser with the options shared by all corpus jobs."""
    parser = argparse.ArgumentParser(add_help=False)
    folder_kwargs = {"metavar": "FOLDER", "required": True}
    parser.add_argument(
        "--extract", help="input tables, each named <table>.parquet", **folder_kwargs
    )
    parser.add_argument(
        "--output", help="where the job keeps what it writes", **folder_kwargs
    )
    parser.add_argument(
        "--master", help="a Spark master (default: that of spark-submit)"
    )
    return parser


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. The selected function is stored as `job`."""
    parser = argparse.ArgumentParser("python -m tickledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        name = job.__name__.replace("_", "-")
        summary = inspect.getdoc(job).replace("%", "%%")
        subparsers.add_parser(name, help=summary, parents=[job_options()]).set_defaults(
            job=job
        )
    return parser


@contextmanager
def job_session(master: str | None) -> Iterator[SparkSession]:
    """Yield a Spark session for one job and clean up its intermediate tables on exit."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickledger").setLevel(logging.INFO)
    with build_session(master) as spark:
        workspace.shared_folder(spark)
        try:
            yield spark
        finally:
            workspace.cleanup_workspace(spark)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Its output folder must not exist yet."""
    args = build_parser().parse_args(argv)
    with job_session(args.master) as spark:
        args.job(spark, args.extract).write.parquet(args.output)
