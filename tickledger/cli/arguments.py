"""The subcommands and the options that each takes."""

import argparse
import inspect
from collections.abc import Callable
from datetime import UTC, date, datetime

from tickledger.cli import commands
from tickledger.registry import QUERIES


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_SETTINGS = dict(type=_setting, action="append", default=[], metavar="NAME=VALUE")
_OPTIONS = {
    "--extract": dict(
        metavar="FOLDER", help="input tables, each named <table>.parquet"
    ),
    "--bronze": dict(metavar="FOLDER", help="the bronze layer"),
    "--kafka": dict(metavar="SERVERS", help="the Kafka cluster's bootstrap servers"),
    "--kafka-option": dict(_SETTINGS, help="a setting for Spark's Kafka connector"),
    "--output": dict(metavar="FOLDER", help="where the job keeps what it writes"),
    "--progress": dict(
        metavar="FOLDER", help="stream progress (default: _progress in the output)"
    ),
    "--follow": dict(
        action="store_true", help="keep running until stopped, then flush"
    ),
    "--watchlist": dict(metavar="PATH", help="a Parquet table of the accepted tickers"),
    "--repairs": dict(metavar="PATH", help="a Parquet table of repaired messages"),
    "--record": dict(
        action="store_true", help="keep a history of appends for time travel"
    ),
    "--namespace": dict(
        default="bronze", help="the catalog namespace (default: bronze)"
    ),
    "--register": dict(
        action="store_true", help="name the tables silver.* and gold.* for SQL"
    ),
    "--as-of": dict(
        type=_instant, metavar="TIME", help="an ISO time to take for the present"
    ),
    "--before": dict(
        type=date.fromisoformat, help="the first day to leave alone (default: today)"
    ),
    "--strict": dict(action="store_true", help="fail if anything is found"),
    "--jdbc": dict(
        nargs=2, metavar=("URL", "TABLE"), help="a database table for the snapshots"
    ),
    "--rows": dict(type=int, default=20, help="how many rows to show (default: 20)"),
}


def build_parser() -> argparse.ArgumentParser:
    """A parser whose result names the job to run in `command`."""
    parser = argparse.ArgumentParser(
        prog="tickledger", description="Brokerage lakehouse jobs."
    )
    parser.add_argument(
        "--master", help="the Spark master (default: that of spark-submit)"
    )
    parser.add_argument("--conf", **_SETTINGS, help="a Spark setting")
    jobs = parser.add_subparsers(required=True, metavar="JOB")

    def add(
        command: Callable, *, one_of: str = "", required: str = "", optional: str = ""
    ) -> argparse.ArgumentParser:
        purpose = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        job = jobs.add_parser(name, help=purpose.splitlines()[0], description=purpose)
        job.set_defaults(command=command)
        if one_of:
            source = job.add_mutually_exclusive_group(required=True)
            for option in one_of.split():
                source.add_argument(option, **_OPTIONS[option])
        for option in required.split():
            job.add_argument(option, required=True, **_OPTIONS[option])
        for option in optional.split():
            job.add_argument(option, **_OPTIONS[option])
        return job

    feed = "--extract --kafka"
    tables = "--extract --bronze"
    running = "--kafka-option --progress --follow"
    add(commands.set_up, required="--extract --bronze", optional="--namespace")
    add(commands.unwrap, one_of=feed, required="--output", optional=running)
    add(
        commands.publish,
        required="--extract --output",
        optional=f"--kafka --jdbc {running}",
    )
    add(
        commands.ingest,
        one_of=feed,
        required="--bronze",
        optional=f"--record {running}",
    )
    add(commands.validate, one_of=tables)
    add(commands.check, one_of=tables, optional="--as-of")
    add(
        commands.refresh,
        one_of=tables,
        required="--watchlist --output",
        optional="--register",
    )
    add(
        commands.run,
        one_of=tables,
        required="--watchlist --output",
        optional="--as-of --register",
    )
    add(commands.catch_up, required="--extract --output")
    add(commands.quarantine, one_of=tables, required="--output", optional="--strict")
    add(commands.compact, required="--bronze", optional="--before")
    add(commands.repair, required="--bronze --repairs")
    add(commands.purge, required="--bronze")
    add(commands.appends, required="--bronze", optional="--rows")
    add(commands.superseded, required="--output")
    stream = add(
        commands.stream,
        one_of=feed,
        required="--output",
        optional=f"--bronze {running}",
    )
    stream.add_argument("name", choices=commands.STREAM_JOBS)
    fold = add(commands.fold, required="--output")
    fold.add_argument("name", choices=commands.STREAM_JOBS)
    merge = add(commands.merge, required="--extract --output")
    merge.add_argument("name", choices=commands.MERGE_JOBS)
    query = add(
        commands.query, required="--extract", optional="--output --rows --as-of"
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    return parser
