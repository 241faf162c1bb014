"""The `tickledger` CLI, with one subcommand per job for scheduled or manual runs."""

import logging
from collections.abc import Sequence

from tickledger import workspace
from tickledger.cli.arguments import build_parser
from tickledger.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job in its own Spark session. Return exit code 1 if the job's checks fail."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickledger").setLevel(logging.INFO)
    with build_session(args.master, dict(args.conf)) as spark:
        # Fail fast, rather than hours into the job, if the cluster has no shared directory set.
        workspace.shared_folder(spark)
        try:
            return 0 if args.command(spark, args) else 1
        finally:
            workspace.cleanup_workspace(spark)
