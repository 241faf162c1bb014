"""CLI entry point for `python -m tickledger` and spark-submit."""

import sys

from tickledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
