"""Entry point for running a corpus job with `python -m tickledger.llm` or spark-submit."""

from tickledger.llm.cli import main

if __name__ == "__main__":
    main()
