"""Entry point for `python -m batledger` and spark-submit."""

from batledger.cli import main

main()
