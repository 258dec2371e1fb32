"""CLI entry point. Run `python -m ledgerspark --help`, or pass this file to spark-submit."""

from ledgerspark.cli import main

main()
