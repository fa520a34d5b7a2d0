"""Entry point for `python -m millrace` and `spark-submit`."""

from millrace.cli import main

main()
