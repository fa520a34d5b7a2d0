"""Run a built-in job and write its result as Parquet: `python -m millrace.llm JOB DATA_DIR OUTPUT`."""

import argparse
from collections.abc import Sequence

from millrace.llm.jobs import JOBS
from millrace.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="millrace.llm", description="Apply an operator to a whole corpus table."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("data_dir", help="folder of the input tables")
        job_parser.add_argument("output", help="new folder for the result as Parquet")
    args = parser.parse_args(argv)
    args.job(
        build_session(f"millrace {args.job.__name__}"), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
