"""Runs a corpus job from the command line: `python -m starmart.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from starmart.llm import jobs
from starmart.session import create_session
from starmart.sources.storage import Storage


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="starmart.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__:
            subparser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            subparser.add_argument("corpus", help="the folder of the corpus")
            subparser.add_argument("output", help="a new folder for the result")
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = create_session(f"starmart {args.job.__name__}")
    Storage(spark).require_apart(args.output, args.corpus)
    args.job(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
