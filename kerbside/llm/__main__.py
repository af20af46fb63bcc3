"""Command line: ``python -m kerbside.llm JOB --input DIR --save-as DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from kerbside.llm.jobs import JOBS
from kerbside.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a corpus and write the result as Parquet."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="kerbside.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--input",
        required=True,
        help="folder of the tables documents, benchmark and, if any, labels",
    )
    parser.add_argument(
        "--save-as", required=True, help="new Parquet folder for the result"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    jobs[args.job](build_session(args.master), args.input).write.parquet(args.save_as)


if __name__ == "__main__":
    main()
