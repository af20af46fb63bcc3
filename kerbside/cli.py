"""Command line: ``python -m kerbside`` with ``run --input DIR --lake DIR [JOB]``, ``list`` or ``land-export``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from kerbside import plans, streaming
from kerbside.plans.exports import land_csv_export
from kerbside.session import build_session
from kerbside.sources.lake import INPUT_FORMAT_SETTING
from kerbside.streaming.relays import CONSUMER, PRODUCER
from kerbside.streaming.runner import Intake

DEFAULT_JOB = "all_zones_run"
# CLI options forwarded to a job as keyword arguments of the same name.
JOB_OPTIONS = (
    "pattern",
    "ingest_date",
    "output_format",
    "target_file_bytes",
    "side",
    "model_dir",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions in the job packages that take ``(spark, input_dir, lake_dir, ...)``."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:3]
        == ["spark", "input_dir", "lake_dir"]
    }


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbside", description="Urban mobility analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the jobs")
    run_parser = subparsers.add_parser(
        "run", help="run one job, by default all three zones"
    )
    run_parser.add_argument(
        "job", nargs="?", default=DEFAULT_JOB, choices=job_names, metavar="JOB"
    )
    run_parser.add_argument("--input", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--lake", required=True, help="folder for the zones, logs and checkpoints"
    )
    run_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--save-as", help="also write the job's result to this new Parquet folder"
    )
    run_parser.add_argument(
        "--format", help="format and file extension of the input tables, if not parquet"
    )
    run_parser.add_argument(
        "--pattern",
        help='for image profiles: read the loose files of the input folder that match ("*.jpg")',
    )
    run_parser.add_argument(
        "--ingest-date",
        type=date.fromisoformat,
        help="for a drop folder: the day to land it under",
    )
    run_parser.add_argument(
        "--output-format", help="for compaction: format of the new table"
    )
    run_parser.add_argument(
        "--target-file-bytes", type=int, help="for compaction: size of the new files"
    )
    run_parser.add_argument(
        "--side", choices=[PRODUCER, CONSUMER], help="for relays: run only this side"
    )
    run_parser.add_argument(
        "--model-dir",
        help="for pretrained scoring: folder with model.onnx and tokenizer.json",
    )
    run_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="for streams: most input files in a micro-batch",
    )
    run_parser.add_argument(
        "--every",
        help='for streams: keep running, with a micro-batch every so often ("1 minute")',
    )
    export_parser = subparsers.add_parser(
        "land-export", help="land a CSV export of any layout as the snapshot of a day"
    )
    export_parser.add_argument(
        "path", help="CSV file, or folder of files with the same header"
    )
    export_parser.add_argument(
        "--name", required=True, help="name of the landing table"
    )
    export_parser.add_argument("--lake", required=True, help="folder for the zones")
    export_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    export_parser.add_argument(
        "--ingest-date", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    export_parser.add_argument("--separator", default=";")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    jobs = discover_jobs()
    parser = _build_parser(sorted(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "land-export":
        export_args = args.path, args.lake, args.name, args.ingest_date
        land_csv_export(build_session(args.master), *export_args, args.separator).show(
            25, truncate=40
        )
        return

    job = jobs[args.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: getattr(args, name) for name in JOB_OPTIONS if getattr(args, name)
    }
    if args.files_per_batch or args.every:
        job_kwargs["intake"] = Intake(args.files_per_batch, every=args.every)
    if not set(job_kwargs) <= set(parameters):
        parser.error(f"{args.job} does not take all of these options")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    spark = build_session(
        args.master, {INPUT_FORMAT_SETTING: args.format} if args.format else None
    )
    result = job(spark, args.input, args.lake, **job_kwargs)
    if args.save_as:
        result.write.parquet(args.save_as)
    else:
        result.show(25, truncate=40)
