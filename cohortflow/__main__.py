"""Run a job from the command line: ``python -m cohortflow JOB --input DIR [--output DIR] [--set NAME=VALUE]``."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from cohortflow.plans import Job, get_all_jobs
from cohortflow.runtime import build_session
from cohortflow.sources.folders import write_folder


def _setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortflow", description="Run one Spark job."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input",
            required=True,
            help="the folder that holds the Parquet tables or the delivery",
        )
        subparser.add_argument(
            "--output",
            help="a folder for the job's files and its result; without it, the result is shown",
        )
        subparser.add_argument(
            "--set",
            type=_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a job parameter, as JSON or text",
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    parser = _build_parser(jobs or get_all_jobs())
    args = parser.parse_args(argv)
    job, settings = args.job, dict(args.set)
    signature = inspect.signature(job)
    if args.output and "output_dir" in signature.parameters:
        settings["output_dir"] = args.output
    try:
        signature.bind(None, args.input, **settings)
    except TypeError as error:
        parser.error(f"{job.__name__} {error}")

    spark = build_session(job.__name__)
    result = job(spark, args.input, **settings)
    if args.output:
        print(
            write_folder(
                spark,
                args.output,
                f"result-{datetime.now(UTC):%Y%m%d-%H%M%S}",
                result.write.parquet,
            )
        )
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
