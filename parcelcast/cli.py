"""The command line: ``python -m parcelcast JOB DATA_DIR [--output-dir DIR] [--every INTERVAL]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from parcelcast.plans import (
    best_model,
    classifiers,
    comparison,
    evaluation,
    exploration,
    features,
    ingestion,
    profiling,
    sampling,
    scoring,
    study,
)
from parcelcast.runtime import session_builder
from parcelcast.sources.publish import publish_table
from parcelcast.streaming import jobs as streaming

_JOB_MODULES = (
    ingestion,
    profiling,
    exploration,
    features,
    sampling,
    classifiers,
    comparison,
    study,
    evaluation,
    scoring,
    best_model,
    streaming,
)


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the selected job and print the first rows of its result. ``jobs`` defaults to the shipment jobs."""
    jobs = jobs or get_available_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    signature = inspect.signature(job)
    writes_own_output = "output_dir" in signature.parameters
    if writes_own_output and not args.output_dir:
        parser.error(f"{args.job} stores its outputs, so it needs --output-dir")
    options = {
        "output_dir": args.output_dir if writes_own_output else None,
        "every": args.every,
    }
    options = {name: value for name, value in options.items() if value is not None}
    try:
        signature.bind(None, args.data_dir, **options)
    except TypeError as exc:
        parser.error(f"{args.job}: {exc}")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("parcelcast").setLevel(logging.INFO)
    result = job(
        session_builder(f"parcelcast {args.job}").getOrCreate(),
        args.data_dir,
        **options,
    )
    if args.output_dir and not writes_own_output:
        result = publish_table(result, f"{args.output_dir}/{args.job}")
    result.show(args.show)


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="parcelcast",
        description="Run one job on Apache Spark.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        help="the folder of the input tables or CSV files",
    )
    parser.add_argument("--output-dir", help="the folder to store the job's outputs in")
    parser.add_argument(
        "--every",
        help="keep a streaming job running at this interval, such as '1 minute'",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="the number of result rows to print"
    )
    return parser
