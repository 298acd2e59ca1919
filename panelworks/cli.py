"""Run a job from the command line: ``python -m panelworks JOB DATA_DIR --out OUT_DIR``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from panelworks import plans
from panelworks.session import build_session
from panelworks.sources.outputs import Outputs


def find_jobs() -> dict[str, Callable]:
    """Return the public functions in ``panelworks.plans`` that take ``spark`` and ``data_dir``."""
    modules = [
        importlib.import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    job_summaries = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog="panelworks",
        epilog="jobs:\n" + "\n".join(job_summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of input tables"
    )
    parser.add_argument(
        "--out", help="folder for the job's files and the table 'result'"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=parse_parameter,
        metavar="NAME=VALUE",
        help="a further parameter of the job, such as k=6",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job, params = jobs[args.job], dict(args.set)
    accepted_params = list(inspect.signature(job).parameters)[2:]
    if unknown_params := sorted(set(params) - set(accepted_params)):
        parser.error(
            f"{args.job} takes {accepted_params or 'no parameters'}, not {unknown_params}"
        )
    if "out_dir" in accepted_params:
        params.setdefault("out_dir", args.out)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelworks").setLevel(logging.INFO)
    spark = build_session(f"panelworks {args.job}", args.master)
    result_df = job(spark, args.data_dir, **params)
    if args.out:
        result_df = Outputs(spark, args.out).table("result", result_df)
    result_df.show(truncate=False)
