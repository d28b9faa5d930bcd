"""Command-line interface: ``python -m orderloom JOB --input FOLDER --output FOLDER``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType

from pyspark.sql import SparkSession

from orderloom import plans, streaming
from orderloom.operators.matching import DEFAULT_THRESHOLDS, Thresholds
from orderloom.session import build_session
from orderloom.sinks.outputs import Outputs
from orderloom.sinks.table import Table
from orderloom.sources.inputs import Inputs
from orderloom.streaming.landing import Landing

# Parameters that take a function, given on the command line as ``package.module:function``.
_PLUGIN_PARAMS = ("model", "text_recognizer", "table_recognizer")


def _find_functions_with_param(
    package: ModuleType, param_name: str
) -> dict[str, Callable]:
    """Return the package's public functions that have a parameter named ``param_name``."""
    module_infos = pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    modules = [importlib.import_module(info.name) for info in module_infos]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and param_name in inspect.signature(function).parameters
    }


BATCH_JOBS = _find_functions_with_param(plans, "input_dir")
STREAMING_JOBS = _find_functions_with_param(streaming, "landing")


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.add_argument(
        "--output", required=True, help="folder for stages, results and rejects"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        if name in ("input_dir", "inputs"):
            subparser.add_argument(
                "--input", required=True, help="folder of input tables"
            )
        elif name == "landing":
            subparser.add_argument(
                flag, required=True, help="folder in which new rows arrive"
            )
            subparser.add_argument(
                "--interval", help='keep running, with a batch every e.g. "1 minute"'
            )
            subparser.add_argument("--files-per-batch", type=int)
        elif name == "thresholds":
            subparser.add_argument(
                "--flag-below", type=float, default=DEFAULT_THRESHOLDS.flag_below
            )
            subparser.add_argument(
                "--review-at-most",
                type=float,
                default=DEFAULT_THRESHOLDS.review_at_most,
            )
        elif name in _PLUGIN_PARAMS:
            subparser.add_argument(
                flag,
                type=pkgutil.resolve_name,
                required=True,
                metavar="MODULE:FUNCTION",
            )
        elif name == "cutoffs":
            subparser.add_argument(
                flag, nargs="*", type=datetime.fromisoformat, default=parameter.default
            )
        elif name == "concurrency":
            subparser.add_argument(flag, type=int, help="the most calls in flight")
        elif name != "output_dir" and parameter.annotation == str | None:
            subparser.add_argument(flag)
        elif parameter.annotation in (int, float, str):
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                type=parameter.annotation,
                default=parameter.default,
                required=required,
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Turn scanned purchase orders into order data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted((BATCH_JOBS | STREAMING_JOBS).items()):
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _run_job(job: Callable, spark: SparkSession, options: dict):
    """Call a job, passing only the options that its signature accepts."""
    options = options | {
        "spark": spark,
        "output_dir": options["output"],
        "outputs": Outputs(spark, options["output"]),
    }
    if "input" in options:
        options |= {
            "input_dir": options["input"],
            "inputs": Inputs(spark, options["input"]),
        }
    if "landing" in options:
        options["landing"] = Landing(
            spark, options["landing"], options["interval"], options["files_per_batch"]
        )
    if "flag_below" in options:
        options["thresholds"] = Thresholds(
            options["flag_below"], options["review_at_most"]
        )
    return job(
        **{
            name: options[name]
            for name in inspect.signature(job).parameters
            if name in options
        }
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. A batch job's result is saved as the table ``results/<job>`` in the output directory."""
    options = vars(_build_parser().parse_args(argv))
    job_name, spark = options["job"], build_session()
    if job_name in STREAMING_JOBS:
        _run_job(STREAMING_JOBS[job_name], spark, options).awaitTermination()
        return
    result = _run_job(BATCH_JOBS[job_name], spark, options)
    table = Table(
        spark,
        f"{options['output']}/results/{job_name}",
        result.schema.toNullable().toDDL(),
    )
    print(f"{table.replace(result).count()} rows in {table.folders()[0]}")
