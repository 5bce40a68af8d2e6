"""Run a job from the command line: ``python -m marginfold JOB INPUT_DIR [OUTPUT_DIR]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from marginfold.ml.svm import KernelSVC
from marginfold.plans import (
    diagnostics,
    features,
    feed,
    manifests,
    profiles,
    promotion,
    runs,
    scoring,
    splits,
    studies,
    training,
    tuning,
    workflow,
)
from marginfold.session import session_builder
from marginfold.sources.line_reader import FileSelection
from marginfold.sources.outputs import Outputs
from marginfold.streaming import feed as feed_streams
from marginfold.streaming import manifests as manifest_streams
from marginfold.streaming import quality

TRAINING_MODULES = (
    workflow,
    manifests,
    profiles,
    features,
    splits,
    training,
    tuning,
    promotion,
)
REPORT_MODULES = (scoring, diagnostics, studies, runs, feed)
STREAM_MODULES = (manifest_streams, feed_streams, quality)
MODULES = (*TRAINING_MODULES, *REPORT_MODULES, *STREAM_MODULES)


def discover_jobs(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` that take ``spark`` and ``input_dir`` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "input_dir"]
    return (
        has_job_params
        and signature.return_annotation == "DataFrame"
        and not function.__name__.startswith("_")
    )


def _accepts_output_dir(job: Callable) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marginfold", description="Run one job over a folder of tables."
    )
    parser.add_argument(
        "--verbose", action="store_true", help="also log each pass of a fit"
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("input_dir")
        subparser.add_argument("output_dir", nargs="?", help="gets the job's tables")
        subparser.add_argument(
            "--save-result",
            action=argparse.BooleanOptionalAction,
            default=not _accepts_output_dir(job),
            help="write the job's result to OUTPUT_DIR as 'result' (default: %(default)s)",
        )
        for param in inspect.signature(job).parameters.values():
            flag = f"--{param.name.replace('_', '-')}"
            param_type = type(param.default)
            if param_type is bool:
                subparser.add_argument(
                    flag, action=argparse.BooleanOptionalAction, default=param.default
                )
            elif param_type in (int, float, str):
                subparser.add_argument(
                    flag,
                    type=param_type,
                    default=param.default,
                    help="default: %(default)s",
                )
            elif param_type is FileSelection:
                subparser.add_argument(
                    "--file-pattern",
                    dest=param.name,
                    type=FileSelection,
                    default=param.default,
                )
            elif param.name == "svm_settings":
                for setting, default in KernelSVC.defaults.items():
                    flag = f"--{setting.replace('_', '-')}"
                    doc = f"{getattr(KernelSVC, setting).doc} ({default})"
                    subparser.add_argument(
                        flag, type=type(default), default=argparse.SUPPRESS, help=doc
                    )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    options = vars(_build_parser(modules).parse_args(argv))
    name = options.pop("job")
    save_result = options.pop("save_result")
    output_dir = options["output_dir"]
    job = discover_jobs(modules)[name]
    if not _accepts_output_dir(job):
        del options["output_dir"]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("marginfold").setLevel(
        logging.DEBUG if options.pop("verbose") else logging.INFO
    )
    spark = session_builder(f"marginfold {name}").getOrCreate()
    result = job(spark, **options)
    if output_dir and save_result:
        result = Outputs(spark, output_dir)["result"].replace(result)
    result.show()
