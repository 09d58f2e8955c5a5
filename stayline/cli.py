"""Turn raw intensive-care records into a model-ready hourly table."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from stayline.plans.combination import combine_batches
from stayline.plans.comparison import compare_runs
from stayline.plans.deliveries import extract_from_deliveries
from stayline.plans.extraction import ALL_DATA, extract
from stayline.plans.incremental import StoredDataset
from stayline.plans.resumable import ResumableExtraction
from stayline.schema import MissingColumnsError
from stayline.session import build_session
from stayline.sources.outputs import OutputFolder
from stayline.sources.tables import INPUT_FORMATS, Records
from stayline.study import FILL_STRATEGIES, DEFAULT_STUDY, Study


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its output directory."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        study = _build_study(args)
    except (TypeError, ValueError) as exc:
        parser.error(str(exc))
    if (
        "job" in args
        and study != DEFAULT_STUDY
        and "study" not in inspect.signature(args.job).parameters
    ):
        parser.error(f"{args.job.__name__} takes no study options")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stayline").setLevel(logging.INFO)
    try:
        print(args.run(SparkSession.getActiveSession() or build_session(), args, study))
    except (FileNotFoundError, MissingColumnsError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")


def _extract(spark: SparkSession, args: argparse.Namespace, study: Study) -> str:
    """Extract a dataset from a folder of the three raw tables."""
    extract(
        spark,
        args.input_dir,
        args.output_dir,
        study,
        input_format=args.format,
        stay_exports=args.stay_exports,
        folders=args.folders,
        item_headers=args.item_headers,
    )
    return OutputFolder(spark, args.output_dir).current().path(ALL_DATA)


def _resume(spark: SparkSession, args: argparse.Namespace, study: Study) -> str:
    """Extract in stored stages, skipping those that an earlier run has finished."""
    job = ResumableExtraction(
        spark, args.input_dir, args.output_dir, study, args.format
    )
    job.run()
    return job.output.current().path(ALL_DATA)


def _refresh(spark: SparkSession, args: argparse.Namespace, study: Study) -> str:
    """Apply a folder of new raw rows to a stored dataset, or start one."""
    new_records = Records.read(spark, args.input_dir, args.format)
    StoredDataset(spark, args.output_dir, study).apply(new_records)
    return args.output_dir


def _deliveries(spark: SparkSession, args: argparse.Namespace, study: Study) -> str:
    """Extract one dataset from an inbox of numbered delivery folders."""
    extract_from_deliveries(spark, args.input_dir, args.output_dir, study, inbox=True)
    return OutputFolder(spark, args.output_dir).current().path(ALL_DATA)


def _combine(spark: SparkSession, args: argparse.Namespace, study: Study) -> str:
    """Combine all series stored as CSV below a folder, aligned by column name."""
    combine_batches(spark, args.input_dir, args.output_dir, study)
    return OutputFolder(spark, args.output_dir).current().path(ALL_DATA)


def _compare(spark: SparkSession, args: argparse.Namespace, study: Study) -> str:
    """List the hours in which the run in the input folder differs from an earlier one."""
    output = OutputFolder(spark, args.output_dir)
    output.write_parquet(
        "differences", compare_runs(spark, args.old_dir, args.input_dir)
    )
    return output.current().path("differences")


def _job(spark: SparkSession, args: argparse.Namespace, study: Study) -> str:
    """Run any other job on a folder of Parquet tables, and store its result under its name."""
    available_kwargs = {"output_dir": args.output_dir} | (
        {} if study == DEFAULT_STUDY else {"study": study}
    )
    accepted_params = (
        available_kwargs.keys() & inspect.signature(args.job).parameters.keys()
    )
    result_df = args.job(
        spark,
        args.input_dir,
        **{name: available_kwargs[name] for name in accepted_params},
    )
    output = OutputFolder(spark, args.output_dir)
    output.write_parquet(args.job.__name__, result_df)
    return output.current().path(args.job.__name__)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--input-dir", required=True)
    common_parser.add_argument("--output-dir", required=True)
    study_group = common_parser.add_argument_group("study options")
    for name in ("min_age", "max_age", "bin_minutes", "min_bins", "max_bins"):
        option = f"--{name.replace('_', '-')}"
        study_group.add_argument(
            option,
            type=int,
            metavar="N",
            help=f"default: {getattr(DEFAULT_STUDY, name)}",
        )
    study_group.add_argument(
        "--fill", choices=FILL_STRATEGIES, help=f"default: {DEFAULT_STUDY.fill}"
    )
    study_group.add_argument(
        "--shifted", nargs="*", metavar="COLUMN", help="default: glucose"
    )
    study_group.add_argument(
        "--normals", type=json.loads, metavar="JSON", help='such as {"fio2": 21}'
    )
    study_group.add_argument(
        "--bounds", type=json.loads, metavar="JSON", help='such as {"ph": [6.5, 8]}'
    )

    parser = argparse.ArgumentParser(prog="stayline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for handler in (_extract, _resume, _refresh, _deliveries, _combine, _compare, _job):
        commands[handler] = subparsers.add_parser(
            handler.__name__[1:], parents=[common_parser], help=handler.__doc__
        )
        commands[handler].set_defaults(run=handler)
    for handler in (_extract, _resume, _refresh):
        commands[handler].add_argument("--format", choices=INPUT_FORMATS, default="csv")
    extract_parser = commands[_extract]
    extract_parser.add_argument(
        "--stay-exports", action="store_true", help="also export each kept stay"
    )
    extract_parser.add_argument(
        "--folders", type=int, help="folders per export; 0 for one per stay"
    )
    extract_parser.add_argument(
        "--item-headers", action="store_true", help="head variables as charted"
    )
    commands[_compare].add_argument(
        "--old-dir", required=True, help="the output folder of the earlier run"
    )
    commands[_job].add_argument(
        "job", type=_find_job, help="such as reports.quality.item_catalog"
    )
    return parser


def _find_job(path: str) -> Callable:
    module, _, name = path.rpartition(".")
    try:
        return getattr(importlib.import_module(f"stayline.{module}"), name)
    except (ImportError, AttributeError) as exc:
        raise argparse.ArgumentTypeError(f"there is no job {path}") from exc


def _build_study(args: argparse.Namespace) -> Study:
    options = {field.name: getattr(args, field.name, None) for field in fields(Study)}
    if options["shifted"] is not None:
        options["shifted"] = tuple(options["shifted"])
    return Study(
        **{name: value for name, value in options.items() if value is not None}
    )
