"""The command line. Each command runs one job and prints its report as JSON."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from starcast.operators.blending import ITEM_WEIGHT
from starcast.operators.boosting import DEFAULT_SCHEDULE, FULL_SCHEDULE, Schedule
from starcast.plans import jobs, retraining, training
from starcast.plans.inputs import Layout
from starcast.session import build_session

_PREDICT_PATHS = ("data_folder", "target_file", "output_path")
_RETRAIN_PATHS = ("store_folder", "delivery_folder", "target_file", "output_path")

# Maps each command to its job function and positional path arguments.
_COMMANDS = {
    "hybrid": (jobs.run_hybrid, _PREDICT_PATHS),
    "item-cf": (jobs.run_item_cf, _PREDICT_PATHS),
    "boosted": (jobs.run_boosted_model, _PREDICT_PATHS),
    "full-training": (training.run_full_training, _PREDICT_PATHS),
    "create-store": (retraining.create_store, ("data_folder", "store_folder")),
    "retrain": (retraining.run_retraining, _RETRAIN_PATHS),
    "train": (jobs.train_model, ("data_folder", "model_folder")),
    "score": (jobs.run_saved_model, ("model_folder", *_PREDICT_PATHS)),
    "blend": (
        jobs.run_blend,
        ("item_file", "model_file", "target_file", "output_path"),
    ),
    "evaluate": (jobs.evaluate_file, ("predictions_file", "target_file")),
}


def _build_option_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--single-file", action="store_true", help="write one CSV file")
    parser.add_argument(
        "--item-weight",
        type=float,
        default=ITEM_WEIGHT,
        help="the neighbours' share of a blend",
    )
    parser.add_argument(
        "--fill-from",
        choices=["targets", "train"],
        default="targets",
        help="the pairs that decide the fill values",
    )
    layout_group = parser.add_argument_group("names in the data folder")
    for field in fields(Layout):
        layout_group.add_argument(
            f"--{field.name}", default=field.default, help="default: %(default)s"
        )
    boosting_group = parser.add_argument_group("boosting schedule")
    boosting_group.add_argument(
        "--full-schedule", action="store_true", help="many small steps"
    )
    for field in fields(Schedule):
        flag = f"--{field.name.replace('_', '-')}"
        boosting_group.add_argument(
            flag, type=field.type, help=f"default: {field.default}"
        )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, path_args) in _COMMANDS.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=[_build_option_parser()]
        )
        for path_arg in path_args:
            subparser.add_argument(path_arg)
    return parser


def _build_job_options(args: argparse.Namespace) -> jobs.JobOptions:
    def get_overrides(config_class: type) -> dict:
        values = {
            field.name: getattr(args, field.name) for field in fields(config_class)
        }
        return {name: value for name, value in values.items() if value is not None}

    use_full_schedule = args.full_schedule or args.command == "full-training"
    schedule = FULL_SCHEDULE if use_full_schedule else DEFAULT_SCHEDULE
    return jobs.JobOptions(
        layout=Layout(**get_overrides(Layout)),
        schedule=replace(schedule, **get_overrides(Schedule)),
        item_weight=args.item_weight,
        fill_from=args.fill_from,
        single_file=args.single_file,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the command-line arguments) and run the selected command."""
    args = _build_parser().parse_args(argv)
    options = _build_job_options(args)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starcast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    job, path_args = _COMMANDS[args.command]
    paths = [getattr(args, path_arg) for path_arg in path_args]
    result = (
        job(spark, *paths) if job is jobs.evaluate_file else job(spark, *paths, options)
    )
    print(json.dumps(result.report(), indent=2))
