"""Command-line interface for listing and running jobs, processing files and managing models."""

import argparse
import ast
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import plans
from tallyhouse.plans.csv_feed.flow import run_from_csv
from tallyhouse.plans.incremental.rollback import withdraw_files
from tallyhouse.plans.incremental.schedule import run_scheduled
from tallyhouse.plans.medallion.layers import JOB_VERSION
from tallyhouse.plans.returns.flow import (
    Settings,
    attempt_promotion,
    score_with_saved_model,
)
from tallyhouse.storage.upkeep import keep_up
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.layers import run_medallion_stream


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all ``jobs`` modules, keyed by name."""
    plan_packages = [
        info.name for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    jobs = {}
    for package in (*plan_packages, "tallyhouse.streaming"):
        module = importlib.import_module(f"{package}.jobs")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. The master and other settings come from ``spark-submit`` or its defaults."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, job in all_jobs().items():
            print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")
        return
    if command is _run_job:
        _validate_settings(parser, options["job"], options["settings"])
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("tallyhouse").getOrCreate()
    command(spark, **options).show(truncate=40)


def _run_job(
    spark: SparkSession,
    job: str,
    data_dir: str,
    output_dir: str | None,
    settings: Sequence[tuple[str, Any]],
) -> DataFrame:
    job_func, kwargs = all_jobs()[job], dict(settings)
    if "output_dir" in inspect.signature(job_func).parameters:
        kwargs["output_dir"] = output_dir
    result_df = job_func(spark, data_dir, **kwargs)
    return (
        Warehouse(spark, output_dir).replace(f"results/{job}", result_df)
        if output_dir
        else result_df
    )


def _retrain(
    spark: SparkSession, data_dir: str, model_dir: str, **settings: Any
) -> DataFrame:
    scores_df = attempt_promotion(spark, data_dir, model_dir, Settings(**settings))
    return scores_df.select("candidate_auc", "promoted").limit(1)


def _validate_settings(
    parser: argparse.ArgumentParser, job: str, settings: Sequence[tuple[str, Any]]
) -> None:
    valid_params = inspect.getfullargspec(all_jobs()[job]).kwonlyargs
    for name, _ in settings:
        if name not in valid_params:
            parser.error(
                f"{job} has no parameter {name}; it takes: {', '.join(valid_params) or 'none'}"
            )


def _setting(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyhouse", description="Retail analytics on PySpark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable | None, text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=text, description=text)
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", None, "name every job and say what it does")

    run = add_command("run", _run_job, "run a job on a folder of Parquet tables")
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", dest="output_dir", help="keep the job's tables and result here"
    )
    run.add_argument(
        "--set",
        dest="settings",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, such as k=10",
    )

    csv = add_command(
        "csv", run_from_csv, "take a folder of CSV event files through to gold"
    )
    csv.add_argument("csv_dir")
    csv.add_argument("output_dir")

    stream = add_command(
        "stream", run_medallion_stream, "keep all event layers current from a folder"
    )
    stream.add_argument("source_dir")
    stream.add_argument("output_dir")
    stream.add_argument("progress_dir")
    stream.add_argument(
        "--interval", help="keep running, with a batch every '1 minute', say"
    )
    stream.add_argument(
        "--max-files", type=int, help="take at most this many files per batch"
    )
    stream.add_argument(
        "--memory-days", type=int, help="forget event ids after this many days"
    )

    scheduled = add_command(
        "scheduled", run_scheduled, "take the new raw events through all layers"
    )
    scheduled.add_argument("data_dir")
    scheduled.add_argument("output_dir")
    scheduled.add_argument(
        "--as-of", help="take the arrivals up to this UTC time, by default now"
    )
    scheduled.add_argument(
        "--version", default=JOB_VERSION, help="the version to stamp rows with"
    )

    withdraw = add_command(
        "withdraw", withdraw_files, "take delivered files out of the scheduled layers"
    )
    withdraw.add_argument("output_dir")
    withdraw.add_argument("source_files", nargs="+")

    upkeep = add_command(
        "upkeep", keep_up, "leave only current rows in the folders of a store's tables"
    )
    upkeep.add_argument("output_dir")
    upkeep.add_argument("store_name")

    retrain = add_command(
        "retrain", _retrain, "train a return model and publish it if it does better"
    )
    retrain.add_argument("data_dir")
    retrain.add_argument("model_dir")
    for field in fields(Settings):
        option = f"--{field.name.replace('_', '-')}"
        retrain.add_argument(option, type=field.type, default=field.default)

    score = add_command(
        "score", score_with_saved_model, "score new orders with a saved return model"
    )
    score.add_argument("model_dir")
    score.add_argument("data_dir")
    score.add_argument("output_dir")
    return parser
