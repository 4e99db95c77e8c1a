"""``python -m tallyhouse.llm JOB DATA_DIR OUTPUT_DIR``: run a corpus job and store its result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import jobs
from tallyhouse.storage.warehouse import Warehouse

JOBS = (
    jobs.grade_documents,
    jobs.classify_near_duplicates,
    jobs.remove_repeated_passages,
    jobs.fingerprint_documents,
    jobs.nearest_embeddings,
    jobs.encode_and_decode,
    jobs.pack_documents,
    jobs.store_tokens,
    jobs.shard_documents,
    jobs.archive_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. The master and other settings come from ``spark-submit`` or its defaults."""
    parser = argparse.ArgumentParser(
        "tallyhouse.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir")
        subparser.add_argument("output_dir")
        for name, default in _get_job_options(job).items():
            option = f"--{name.replace('_', '-')}"
            arg_type = str if default is None else type(default)
            subparser.add_argument(
                option, type=arg_type, default=default, help="by default %(default)s"
            )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("tallyhouse").getOrCreate()
    writes_files = "output_dir" in inspect.signature(args.job).parameters
    options = {name: getattr(args, name) for name in _get_job_options(args.job)}
    result_df = args.job(
        spark, args.data_dir, *[args.output_dir] * writes_files, **options
    )
    Warehouse(spark, args.output_dir).replace(
        f"results/{args.job.__name__}", result_df
    ).show()


def _get_job_options(job: Callable) -> dict[str, object]:
    """Return a job's keyword-only parameters and their defaults."""
    return inspect.getfullargspec(job).kwonlydefaults or {}


if __name__ == "__main__":
    main()
