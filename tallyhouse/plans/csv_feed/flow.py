"""Incremental pipeline from a CSV directory to the medallion layers. Reruns ingest only new files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.reuse import cached, run_concurrently
from tallyhouse.plans.csv_feed.records import (
    HEADER,
    RECORD_SCHEMA,
    is_valid_record,
    parse_lines,
)
from tallyhouse.plans.medallion import flow as medallion
from tallyhouse.plans.medallion.layers import Stamp
from tallyhouse.session import default_settings, parallelism
from tallyhouse.sources.line_files import (
    build_file_manifest,
    select_lines_with_location,
    number_lines,
)
from tallyhouse.storage.loads import Load, LoadStore, Table
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runtime import StreamConfig, await_termination

BRONZE = Table(
    "bronze",
    f"source_file string, {RECORD_SCHEMA}, ingested_at timestamp_ntz, job_version string",
)
REJECTED_LINES = Table(
    "rejected_lines", "source_file string, status string, raw_line string"
)
FILES = Table(
    "files", "path string, source_file string, has_header boolean, marked_row bigint"
)

# Files have no arrival timestamp, so deduplication orders an event's duplicates by their content.
CONTENT_ORDER = ("event_ts", "amount", "event_type", "product", "user_id")

_STORE_NAME = "csv_intake"
# By default, Spark lists files with one task per subdirectory.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def ingest(
    warehouse: Warehouse,
    csv_dir: str,
    line_separator: str | None = None,
    stamp: Stamp | None = None,
) -> LoadStore:
    """Append records from new files to bronze, quarantining malformed lines and rejected files.

    Unless a ``line_separator`` is given, lines may end with LF, CR or CRLF.
    """
    config = StreamConfig(warehouse, csv_dir, warehouse.path("progress"))
    process_batch = partial(_ingest_batch, csv_dir, stamp or Stamp.of())
    with default_settings(
        warehouse.spark, {_LISTING_PARALLELISM_KEY: str(parallelism(warehouse.spark))}
    ):
        lines = select_lines_with_location(config.read_text(line_separator))
        await_termination(config.start_loading(_STORE_NAME, lines, process_batch))
    return config.store(_STORE_NAME)


def run_from_csv(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    *,
    min_rows: int = medallion.MIN_SILVER_ROWS,
    line_separator: str | None = None,
) -> DataFrame:
    """Run the medallion pipeline on a directory of CSV files and return the gold product table."""
    warehouse = Warehouse(spark, output_dir)
    stamp = Stamp.of()
    bronze = ingest(warehouse, csv_dir, line_separator, stamp).read(BRONZE)
    silver, _ = medallion.refine_bronze_to_silver(
        warehouse, bronze, stamp, order=CONTENT_ORDER, min_rows=min_rows
    )
    _, products = run_concurrently(
        spark,
        lambda: medallion.write_gold_users(warehouse, silver),
        lambda: medallion.write_gold_products(warehouse, silver),
    )
    return products


def _ingest_batch(csv_dir: str, stamp: Stamp, load: Load, batch: DataFrame) -> None:
    lines = number_lines(batch)
    manifest = load.append(FILES, build_file_manifest(lines, HEADER, csv_dir))
    with cached(parse_lines(lines, manifest)) as parsed:
        load.report(lines=dict(parsed.groupBy("status").count().collect()))
        run_concurrently(
            load.store.spark,
            lambda: load.append(
                BRONZE, stamp.on(parsed.filter(is_valid_record()), "ingested_at")
            ),
            lambda: load.append(REJECTED_LINES, parsed.filter(~is_valid_record())),
        )
