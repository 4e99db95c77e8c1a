"""Entry points for the CSV files whose lines are archived in ``event_lines``.

For files that are already in a directory, use :mod:`tallyhouse.plans.csv_feed.flow` directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.columns import cast_money_to_double
from tallyhouse.plans.csv_feed import flow, records
from tallyhouse.plans.medallion.layers import SOURCE_COLUMNS
from tallyhouse.sources.line_files import LINE_END, write_line_files
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.warehouse import Warehouse


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing, extra and reordered columns in incoming files before they are loaded."""
    return records.detect_header_drift(read_table(spark, data_dir, "event_lines"))


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest event files with a fixed schema and return both valid records and rejected lines."""
    warehouse = Warehouse(spark, output_dir)
    store = flow.ingest(warehouse, _restore_files(warehouse, data_dir), LINE_END)
    status = F.lit("ok").alias("status")
    valid_records = store.read(flow.BRONZE).select(
        "source_file", status, *SOURCE_COLUMNS
    )
    return valid_records.unionByName(
        store.read(flow.REJECTED_LINES), allowMissingColumns=True
    )


def medallion_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process event files through bronze, quarantine, silver and the quality gate into gold."""
    warehouse = Warehouse(spark, output_dir)
    csv_dir = _restore_files(warehouse, data_dir)
    products = flow.run_from_csv(
        spark, csv_dir, warehouse.root, line_separator=LINE_END
    )
    return cast_money_to_double(products)


def _restore_files(warehouse: Warehouse, data_dir: str) -> str:
    lines = read_table(warehouse.spark, data_dir, "event_lines")
    return write_line_files(warehouse, "csv_files", lines)
