"""Replay a stored table through a streaming job, for backfills or to test restart recovery."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.hashing import file_row_index
from tallyhouse.functions.times import epoch_seconds
from tallyhouse.operators.quality import compute_table_fingerprint
from tallyhouse.operators.reuse import run_concurrently
from tallyhouse.storage import files
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runtime import StreamConfig, await_termination

StreamJob = Callable[[StreamConfig], StreamingQuery]

DELIVERIES = 3

# Small row groups let all cores read a delivery in parallel, even if few tasks wrote it.
_SPLITTABLE_WRITE_OPTIONS = {"parquet.block.size": 4 * 2**20}
# Up to this many deliveries, scan once per delivery instead of sorting all rows by delivery.
_MAX_SCANS = 4


def by_arrival_month() -> Column:
    """Assign rows to one delivery per calendar month of ``arrived_at``."""
    return F.year("arrived_at") * 100 + F.month("arrived_at")


def by_arrival_period(arrival_range: range, num_deliveries: int = DELIVERIES) -> Column:
    """Bucket rows into equal-length arrival time intervals, one per delivery."""
    elapsed_seconds = epoch_seconds(F.col("arrived_at")) - arrival_range.start
    return F.floor(elapsed_seconds * num_deliveries / len(arrival_range))


def by_round_robin(num_deliveries: int = DELIVERIES) -> Column:
    """Assign Parquet rows to deliveries round-robin, for jobs where order doesn't matter."""
    return file_row_index() % num_deliveries


def replay(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    delivery_col: Column,
    job: StreamJob,
    memory_days: int | None = None,
) -> StreamConfig:
    """Deliver ``df`` as files in ``delivery_col`` order, restarting the job after each delivery.

    The source and checkpoint directories are under ``replays/<name>`` in the warehouse. An
    interrupted replay of the same data resumes from there; different data needs a new warehouse.
    """
    spark = warehouse.spark
    replay_warehouse = Warehouse(warehouse.spark, warehouse.path(f"replays/{name}"))
    staging_dir = replay_warehouse.path("undelivered")
    landing_dir = replay_warehouse.path("landing")
    setup = StreamConfig(
        warehouse,
        landing_dir,
        replay_warehouse.path("progress"),
        memory_days=memory_days,
    )
    if not replay_warehouse.exists("landing"):
        _write_deliveries(
            replay_warehouse, "undelivered", df.withColumn("delivery", delivery_col)
        )
    else:
        _require_same_rows(df, staging_dir, landing_dir)
        await_termination(job(setup))
    for partition in sorted(
        files.list_names(spark, staging_dir), key=_parse_delivery_number
    ):
        files.move(spark, f"{staging_dir}/{partition}", f"{landing_dir}/{partition}")
        await_termination(job(setup))
    return setup


def _write_deliveries(warehouse: Warehouse, name: str, df: DataFrame) -> None:
    """Write one directory per delivery.

    If there are few deliveries, each is written separately, because a partitioned write sorts each
    task's rows and large tasks spill to disk.
    """

    def write_delivery(number: int) -> None:
        delivery_df = df.filter(F.col("delivery") == number).drop("delivery")
        warehouse.replace(
            f"{name}/delivery={number}", delivery_df, **_SPLITTABLE_WRITE_OPTIONS
        )

    delivery_numbers = [
        number for (number,) in df.select("delivery").distinct().collect()
    ]
    if 0 < len(delivery_numbers) <= _MAX_SCANS:
        # Overwrite with an empty table to clear partial output from an interrupted attempt.
        warehouse.replace(name, df.limit(0), ["delivery"])
        run_concurrently(
            warehouse.spark,
            *(partial(write_delivery, number) for number in delivery_numbers),
        )
    else:
        warehouse.replace(name, df, ["delivery"], **_SPLITTABLE_WRITE_OPTIONS)


def _parse_delivery_number(folder_name: str) -> int:
    return int(folder_name.removeprefix("delivery="))


def _require_same_rows(df: DataFrame, *paths: str) -> None:
    reader = df.sparkSession.read.schema(df.schema)
    original_fingerprint = compute_table_fingerprint(
        reader.parquet(*paths, recursiveFileLookup=True)
    )
    current_fingerprint = compute_table_fingerprint(df)
    if original_fingerprint != current_fingerprint:
        raise ValueError(
            f"this replay began with {original_fingerprint}, and the table now has {current_fingerprint}"
        )
