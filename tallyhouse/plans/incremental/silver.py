"""Load steps that merge events into silver without rereading previously loaded raw rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import AMOUNT
from tallyhouse.functions.times import epoch_seconds
from tallyhouse.operators.dedupe import deduplicate_new_keys
from tallyhouse.operators.reuse import run_concurrently
from tallyhouse.plans.incremental.feed import month_from_load_name
from tallyhouse.plans.medallion import layers
from tallyhouse.plans.medallion.layers import Stamp
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.storage.loads import Load, Table

EVENT_COLUMNS = (*layers.SOURCE_COLUMNS, "arrival_id")
EVENT_SCHEMA = (
    f"event_id string, user_id string, event_type string, product string, amount {AMOUNT}, "
    "event_ts timestamp_ntz, arrival_id bigint"
)
ARRIVAL_SCHEMA = f"{EVENT_SCHEMA}, source_file string, arrived_at timestamp_ntz"

SILVER = Table(
    "silver",
    f"{ARRIVAL_SCHEMA}, load_name string, cleaned_at timestamp_ntz, job_version string",
    found_by=("event_id",),
    unique=True,
    large=True,
)
QUARANTINE = Table(
    "quarantine",
    f"{SCHEMAS['raw_events']}, rejection_reason string, quarantined_at timestamp_ntz, "
    "job_version string",
)
CURRENT_EVENTS = Table(
    "current_events",
    f"{EVENT_SCHEMA}, first_load string, last_load string, delivery_count bigint, "
    "first_load_no bigint, last_load_no bigint",
    keys=("event_id",),
    summed=("delivery_count",),
    kept=("first_load", "first_load_no"),
    large=True,
)


def seen_events(*columns: str) -> Table:
    """Define a narrow silver table for jobs that need only ``event_id`` and the given columns."""
    fields = [SILVER.columns[name] for name in ("event_id", *columns)]
    schema = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in fields
    )
    return Table(
        "seen_events", schema, found_by=SILVER.found_by, unique=True, large=True
    )


def get_arrival_range(rows: DataFrame) -> range:
    """Return the range of ``arrived_at`` in epoch seconds, including both endpoints."""
    bounds = (epoch_seconds(agg_fn("arrived_at")) for agg_fn in (F.min, F.max))
    first, last = rows.agg(*map(F.zeroifnull, bounds)).first()
    return range(first, last + 1)


def insert_new_events(
    load: Load,
    valid_events: DataFrame,
    table: Table = SILVER,
    stamp: Stamp | None = None,
) -> DataFrame:
    """Insert the first arrival of each event not already in ``table`` and return the inserted rows.

    ``valid_events`` must already be validated and cast to the silver column types.
    """
    read_existing = partial(
        load.store.versions,
        table,
        _get_loads_within_retention(load, valid_events, table),
    )
    existing = read_existing(near=valid_events.select("event_id"))
    new_events = deduplicate_new_keys(
        valid_events,
        existing,
        ["event_id"],
        layers.ARRIVAL_ORDER,
        source=read_existing(),
    )
    audited = (stamp or Stamp.of()).on(new_events, "cleaned_at")
    return load.append(
        table, audited.withColumn("load_name", month_from_load_name(load))
    )


def quarantine_invalid(
    load: Load, validated: DataFrame, stamp: Stamp | None = None
) -> DataFrame:
    """Append the rows that failed validation to the quarantine table and return them."""
    return load.append(
        QUARANTINE, layers.select_rejected_rows(validated, stamp or Stamp.of())
    )


def merge_events(load: Load, raw: DataFrame, stamp: Stamp | None = None) -> DataFrame:
    """Insert and return new events, quarantining invalid rows and reporting row counts."""
    validated, stamp = layers.validate_events(raw), stamp or Stamp.of()
    new_events, quarantined_count = run_concurrently(
        load.store.spark,
        lambda: insert_new_events(load, layers.accepted(validated), SILVER, stamp),
        lambda: quarantine_invalid(load, validated, stamp).count(),
    )
    # Both counts are cheap: the feed already counted the input, and written rows use file footers.
    input_count = load.figures.get("offered_rows") or raw.count()
    inserted_count = new_events.count()
    duplicate_count = input_count - quarantined_count - inserted_count
    load.report(
        quarantined_rows=quarantined_count,
        duplicate_rows=duplicate_count,
        inserted_rows=inserted_count,
    )
    return new_events


def upsert_corrections(load: Load, raw: DataFrame) -> None:
    """Upsert the latest valid delivery of each event, overwriting all of its event columns."""
    payload = F.struct(*(name for name in EVENT_COLUMNS if name != "event_id"))
    latest_payload = F.max_by(payload, F.struct(*layers.ARRIVAL_ORDER))
    latest_events = (
        layers.select_valid_rows(raw)
        .groupBy("event_id")
        .agg(latest_payload.alias("last"), F.count("*").alias("delivery_count"))
        .select("event_id", "last.*", "delivery_count")
        .withColumns(
            dict.fromkeys(["first_load", "last_load"], month_from_load_name(load))
        )
        .withColumns(
            dict.fromkeys(["first_load_no", "last_load_no"], F.lit(load.number))
        )
    )
    is_insert = F.col("first_load_no") == load.number
    counts = load.upsert(CURRENT_EVENTS, latest_events, source=raw).agg(
        F.count_if(is_insert).alias("inserted_rows"),
        F.count_if(~is_insert & (F.col("last_load_no") == load.number)).alias(
            "updated_rows"
        ),
    )
    load.report(**counts.first().asDict())


def _get_loads_within_retention(
    load: Load, arrivals: DataFrame, table: Table
) -> list[int]:
    """Return the loads that may contain events within the retention window before ``arrivals``."""
    store = load.store
    load_numbers = load.store.loads_of(table)
    if store.memory is None:
        return load_numbers
    arrival_range = get_arrival_range(arrivals)
    watermarks = {
        load_no: end
        for load_no, end in store.marks.get("arrived_by", [])
        if load_no in load_numbers
    }
    load.mark(
        arrived_by=[
            *watermarks.items(),
            (load.number, max([arrival_range[-1], *watermarks.values()])),
        ]
    )
    cutoff = arrival_range.start - store.memory.total_seconds()
    return [
        load_no for load_no in load_numbers if watermarks.get(load_no, cutoff) >= cutoff
    ]
