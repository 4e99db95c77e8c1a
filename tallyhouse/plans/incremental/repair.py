"""Reprocess quarantined events after fixing known formatting errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import AMOUNT
from tallyhouse.plans.incremental.silver import QUARANTINE, insert_new_events
from tallyhouse.plans.medallion.layers import accepted, is_valid, validate_events
from tallyhouse.storage.loads import Load, Table

OUTCOMES = Table(
    "replay_outcomes",
    f"arrival_id bigint, event_id string, outcome string, amount {AMOUNT}, event_ts timestamp_ntz",
)

_ISO_UTC = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})Z\z"


def repair_events(events: DataFrame) -> DataFrame:
    """Strip a leading ``$`` from amounts and normalize timestamps like ``2025-01-31T08:30:00Z``."""
    return events.withColumns(
        {
            "amount": F.regexp_replace("amount", r"\A\$", ""),
            "event_ts": F.regexp_replace("event_ts", _ISO_UTC, "$1 $2"),
        }
    )


def replay_quarantine(load: Load) -> None:
    """Repair the quarantined rows not yet replayed and merge the valid ones into silver.

    Each row is marked ``recovered``, ``duplicate`` or ``still_bad``. Existing silver rows are
    never updated.
    """
    replayed_ids = load.store.read(OUTCOMES).select("arrival_id")
    pending = load.store.read(QUARANTINE).join(replayed_ids, "arrival_id", "left_anti")
    candidates = validate_events(repair_events(pending))
    inserted = insert_new_events(load, accepted(candidates))
    recovered = inserted.select("arrival_id", F.lit(True).alias("inserted"))
    outcome = (
        F.when(~is_valid(), "still_bad")
        .when(F.col("inserted"), "recovered")
        .otherwise("duplicate")
    )
    outcome_cols = {
        "outcome": outcome,
        "amount": F.when(is_valid(), F.col("typed_amount")),
        "event_ts": F.when(is_valid(), F.col("typed_ts")),
    }
    outcomes = candidates.join(recovered, "arrival_id", "left").withColumns(
        outcome_cols
    )
    load.report(
        **dict(load.append(OUTCOMES, outcomes).groupBy("outcome").count().collect())
    )
