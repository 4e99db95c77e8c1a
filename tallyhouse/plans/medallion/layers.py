"""Rules for transforming raw events into quarantine and silver rows, for batch and streaming."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import parse_cents, null_if_out_of_range
from tallyhouse.functions.times import parse_timestamp, timestamp_ntz_literal
from tallyhouse.operators.columns import with_columns_evaluated_once
from tallyhouse.operators.dedupe import deduplicate_by_key
from tallyhouse.operators.quality import first_failed_rule
from tallyhouse.operators.top import SortOrder

JOB_VERSION = "1.0.0"

SOURCE_COLUMNS = ("event_id", "user_id", "event_type", "product", "amount", "event_ts")
ARRIVAL_ORDER = ("arrived_at", "arrival_id")


@dataclass(frozen=True)
class Stamp:
    """Audit metadata shared by the layers of a run: the UTC timestamp and the job version."""

    as_of: datetime
    version: str

    @classmethod
    def of(
        cls, as_of: datetime | str | None = None, version: str = JOB_VERSION
    ) -> "Stamp":
        """Create a stamp for ``as_of`` (default: now). Naive datetimes are treated as UTC."""
        run_time = datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
        run_time = run_time or datetime.now(UTC)
        run_time_utc = run_time.astimezone(UTC) if run_time.tzinfo else run_time
        return cls(run_time_utc.replace(tzinfo=None), version)

    def on(self, df: DataFrame, time_column: str) -> DataFrame:
        """Add the audit columns: the run timestamp as ``time_column``, and ``job_version``."""
        audit_columns = {
            time_column: timestamp_ntz_literal(self.as_of),
            "job_version": F.lit(self.version),
        }
        return df.withColumns(audit_columns)


def is_purchase() -> Column:
    """Return a predicate for purchases. It is case-sensitive, so ``Purchase`` does not match."""
    return F.col("event_type") == "purchase"


def is_refund() -> Column:
    """Return a predicate for refunds. Refund amounts are positive, like purchase amounts."""
    return F.col("event_type") == "refund"


def is_valid() -> Column:
    """Return a predicate for rows that passed :func:`validate_events`."""
    return F.col("rejection_reason").isNull()


def validate_events(events: DataFrame) -> DataFrame:
    """Add ``typed_amount``, ``typed_ts`` and ``rejection_reason``, which is null for valid rows.

    Quarantine and silver both filter on ``rejection_reason``, so each row takes exactly one route.
    """
    typed_df = with_columns_evaluated_once(
        events,
        typed_amount=parse_cents(F.col("amount")),
        typed_ts=parse_timestamp(F.col("event_ts")),
    ).withColumn(
        "typed_amount", null_if_out_of_range(F.col("typed_amount"), F.col("amount"))
    )
    rules = {
        "null_amount": F.col("typed_amount").isNull(),
        "non_positive_amount": F.col("typed_amount") <= 0,
        "invalid_timestamp": F.col("typed_ts").isNull(),
    }
    return typed_df.withColumn("rejection_reason", first_failed_rule(rules))


def select_rejected_rows(validated_df: DataFrame, stamp: Stamp) -> DataFrame:
    """Return rows that failed validation, with their raw values and audit columns."""
    return stamp.on(
        validated_df.filter(~is_valid()).drop("typed_amount", "typed_ts"),
        "quarantined_at",
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return valid rows, including duplicates, with typed ``amount`` and ``event_ts``."""
    return (
        validated_df.filter(is_valid())
        .withColumns({"amount": F.col("typed_amount"), "event_ts": F.col("typed_ts")})
        .drop("typed_amount", "typed_ts", "rejection_reason")
    )


def select_valid_rows(events: DataFrame) -> DataFrame:
    """Apply :func:`validate_events` and :func:`accepted`, for callers that need only valid rows."""
    return accepted(validate_events(events))


def clean_events(events: DataFrame, order: SortOrder = ARRIVAL_ORDER) -> DataFrame:
    """Return typed silver rows, deduplicated to the first valid row per ``event_id``.

    Validation runs before deduplication so that an invalid duplicate never displaces a valid row.
    """
    return deduplicate_by_key(select_valid_rows(events), ["event_id"], order)
