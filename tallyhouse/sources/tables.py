"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_ORDERS = (
    "order_id string, category string, customer_tier string, order_amount double, "
    "prior_returns bigint, returned bigint, product string"
)

SCHEMAS = {
    "raw_events": (
        "arrival_id bigint, event_id string, user_id string, event_type string, product string, "
        "amount string, event_ts string, source_file string, arrived_at timestamp_ntz"
    ),
    "event_lines": "line_id bigint, source_file string, line_text string",
    "product_catalogue": "product string, category string, brand string",
    "server_logs": "server string, log_level string, log_ts string, response_time_ms bigint",
    "region_txns": "txn_id bigint, customer_id string, region_code bigint, amount double",
    "employee_sales": "employee_id string, region string, sales_month string, sales_amount double",
    "regional_managers": "region string, regional_manager string",
    "packed_txns": "txn_id string, customer_id string, raw_description string",
    "txn_codes": "code string, value_kind string, direction int",
    "region_revenue": "region string, product_id string, revenue double",
    "return_orders": _ORDERS,
    "new_orders": _ORDERS,
}


class SchemaMismatch(ValueError):
    """Raised when a table does not match its declared schema."""


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, allow_extra: bool = True
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or folder) and validate its schema.

    Missing columns and type mismatches raise :class:`SchemaMismatch` before processing starts;
    the Parquet reader would otherwise fill a missing column with nulls. Extra columns are dropped
    if ``allow_extra`` is true and rejected otherwise.
    """
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    actual_types = dict(df.dtypes)
    errors = []
    for field in expected_schema:
        expected = field.dataType.simpleString()
        actual = actual_types.pop(field.name, None)
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif actual != expected:
            errors.append(f"{field.name} is {actual}, not {expected}")
    if not allow_extra:
        errors += [f"{extra_column} is not declared" for extra_column in actual_types]
    if errors:
        raise SchemaMismatch(f"{name}: {'; '.join(errors)}")
    return df.select(*expected_schema.names)
