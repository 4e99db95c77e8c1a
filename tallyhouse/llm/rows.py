"""Helpers for passing input columns through an operator and materializing intermediate results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import default_settings
from tallyhouse.storage.warehouse import materialize

ROW = "row"

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def nest_row(rows: DataFrame, /, **temp_cols: Column) -> DataFrame:
    """Nest each row in the ``ROW`` struct and add temporary columns, avoiding name collisions."""
    return rows.select(
        F.struct("*").alias(ROW),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unnest_row(rows: DataFrame, /, **output_cols: Column) -> DataFrame:
    """Flatten ``ROW`` and append the output columns, replacing any of the same name in place."""
    columns = {
        name.lower(): F.col(ROW)[name].alias(name)
        for name in rows.schema[ROW].dataType.names
    }
    columns |= {name: column.alias(name) for name, column in output_cols.items()}
    return rows.select(*columns.values())


def text_or_empty(text: Column | str) -> Column:
    """Make text safe for Python UDFs: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def stored(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate result in shared scratch storage, so it survives executor loss.

    Skewed joins are split, and shuffle files are cleaned up afterwards, so an operator only needs
    disk space for its largest step rather than for all steps combined.
    """
    with default_settings(rows.sparkSession, _STEP_SETTINGS):
        return materialize(rows)
