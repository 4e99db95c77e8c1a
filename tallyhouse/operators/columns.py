"""Column projections shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tallyhouse.functions.wide_money import WIDE_FIELDS, as_double


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns used by downstream filters, evaluating each once per row.

    With ``withColumn``, Catalyst would inline the expression into every filter that references it.
    A generator prevents that, while other filters and column pruning still push down to the scan.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def cast_money_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal and wide money columns to double for output. Call after all arithmetic."""
    casts = {}
    for field in df.schema:
        if isinstance(field.dataType, DecimalType):
            casts[field.name] = F.col(field.name).cast("double")
        elif (
            isinstance(field.dataType, StructType)
            and field.dataType.names == WIDE_FIELDS
        ):
            casts[field.name] = as_double(field.name)
    return df.withColumns(casts)


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    variable_col: str,
    value_col: str,
    *id_cols: str
) -> DataFrame:
    """Unpivot to one row per input row and listed column, to profile them all in one pass."""
    return df.unpivot(list(id_cols), list(columns), variable_col, value_col)
