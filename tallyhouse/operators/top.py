"""Top-k selection over a whole table or per group.

Spark applies a filter like ``rank <= k`` within every task before the shuffle (``WindowGroupLimit``
in the plan), so a group's reducer receives k rows per task regardless of the group's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame, order_by: SortOrder, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows of a table, ranked from 1."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "place",
    *,
    with_ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1. If ``with_ties``, ties share a rank."""
    rank = F.rank() if with_ties else F.row_number()
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, rank.over(window)).filter(F.col(rank_col) <= k)
