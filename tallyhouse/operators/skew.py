"""Data skew detection using exact counts, bounded-memory summaries or sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import overall
from tallyhouse.operators.columns import unpivot_columns
from tallyhouse.operators.joins import equi_join

# Multiple of the median row count above which a key is skewed; matches the AQE default.
SKEW_FACTOR = 5

_KEY = ["key_column", "key_value"]


def profile_skew(
    df: DataFrame, columns: Sequence[str], skew_factor: float = SKEW_FACTOR
) -> DataFrame:
    """Count rows per value of each column, with its share and ratio to the column's median count.

    The exact median stores one entry per distinct count, which is fewer than sqrt(2n) for n rows.
    """
    counts = (
        _unpivot_keys(df, columns).groupBy(*_KEY).agg(F.count("*").alias("row_count"))
    )
    column_stats = counts.groupBy("key_column").agg(
        F.sum("row_count").alias("total"), F.median("row_count").alias("median")
    )
    ratio_to_median = F.col("row_count") / F.col("median")
    return counts.join(F.broadcast(column_stats), "key_column").select(
        *_KEY,
        "row_count",
        (F.col("row_count") / F.col("total")).alias("row_share"),
        ratio_to_median.alias("ratio_to_median"),
        (ratio_to_median > skew_factor).alias("is_hot"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values of each column that occur in at least ``min_share`` of the rows.

    A frequent-items summary with ``2 / min_share`` counters per column finds candidates with no
    false negatives. A second pass counts only those candidates to remove false positives.
    """
    summaries = (
        _cast_to_string(df, columns)
        .freqItems(list(columns), min_share / 2)
        .toDF(*columns)
    )
    candidates = unpivot_columns(summaries, columns, "key_column", "values").select(
        "key_column", F.explode("values").alias("key_value")
    )
    return (
        equi_join(
            _unpivot_keys(df, columns), F.broadcast(candidates), _KEY, "left_semi"
        )
        .groupBy(*_KEY)
        .agg(F.count("*").alias("row_count"))
        .withColumn("total_rows", overall(df, F.count("*")))
        .filter(F.col("row_count") / F.col("total_rows") >= min_share)
    )


def estimate_key_distribution(
    df: DataFrame, key: str, fraction: float, seed: int
) -> DataFrame:
    """Estimate each key's row count and share from a uniform random sample."""
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    sample = df.select(key).sample(fraction=float(fraction), seed=seed)
    counts = sample.groupBy(key).agg(F.count("*").alias("sample_rows"))
    return counts.withColumns(
        {
            "estimated_rows": F.round(F.col("sample_rows") / fraction).cast("bigint"),
            "estimated_share": F.col("sample_rows")
            / overall(counts, F.sum("sample_rows")),
        }
    )


def _cast_to_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*(F.col(column).cast("string") for column in columns))


def _unpivot_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivot_columns(_cast_to_string(df, columns), columns, *_KEY)
