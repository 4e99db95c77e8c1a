"""Order validation, train/test splitting and feature value profiling for the return model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import hash_fraction
from tallyhouse.functions.money import is_finite, safe_divide
from tallyhouse.operators.columns import unpivot_columns
from tallyhouse.operators.windows import GroupSum, RunningSum, with_window_measures

LABEL = "returned"
WEIGHT = "order_count"
CATEGORICALS = ("category", "customer_tier")
NUMERICS = ("order_amount", "prior_returns")

SEED = 42
TEST_SHARE = 0.2


def is_scorable() -> Column:
    """Check that both numeric features are non-null and finite. Category and tier are ignored."""
    has_numerics = (
        F.col("order_amount").isNotNull() & F.col("prior_returns").isNotNull()
    )
    return has_numerics & is_finite(F.col("order_amount"))


def is_usable() -> Column:
    """Check that an order has a valid label and all four features."""
    has_categoricals = (
        F.col("category").isNotNull() & F.col("customer_tier").isNotNull()
    )
    return F.col(LABEL).isin(0, 1) & is_scorable() & has_categoricals


def filter_usable(orders_df: DataFrame) -> DataFrame:
    """Return the orders that are valid for training."""
    return orders_df.filter(is_usable())


def with_split(
    orders_df: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE
) -> DataFrame:
    """Add ``data_split`` from a hash of the order ID, so assignments are stable across runs."""
    is_test = hash_fraction("order_id", seed) < test_share
    return orders_df.withColumn(
        "data_split", F.when(is_test, "test").otherwise("train")
    )


def side(orders_df: DataFrame, split_name: str) -> DataFrame:
    """Return the orders in the ``train`` or ``test`` split."""
    return orders_df.filter(F.col("data_split") == split_name)


def with_fold(orders_df: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add ``fold_no`` from a hash of the order ID, independently of :func:`with_split`."""
    fold = hash_fraction("order_id", f"fold {seed}") * num_folds
    return orders_df.withColumn("fold_no", fold.cast("int"))


def build_weighted_examples(
    orders_df: DataFrame, columns: Sequence[str] = CATEGORICALS
) -> DataFrame:
    """Aggregate orders with the same ``columns``, numeric features and label into a weighted row.

    Training on these rows is equivalent to training on the original orders. Because prices repeat,
    the row count, and so the cost per iteration, plateaus as the number of orders grows.
    """
    return orders_df.groupBy(*columns, *NUMERICS, LABEL).agg(F.count("*").alias(WEIGHT))


def count_feature_values(
    orders_df: DataFrame, features: Sequence[str] = CATEGORICALS
) -> DataFrame:
    """Compute ``order_count`` per ``feature`` and ``feature_value``."""
    unpivoted_df = unpivot_columns(orders_df, features, "feature", "feature_value")
    return unpivoted_df.groupBy("feature", "feature_value").agg(
        F.count("*").alias("order_count")
    )


def value_index(
    orders_df: DataFrame, features: Sequence[str] = CATEGORICALS
) -> DataFrame:
    """Index each feature's values from 0 by descending frequency.

    Ties are broken by code point. The last value is the reference level and has no indicator.
    """
    counts_df = count_feature_values(orders_df, features)
    window_input_df = counts_df.withColumns(
        {"rarity": -F.col("order_count"), "one": F.lit(1)}
    )
    measures = {"place": RunningSum("one"), "values": GroupSum("one")}
    return with_window_measures(
        window_input_df, ["feature"], ["rarity", "feature_value"], measures
    ).select(
        *counts_df.columns,
        (F.col("place") - 1).cast("int").alias("value_index"),
        (F.col("place") < F.col("values")).alias("has_indicator"),
    )


def compute_input_drift(train_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare category and tier frequencies between training orders and deduplicated new orders."""
    baseline_df = train_df.select(*CATEGORICALS, F.lit(False).alias("is_new"))
    deduplicated_df = new_df.select("order_id", *CATEGORICALS).distinct()
    combined_df = baseline_df.unionByName(
        deduplicated_df.select(*CATEGORICALS, F.lit(True).alias("is_new"))
    )
    counts_df = (
        unpivot_columns(combined_df, CATEGORICALS, "feature", "feature_value", "is_new")
        .groupBy("feature", "feature_value")
        .agg(
            F.count_if(~F.col("is_new")).alias("train_count"),
            F.count_if("is_new").alias("new_count"),
        )
    )
    feature_totals_df = counts_df.groupBy("feature").agg(
        F.sum("train_count").alias("train_total"), F.sum("new_count").alias("new_total")
    )
    return counts_df.join(F.broadcast(feature_totals_df), "feature").select(
        *counts_df.columns,
        safe_divide("train_count", "train_total").alias("train_share"),
        safe_divide("new_count", "new_total").alias("new_share"),
        (F.col("train_count") == 0).alias("unseen"),
    )
