"""Range-partitioned windows must match native Spark windows for any partition boundaries."""

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import hot_keys
from tallyhouse.operators.windows import (
    GroupSum,
    Lag,
    RunningSum,
    with_rank,
    with_window_measures,
)
from tallyhouse.sources.literals import create_small_df
from tests.compare import assert_same_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "key string, step int, value bigint"
SMALL_INTEGERS = st.sampled_from([None, -1, 0, 5])
ROWS = st.lists(
    st.tuples(
        st.sampled_from([None, "a", "a", "a", "b"]), SMALL_INTEGERS, SMALL_INTEGERS
    ),
    min_size=20,
    max_size=60,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


@HYPOTHESIS_SETTINGS
@given(rows=ROWS)
@example(rows=[])
@example(rows=[("a", 1, 1)] * 40)
def test_measures_match_native_windows(spark, rows):
    df = create_small_df(spark, rows, SCHEMA)
    measures = {
        "so_far": RunningSum("value"),
        "all": GroupSum("value"),
        "last": Lag("value"),
    }
    ordered_window = Window.partitionBy("key").orderBy("step", "value")
    expected_df = df.select(
        "*",
        F.sum("value").over(ordered_window.rowsBetween(Window.unboundedPreceding, 0)),
        F.sum("value").over(Window.partitionBy("key")),
        F.lag("value").over(ordered_window),
    )
    actual_df = with_window_measures(df, ["key"], ["step", "value"], measures)
    assert_same_rows(actual_df.collect(), expected_df.collect())


@HYPOTHESIS_SETTINGS
@given(rows=ROWS, keys=st.sampled_from([["key"], ["key", "step"]]))
@example(rows=[("a", n, n // 15) for n in range(40)], keys=[])
def test_rank_matches_native_rank(spark, rows, keys):
    df = create_small_df(spark, rows, SCHEMA)
    native_rank = F.rank().over(
        Window.partitionBy(*keys).orderBy(F.desc_nulls_last("value"))
    )
    actual_df = with_rank(df, keys, "value", "rank")
    assert_same_rows(actual_df.collect(), df.select("*", native_rank).collect())


def test_rank_treats_weights_as_row_counts(spark):
    rows = [("a", 9, 3), ("b", 5, 2), ("c", 5, 4), ("d", None, 1)]
    df = create_small_df(spark, rows, "name string, score int, weight int")
    ranked_df = with_rank(df, [], "score", "rank", weight="weight").select(
        "name", "rank"
    )
    assert dict(ranked_df.collect()) == {"a": 1, "b": 4, "c": 4, "d": 10}


def test_identical_rows_do_not_skew_partitions(spark):
    df = spark.range(0, 16_000, numPartitions=16).select(
        F.lit("hot").alias("key"), F.lit(1).alias("value")
    )
    actual_df = with_window_measures(
        df, ["key"], ["value"], {"so_far": RunningSum("value")}
    )
    partitions = (
        actual_df.groupBy(F.spark_partition_id())
        .agg(F.collect_list("so_far"))
        .collect()
    )
    assert sorted(total for _, totals in partitions for total in totals) == list(
        range(1, 16_001)
    )
    assert max(len(totals) for _, totals in partitions) <= 8_000


def test_large_rank_tie_does_not_skew_partitions(spark):
    id_col = F.col("id")
    scores_df = spark.range(16_000).withColumn(
        "score", F.when(id_col < 100, id_col).otherwise(50)
    )
    ranked_df = with_rank(scores_df, [], "score", "rank").withColumn(
        "task", F.spark_partition_id()
    )
    partitions = (
        ranked_df.filter("score = 50").groupBy("task", "rank").count().collect()
    )
    assert {partition.rank for partition in partitions} == {50}
    assert max(partition["count"] for partition in partitions) <= 8_000


def test_sorted_output_shuffles_rows_once(spark):
    id_col = F.col("id")
    df = spark.range(2000).select(
        F.greatest(id_col % 9, F.lit(4)).alias("key"), -id_col
    )
    df = df.toDF("key", "step")
    actual_df = with_window_measures(
        df, ["key"], ["step"], {"last": Lag("step")}, sort=True
    )
    plan = get_physical_plan(actual_df)
    assert plan.count("rangepartitioning") == 1
    assert (
        plan.count("hashpartitioning") == 2
    ), "only the totals per slice are shuffled besides"
    assert [row[:2] for row in actual_df.collect()] == sorted(df.collect())


def test_aqe_does_not_coalesce_sorted_partitions_of_identical_rows(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    df = spark.range(0, 16_000, numPartitions=1).selectExpr(
        "'hot' AS key", "1 AS value"
    )
    actual_df = with_window_measures(
        df, ["key"], ["value"], {"last": Lag("value")}, sort=True
    )
    partitions = (
        actual_df.groupBy(F.spark_partition_id()).agg(F.count("last")).collect()
    )
    assert sum(row_count for _, row_count in partitions) == 15_999
    assert max(row_count for _, row_count in partitions) <= 4_000


def test_measures_are_correct_at_high_parallelism(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "parallelism", lambda _: 4000)
    df = spark.range(50_000).withColumns({"key": F.lit("hot"), "one": F.lit(1)})
    measures = {"place": RunningSum("one"), "last": Lag("id")}
    actual_df = with_window_measures(df, ["key"], ["id"], measures)
    assert (
        actual_df.filter("place = id + 1 AND last <=> nullif(id - 1, -1)").count()
        == 50_000
    )
