from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F

from tallyhouse.llm.ordering import (
    RANGE,
    compute_range_bounds,
    hash_sample,
    with_offset,
)
from tallyhouse.llm.rows import nest_row, unnest_row
from tests.llm.corpus import table


def test_ranges_are_balanced_ordered_and_independent_of_partitioning(spark):
    df = spark.range(5000).select((F.col("id") * F.col("id")).alias("key"))
    assigned_dfs = [
        compute_range_bounds(df.repartition(n), ["key"], 10).assign(df) for n in (1, 7)
    ]
    first, second = (
        [row[RANGE] for row in sorted(assigned_df.collect())]
        for assigned_df in assigned_dfs
    )
    assert first == second == sorted(first)
    assert len(Counter(first)) == 10 and max(Counter(first).values()) < 800


def test_range_count_grows_to_respect_max_weight(spark):
    ranges = compute_range_bounds(
        spark.range(2000), ["id"], 2, F.lit(10), max_weight=1000
    )
    assert ranges.count == 20


def test_offsets_equal_cumulative_weight_of_preceding_rows(spark):
    rows = [(None, 0, 5), *((0 if n < 200 else n, n, n % 7) for n in range(1, 600))]
    df = table(spark, rows, "key int, n int, weight int")
    actual = (
        with_offset(df, ["key", "n"], "before", F.col("weight")).orderBy("n").collect()
    )
    assert [row.before for row in actual] == [
        *accumulate((w for *_, w in rows), initial=0)
    ][:-1]


def test_hash_sample_has_exact_size_and_is_prefix_of_larger_samples(spark):
    small, large, full = (
        hash_sample(spark.range(5000), "id", n).collect() for n in (1, 99, 9000)
    )
    assert (len(full), large, small) == (5000, full[:99], full[:1])


def test_nest_and_unnest_preserve_special_names_and_replace_colliding_columns(spark):
    df = table(spark, [(1, 2, 3)], "row int, `a.b` int, Shard int")
    result = unnest_row(
        nest_row(df, shard=F.col("row") + 8), shard=F.col("shard"), new=F.lit(0)
    )
    assert result.first().asDict() == {"row": 1, "a.b": 2, "shard": 9, "new": 0}
