import math
import threading

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from tallyhouse.operators import dedupe, hot_keys, joins, quality, skew, top
from tallyhouse.operators.aggregates import sum_by_group, salted_aggregate
from tallyhouse.operators.columns import with_columns_evaluated_once
from tallyhouse.operators.external import map_text, parse_text
from tallyhouse.operators.layout import keyed_partition_audit, partition_audit
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.reuse import cached, run_concurrently
from tallyhouse.sources.literals import create_small_df
from tests.compare import assert_same_rows, get_physical_plan


@pytest.fixture
def facts(spark):
    """Return 6,000 skewed rows: 50% with key 0, 10% with a null key and 40% with unique keys."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 10 != 1, row_id)
    return spark.range(0, 6000, numPartitions=6).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    rows = [(0, "hot"), (0, "hot again"), (3, "cold"), (None, "null"), (-1, "unused")]
    return create_small_df(spark, rows, "key bigint, label string")


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, as_if_large, how, null_safe):
    join_condition = (
        facts.key.eqNullSafe(lookup.key) if null_safe else facts.key == lookup.key
    )
    expected_df = facts.join(lookup, join_condition, how).drop(lookup.key)
    salted_df = joins.salted_join(facts, lookup, ["key"], how, null_safe=null_safe)
    assert_same_rows(salted_df.collect(), expected_df.collect())


def test_salted_join_distributes_hot_and_null_keys(facts, lookup, as_if_large):
    joined_df = joins.salted_join(
        facts, lookup.filter("label <> 'hot again'"), ["key"], "left"
    )
    audit_df = partition_audit(joined_df, "key").filter("key = 0 OR key IS NULL")
    max_partition_rows = dict(audit_df.groupBy("key").max("row_count").collect())
    assert max_partition_rows[0] < 3000 / 2
    assert max_partition_rows[None] < 600


def test_join_without_hot_keys_is_not_salted(facts, as_if_large):
    joined_df = joins.salted_join(facts, facts.select("id"), ["id"])
    assert "_salt" not in get_physical_plan(joined_df)
    assert joined_df.count() == 6000


@pytest.mark.parametrize("join", [joins.salted_join, joins.lookup_join])
def test_full_outer_join_is_rejected(facts, lookup, join):
    with pytest.raises(ValueError, match="full join"):
        join(facts, lookup, ["key"], "full")


def test_only_hot_keys_are_split_and_slices_are_balanced(spark, facts, as_if_large):
    splits = hot_keys.find_split_points(facts, ["key"], ["id"])
    slice_count = hot_keys.get_slice_count(spark)
    assert {point.key for point in splits.points.collect()} == {0, None}
    assert splits.count <= slice_count
    sliced_df = splits.with_slice(facts)
    slice_ids = [
        row[hot_keys.SLICE] for row in sliced_df.orderBy("key", "id").collect()
    ]
    assert slice_ids == sorted(slice_ids)
    slice_sizes_df = sliced_df.groupBy("key", hot_keys.SLICE).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2 * 6000 / slice_count


def test_table_that_fits_one_task_is_not_split(facts):
    assert hot_keys.find_split_points(facts, ["key"], ["id"]) is None


def test_lookup_is_broadcast_only_when_small(facts, lookup, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    broadcast_df = joins.lookup_join(facts, lookup, ["key"])
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    sort_merge_df = joins.lookup_join(facts, lookup, ["key"])
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
    assert "SortMergeJoin" not in get_physical_plan(broadcast_df)
    assert "SortMergeJoin" in get_physical_plan(sort_merge_df)
    assert_same_rows(sort_merge_df.collect(), broadcast_df.collect())


def test_broadcast_check_uses_actual_data_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    for text, should_fit in (("short", True), ("long" * 100, False)):
        for column in (F.lit(text), F.array(F.lit(text))):
            assert (
                joins.fits_broadcast(spark.range(3).withColumn("value", column))
                == should_fit
            )


@pytest.mark.parametrize("buckets", [1, 2, 15, 64])
def test_salted_aggregate_matches_unsalted_aggregate(spark, buckets):
    keys = ["US", "US_WEST", "US_1", "", None]
    df = create_small_df(
        spark, [(keys[n % 5], n) for n in range(200)], "key string, n bigint"
    )
    measures = {"total": F.sum("n"), "rows": F.count("*"), "largest": F.max("n")}
    salted_df = salted_aggregate(
        df, ["key"], measures, merge={"largest": F.max}, buckets=buckets
    )
    assert_same_rows(
        salted_df.collect(), df.groupBy("key").agg(*measures.values()).collect()
    )


def test_sum_by_group_sorts_null_totals_last(spark):
    df = create_small_df(
        spark, [("a", None), ("b", -1), (None, 2), (None, 3)], "key string, n int"
    )
    totals_df = sum_by_group(df, ["key"], "n", "total")
    assert totals_df.collect() == [(None, 5), ("b", -1), ("a", None)]


def test_deduplicate_by_key_applies_partial_limit_before_shuffle(facts):
    deduped_df = dedupe.deduplicate_by_key(facts, ["key"], [F.desc("id")])
    assert "Partial" in get_physical_plan(deduped_df).split("WindowGroupLimit\n")[1]
    assert_same_rows(
        deduped_df.filter("key = 0 OR key IS NULL").collect(), [(5998, 0), (5991, None)]
    )


def test_existing_keys_are_excluded_without_extra_shuffle(facts, lookup, as_if_large):
    new_df = dedupe.deduplicate_new_keys(facts, lookup, ["key"], ["id"])
    assert get_physical_plan(new_df).count(") Exchange") == 2
    assert_same_rows(new_df.collect(), facts.filter("key NOT IN (0, 3)").collect())


def test_null_key_is_new_when_absent_from_existing_keys(facts, lookup):
    new_df = dedupe.deduplicate_new_keys(facts, lookup.dropna(), ["key"], ["id"])
    assert new_df.filter("key IS NULL").collect() == [(1, None)]


def test_null_filter_on_existing_keys_is_pushed_down(spark, warehouse):
    keys = [("x", "y"), ("x", None), (None, "y"), (None, None), ("", "")]
    existing_df = warehouse.replace(
        "known", create_small_df(spark, keys[:3], "a string, b string")
    )
    duplicates = [(*key, number) for key in keys for number in (2, 1)]
    df = create_small_df(spark, duplicates, "a string, b string, number int")
    new_df = dedupe.deduplicate_new_keys(df, existing_df, ["a", "b"], ["number"])
    assert set(new_df.collect()) == {(None, None, 1), ("", "", 1)}
    assert "PushedFilters: [Or(IsNull(a),IsNull(b))]" in get_physical_plan(new_df)
    assert "Broadcast" not in get_physical_plan(new_df)


def test_top_k_avoids_global_sort(facts):
    top_df = top.top_k(facts, [F.desc("key")], 2)
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)
    assert top_df.select("place", "key").collect() == [(1, 5999), (2, 5997)]


def test_exact_quantiles_use_nearest_rank(spark, as_if_large):
    groups = {"one": [4], "ties": [1] * 90 + [2] * 9 + [3], None: list(range(-50, 157))}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p99": 99, "p100": 100}
    result_df = exact_quantiles(
        create_small_df(spark, rows, "key string, n int"), ["key"], "n", percentiles
    )
    expected = [
        (
            key,
            len(group),
            *(group[math.ceil(p * len(group) / 100) - 1] for p in percentiles.values()),
        )
        for key, group in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_keyed_partition_audit_matches_actual_repartition(facts):
    expected_df = partition_audit(facts.repartition(10, "key"), "key")
    assert_same_rows(
        keyed_partition_audit(facts, "key", 10).collect(), expected_df.collect()
    )


def test_finds_heavy_hitters_in_long_tailed_data(facts):
    hot_keys_df = skew.find_heavy_hitters(facts, ["key", "id"], 0.1)
    assert_same_rows(
        hot_keys_df.collect(), [("key", "0", 3000, 6000), ("key", None, 600, 6000)]
    )


def test_zero_sample_fraction_is_rejected(facts):
    with pytest.raises(ValueError, match="fraction"):
        skew.estimate_key_distribution(facts, "key", 0, seed=1)


def test_rules_apply_in_order(spark):
    rules = {"even": F.col("n") % 2 == 0, "large": F.col("n") > 2}
    df = create_small_df(spark, [(1,), (3,), (4,), (None,)], "n int")
    failures = df.select(
        quality.first_failed_rule(rules), quality.all_failed_rules(rules)
    ).collect()
    assert failures == [
        (None, None),
        ("large", "large"),
        ("even", "even,large"),
        (None, None),
    ]


def test_expensive_column_is_evaluated_once_when_filtered(facts):
    df = with_columns_evaluated_once(facts, digest=F.md5(F.col("id").cast("string")))
    assert (
        get_physical_plan(df.filter("digest > 'a' AND digest < 'c'")).count("md5(") == 1
    )


def test_cached_unpersists_on_error(facts):
    with pytest.raises(ZeroDivisionError), cached(facts):
        assert facts.storageLevel != StorageLevel.NONE
        raise ZeroDivisionError
    assert facts.storageLevel == StorageLevel.NONE


def test_cached_preserves_existing_cache(facts):
    with cached(facts):
        with cached(facts):
            pass
        assert facts.storageLevel != StorageLevel.NONE


def test_actions_run_concurrently_and_propagate_errors(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_text_udfs_skip_null_inputs(spark):
    df = create_small_df(
        spark, [("a b",), (None,), ("a b",), ("",)], "text string"
    ).coalesce(1)
    text = F.col("text")
    result_df = df.select(
        map_text(text, str.upper),
        parse_text(text, lambda t: {"head": t[0]} if t else None, ["head", "tail"]),
    )
    assert "BatchEvalPython" not in get_physical_plan(result_df)
    expected_row = ("A B", ("a", None))
    assert result_df.collect() == [expected_row, (None, None), expected_row, ("", None)]
