import numpy as np
import pytest

from tallyhouse.llm import multi_index
from tallyhouse.llm.codebooks import Codebooks
from tallyhouse.llm.jobs import nearest_embeddings
from tallyhouse.llm.multi_index import (
    MultiIndex,
    build_index,
    tune_candidate_count,
    search,
)
from tallyhouse.llm.sql import EXACT_NEAREST_EMBEDDINGS
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import table, write_corpus

SCHEMA = "vec_id bigint, embedding array<double>"


def find_nearest_by_brute_force(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:k]
        yield from ((query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, 1))


def compute_recall(actual, ground_truth):
    expected = {(row[0], row[2]) for row in ground_truth}
    return len(expected & {(row[0], row[2]) for row in actual}) / len(expected)


def test_traverse_yields_all_cells_ordered_by_summed_score():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(300, 7)), 9)
    query = rng.normal(size=7)
    cell_scores = np.add.outer(
        codebooks.first @ query[:4], codebooks.second @ query[4:]
    )
    assert list(codebooks.traverse(query)) == np.argsort(-cell_scores.ravel()).tolist()


def test_exhaustive_search_matches_brute_force_on_skewed_data(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(multi_index, "BLOCK_NUMBERS", 300)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(450, 13)) * rng.uniform(0.2, 3, size=(450, 1))
    vectors[::3] = vectors[0] * 4
    df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    actual = search(
        build_index(df), df.filter("vec_id % 10 = 0"), 5, len(vectors)
    ).collect()
    assert_same_rows(
        actual, find_nearest_by_brute_force(vectors, range(0, 450, 10), 5), 1e-12
    )


@pytest.mark.parametrize("count", [0, 200])
def test_reloaded_index_returns_same_neighbours(spark, tmp_path, count):
    vectors = np.random.default_rng(3).normal(size=(count, 7))
    df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    original_index = build_index(df, max_training_vectors=100)
    original_index.save(str(tmp_path))
    loaded_index = MultiIndex.load(spark, str(tmp_path))
    first, second = (
        sorted(search(index, df, 3, 20).collect())
        for index in (original_index, loaded_index)
    )
    assert first == second and len(first) == 3 * count


def test_clustered_vectors_reach_high_recall_with_few_candidates(spark):
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(30, 16)).repeat(200, axis=0) + rng.normal(size=(6000, 16)) / 9
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    index = build_index(df, max_training_vectors=1500)
    queries_df = df.filter("vec_id % 20 = 0")
    num_candidates = tune_candidate_count(index, queries_df, 10, max_trials=100)
    assert index.entries.count() == 6000 and num_candidates < 600
    actual = search(index, queries_df, 10, num_candidates).collect()
    assert (
        compute_recall(
            actual, find_nearest_by_brute_force(vectors, range(0, 6000, 20), 10)
        )
        >= 0.9
    )


def test_handles_invalid_duplicate_and_short_vectors_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    input_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    input_rows += enumerate(invalid_vectors, 10)
    df = table(
        spark, [(*row, 1, 2) for row in input_rows], f"{SCHEMA}, vector int, cell int"
    )
    index = build_index(df)
    actual = search(index, df, 5, tune_candidate_count(index, df, 5)).collect()
    neighbours = {0: (1, 2), 1: (0, 2), 2: (0, 1)}
    assert sorted(actual) == [
        (q, r, n, 3.0) for q in neighbours for r, n in enumerate(neighbours[q], 1)
    ]


@pytest.mark.parametrize("embeddings", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_empty_result_without_queries_or_candidates(
    spark, tmp_path, embeddings
):
    result = nearest_embeddings(spark, write_corpus(tmp_path, embeddings=embeddings))
    assert (result.columns, result.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )


def test_recall_on_sample_data(spark, sample_dir):
    ground_truth = run_sql(EXACT_NEAREST_EMBEDDINGS, sample_dir).fetchall()
    actual = nearest_embeddings(spark, sample_dir).collect()
    assert (
        len(actual) == len(ground_truth)
        and compute_recall(actual, ground_truth) >= 0.95
    )
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in ground_truth}
    assert all(
        r.score == pytest.approx(scores.get((r[0], r[2]), r.score), 1e-12)
        for r in actual
    )
