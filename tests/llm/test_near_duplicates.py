import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import alignment, near_duplicates
from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.jobs import classify_near_duplicates
from tallyhouse.llm.near_duplicates import drop_near_duplicates, with_duplicate_classes
from tallyhouse.llm.order_minhash import OrderMinHash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    table,
    generate_words,
)


def lcs_length(left, right):
    dp_row = np.zeros(len(right) + 1, int)
    right = np.array(right, int)
    for item in left:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (right == item))
        )
    return dp_row[-1]


def brute_force_class_ids(texts):
    word_lists = [(text or "").lower().encode().split() for text in texts]
    shingles = [
        [hash(tuple(words[n : n + 5])) for n in range(max(len(words) - 4, 1))]
        for words in word_lists
    ]
    counts, class_ids = list(map(Counter, shingles)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        threshold = 4 * (len(shingles[a]) + len(shingles[b]))
        if (
            9 * min(len(shingles[a]), len(shingles[b])) < threshold
            or class_ids[a] == class_ids[b]
        ):
            continue
        if (
            counts[a].keys().isdisjoint(counts[b])
            or 9 * (counts[a] & counts[b]).total() < threshold
        ):
            continue
        if 9 * lcs_length(shingles[a], shingles[b]) >= threshold:
            low, high = sorted((class_ids[a], class_ids[b]))
            class_ids = [low if label == high else label for label in class_ids]
    return class_ids


def compute_class_ids(spark, texts, **options):
    rows = (
        with_duplicate_classes(documents(spark, texts), **options)
        .select("doc_id", "class_id")
        .collect()
    )
    return [row.class_id for row in sorted(rows)]


def apply_random_edits(words, num_edits, seed):
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_words(
            rng.randrange(2), rng.random()
        )
    return words


@settings(deadline=None, max_examples=300, database=None)
@given(
    *[st.lists(st.integers(0, 2), max_size=25)] * 2,
    st.sampled_from([0.25, 0.5, 0.75, 1.0]),
)
def test_banded_alignment_matches_full_lcs(left, right, similarity):
    matches = lcs_length(left, right)
    with patch.object(alignment, "STRIP", 3):
        assert alignment.matches_in_band(left, right, 25, 25) == matches
        expected = matches >= similarity * (len(left) + len(right) - matches)
        assert alignment.meets_alignment_threshold(left, right, similarity) == expected


def test_long_near_duplicates_align_in_narrow_band():
    original = np.arange(300_000)
    swapped = original.copy()
    swapped[::100], swapped[1::100] = original[1::100], original[::100]
    with_prefix = np.concatenate([-1 - original[:30_000], swapped])
    with patch.object(
        alignment, "matches_in_band", wraps=alignment.matches_in_band
    ) as band_spy:
        assert alignment.meets_alignment_threshold(original, with_prefix, 0.8)
    assert [call.args[2:] for call in band_spy.call_args_list] == [
        (alignment.STRIP, alignment.STRIP)
    ]


def test_alignment_band_widens_for_moved_passage():
    original = np.arange(45_000)
    assert alignment.meets_alignment_threshold(original, np.roll(original, 5_000), 0.8)
    assert not alignment.meets_alignment_threshold(
        original, np.roll(original, 5_001), 0.8
    )


def test_order_minhash_is_sensitive_to_order_and_repetition():
    def compute_collision_rate(left, right):
        hasher = OrderMinHash(sketches=400)
        return np.mean(
            np.equal(*(hasher.hashes(hasher.shingles(t)) for t in (left, right)))
        )

    parts = [generate_text(200, seed) for seed in range(10)]
    text = " ".join(parts)
    assert (
        compute_collision_rate(text, " ".join(apply_random_edits(text.split(), 5, 1)))
        > 0.8
    )
    assert compute_collision_rate(text, " ".join(reversed(parts))) < 0.02
    assert compute_collision_rate(text, f"{text} {text} {text}") < 0.05


def test_connected_components_handle_long_path_star_and_cycles(spark, as_if_large):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((900, n) for n in range(100, 400)),
        (500, 500),
        (7, path[0]),
    ]
    roots = find_connected_components(
        table(spark, edges * 2, "a bigint, b bigint")
    ).collect()
    star_roots = [(n, 100) for n in [*range(101, 400), 900]]
    assert sorted(roots) == [(n, 0) for n in range(1, 60)] + star_roots


def test_duplicate_classes_match_brute_force(spark, as_if_large):
    base = generate_words(150, 1)
    passage = generate_text(90, 2)
    halves = (generate_text(80, 3), generate_text(80, 4))
    chain = [generate_words(200, 5)]
    for seed in range(12):
        chain.append(apply_random_edits(chain[-1], 4, seed))
    texts = [
        " ".join(apply_random_edits(base, 1 + seed % 9, seed)) for seed in range(120)
    ]
    texts += [
        f"{passage} {generate_text(4 + seed % 40, seed // 2)}"
        for seed in range(100, 200)
    ]
    texts += [
        *map(" ".join, [*chain, halves, halves[::-1]]),
        *EDGE_CASE_TEXTS,
        *[generate_text(30, 6)] * 99,
    ]
    texts += ["ho " * 20, "ho " * 22, "ho " * 60, "ONE"]
    assert compute_class_ids(spark, texts) == brute_force_class_ids(texts)


def test_finds_duplicates_dissimilar_to_bucket_leader_without_comparing_all_pairs(
    spark,
):
    passage = generate_text(100, 0)
    texts = [f"{passage} {generate_text(25, n // 2 + 1)} end{n}" for n in range(400)]
    hasher = OrderMinHash(picks=1, sketches=1)
    buckets = [hasher.hashes(hasher.shingles(text))[0] for text in texts]
    assert Counter(buckets).most_common()[0][1] > 200
    verify_pairs = near_duplicates._judged
    pair_counts = []

    def count_and_verify_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return verify_pairs(pairs_df, *args)

    with patch.object(near_duplicates, "_judged", count_and_verify_pairs):
        actual = compute_class_ids(spark, texts, hasher=hasher)
    assert actual == [
        n - n % 2 if buckets[n] == buckets[n ^ 1] else n for n in range(400)
    ]
    assert sum(pair_counts) <= 600


def test_compares_long_texts_without_truncation(spark):
    words = generate_words(60_000, 1)
    word_lists = [
        words,
        apply_random_edits(words, 300, 2),
        words[:45_000] + generate_words(15_000, 3),
    ]
    assert compute_class_ids(spark, map(" ".join, word_lists)) == [0, 0, 2]


def test_deduplication_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    a, b, c, d = (generate_text(60, seed) for seed in range(4))
    expected = [
        (7, a, "x", 1),
        (None, b, "x", 1),
        (3, c, None, 1),
        (3, d, "x", 1),
        (1, None, "x", 1),
    ]
    duplicates = [
        (None, f"{a} more", "x", 1),
        (None, b, "x", 1),
        (3, c, None, 1),
        (2, " ", "x", 1),
    ]
    docs = table(
        spark,
        expected + duplicates,
        "doc_id bigint, text string, digest string, node int",
    )
    assert Counter(map(tuple, drop_near_duplicates(docs).collect())) == Counter(
        expected
    )


def test_empty_input_produces_no_classes(spark):
    assert compute_class_ids(spark, []) == []


def test_sample_data_classes_match_brute_force(spark, sample_dir):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")
    )
    class_ids = brute_force_class_ids([text for _, text in docs])
    expected = [
        (doc_id, docs[root_index][0])
        for (doc_id, _), root_index in zip(docs, class_ids, strict=True)
    ]
    assert sorted(classify_near_duplicates(spark, sample_dir).collect()) == expected
