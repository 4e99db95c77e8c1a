import random
from collections import Counter
from itertools import product

import pytest

from tallyhouse.llm.jobs import remove_repeated_passages
from tallyhouse.llm.sql import WORDS_OUTSIDE_REPEATED_WINDOWS
from tallyhouse.llm.substrings import AnchorScheme, remove_repeats
from tests.compare import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table

SHORT_WINDOW_ANCHORS = AnchorScheme(window=8, period=7, cover=(0, 1, 3))


def brute_force_deduplicate(texts, window):
    word_lists = [(text or "").encode().split() for text in texts]
    ngram_lists = [
        [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]
        for words in word_lists
    ]
    counts = Counter(ngram for ngrams in ngram_lists for ngram in ngrams)
    for doc_words, ngrams in zip(word_lists, ngram_lists, strict=True):
        removed_positions = {
            n + offset
            for n, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield [
            word for n, word in enumerate(doc_words) if n not in removed_positions
        ], sorted(removed_positions)


def assert_matches_brute_force(spark, texts, anchors):
    rows = sorted(remove_repeats(documents(spark, texts), anchors).collect())
    for row, (retained_words, removed_positions) in zip(
        rows, brute_force_deduplicate(texts, anchors.window), strict=True
    ):
        assert (row.text or "").encode().split() == retained_words
        assert (row.n_words, row.n_removed) == (
            len(retained_words) + len(removed_positions),
            len(removed_positions),
        )
        assert [
            n for span in row.removed_spans for n in range(*span)
        ] == removed_positions
        assert removed_positions or row.text == texts[row.doc_id]


def test_detects_full_window_at_all_offset_pairs_and_ignores_shorter_matches(spark):
    texts = []
    for seed, (a, b, n) in enumerate(product(range(21), range(21), (34, 35))):
        passage = generate_text(n, seed)
        texts += [
            f"{generate_text(a, seed + 1000)} {passage}",
            f"{generate_text(b, seed + 2000)} {passage} end",
        ]
    assert_matches_brute_force(spark, texts, AnchorScheme())


def test_handles_random_repeats_and_overlaps_within_text(spark, as_if_large):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(80)]
    assert_matches_brute_force(
        spark, [*texts, "z " * 9, "y " * 8, *EDGE_CASE_TEXTS], SHORT_WINDOW_ANCHORS
    )


def test_handles_long_text_and_high_frequency_passage(spark):
    passage = generate_text(50, 0)
    texts = [
        f"{generate_text(n % 40, n)}\n{passage}\t{generate_text(9, -n)}"
        for n in range(1, 300)
    ]
    assert_matches_brute_force(
        spark, [*texts, f"{generate_text(150_000, 999)} {passage}"], AnchorScheme()
    )


def test_preserves_whitespace_of_retained_words(spark):
    passage = generate_text(8, 0)
    result = remove_repeats(
        documents(spark, [f" a\n\nb {passage}\nc\t", f"d {passage}"]),
        SHORT_WINDOW_ANCHORS,
    )
    assert [row.text for row in sorted(result.collect())] == [" a\n\nb c\t", "d"]


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    a, b, c = (generate_text(10, seed) for seed in range(3))
    input_rows = [
        (None, a, "x", "y"),
        (None, b, "x", "y"),
        (1, c, None, "y"),
        (1, c, None, "y"),
    ]
    docs = table(
        spark, input_rows, "doc_id int, text string, anchors string, n_words string"
    )
    rows = remove_repeats(docs, SHORT_WINDOW_ANCHORS).drop("removed_spans").collect()
    assert Counter(map(tuple, rows)) == {
        (None, a, "x", 10, 0): 1,
        (None, b, "x", 10, 0): 1,
        (1, "", None, 10, 10): 2,
    }
    assert remove_repeats(docs.limit(0)).collect() == []


def test_rejects_invalid_difference_cover_or_period():
    with pytest.raises(ValueError, match="no difference cover"):
        AnchorScheme(cover=(0, 1, 2, 3, 4))
    with pytest.raises(ValueError, match="period"):
        AnchorScheme(window=20)


def test_sample_data_matches_sql(spark, sample_dir):
    result = remove_repeated_passages(spark, sample_dir)
    assert_matches_sql(result, WORDS_OUTSIDE_REPEATED_WINDOWS, sample_dir)
