import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import fingerprints
from tallyhouse.llm.fingerprints import (
    merge,
    merge_sketches_by_key,
    sketch,
    with_fingerprint,
)
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    generate_words,
)


def shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def collect_sketch_estimates(spark, pairs, k):
    pairs_df = table(spark, pairs, "a string, b string")
    sketches_df = pairs_df.withColumns({"x": sketch("a", k), "y": sketch("b", k)})
    x, y = F.col("x"), F.col("y")
    estimates = [
        fingerprints.estimate_jaccard(x, y, k),
        fingerprints.estimate_containment(x, y, k),
    ]
    return sketches_df.select(
        "a", "b", *estimates, fingerprints.distinct_shingles(x, k)
    ).collect()


def test_estimates_are_exact_below_sketch_size(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(30, 1),
        generate_text(20, 1).upper(),
        "again and " * 40,
    ]
    pairs = [(a, b) for a in texts for b in texts[-8:] + texts[:3]]
    for a, b, *actual in collect_sketch_estimates(spark, pairs, 128):
        x, y = shingles(a), shingles(b)
        jaccard = len(x & y) / len(x | y) if x | y else 1
        assert actual == pytest.approx(
            [jaccard, len(x & y) / len(x) if x else 1, len(x)]
        )


def test_estimates_for_long_texts_are_within_tolerance(spark):
    words = generate_words(120_000, 1)
    pair = " ".join(words[:80_000]), " ".join(words[20_000:])
    [(_, _, jaccard, containment, distinct_count)] = collect_sketch_estimates(
        spark, [pair], 512
    )
    assert (jaccard, containment) == pytest.approx((0.5, 0.75), abs=0.07)
    assert distinct_count == pytest.approx(80_000, rel=0.15)


def test_containment_is_null_when_sketches_are_inconclusive(spark):
    [(_, _, _, containment, _)] = collect_sketch_estimates(
        spark, [(generate_text(5, 1), generate_text(20_000, 1))], 4
    )
    assert containment is None


def test_merged_partial_sketches_match_full_sketch(spark, monkeypatch):
    words = generate_words(1000, 2)
    [[full_sketch]] = (
        documents(spark, [" ".join(words)]).select(sketch("text")).collect()
    )
    partial_sketches = (
        sketch(F.lit(" ".join(part))) for part in (words[:504], words[500:])
    )
    assert spark.range(1).select(merge(*partial_sketches)).first()[0] == full_sketch

    parts = [(None, " ".join(words[n : n + 104])) for n in range(0, 1000, 100)] * 2 + [
        (1, None)
    ]
    sketches_df = with_fingerprint(table(spark, parts, "hash int, text string"))
    assert dict(merge_sketches_by_key(sketches_df, ["hash"]).collect()) == {
        None: full_sketch,
        1: [],
    }

    monkeypatch.setattr(fingerprints, "PART_SHINGLES", 7)
    assert (
        documents(spark, [" ".join(words)]).select(sketch("text")).first()[0]
        == full_sketch
    )


def test_preserves_rows_and_gives_identical_texts_same_fingerprint(spark):
    input_rows = [
        (None, "a b", 1, 2),
        (None, "a b", 1, 2),
        (3, "a c", 1, 2),
        (4, None, 1, 2),
    ]
    docs = table(spark, input_rows, "doc_id int, text string, hashes int, sketch int")
    result = with_fingerprint(docs)
    rows = result.collect()
    assert [row.hashes for row in rows] == [1] * 4
    assert len({(row.text, row.fingerprint) for row in rows}) == len(
        {r.fingerprint for r in rows}
    )
    assert len({row.fingerprint for row in rows}) == 3
    assert with_fingerprint(docs.limit(0)).collect() == []
    assert "Python" not in get_physical_plan(result)
