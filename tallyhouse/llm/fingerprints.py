"""Bottom-k sketches of word shingles, implemented with built-in Spark functions.

A sketch is the sorted array of the ``k`` smallest distinct 64-bit hashes of a text's shingles, which
is a uniform sample of them. With fewer than ``k`` shingles it holds all of them and every estimate
is exact. Sketches must be built with the same settings to be compared or merged.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.rows import ROW, nest_row, unnest_row
from tallyhouse.operators.top import top_per_group

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

# Long texts are sketched in chunks of this many shingles, which are merged incrementally.
PART_SHINGLES = 50_000
_MAX_HASH = 2**63 - 1


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text, lowercasing its words.

    A text with fewer than ``shingle_words`` words yields a single shingle of all its words. Null
    and blank texts yield an empty sketch.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S+"), 0)

    def build_sketch(hashes: Column) -> Column:
        last_start = F.greatest(F.size(hashes) - shingle_words, F.lit(0))

        def hash_shingle(start: Column) -> Column:
            return F.xxhash64(
                *(F.get(hashes, start + offset) for offset in range(shingle_words))
            )

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + (PART_SHINGLES - 1), last_start)
            )
            return merge(acc, F.transform(starts, hash_shingle), k)

        empty = F.array().cast("array<bigint>")
        chunks = F.sequence(F.lit(0), last_start, F.lit(PART_SHINGLES))
        return F.when(
            F.size(hashes) > 0, F.aggregate(chunks, empty, merge_chunk)
        ).otherwise(empty)

    return _let(
        F.transform(words, lambda word: F.xxhash64(F.lower(word))), build_sketch
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches_by_key(
    rows: DataFrame, keys: Sequence[str], column: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches into one ``sketch`` per key, including null keys. Null sketches count as empty.

    Each task emits at most ``k`` hashes per key, so a key can have any number of sketches.
    """
    exploded = rows.select(
        F.struct(*keys).alias(ROW), F.explode_outer(column).alias("hash")
    )
    bottom_k = top_per_group(exploded.distinct(), [ROW], [F.asc_nulls_last("hash")], k)
    merged = bottom_k.groupBy(ROW).agg(
        F.sort_array(F.collect_list("hash")).alias("hashes")
    )
    return unnest_row(merged, sketch=F.col("hashes"))


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Returns 1 if both are empty."""

    def compute_overlap(union: Column) -> Column:
        shared = F.array_intersect(union, F.array_intersect(left, right))
        return F.when(F.size(union) == 0, 1.0).otherwise(F.size(shared) / F.size(union))

    return _let(merge(left, right, k), compute_overlap)


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    Only hashes in the range covered by the reference sketch can be compared. Returns 1 if the query
    is empty, and null if it is so much smaller than the reference that it has no hash in that range.
    """
    max_hash = F.coalesce(F.get(reference, k - 1), F.lit(_MAX_HASH))
    sample_size = _let(
        max_hash, lambda limit: F.size(F.filter(query, lambda value: value <= limit))
    )
    containment = F.try_divide(F.size(F.array_intersect(query, reference)), sample_size)
    return F.when(F.size(query) == 0, 1.0).otherwise(containment)


def distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about 1/sqrt(k - 2)."""
    covered_fraction = (F.get(hashes, k - 1).cast("double") + 2.0**63) / 2.0**64
    return F.coalesce(
        F.try_divide(F.lit(k - 1), covered_fraction), F.size(hashes).cast("double")
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    )


def with_fingerprint(
    docs: DataFrame,
    *,
    text: str = "text",
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add ``sketch``, ``fingerprint`` (the hex-encoded sketch) and ``distinct_shingles`` columns.

    Identical texts get identical values, and null or blank texts get an empty sketch. No shuffle is
    needed. All rows and columns are preserved, except that existing columns with these three names
    are replaced. Empty input produces empty output.
    """
    hashes = F.col("hashes")
    return unnest_row(
        nest_row(docs, hashes=sketch(text, k, shingle_words)),
        sketch=hashes,
        fingerprint=sketch_to_hex(hashes),
        distinct_shingles=distinct_shingles(hashes, k),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than once per array element."""
    return F.transform(F.array(value), body)[0]
