"""Near-duplicate detection: Order MinHash generates candidates and banded alignment verifies them.

Two texts are linked if the fraction of matches in their shingle alignment is at least
``similarity``. A duplicate class is a connected component of these links. Texts that share a hash
form a bucket, and buckets are never expanded into all pairs or truncated:

1. Identical texts are deduplicated into one node.
2. Every member of a bucket is aligned with the bucket's most representative text, its leader.
3. A member that doesn't match the leader may still match another member. These buckets are
   partitioned by their members' rarest shingles, since similar texts must share at least one
   (prefix filtering), and pairs that aren't linked yet are aligned within each partition. This
   filters out texts that share only a common passage.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.alignment import TOLERANCE, meets_alignment_threshold
from tallyhouse.llm.batches import to_list_array, chunked_udf
from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.order_minhash import OrderMinHash, hash_with_occurrence
from tallyhouse.llm.ordering import materialize_with_row_ids
from tallyhouse.llm.rows import ROW, nest_row, stored, text_or_empty, unnest_row
from tallyhouse.operators.python_tasks import make_arrow_udf
from tallyhouse.operators.top import top_per_group
from tallyhouse.storage.warehouse import keeping_only_result

SIMILARITY_THRESHOLD = 0.8

_ROW_KEY = ["doc_id", "digest"]


def with_duplicate_classes(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    hasher: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add ``class_id``: the smallest ``doc_id`` among each ``text``'s exact and near duplicates.

    Case and whitespace are ignored, so null, empty and blank texts form one class. A text shorter
    than a shingle matches texts with the same words. The class depends only on the text, so rows
    with null or duplicate ids are also classified. ``class_id`` is null if all ids in the class are
    null. An existing ``class_id`` is replaced and all other columns are preserved. Empty input
    produces empty output.
    """
    classes = _compute_duplicate_classes(docs, similarity, hasher).select(
        "digest", "class_id"
    )
    joined = nest_row(docs, digest=_digest()).join(classes, "digest", "left")
    return unnest_row(joined, class_id=F.col("class_id"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    hasher: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Keep only the row with the smallest id in each class of :func:`with_duplicate_classes`.

    Rows are returned unchanged. Null ids sort last, and ties are broken by row content.
    """
    representatives = _compute_duplicate_classes(docs, similarity, hasher).filter(
        "is_first"
    )
    rows = nest_row(docs, doc_id=F.col("doc_id"), digest=_digest())
    return unnest_row(
        _join_representative_rows(
            representatives, rows, F.xxhash64(F.col(ROW).cast("string"))
        )
    )


@keeping_only_result
def _compute_duplicate_classes(
    docs: DataFrame, similarity: float, hasher: OrderMinHash
) -> DataFrame:
    """Return ``digest``, minimum ``doc_id``, ``class_id`` and ``is_first`` per distinct text."""
    if not 0 < similarity <= 1:
        raise ValueError(
            f"the similarity must be above 0 and at most 1, not {similarity}"
        )
    rows = docs.select(
        "doc_id", _digest().alias("digest"), text_or_empty("text").alias("text")
    )
    buckets = _compute_hash_lists(
        lambda text: hasher.hashes(hasher.shingles(text)), "text"
    )
    by_digest = rows.withColumn("buckets", buckets).groupBy("digest")
    distinct = by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.any_value("buckets").alias("buckets")
    )
    nodes = materialize_with_row_ids(distinct, "node")
    pairs = stored(_pair_with_bucket_leaders(nodes))
    shingles = stored(
        _compute_shingles(_filter_paired_nodes(nodes, pairs), rows, hasher)
    )
    leader_results = stored(_judged(pairs, shingles, similarity))
    candidates = stored(
        _find_remaining_candidates(leader_results, shingles, similarity)
    )
    all_results = leader_results.unionByName(_judged(candidates, shingles, similarity))
    components = find_connected_components(
        all_results.filter("alike").select("node", "other")
    )

    nodes_with_root = nodes.drop("buckets").join(components, "node", "left")
    members = stored(nodes_with_root.withColumn("root", F.coalesce("root", "node")))
    first = F.min(
        F.struct(F.col("doc_id").isNull().alias("unnumbered"), *_ROW_KEY)
    ).alias("first")
    classes = members.join(stored(members.groupBy("root").agg(first)), "root").select(
        *_ROW_KEY,
        F.col("first.doc_id").alias("class_id"),
        (F.col("first.digest") == F.col("digest")).alias("is_first"),
    )
    return stored(classes)


def _pair_with_bucket_leaders(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with the leader (``other``) of each of its buckets, excluding self-pairs.

    The leader is the member whose shared buckets have the largest total size. Among duplicates with
    scattered edits this is the least edited text, so most of the others are similar to it.
    """
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = stored(members.groupBy("bucket").count().filter("count > 1"))
    total_size = F.sum("count").over(Window.partitionBy("node")).alias("company")
    shared = stored(
        members.join(bucket_sizes, "bucket").select("bucket", "node", total_size)
    )
    leader = F.max(F.struct("company", "node"))["node"].alias("other")
    with_leader = shared.join(stored(shared.groupBy("bucket").agg(leader)), "bucket")
    return with_leader.filter("node != other").select("node", "other").distinct()


def _find_remaining_candidates(
    leader_results: DataFrame, shingles: DataFrame, similarity: float
) -> DataFrame:
    """Find all candidate pairs not yet linked in groups where some members don't match the leader."""
    leader_stats = leader_results.groupBy("other").agg(
        F.count("*").alias("members"), F.count_if("alike").alias("followers")
    )
    with_stats = stored(leader_results.join(stored(leader_stats), "other"))
    unresolved = _filter_paired_nodes(
        shingles, with_stats.filter("members > greatest(followers, 1)")
    )
    # A label is a leader's node id. Nodes with the same label are already linked via that leader.
    endpoints = with_stats.filter("alike").select(
        F.explode(F.array("node", "other")).alias("end"), "*"
    )
    label = F.max(F.struct("followers", "other"))["other"].alias("label")
    labels = endpoints.groupBy(F.col("end").alias("node")).agg(label)
    prefixes = _select_prefix_shingles(unresolved, similarity).join(
        labels, "node", "left"
    )
    prefixes = stored(prefixes.withColumn("label", F.coalesce("label", "node")))

    # Only texts outside a shingle's most frequent label are needed on the left of the self-join.
    label_counts = prefixes.groupBy("shingle", "label").count().groupBy("shingle")
    top_labels = label_counts.agg(
        F.max(F.struct("count", "label"))["label"].alias("largest"),
        F.count("*").alias("labels"),
    )
    minority_rows = prefixes.join(
        stored(top_labels.filter("labels > 1")), "shingle"
    ).filter("label != largest")
    a = minority_rows.hint("rebalance").alias("a")
    b = prefixes.alias("b")
    min_overlap = (F.col("a.size") + F.col("b.size")) * (
        similarity / (1 + similarity)
    ) - TOLERANCE
    can_meet_threshold = F.least("a.remaining", "b.remaining") >= min_overlap
    pairs = a.join(b, "shingle").filter(
        F.expr("a.label != b.label") & can_meet_threshold
    )
    endpoints = "a.node", "b.node"
    return pairs.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("other")
    ).distinct()


def _select_prefix_shingles(shingles: DataFrame, similarity: float) -> DataFrame:
    """Select each text's prefix: shingles that could be the rarest it shares with a similar text.

    ``remaining`` counts a shingle plus the text's more frequent shingles, so it is an upper bound
    on the overlap of two texts that share no rarer shingle.
    """
    items = _compute_hash_lists(
        lambda data: hash_with_occurrence(np.frombuffer(data, np.uint64)), "shingles"
    )
    hashed = shingles.select("node", items.alias("items"))
    exploded = hashed.select(
        "node", F.size("items").alias("size"), F.explode("items").alias("shingle")
    )
    exploded = stored(exploded)
    doc_frequencies = stored(exploded.groupBy("shingle").count().filter("count > 1"))
    remaining = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    ranked = exploded.join(doc_frequencies, "shingle").withColumn(
        "remaining", remaining
    )
    return ranked.filter(
        F.col("remaining") >= F.col("size") * similarity - TOLERANCE
    ).drop("count")


def _compute_shingles(
    nodes: DataFrame, rows: DataFrame, hasher: OrderMinHash
) -> DataFrame:
    def shingle_batch(texts: pa.Array) -> pa.Array:
        return pa.array([hasher.shingles(text).tobytes() for text in texts.to_pylist()])

    texts = _join_representative_rows(nodes, rows, F.col("text"))
    return texts.select(
        "node", chunked_udf(shingle_batch, pa.binary())("text").alias("shingles")
    )


def _join_representative_rows(
    texts: DataFrame, rows: DataFrame, tiebreaker: Column
) -> DataFrame:
    """Join each distinct text to one row with its id. Duplicates are pruned before the shuffle."""
    # Struct equality is null-safe, so the join can reuse the window's partitioning and sort order.
    join_keys = {"hash": F.xxhash64(*_ROW_KEY), "identity": F.struct(*_ROW_KEY)}
    rows, texts = (df.withColumns(join_keys).drop(*_ROW_KEY) for df in (rows, texts))
    return top_per_group(rows, [*join_keys], [tiebreaker], 1).join(texts, [*join_keys])


def _judged(pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Flag each (``node``, ``other``) pair as ``alike`` if it meets the similarity threshold."""

    def decode_shingles(value: pa.BinaryScalar) -> np.ndarray:
        return np.frombuffer(value.as_buffer(), np.int64)

    def verify_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        texts = zip(
            map(decode_shingles, left), map(decode_shingles, right), strict=True
        )
        return pa.array(
            [meets_alignment_threshold(*pair, similarity) for pair in texts], pa.bool_()
        )

    joined = pairs.join(shingles, "node").join(
        shingles.toDF("other", "other_shingles"), "other"
    )
    is_similar = make_arrow_udf(verify_batch, pa.bool_())("shingles", "other_shingles")
    return joined.select("node", "other", is_similar.alias("alike"))


def _filter_paired_nodes(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep the nodes that appear on either side of a pair."""
    endpoints = pairs.select(
        F.explode(F.array("node", "other")).alias("node")
    ).distinct()
    return nodes.join(endpoints, "node", "left_semi")


def _compute_hash_lists(hash_fn: Callable[..., np.ndarray], column: str) -> Column:
    def hash_batch(values: pa.Array) -> pa.Array:
        lists = [hash_fn(value) for value in values.to_pylist()]
        return to_list_array(
            np.concatenate(lists).view(np.int64), [len(hashes) for hashes in lists]
        )

    return chunked_udf(hash_batch, pa.list_(pa.int64()))(column)


def _digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
