"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Entries are ordered by cell and partitioned into equal-sized blocks, so a large cell spans several
blocks. Each query probes cells nearest first until it has enough candidates, is routed to the
blocks that hold them, and is scored there against the original vectors. Neither the entries nor the
queries are ever collected in full on one node.

Input rows have a ``vec_id`` and an ``embedding``. Rows are dropped if the id is null, or if the
vector is null, all zeros, or contains a null or non-finite value. Rows are deduplicated by id,
keeping the lexicographically smallest vector. Shorter vectors are zero-padded. Other columns are
ignored.
"""

import json
import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, isqrt
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.batches import to_list_array, iter_chunk_slices
from tallyhouse.llm.codebooks import Codebooks, top_k_by_inner_product
from tallyhouse.llm.ordering import hash_sample
from tallyhouse.llm.rows import stored
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.python_tasks import Batches, make_arrow_udf, map_batches
from tallyhouse.operators.top import top_per_group
from tallyhouse.sources.literals import create_empty_df
from tallyhouse.storage import files
from tallyhouse.storage.warehouse import Warehouse, keeping_only_result

# Caps the cell size array, which is sent to every task, at 8 MB.
MAX_CENTROIDS = 1024
# A task holds one block of entries and one group of queries, each with about this many values.
BLOCK_NUMBERS = 2**22

_MIN_BLOCKS = 16
_ENTRIES_PER_CELL = 16
_ENTRIES, _CODEBOOKS = "entries", "codebooks.json"
_NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_PROBE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "vec_id": pa.int64(),
        "vector": pa.list_(pa.float64()),
        "cells": pa.list_(pa.int64()),
    }
)
_MATCHES_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.list_(pa.int64()),
        "score": pa.list_(pa.float64()),
    }
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IndexLayout:
    """Index metadata: the codebooks, the entry count per cell and the entry count per block."""

    codebooks: Codebooks
    sizes: np.ndarray
    block_entries: int

    @classmethod
    def of(cls, entries: DataFrame, codebooks: Codebooks) -> Self:
        """Build a layout by counting the entries assigned to each cell."""
        cell_counts = entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(codebooks.cells, np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        block_entries = ceil(
            min(BLOCK_NUMBERS / codebooks.dimension, sizes.sum() / _MIN_BLOCKS)
        )
        return cls(codebooks, sizes, block_entries)

    @property
    def dimension(self) -> int:
        return self.codebooks.dimension

    def nearest_cells(self, query: np.ndarray, entries_needed: int) -> np.ndarray:
        """Return the non-empty cells nearest to a query, until they cover ``entries_needed``."""
        cells, get_size = [], self.sizes.item
        for cell in self.codebooks.traverse(query):
            if entries_needed <= 0:
                break
            if size := get_size(cell):
                cells.append(cell)
                entries_needed -= size
        return np.array(cells, np.int64)

    def depths(self, query: np.ndarray, cells: list[int]) -> list[int]:
        """Return the minimum candidate count at which the query probes each of the given cells."""
        depth_by_cell = {}
        target_cells = set(cells)
        entries_seen = 0
        for cell in self.codebooks.traverse(query):
            if cell in target_cells:
                depth_by_cell[cell] = entries_seen + 1
                if len(depth_by_cell) == len(target_cells):
                    break
            entries_seen += self.sizes.item(cell)
        return [depth_by_cell[cell] for cell in cells]


@dataclass(frozen=True)
class MultiIndex:
    """Materialized ``entries`` (``vec_id``, ``vector``, ``cell``). ``layout`` is None if empty."""

    entries: DataFrame
    layout: IndexLayout | None

    def save(self, folder: str) -> None:
        """Save the index to a folder with no existing index. The codebooks are written last."""
        warehouse = Warehouse(self.entries.sparkSession, folder)
        layout = self.layout
        warehouse.publish(_ENTRIES, self.entries)
        codebooks = (layout.codebooks.first, layout.codebooks.second) if layout else ()
        codebooks_json = json.dumps([codebook.tolist() for codebook in codebooks])
        files.publish_text(warehouse.spark, warehouse.path(_CODEBOOKS), codebooks_json)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an index written by :meth:`save`. It returns the same results as the original."""
        warehouse = Warehouse(spark, folder)
        codebooks = json.loads(files.read_text(spark, warehouse.path(_CODEBOOKS)))
        entries = warehouse.read(_ENTRIES)
        layout = (
            IndexLayout.of(entries, Codebooks(*map(np.array, codebooks)))
            if codebooks
            else None
        )
        return cls(entries, layout)


@keeping_only_result
def build_index(
    embeddings: DataFrame, *, max_training_vectors: int = 32_768
) -> MultiIndex:
    """Index every valid row. The codebooks are trained on a sample selected by hashing the ids."""
    vectors = stored(_get_valid_vectors(embeddings))
    count, max_length = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return MultiIndex(vectors.withColumn("cell", F.lit(0)), None)
    dimension = max(max_length, 2)
    sample = hash_sample(vectors, "vec_id", max_training_vectors).toArrow()
    num_centroids = min(isqrt(count // _ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
    codebooks = Codebooks.fit(_to_matrix(sample["vector"], dimension), num_centroids)

    def quantise(batch: pa.Array) -> pa.Array:
        return pa.array(codebooks.cell_of(_to_matrix(batch, dimension)))

    entries = stored(
        vectors.withColumn("cell", make_arrow_udf(quantise, pa.int64())("vector"))
    )
    return MultiIndex(entries, IndexLayout.of(entries, codebooks))


def tune_candidate_count(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    *,
    max_trials: int = 256,
) -> int:
    """Return the minimum candidate count for :func:`search` to reach the target recall.

    Recall is measured against a brute-force search of all entries, on up to ``max_trials`` queries.
    """
    layout = index.layout
    sample = hash_sample(_get_valid_vectors(queries), "vec_id", max_trials).toArrow()
    if not layout or not sample.num_rows:
        return k + 1
    query_by_id = dict(
        zip(
            sample["vec_id"].to_pylist(), _to_matrix(sample["vector"], layout.dimension)
        )
    )

    def brute_force_search(batches: Batches) -> Batches:
        for batch in batches:
            ids, vectors = batch["vec_id"].to_numpy(), _to_matrix(
                batch["vector"], layout.dimension
            )
            matches = [
                _build_match_row(query_id, query, ids, vectors, k)
                for query_id, query in query_by_id.items()
            ]
            yield pa.RecordBatch.from_pylist(matches, _MATCHES_SCHEMA)

    ground_truth = _rank_matches(
        map_batches(index.entries, brute_force_search, _MATCHES_SCHEMA), k
    )
    neighbours_by_query = index.entries.join(
        F.broadcast(ground_truth), "vec_id"
    ).groupBy("query_id")
    query_cells = neighbours_by_query.agg(F.collect_list("cell")).collect()
    depths = [
        depth
        for query_id, cells in query_cells
        for depth in layout.depths(query_by_id[query_id], cells)
    ]
    candidates = max(int(np.quantile(depths or [0], recall, method="higher")), k + 1)
    num_found = sum(depth <= candidates for depth in depths)
    log.info(
        "%d candidates find %d of %d true neighbours",
        candidates,
        num_found,
        len(depths),
    )
    return candidates


def search(index: MultiIndex, queries: DataFrame, k: int, candidates: int) -> DataFrame:
    """Find each query's top ``k`` among at least ``candidates`` entries from its nearest cells.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the double-precision inner
    product. Ties are broken by the smaller id, and the entry with the query's own id is excluded.
    If there are fewer than ``k`` other entries, all are returned. The result is empty if there are
    no entries or no queries.
    """
    layout = index.layout
    if not layout:
        return create_empty_df(queries.sparkSession, _NEIGHBOURS_SCHEMA)
    probes = stored(
        map_batches(
            _get_valid_vectors(queries),
            partial(_generate_probes, layout, candidates),
            _PROBE_SCHEMA,
        )
    )
    # Salt hot blocks: split their queries into groups and replicate the block once per group.
    load = F.sum(F.size("vector") + F.size("cells")) / BLOCK_NUMBERS
    group_counts = stored(probes.groupBy("block").agg(F.ceil(load).alias("groups")))
    salted_probes = lookup_join(probes, group_counts, ["block"])
    salted_probes = salted_probes.withColumn(
        "group", F.pmod(F.xxhash64("vec_id"), "groups")
    )
    block_groups = group_counts.selectExpr(
        "block", "explode(sequence(0, groups - 1)) AS group"
    )
    replicas = lookup_join(_with_block(index.entries, layout), block_groups, ["block"])

    def rerank(block_probes: pa.Table, entries: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_rerank(block_probes, entries, layout.dimension, k)), _MATCHES_SCHEMA
        )

    cogrouped = salted_probes.groupBy("block", "group").cogroup(
        replicas.groupBy("block", "group")
    )
    return _rank_matches(
        cogrouped.applyInArrow(rerank, from_arrow_schema(_MATCHES_SCHEMA)), k
    )


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid = embeddings.where(is_finite & F.exists(vector, lambda x: x != 0))
    rows = valid.select(F.col("vec_id").cast("long"), vector.alias("vector")).dropna()
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _with_block(entries: DataFrame, layout: IndexLayout) -> DataFrame:
    """Add ``block`` by hash-partitioning each cell's entries on id across the blocks it spans."""

    def assign_blocks(cells: pa.Array, id_hashes: pa.Array) -> pa.Array:
        cell_ids = cells.to_numpy()
        cell_ends = np.cumsum(layout.sizes)
        positions = (
            cell_ends[cell_ids] - 1 - id_hashes.to_numpy() % layout.sizes[cell_ids]
        )
        return pa.array(positions // layout.block_entries)

    block = make_arrow_udf(assign_blocks, pa.int64())("cell", F.xxhash64("vec_id"))
    return entries.withColumn("block", block)


def _generate_probes(layout: IndexLayout, candidates: int, batches: Batches) -> Batches:
    """Emit one row per query and block, listing the cells to probe in that block."""
    cell_ends = np.cumsum(layout.sizes)
    first_block = (cell_ends - layout.sizes) // layout.block_entries
    spans = (cell_ends - 1) // layout.block_entries - first_block + 1
    for queries in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["vector"])
    ):
        vectors = _to_matrix(queries["vector"], layout.dimension)
        for query_id, query in zip(queries["vec_id"].to_pylist(), vectors, strict=True):
            cells = np.sort(layout.nearest_cells(query, candidates))
            blocks, lengths = np.unique(
                _concat_ranges(first_block[cells], spans[cells]), return_counts=True
            )
            cells_per_block = to_list_array(cells.repeat(spans[cells]), lengths)
            query_columns = [[value] * len(blocks) for value in (query_id, query)]
            yield pa.record_batch(
                [blocks, *query_columns, cells_per_block], _PROBE_SCHEMA
            )


def _rerank(
    probes: pa.Table, entries: pa.Table, dimension: int, k: int
) -> Iterator[dict]:
    entries = entries.sort_by("cell")
    cells = entries["cell"].to_numpy()
    ids = entries["vec_id"].to_numpy()
    vectors, queries = (
        _to_matrix(table["vector"], dimension) for table in (entries, probes)
    )
    for query_id, query, cell_list in zip(
        probes["vec_id"].to_pylist(), queries, probes["cells"]
    ):
        probed_cells = cell_list.values.to_numpy()
        starts = cells.searchsorted(probed_cells)
        indices = _concat_ranges(
            starts, cells.searchsorted(probed_cells, "right") - starts
        )
        yield _build_match_row(
            query_id, query, ids[indices], vectors.take(indices, axis=0), k
        )


def _build_match_row(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> dict:
    """Build a ``_MATCHES_SCHEMA`` row of the top ``k + 1`` entries, as one may be a self-match."""
    indices, scores = top_k_by_inner_product(query, vectors, ids, k + 1)
    return {"query_id": query_id, "vec_id": ids[indices], "score": scores}


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    scored = matches.select("query_id", F.inline(F.arrays_zip("vec_id", "score")))
    neighbours = scored.where("vec_id != query_id")
    top_k = top_per_group(
        neighbours, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return (starts + lengths - np.cumsum(lengths)).repeat(lengths) + np.arange(
        lengths.sum()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert a list array to a matrix, zero-padding or truncating each row to ``dimension``."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return np.ascontiguousarray(matrix[:, :dimension])
