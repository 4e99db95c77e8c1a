"""Pack documents into training sequences: pair the large pieces, then best-fit the small ones.

Pieces of equal length are interchangeable, so the packing is planned on the histogram of lengths,
which has at most ``capacity`` entries regardless of corpus size. The result matches packing all
pieces on a single node, while the pieces themselves only have to be ranked.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import chunked_udf
from tallyhouse.llm.ordering import materialize_with_row_ids, with_offset
from tallyhouse.llm.rows import ROW, nest_row, text_or_empty, unnest_row
from tallyhouse.llm.tokens import ENCODE_BATCH_BYTES, ID_BYTES, DocumentEncoder
from tallyhouse.operators.python_tasks import make_arrow_udf

SEQUENCE_CAPACITY = 4096

_PLACEMENT_TYPE = pa.struct({"sequence_id": pa.int64(), "offset": pa.int64()})


class PlacementRun(NamedTuple):
    """Equal-length pieces placed in consecutive sequences, ``each`` per sequence from ``offset``."""

    length: int
    first: int
    sequences: int
    each: int
    offset: int


class _OpenSequences(NamedTuple):
    """Consecutive sequences that each have ``room`` tokens of remaining capacity."""

    room: int
    first: int
    sequences: int


def split_into_pieces(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = SEQUENCE_CAPACITY,
    *,
    text: str = "text"
) -> DataFrame:
    """Return one row per piece, replacing the text with ``piece``, ``start``, ``length``, ``ids``.

    Only documents longer than ``capacity`` tokens are split, into full pieces and a remainder. Null
    or empty text yields one piece containing the end token id.
    """
    max_bytes = capacity * ID_BYTES

    def encode_and_split(texts: pa.Array) -> pa.Array:
        encoded = encoder.encode(texts)
        return pa.array(
            [
                [ids[i : i + max_bytes] for i in range(0, len(ids), max_bytes)]
                for ids in encoded
            ]
        )

    split_udf = chunked_udf(encode_and_split, pa.list_(pa.binary()), ENCODE_BATCH_BYTES)
    encoded_df = nest_row(docs, pieces=split_udf(text_or_empty(text)))
    return unnest_row(
        encoded_df.select(ROW, F.posexplode("pieces").alias("piece", "ids")),
        piece=F.col("piece"),
        start=F.col("piece").cast("long") * capacity,
        length=(F.octet_length("ids") / ID_BYTES).cast("long"),
        ids=F.col("ids"),
    ).drop(text)


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, *, length: str = "length"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, both zero-based and without gaps.

    Pieces of equal length are ordered by content hash, so the result doesn't depend on
    partitioning. Duplicate rows are placed separately. Pieces whose length is null or outside 1 to
    ``capacity`` can't be placed and get nulls. Input columns are preserved unless an output column
    has the same name. Empty input produces no sequences.
    """
    size = F.col(length).cast("long")
    sized_df = nest_row(pieces, size=F.when(size.between(1, capacity), size))
    indexed_df = materialize_with_row_ids(
        sized_df.withColumn("content", F.xxhash64(F.col(ROW).cast("string"))), "row_no"
    )
    histogram = dict(indexed_df.groupBy("size").count().collect())
    num_invalid = histogram.pop(None, 0)
    ranked_df = with_offset(indexed_df, ["size", "content", "row_no"], "rank")
    placement = _place(plan_runs(histogram, capacity), F.col("rank") - num_invalid)
    placed_df = ranked_df.select(ROW, placement.alias("place"))
    return unnest_row(
        placed_df, sequence_id=F.col("place.sequence_id"), offset=F.col("place.offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` and its pieces' start ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    sequences_df = (
        packed_df.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces)
    )
    return sequences_df.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def plan_runs(histogram: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Build a bin-packing plan from a histogram of piece lengths.

    Identically filled sequences are handled as a group, and each length splits or adds at most four
    groups, so the plan's size is bounded by ``capacity`` alone.
    """
    large_counts = {
        length: count for length, count in histogram.items() if 3 * length > capacity
    }
    runs, open_groups = _pair_large_pieces(large_counts, capacity)
    next_id = sum(group.sequences for group in open_groups)
    for length in sorted(histogram.keys() - large_counts.keys(), reverse=True):
        remaining = histogram[length]
        while remaining:
            best_fit = bisect_left(open_groups, (length,))
            if best_fit < len(open_groups):
                group = open_groups.pop(best_fit)
            else:
                group = _OpenSequences(
                    capacity, next_id, max(remaining // (capacity // length), 1)
                )
                next_id += group.sequences
            # A sequence remains the best fit as long as another piece of this length fits.
            per_sequence = min(group.room // length, remaining)
            filled = min(group.sequences, remaining // per_sequence)
            runs.append(
                PlacementRun(
                    length, group.first, filled, per_sequence, capacity - group.room
                )
            )
            insort(
                open_groups,
                _OpenSequences(group.room - per_sequence * length, group.first, filled),
            )
            if filled < group.sequences:
                insort(
                    open_groups,
                    _OpenSequences(
                        group.room, group.first + filled, group.sequences - filled
                    ),
                )
            remaining -= filled * per_sequence
    return runs


def _pair_large_pieces(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[PlacementRun], list[_OpenSequences]]:
    """Greedily pair the longest remaining piece with the longest one that fits alongside it.

    A sequence holds at most two pieces longer than a third of ``capacity``, and this greedy
    pairing yields a maximum matching.
    """
    remaining = dict(histogram)
    lengths = sorted(histogram)
    runs, open_groups, next_id = [], [], 0
    while lengths:
        longest = lengths[-1]
        num_candidates = len(lengths) - (remaining[longest] == 1)
        num_fitting = bisect_right(lengths, capacity - longest, hi=num_candidates)
        members = [longest, *lengths[max(num_fitting - 1, 0) : num_fitting]]
        num_sequences = min(
            remaining[length] // members.count(length) for length in members
        )
        for offset, length in zip((0, longest), members, strict=False):
            runs.append(PlacementRun(length, next_id, num_sequences, 1, offset))
            remaining[length] -= num_sequences
            if not remaining[length]:
                lengths.pop(bisect_left(lengths, length))
        open_groups.append(
            _OpenSequences(capacity - sum(members), next_id, num_sequences)
        )
        next_id += num_sequences
    return runs, sorted(open_groups)


def _place(runs: list[PlacementRun], rank: Column) -> Column:
    """Map a piece's rank by ascending length to its placement; negative ranks get nulls."""
    run_table = np.array(sorted(runs) or [PlacementRun(1, 0, 0, 1, 0)], np.int64)
    length, first_id, num_sequences, per_sequence, offset = run_table.T
    start_ranks = np.cumsum(num_sequences * per_sequence) - num_sequences * per_sequence

    def lookup_placements(ranks: pa.Array) -> pa.Array:
        rank_values = ranks.to_numpy()
        run_idx = np.searchsorted(start_ranks, rank_values, side="right") - 1
        sequence_idx, piece_idx = np.divmod(
            rank_values - start_ranks[run_idx], per_sequence[run_idx]
        )
        fields = [
            first_id[run_idx] + sequence_idx,
            offset[run_idx] + piece_idx * length[run_idx],
        ]
        return pa.StructArray.from_arrays(
            [pa.array(values, mask=rank_values < 0) for values in fields],
            type=_PLACEMENT_TYPE,
        )

    return make_arrow_udf(lookup_placements, _PLACEMENT_TYPE)(rank)
