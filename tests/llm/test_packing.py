import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.jobs import BYTE_TOKENIZER, END_ID, WORD_TOKENIZER, pack_documents
from tallyhouse.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack,
    plan_runs,
)
from tallyhouse.llm.tokens import DocumentEncoder, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_reference_tokenizer,
    generate_text,
    read_rows,
    table,
)


def pack_sequentially(lengths, capacity):
    large = sorted(n for n in lengths if 3 * n > capacity)
    bins = []
    while large:
        bins.append([large.pop()])
        if candidates := [n for n in large if n + bins[-1][0] <= capacity]:
            large.remove(candidates[-1])
            bins[-1].append(candidates[-1])
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidates := [
            bin_items for bin_items in bins if sum(bin_items) + length <= capacity
        ]:
            max(candidates, key=sum).append(length)
        else:
            bins.append([length])
    return sorted(map(sum, bins))


def get_sequence_token_counts(placements, capacity):
    """Return the sorted token counts of the packed sequences.

    Asserts that the (sequence, offset, length) placements are contiguous and within capacity.
    """
    token_counts = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == token_counts[sequence]
        token_counts[sequence] += length
    assert (
        list(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values(), default=0) <= capacity
    )
    return sorted(token_counts.values())


@settings(deadline=None, max_examples=400, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_plan_matches_sequential_packing(histogram):
    placements = [
        (run.first + sequence, run.offset + slot * run.length, run.length)
        for run in plan_runs(histogram, 30)
        for sequence in range(run.sequences)
        for slot in range(run.each)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert get_sequence_token_counts(placements, 30) == pack_sequentially(
        list(Counter(histogram).elements()), 30
    )


def test_handles_duplicate_rows_and_skewed_or_invalid_lengths(spark, as_if_large):
    lengths = [7] * 300 + list(range(1, 51)) * 3
    input_rows = [(length, "x", "y") for length in [*lengths, None, 0, 51]]
    pieces_df = table(spark, input_rows, "length int, rank string, offset string")
    rows = pack(pieces_df, 50).collect()
    assert {row.length for row in rows if row.sequence_id is None} == {None, 0, 51}
    assert {row.rank for row in rows} == {"x"}
    placements = [
        (r.sequence_id, r.offset, r.length) for r in rows if r.sequence_id is not None
    ]
    assert get_sequence_token_counts(placements, 50) == pack_sequentially(lengths, 50)
    assert Counter(pack(pieces_df.repartition(7), 50).collect()) == Counter(rows)
    assert pack(pieces_df.limit(0)).collect() == []


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_unpacked_sequences_match_reference_tokenizer(spark, name):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(20_000, 1)]
    encoder = DocumentEncoder(read_tokenizer(name), END_ID)
    packed_df = pack(split_into_pieces(documents(spark, texts), encoder, 64), 64)
    sequences = {
        key: np.frombuffer(ids, "<u4")
        for key, ids, _ in assemble_sequences(packed_df).collect()
    }
    actual = [[] for _ in texts]
    for row in sorted(packed_df.collect()):
        assert row.start == len(actual[row.doc_id]) == 64 * row.piece
        actual[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert actual == encode_with_reference_tokenizer(texts, name)


def test_sample_data_packing_is_lossless_and_near_optimal(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    rows = pack_documents(spark, sample_dir).collect()
    expected = [
        (doc["doc_id"], start // 4096, start, len(piece), zlib.crc32(piece))
        for doc, ids in zip(
            docs,
            encode_with_reference_tokenizer(doc["text"] for doc in docs),
            strict=True,
        )
        for start in range(0, len(ids), 4096)
        for piece in [np.array(ids[start : start + 4096], "<u4")]
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    token_counts = get_sequence_token_counts(
        [(row.sequence_id, row.offset, row.length) for row in rows], 4096
    )
    assert len(token_counts) <= ceil(sum(token_counts) / 4096) + 1
