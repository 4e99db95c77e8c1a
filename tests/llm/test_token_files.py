import io
import zlib
from itertools import accumulate, chain
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tallyhouse.llm import token_files, wavelet
from tallyhouse.llm.jobs import END_ID, WORD_TOKENIZER, store_tokens
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokens import DocumentEncoder, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_reference_tokenizer,
    generate_text,
    read_rows,
    table,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(40_000, 1),
    *(generate_text(n, n) for n in range(60)),
]


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(read_tokenizer(WORD_TOKENIZER), END_ID)


@pytest.fixture(scope="module")
def folder(spark, encoder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("token files"))
    manifest = write_token_files(
        documents(spark, TEXTS), encoder, path, shards=3, file_tokens=999
    )
    assert manifest.count() > 6
    return path


@settings(deadline=None, max_examples=150, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 70_000), min_size=1), st.data())
def test_wavelet_matrix_queries_match_plain_list(tokens, data):
    buffer = io.BytesIO()
    with patch.object(wavelet, "BLOCK_BITS", 8):
        wavelet.write_matrix(buffer.write, np.array(tokens, np.uint32), {})
    matrix = wavelet.WaveletMatrix(pa.BufferReader(buffer.getvalue()))
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(len(tokens))).tolist()
        == tokens
    )
    token = data.draw(st.sampled_from([*tokens, 77_777]))
    start, stop = (data.draw(st.integers(-2, len(tokens) + 2)) for _ in range(2))
    positions = [
        n for n, value in enumerate(tokens) if value == token and start <= n < stop
    ]
    assert matrix.find(token, start, stop).tolist() == positions
    assert matrix.count(token, start, stop) == len(positions)


def test_round_trip_preserves_document_order_across_files(spark, folder):
    rows = sorted(read_token_files(spark, folder).collect())
    expected = encode_with_reference_tokenizer(TEXTS)
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )


def test_token_count_find_and_lookup_match_reference(spark, folder):
    ids = encode_with_reference_tokenizer(TEXTS)
    flat_ids = list(chain.from_iterable(ids))
    token = flat_ids[-2]
    counts = token_files.count_tokens(
        spark, folder, [token, END_ID, 49_000], 10, 290_000
    ).collect()
    assert dict(counts) == {
        n: flat_ids[10:290_000].count(n) for n in (token, END_ID, 49_000)
    }

    matches = sorted(token_files.find_token(spark, folder, token).collect())
    assert [row.position for row in matches] == [
        n for n, value in enumerate(flat_ids) if value == token
    ]
    assert all(ids[row.doc_id][row.offset] == token for row in matches)

    valid_positions = [*range(0, len(flat_ids), 997), len(flat_ids) - 1]
    positions_df = table(
        spark, zip([*valid_positions, 0, None, -1, len(flat_ids)]), "position bigint"
    )
    actual = token_files.lookup_tokens(positions_df, folder).collect()
    assert sorted(actual) == [(n, flat_ids[n]) for n in valid_positions]


def test_range_query_prunes_files_outside_range(spark, encoder, tmp_path):
    path = str(tmp_path)
    write_token_files(
        documents(spark, ["a b"] * 4), encoder, path, shards=1, file_tokens=3
    )
    first, _, _, last = sorted(tmp_path.glob("*.wavelet"))
    # Truncate the first and last files so that any query that opens them fails.
    for file in (first, last):
        file.write_bytes(b"")
    assert token_files.count_tokens(spark, path, [END_ID], 3, 9).collect() == [
        (END_ID, 2)
    ]
    assert token_files.find_token(spark, path, END_ID, 4, 8).collect() == [(5, 1, 2)]
    assert token_files.count_tokens(spark, path, [END_ID], 12).collect() == [
        (END_ID, 0)
    ]
    with pytest.raises(PythonException, match="the size that the manifest lists"):
        token_files.find_token(spark, path, END_ID, 3, 10).collect()


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(
    spark, encoder, tmp_path
):
    input_rows = [
        (2, "b c", 0, 0),
        (None, "a", 0, 0),
        (2, "b c", 0, 0),
        (-1, None, 0, 0),
    ]
    docs_df = table(
        spark, input_rows, "doc_id bigint, text string, text_hash int, _range int"
    )
    write_token_files(docs_df, encoder, str(tmp_path))
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").drop("ids").collect()
    assert rows == [(None, 0, 2), (-1, 2, 1), (2, 3, 3), (2, 6, 3)]


def test_empty_input_writes_no_token_files(spark, encoder, tmp_path):
    assert write_token_files(documents(spark, []), encoder, str(tmp_path)).count() == 0
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_read_fails_on_corrupt_file(spark, encoder, tmp_path):
    write_token_files(documents(spark, [generate_text(500, 1)]), encoder, str(tmp_path))
    [file] = tmp_path.glob("*.wavelet")
    # Flip one bit to simulate corruption.
    content = bytearray(file.read_bytes())
    content[20] ^= 1
    file.write_bytes(content)
    with pytest.raises(PythonException, match="decompression error"):
        read_token_files(spark, str(tmp_path)).collect()


def test_sample_is_stored_losslessly_in_under_two_bytes_per_token(
    spark, sample_dir, tmp_path
):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")
    )
    ids = encode_with_reference_tokenizer(text for _, text in docs)
    *starts, total_tokens = accumulate(map(len, ids), initial=0)
    assert sorted(store_tokens(spark, sample_dir, str(tmp_path)).collect()) == [
        (doc_id, start, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for (doc_id, _), start, doc_tokens in zip(docs, starts, ids, strict=True)
    ]
    assert (
        sum(file.stat().st_size for file in Path(tmp_path).rglob("*.wavelet"))
        < 1.6 * total_tokens
    )
