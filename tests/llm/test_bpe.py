import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.bpe import ByteBpe
from tallyhouse.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, encode_and_decode
from tallyhouse.llm.tokens import read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_rows

TEXT_FRAGMENTS = [
    *"aas'tdm 1!\n\té٤ ",
    "'re",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
    "<|",
    "🙂",
]


@pytest.fixture(scope="module")
def codec():
    return ByteBpe(read_tokenizer(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_encode_matches_reference_tokenizer(codec, library, texts):
    encoded = codec.encode_batch(pa.array(texts))
    assert encoded.to_pylist() == [library.encode(text).ids for text in texts]
    assert codec.decode_batch(encoded).to_pylist() == texts


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_matches_reference_tokenizer(codec, library, ids):
    decoded = codec.decode_batch(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_splits_words_only_at_byte_pairs_absent_from_vocab(codec, library):
    assert not any("qz" in token for token in library.get_vocab())
    assert codec.fragments(pa.array(["iraqzone there"])).to_pylist() == [
        [b"iraq", b"zone", b" there"]
    ]


def test_round_trips_edge_case_duplicate_and_long_texts(spark, codec, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(300_000, 1),
        "ab" * 100_000,
    ]
    encoded_df = documents(spark, texts).withColumn("ids", codec.encode("text"))
    for row in encoded_df.withColumn("back", codec.decode("ids")).collect():
        assert (row.ids, row.back) == (
            library.encode(row.text or "").ids,
            row.text or "",
        )
    assert encoded_df.limit(0).collect() == []


def test_handles_null_ids_and_invalid_utf8(spark, codec):
    null_ids = F.lit(None).cast("array<int>")
    mixed_ids = F.array(F.lit(None), F.lit(-1), F.lit(64))
    invalid_utf8 = codec.decode(codec.encode(F.lit(b"a\xff").cast("string")))
    row = (
        spark.range(1)
        .select(codec.decode(null_ids), codec.decode(mixed_ids), invalid_utf8)
        .first()
    )
    assert tuple(row) == ("", "a", "a�")


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="end_of_word_suffix, normalizer"):
        ByteBpe(read_tokenizer(WORD_TOKENIZER))


def test_sample_data_encoding_matches_reference_tokenizer(spark, sample_dir, library):
    def build_expected_row(doc):
        ids = library.encode(doc["text"]).ids
        texts = ",".join(map(str, ids)), doc["text"]
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    rows = encode_and_decode(spark, sample_dir).collect()
    assert sorted(rows) == sorted(
        map(build_expected_row, read_rows(sample_dir, "documents"))
    )
