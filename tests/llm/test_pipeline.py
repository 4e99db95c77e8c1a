from collections import Counter
from unittest.mock import patch

import pytest

import corpus_pipeline
from tallyhouse.llm.rows import stored
from tallyhouse.llm.tables import SCHEMAS
from tests.llm.corpus import (
    encode_with_reference_tokenizer,
    generate_text,
    table,
    write_corpus,
)

PASSAGE = generate_text(50, 900)
TEXTS = {
    **{n: generate_text(60, n) for n in range(30)},
    # Synthetic low-quality documents for training the classifier.
    **{n: generate_text(60, n).replace(" ", "!!! ") for n in range(30, 60)},
    60: generate_text(60, 0),
    61: f"{generate_text(60, 1)} more",
    62: f"{generate_text(70, 62)}\n{PASSAGE}",
    63: f"{PASSAGE} {generate_text(30_000, 63)}",
    64: PASSAGE,
    65: None,
}
RETAINED_TEXTS = {
    **{n: TEXTS[n] for n in range(30)},
    62: generate_text(70, 62),
    63: generate_text(30_000, 63),
}
DOCUMENTS = [(n, text, "en", None, text and len(text)) for n, text in TEXTS.items()]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    labels = [(n, int(n < 30), 0) for n in range(5, 55)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=DOCUMENTS, labels=labels
    )


def assert_retained_texts_packed(pieces_df):
    token_counts = Counter()
    for row in pieces_df.collect():
        token_counts[row.doc_id] += row.length
    assert token_counts == dict(
        zip(
            RETAINED_TEXTS,
            map(len, encode_with_reference_tokenizer(RETAINED_TEXTS.values())),
            strict=True,
        )
    )


def test_packed_output_reflects_all_stages(spark, corpus_dir):
    assert_retained_texts_packed(corpus_pipeline.run(spark, corpus_dir))


def test_interrupted_run_resumes_and_cleans_up_intermediate_tables(
    spark, corpus_dir, configure, tmp_path
):
    output_dir = str(tmp_path / "output")
    checkpoint_dir = tmp_path / "scratch"
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", str(checkpoint_dir))
    failure_patch = patch.object(
        corpus_pipeline, "drop_near_duplicates", side_effect=InterruptedError
    )
    with failure_patch, pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus_dir, output_dir)
    with patch.object(
        corpus_pipeline, "corpus_quality_model", side_effect=AssertionError
    ):
        assert_retained_texts_packed(corpus_pipeline.run(spark, corpus_dir, output_dir))
    assert [*checkpoint_dir.glob("*")] and not [*checkpoint_dir.glob("*/*/rows")]


def test_rejects_output_dir_initialized_with_different_inputs(
    spark, warehouse, tmp_path
):
    def run_pipeline(text, quality):
        docs = [(1, text, None, None, None)]
        labels = [(1, quality, 0)]
        data_dir = write_corpus(tmp_path, documents=docs, labels=labels)
        corpus_pipeline.run(spark, data_dir, warehouse.root)

    with patch.object(corpus_pipeline, "STAGES", []):
        run_pipeline("this", 1)
    for changed_input in (("that", 1), ("this", 0)):
        with pytest.raises(ValueError, match="other documents or labels"):
            run_pipeline(*changed_input)


def test_rejects_stage_table_not_created_by_pipeline(spark, corpus_dir, warehouse):
    warehouse.replace("quality", spark.range(1))
    with pytest.raises(ValueError, match="weren't made by this pipeline"):
        corpus_pipeline.run(spark, corpus_dir, warehouse.root)


def test_stages_handle_null_ids_duplicate_rows_and_column_collisions(spark, corpus_dir):
    null_id_row = (None, generate_text(60, 70), None, None, None)
    input_rows = [(*row, "a", "b", "c") for row in [*DOCUMENTS, null_id_row] * 2]
    docs = table(
        spark,
        input_rows,
        f"{SCHEMAS['documents']}, keep string, n_removed string, row string",
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        input_dtypes, docs = docs.dtypes, stored(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
    expected = [
        *((n, text, "en", None, len(text)) for n, text in RETAINED_TEXTS.items()),
        null_id_row,
    ]
    assert Counter(map(tuple, docs.collect())) == Counter(
        (*row, "a", "b", "c") for row in expected
    )
    assert {row.doc_id for row in packing_stage(spark, docs, corpus_dir).collect()} == {
        *RETAINED_TEXTS,
        None,
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
