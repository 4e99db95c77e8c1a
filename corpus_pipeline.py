"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every
stage except the last preserves its input columns. Ids and texts may be null or duplicated, extra
columns pass through regardless of their names, and empty input produces empty output.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.jobs import corpus_pieces, corpus_quality_model
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack
from tallyhouse.llm.quality import with_quality
from tallyhouse.llm.rows import ROW, nest_row, unnest_row
from tallyhouse.llm.substrings import remove_repeats
from tallyhouse.llm.tables import repartition_small_table, read_corpus
from tallyhouse.operators.quality import compute_table_fingerprint
from tallyhouse.storage import files
from tallyhouse.storage.warehouse import Warehouse, temporary_scratch

log = logging.getLogger(__name__)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are classified as junk or toxic, or that contain no words."""
    scored_df = with_quality(_nest_documents(docs), corpus_quality_model(spark, sf_dir))
    return unnest_row(scored_df.filter("keep"))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, update ``n_chars``, and drop documents that lose all words."""
    has_removals = F.col("n_removed") > 0
    deduped_df = remove_repeats(_nest_documents(docs)).filter(
        ~has_removals | (F.col("n_removed") < F.col("n_words"))
    )
    n_chars = F.when(has_removals, F.length("text")).otherwise(F.col(ROW)["n_chars"])
    return unnest_row(deduped_df, text=F.col("text"), n_chars=n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their packed positions and token ids.

    A null text yields a single piece containing only the end token.
    """
    packed_df = pack(corpus_pieces(docs))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality", keep_clean),
    ("near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    Each result is written to a table named after its stage in ``output_dir`` (default: a new
    scratch directory), and the stage's temporary tables are then removed. A rerun with the same
    ``output_dir`` resumes after the last completed stage, or fails if the documents or labels differ.
    """
    warehouse = Warehouse(spark, output_dir)
    if output_dir:
        _validate_input_source(warehouse, sf_dir)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if warehouse.exists(name):
            docs = warehouse.read(name)
        else:
            with temporary_scratch(spark):
                docs = warehouse.publish(
                    name, stage(spark, repartition_small_table(docs), sf_dir)
                )
        log.info("the result of %s lies in %s", name, warehouse.path(name))
    return docs


def _validate_input_source(warehouse: Warehouse, sf_dir: str) -> None:
    """Record the input fingerprints on the first run and verify that later runs match them."""
    spark = warehouse.spark
    fingerprint_path = warehouse.path("input.txt")
    fingerprints = "".join(
        f"{name}: {compute_table_fingerprint(read_corpus(spark, sf_dir, name))}\n"
        for name in ("documents", "labels")
    )
    if files.exists(spark, fingerprint_path):
        if files.read_text(spark, fingerprint_path) != fingerprints:
            raise ValueError(
                f"{warehouse.root} was begun with other documents or labels"
            )
    elif any(warehouse.exists(name) for name, _ in STAGES):
        raise ValueError(
            f"{warehouse.root} holds tables that weren't made by this pipeline"
        )
    else:
        files.publish_text(spark, fingerprint_path, fingerprints)


def _nest_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside its id and text to avoid column name collisions."""
    return nest_row(docs, doc_id=F.col("doc_id"), text=F.col("text"))
