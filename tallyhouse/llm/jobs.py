"""Job entry points that run each operator on a full corpus table and report the result.

Reports contain digests of texts and token ids, which keeps them small and makes runs comparable.
``tokenizer_dir`` is the directory of tokenizer files and defaults to the value of TOKENIZER_DIR.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import multi_index, packing, quality
from tallyhouse.llm.bpe import ByteBpe
from tallyhouse.llm.fingerprints import with_fingerprint
from tallyhouse.llm.near_duplicates import SIMILARITY_THRESHOLD, with_duplicate_classes
from tallyhouse.llm.sharding import with_shards
from tallyhouse.llm.substrings import AnchorScheme, remove_repeats
from tallyhouse.llm.tables import repartition_small_table, read_corpus
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokens import DocumentEncoder, read_tokenizer
from tallyhouse.llm.warc import read_warc, write_warc
from tallyhouse.storage.warehouse import Warehouse

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on labelled documents, grade every document and flag those to keep."""
    graded = quality.with_quality(
        _read_texts(spark, data_dir), corpus_quality_model(spark, data_dir)
    )
    return graded.drop("text")


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, and list the records read back."""
    archive_dir = Warehouse(spark, output_dir).path("page_archive")
    write_warc(read_corpus(spark, data_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir).drop("payload")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's shingle sketch and estimated distinct shingle count."""
    return with_fingerprint(_read_texts(spark, data_dir)).drop("text")


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    every: int = 20,
    recall: float = 0.95,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by ``every``."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % every == 0)
    index = multi_index.build_index(embeddings)
    num_candidates = multi_index.tune_candidate_count(index, queries, k, recall)
    return multi_index.search(index, queries, k, num_candidates)


def remove_repeated_passages(
    spark: SparkSession, data_dir: str, *, window: int = 35
) -> DataFrame:
    """Remove repeated passages of ``window`` words and report what remains of each document."""
    cleaned = remove_repeats(_read_texts(spark, data_dir), AnchorScheme(window))
    kept_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_text, 256).alias("kept_sha256")
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every document through byte-level BPE encoding and decoding."""
    codec = ByteBpe(read_tokenizer(BYTE_TOKENIZER, tokenizer_dir))
    encoded = _read_texts(spark, data_dir).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def pack_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the placement of each piece."""
    return packing.pack(
        corpus_pieces(_read_texts(spark, data_dir), tokenizer_dir).drop("ids")
    )


def store_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids as wavelet matrices, and list the documents read back."""
    token_dir = Warehouse(spark, output_dir).path("token_files")
    write_token_files(
        read_corpus(spark, data_dir, "documents"),
        _load_encoder(tokenizer_dir),
        token_dir,
    )
    return (
        read_token_files(spark, token_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def classify_near_duplicates(
    spark: SparkSession, data_dir: str, *, similarity: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Label each document with the smallest id among its exact and near duplicates."""
    return with_duplicate_classes(_read_texts(spark, data_dir), similarity).drop("text")


def shard_documents(
    spark: SparkSession, data_dir: str, *, shards: int = 40, seed: int = 0
) -> DataFrame:
    """Assign documents to shards with equal row counts, stratified by source.

    ``law`` names the quantity balanced across shards. Unlike hash partitioning by key, assignments
    are not stable when a shard is added, so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded = with_shards(docs, shards, seed=seed).drop("source")
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def corpus_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train a quality classifier on the corpus's labels."""
    ratings = quality.labels_to_ratings(read_corpus(spark, data_dir, "labels"))
    return quality.fit_quality(read_corpus(spark, data_dir, "documents"), ratings)


def corpus_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into pieces that fit a sequence: one row each, with token ids and checksum."""
    pieces = packing.split_into_pieces(
        docs.select("doc_id", "text"), _load_encoder(tokenizer_dir)
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_table(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def _load_encoder(tokenizer_dir: str | None) -> DocumentEncoder:
    return DocumentEncoder(read_tokenizer(WORD_TOKENIZER, tokenizer_dir), END_ID)
