"""Store a tokenized corpus in wavelet matrix files that serve as both training data and index.

Positions are global token offsets, ordered by document id. A query over ``[start, stop)`` opens
only the files that overlap that range.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import shard_files
from tallyhouse.llm.batches import iter_chunk_slices
from tallyhouse.llm.ordering import RANGE, compute_range_bounds, with_offset
from tallyhouse.llm.rows import stored, text_or_empty
from tallyhouse.llm.shard_files import StagedFile, ManifestEntry
from tallyhouse.llm.tokens import ID_BYTES, ID_TYPE, DocumentEncoder
from tallyhouse.llm.wavelet import WaveletMatrix, write_matrix
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.python_tasks import Batches, map_batches
from tallyhouse.session import parallelism
from tallyhouse.sources.literals import create_small_df
from tallyhouse.storage import files
from tallyhouse.storage.warehouse import leaving_no_scratch

_SORT_COLUMNS = ["doc_id", "text_hash"]
_POSITIONS_PER_RANGE = 2**22
_MAX_POSITION = 2**62
_MANIFEST_SCHEMA = pa.schema(
    shard_files.FILE_FIELDS | {"documents": pa.int64(), "tokens": pa.int64()}
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_COUNT_SCHEMA = pa.schema({"token": pa.int64(), "occurrences": pa.int64()})
_OCCURRENCE_SCHEMA = pa.schema(
    {"position": pa.int64(), "doc_id": pa.int64(), "offset": pa.int64()}
)
_TOKEN_SCHEMA = pa.schema({"position": pa.int64(), "token": pa.int64()})


@leaving_no_scratch
def write_token_files(
    docs: DataFrame,
    encoder: DocumentEncoder,
    folder: str,
    *,
    shards: int | None = None,
    shard_bytes: int = 2**30,
    file_tokens: int = 2**23,
) -> DataFrame:
    """Tokenize ``text``, write the ids in ascending ``doc_id`` order, and return the manifest.

    Documents are range-partitioned into about ``shards`` shards (default: one per shuffle
    partition), or more to keep each near ``shard_bytes`` of text. A shard rolls over to a new file
    at the first document boundary at or past ``file_tokens``, which bounds task memory. Texts are
    shuffled once and tokenized in the task that writes them.

    A null or empty text produces only the end token. Null ids sort first, ties are broken by a hash
    of the text, and duplicate rows are preserved. Other columns are ignored. Empty input produces
    an empty manifest and no files.
    """
    uri = shard_files.prepare_output_folder(docs.sparkSession, folder)
    text = text_or_empty("text")
    texts_df = docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text")
    )
    shards = shards or parallelism(docs.sparkSession)
    ranges = compute_range_bounds(
        texts_df, _SORT_COLUMNS, shards, F.octet_length("text") + 1, shard_bytes
    )
    sorted_df = ranges.deal(ranges.assign(texts_df)).sortWithinPartitions(
        *_SORT_COLUMNS
    )

    def encode_documents(batches: Batches) -> Iterator[tuple[int, int | None, bytes]]:
        for batch in batches:
            keys = batch[RANGE].to_pylist(), batch["doc_id"].to_pylist()
            yield from zip(*keys, encoder.encode(batch["text"]), strict=True)

    def write_shard(batches: Batches) -> Batches:
        for shard, shard_docs in groupby(encode_documents(batches), itemgetter(0)):
            for file_index, first_doc in enumerate(shard_docs):
                with StagedFile(uri) as file:
                    file_stats = _write_file(
                        file, chain([first_doc], shard_docs), file_tokens
                    )
                    entry = file.publish(shard, file_index, ".wavelet")
                yield pa.RecordBatch.from_pylist([entry | file_stats], _MANIFEST_SCHEMA)

    manifest_df = stored(map_batches(sorted_df, write_shard, _MANIFEST_SCHEMA))
    return shard_files.commit(
        with_offset(manifest_df, ["file"], "start", F.col("tokens")), folder
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` position, ``n_tokens`` and ``ids``."""

    def read_documents(file: pa.NativeFile, entry: ManifestEntry) -> Batches:
        matrix = WaveletMatrix(file)
        bounds = matrix.attached("bounds").to_numpy()
        buffers = (bounds * ID_BYTES).astype(np.int32), matrix.decode().astype(
            ID_TYPE, copy=False
        )
        ids = pa.Array.from_buffers(
            pa.binary(), len(bounds) - 1, [None, *map(pa.py_buffer, buffers)]
        )
        columns = [
            matrix.attached("doc_ids"),
            entry["start"] + bounds[:-1],
            np.diff(bounds),
            ids,
        ]
        documents = pa.record_batch(columns, _DOCUMENT_SCHEMA)
        yield from (documents[chunk] for chunk in iter_chunk_slices(ids))

    return shard_files.scan_committed_files(
        spark, folder, read_documents, _DOCUMENT_SCHEMA
    )


def count_tokens(
    spark: SparkSession,
    folder: str,
    tokens: Sequence[int],
    start: int = 0,
    stop: int = _MAX_POSITION,
) -> DataFrame:
    """Count the occurrences of each token in ``[start, stop)`` without decoding the files."""
    unique_tokens = sorted(set(tokens))

    def count_in_file(file: pa.NativeFile, entry: ManifestEntry) -> Batches:
        matrix = WaveletMatrix(file)
        file_start = entry["start"]
        counts = [
            matrix.count(token, start - file_start, stop - file_start)
            for token in unique_tokens
        ]
        yield pa.record_batch([unique_tokens, counts], _COUNT_SCHEMA)

    counts_df = shard_files.scan_committed_files(
        spark, folder, count_in_file, _COUNT_SCHEMA, _overlaps_range(start, stop)
    )
    zeros_df = create_small_df(
        spark, ((token, 0) for token in unique_tokens), "token long, occurrences long"
    )
    return (
        counts_df.union(zeros_df)
        .groupBy("token")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def find_token(
    spark: SparkSession,
    folder: str,
    token: int,
    start: int = 0,
    stop: int = _MAX_POSITION,
) -> DataFrame:
    """Return ``position``, ``doc_id`` and ``offset`` for each occurrence in ``[start, stop)``."""

    def find_in_file(file: pa.NativeFile, entry: ManifestEntry) -> Batches:
        matrix = WaveletMatrix(file)
        file_start = entry["start"]
        positions = matrix.find(token, start - file_start, stop - file_start)
        bounds = matrix.attached("bounds").to_numpy()
        doc_indices = np.searchsorted(bounds, positions, side="right") - 1
        columns = [file_start + positions, matrix.attached("doc_ids").take(doc_indices)]
        yield pa.record_batch(
            [*columns, positions - bounds[doc_indices]], _OCCURRENCE_SCHEMA
        )

    return shard_files.scan_committed_files(
        spark, folder, find_in_file, _OCCURRENCE_SCHEMA, _overlaps_range(start, stop)
    )


def lookup_tokens(positions_df: DataFrame, folder: str) -> DataFrame:
    """Return the ``token`` at each distinct ``position``, dropping null and out-of-range ones."""
    spark = positions_df.sparkSession
    uri = files.qualify_path(spark, folder)
    bin_sql = f"div {_POSITIONS_PER_RANGE}"
    # Binning positions turns the position-to-file range join into an equi-join.
    file_bins = F.expr(
        f"explode(sequence(start {bin_sql}, (start + tokens - 1) {bin_sql}))"
    )
    manifest_df = shard_files.read_manifest(spark, folder).select(
        "*", file_bins.alias("stretch")
    )
    binned_df = positions_df.selectExpr(
        "cast(position AS bigint)", f"position {bin_sql} AS stretch"
    )
    candidates_df = lookup_join(binned_df.distinct(), manifest_df, ["stretch"])
    matched_df = candidates_df.filter("position - start BETWEEN 0 AND tokens - 1")
    requests_df = matched_df.groupBy("file", "bytes", "start").agg(
        F.collect_list("position").alias("wanted")
    )

    def read_tokens(batches: Batches) -> Batches:
        for entry in shard_files.iter_entries(batches):
            with shard_files.open_manifest_entry(uri, entry) as file:
                tokens = WaveletMatrix(file).access(
                    np.array(entry["wanted"]) - entry["start"]
                )
            yield pa.record_batch(
                [entry["wanted"], tokens.astype(np.int64)], _TOKEN_SCHEMA
            )

    return map_batches(requests_df, read_tokens, _TOKEN_SCHEMA)


def _overlaps_range(start: int, stop: int) -> Column:
    """Build a predicate that selects the manifest entries overlapping ``[start, stop)``."""
    return (F.col("start") < stop) & (F.col("start") + F.col("tokens") > start)


def _write_file(
    file: StagedFile, documents: Iterator[tuple], target_tokens: int
) -> ManifestEntry:
    """Consume documents until ``target_tokens`` is reached and write them as one wavelet matrix."""
    doc_ids = []
    bounds = [0]
    token_buffer = bytearray()
    for _, doc_id, ids in documents:
        token_buffer += ids
        doc_ids.append(doc_id)
        bounds.append(len(token_buffer) // ID_BYTES)
        if bounds[-1] >= target_tokens:
            break
    metadata = {"doc_ids": pa.array(doc_ids, pa.int64()), "bounds": pa.array(bounds)}
    write_matrix(file.write, np.frombuffer(token_buffer, ID_TYPE), metadata)
    return {"documents": len(doc_ids), "tokens": bounds[-1]}
