"""Read and write web pages as WARC archives that are byte-identical across runs and clusters."""

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BufferedReader
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import shard_files
from tallyhouse.llm.batches import CHUNK_BYTES
from tallyhouse.llm.ordering import RANGE, compute_range_bounds
from tallyhouse.llm.rows import stored
from tallyhouse.llm.shard_files import StagedFile, ManifestEntry
from tallyhouse.llm.warc_records import (
    Page,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from tallyhouse.operators.python_tasks import Batches, map_batches
from tallyhouse.storage.warehouse import leaving_no_scratch

_SORT_COLUMNS = ["page_id", "url", "content"]
_HEADER_BYTES = 500
_MANIFEST_SCHEMA = pa.schema(shard_files.FILE_FIELDS | {"records": pa.int64()})
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "url": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


@leaving_no_scratch
def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    shards: int = 16,
    shard_bytes: int = 2 * 2**30,
    file_bytes: int = 256 * 2**20,
    captured_at: datetime = datetime.fromtimestamp(0, UTC),
    level: int = 6,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in ``page_id`` order and return the manifest.

    Pages are range-partitioned into about ``shards`` shards, or more to keep each near
    ``shard_bytes`` of payload. Each shard is written by one task, with one gzip member per record,
    and rolls over to a new file after ``file_bytes`` compressed bytes. Pages are shuffled once.

    Payloads are deduplicated: the page with the smallest id gets a response record and the others
    get revisit records. Null ids rank last, the URL breaks ties, and duplicate rows become revisits
    of their first copy. Null html is written as an empty payload, and a null or empty URL as
    ``about:blank``. Other columns are ignored. Empty input produces an empty manifest and no files.
    """
    uri = shard_files.prepare_output_folder(pages.sparkSession, folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records_df = pages.select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
        payload.alias("payload"),
    )
    index_df = stored(
        records_df.select(*_SORT_COLUMNS, F.octet_length("payload").alias("size"))
    )
    ranges = compute_range_bounds(
        index_df, _SORT_COLUMNS, shards, F.col("size") + _HEADER_BYTES, shard_bytes
    )
    # Union the revisit targets and sort them ahead of their records to avoid joining the payloads.
    partitioned_df = ranges.deal(
        ranges.assign(records_df.unionByName(_find_revisit_targets(index_df), True))
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        *_SORT_COLUMNS, F.col("payload").isNotNull()
    )

    def write_shard(batches: Batches) -> Batches:
        for shard, rows in groupby(
            shard_files.iter_entries(batches), itemgetter(RANGE)
        ):
            records = _iter_records(rows, date)
            for file_index, (page, first_record) in enumerate(records):
                with StagedFile(uri) as file:
                    file.write(
                        _gzip(
                            build_warcinfo_record(shard, file_index, page, date), level
                        )
                    )
                    for count, (_, record) in enumerate(
                        chain([(page, first_record)], records), 1
                    ):
                        file.write(_gzip(record, level))
                        if file.size >= file_bytes:
                            break
                    entry = file.publish(shard, file_index, ".warc.gz")
                yield pa.RecordBatch.from_pylist(
                    [entry | {"records": count}], _MANIFEST_SCHEMA
                )

    return shard_files.commit(
        stored(map_batches(sorted_df, write_shard, _MANIFEST_SCHEMA)), folder
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per response or revisit record in a folder committed by :func:`write_warc`.

    ``payload`` is null for revisits, but ``payload_bytes`` and ``payload_digest`` still describe
    the full payload. Sizes, digests and record counts are validated; corruption raises an error.
    """
    return shard_files.scan_committed_files(spark, folder, _read_file, _RECORD_SCHEMA)


def _find_revisit_targets(index_df: DataFrame) -> DataFrame:
    """Map each page with a duplicated payload to the page that gets the response record."""
    original = F.min(
        F.struct(F.col("page_id").isNull().alias("unnumbered"), "page_id", "url")
    )
    payloads_df = index_df.groupBy("content").agg(
        original.alias("original"), F.count("*").alias("copies")
    )
    duplicates_df = stored(payloads_df.filter("copies > 1").drop("copies"))
    return index_df.select(*_SORT_COLUMNS).join(duplicates_df, "content")


def _iter_records(
    rows: Iterator[ManifestEntry], date: str
) -> Iterator[tuple[Page, bytes]]:
    for (page_id, url, _), group in groupby(rows, itemgetter(*_SORT_COLUMNS)):
        page = original = Page(page_id, url)
        for row in group:
            if row["payload"] is None:
                original = Page(row["original"]["page_id"], row["original"]["url"])
                continue
            yield page, build_page_record(page, row["payload"], original, date)
            page = page._replace(copy=page.copy + 1)


def _gzip(record: bytes, level: int) -> bytes:
    """Compress a record as a gzip member with no timestamp or file name."""
    return zlib.compress(record, level, wbits=16 + zlib.MAX_WBITS)


def _read_file(file: pa.NativeFile, entry: ManifestEntry) -> Batches:
    stream = BufferedReader(pa.CompressedInputStream(file, "gzip"))
    rows, buffered_bytes, count = [], 0, 0
    for count, row in enumerate(read_pages(stream), 1):
        rows.append(row | {"file": entry["file"]})
        buffered_bytes += len(row["payload"] or b"") + _HEADER_BYTES
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    if count != entry["records"]:
        raise ValueError(f"{entry['file']} has {count} records, not {entry['records']}")
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
