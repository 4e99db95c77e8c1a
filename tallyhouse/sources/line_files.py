"""Read and write folders of line-delimited text files.

A source is normally a single file, identified by its file name. It may also be a partition folder
``source_file=<name>`` containing part files in name order. Spark writes this layout, which lets
multiple tasks write a source that is too large for one file. The ``_source_names`` table maps
source names that are not valid folder names to the partition values used in their place.
"""

import codecs
from pathlib import PurePosixPath
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.folders import safe_partition_value
from tallyhouse.operators.hot_keys import SLICE, find_split_points
from tallyhouse.operators.python_tasks import make_arrow_udf
from tallyhouse.operators.quality import compute_table_fingerprint
from tallyhouse.session import parallelism
from tallyhouse.storage import files
from tallyhouse.storage.warehouse import Warehouse

LINE_END = "\n"
MAX_LINES_PER_FILE = 1_000_000

_FOLDER_PREFIX = "source_file="
_NAMES, _CONTENT = "_source_names", "_content"
_CODECS = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}


def write_line_files(
    warehouse: Warehouse,
    name: str,
    lines_df: DataFrame,
    max_lines: int = MAX_LINES_PER_FILE,
) -> str:
    """Write one text file per source, in ``line_id`` order, and return the output folder.

    Only sources with roughly ``max_lines`` lines or more may be split into part files. A completed
    folder is never rewritten, because readers detect new files by name. Raises ``ValueError`` if
    the folder was already written with different content.
    """
    spark = warehouse.spark
    folder = warehouse.path(name)
    fingerprint = compute_table_fingerprint(lines_df)
    if warehouse.exists(f"{name}/{_CONTENT}"):
        if (
            stored_fingerprint := files.read_text(spark, f"{folder}/{_CONTENT}")
        ) != fingerprint:
            raise ValueError(
                f"{folder} holds an earlier, different table: {stored_fingerprint}"
            )
        return folder
    names_df = (
        lines_df.select("source_file")
        .distinct()
        .withColumn("key", safe_partition_value("source_file"))
    )
    lines_df = lines_df.withColumn("source_file", safe_partition_value("source_file"))
    if split_points := find_split_points(
        lines_df, ["source_file"], ["line_id"], min_rows=max_lines
    ):
        sliced_df = split_points.with_slice(lines_df)
        partitioned_df = sliced_df.repartitionByRange(
            parallelism(spark), "source_file", SLICE
        )
    else:
        partitioned_df = lines_df.repartition(parallelism(spark), "source_file")
    (
        partitioned_df.sortWithinPartitions("source_file", "line_id")
        .select("source_file", "line_text")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("source_file")
        .text(folder, lineSep=LINE_END)
    )
    warehouse.replace(f"{name}/{_NAMES}/table", names_df.filter("key != source_file"))
    files.publish_text(spark, f"{folder}/{_CONTENT}", fingerprint)
    return folder


def select_lines_with_location(text_df: DataFrame) -> DataFrame:
    """Select ``line_text``, file ``path`` and ``block`` offset from a text scan or stream."""
    return text_df.select(
        F.col("value").alias("line_text"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``row`` ID to :func:`select_lines_with_location` output that is still in read order."""
    return lines_df.withColumn("row", F.monotonically_increasing_id())


def build_file_manifest(lines_df: DataFrame, header: str, folder: str) -> DataFrame:
    """Return ``source_file`` and ``has_header`` for each ``path`` in :func:`number_lines` output.

    Spark silently strips a leading byte-order mark (BOM), so each file's first bytes are checked
    and ``marked_row`` identifies the row whose BOM was stripped. A source may have been read by
    any number of tasks.
    """
    row, path = F.col("row"), F.col("path")
    first_header_row = F.min(F.when(F.col("line_text") == header, row))
    first_rows_df = (
        lines_df.filter("block = 0")
        .groupBy("path")
        .agg(
            F.min(row).alias("row"),
            first_header_row.eqNullSafe(F.min(row)).alias("is_header"),
        )
    )
    bom_flags_df = first_rows_df.withColumn(
        "is_marked", make_arrow_udf(_starts_with_bom, pa.bool_())(path)
    )
    source_path = F.regexp_replace(path, rf"(/{_FOLDER_PREFIX}[^/]*/)[^/]*\z", "$1")
    source_window = Window.partitionBy(source_path).orderBy(F.length(path), path)
    manifest_df = bom_flags_df.select(
        "path",
        _extract_source_name(path).alias("key"),
        F.first(F.col("is_header") & ~F.col("is_marked"))
        .over(source_window)
        .alias("has_header"),
        F.when(F.col("is_marked"), row).alias("marked_row"),
    )
    spark = lines_df.sparkSession
    names_path = f"{folder}/{_NAMES}/table"
    if not files.exists(spark, names_path):
        return manifest_df.withColumnRenamed("key", "source_file")
    joined_df = manifest_df.join(spark.read.parquet(names_path), "key", "left")
    return joined_df.withColumn("source_file", F.coalesce("source_file", "key")).drop(
        "key"
    )


def _starts_with_bom(paths: pa.Array) -> pa.Array:
    def read_first_bytes(uri: str) -> bytes:
        fs, path = files.resolve_on_executor(quote(uri, safe="%/:@"))
        with fs.open_input_stream(
            path, _CODECS.get(PurePosixPath(path).suffix)
        ) as stream:
            return stream.read(len(codecs.BOM_UTF8))

    return pa.array(
        [read_first_bytes(uri) == codecs.BOM_UTF8 for uri in paths.to_pylist()],
        pa.bool_(),
    )


def _extract_source_name(path: Column) -> Column:
    segments = F.split(path, "/")
    folder, file_name = (
        _decode_path_segment(F.element_at(segments, index)) for index in (-2, -1)
    )
    partition_value = _decode_path_segment(
        F.substr(folder, F.lit(len(_FOLDER_PREFIX) + 1))
    )
    return F.when(folder.startswith(_FOLDER_PREFIX), partition_value).otherwise(
        file_name
    )


def _decode_path_segment(segment: Column) -> Column:
    """Decode ``%XX`` escapes, preserving ``+``, which means a space only in form encoding."""
    return F.coalesce(
        F.try_url_decode(F.replace(segment, F.lit("+"), F.lit("%2B"))), segment
    )
