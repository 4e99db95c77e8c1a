"""Header validation and record parsing for event CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.columns import with_columns_evaluated_once
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.medallion.layers import SOURCE_COLUMNS

HEADER = ",".join(SOURCE_COLUMNS)
RECORD_SCHEMA = ", ".join(f"{name} string" for name in SOURCE_COLUMNS)

_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(SOURCE_COLUMNS) - 1}}}\z"
)


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Compare each source file's header with the expected one, given a table of numbered lines."""
    actual = F.col("names")
    expected = F.lit(list(SOURCE_COLUMNS))
    missing = F.array_except(expected, actual)
    extra = F.filter(actual, lambda name: ~name.isin(*SOURCE_COLUMNS))
    status = (
        F.when(F.size(missing) > 0, "missing")
        .when(F.size(extra) > 0, "extra")
        .when(actual == expected, "ok")
        .otherwise("reordered")
    )
    headers = lines.groupBy("source_file").agg(
        F.split(F.min_by("line_text", "line_id"), ",").alias("names"),
        (F.count("*") - 1).alias("line_count"),
    )
    return headers.select(
        "source_file",
        status.alias("status"),
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        "line_count",
    )


def is_valid_record() -> Column:
    """Return whether a :func:`parse_lines` row has parsed fields rather than a ``raw_line``."""
    return F.col("status") == "ok"


def parse_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Assign a status to each non-empty, non-header line and parse the lines that are ``ok``.

    ``manifest`` comes from :func:`tallyhouse.sources.line_files.build_file_manifest`. All lines of
    a source without the expected header are ``bad_header``. Others are ``corrupt`` if they have
    invalid quoting or do not have exactly six fields. Lines are validated before parsing because,
    even in permissive mode, the CSV parser fails the job on a line with many thousands of commas.
    """
    line = F.col("line_text")
    stripped_bom = F.when(F.col("row") == F.col("marked_row"), "\ufeff").otherwise("")
    restored = lookup_join(lines, manifest, ["path"]).withColumn(
        "line_text", F.concat(stripped_bom, line)
    )
    data_lines = restored.filter(~line.isin("", HEADER))
    status = (
        F.when(~F.col("has_header"), "bad_header")
        .when(line.rlike(_RECORD_PATTERN), "ok")
        .otherwise("corrupt")
    )
    # The parser ends a record at U+FFFF, so temporarily swap it for LF, which no line contains.
    terminator = F.lit("\uffff")
    placeholder = F.lit("\n")
    # The parser also strips a leading BOM (U+FEFF), so prepend a dummy field to preserve it.
    csv_text = F.when(
        is_valid_record(),
        F.concat(F.lit("-,"), F.replace(line, terminator, placeholder)),
    )
    record = F.from_csv(csv_text, f"shield string, {RECORD_SCHEMA}", {"escape": '"'})
    return with_columns_evaluated_once(
        data_lines.withColumn("status", status), record=record
    ).select(
        "source_file",
        "status",
        *(
            F.replace(f"record.{name}", placeholder, terminator).alias(name)
            for name in SOURCE_COLUMNS
        ),
        F.when(~is_valid_record(), line).alias("raw_line"),
    )
