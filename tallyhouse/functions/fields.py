"""Parse delimited text into field arrays. Positions are 1-based and missing fields are null."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arity markers: how many of the following fields a code consumes.
CONSUMES_NONE = "f"
CONSUMES_NEXT = "n"
CONSUMES_REST = "r"
_CONSUMED = "_"


def split_fields(text: Column, delimiter: str) -> Column:
    """Split on a literal delimiter, preserving empty fields, including trailing ones."""
    return F.split(text, re.escape(delimiter), -1)


def get_field(fields: Column, position: Column | int) -> Column:
    """Return the field at ``position``, or null if it is out of range."""
    return F.get(fields, position - 1)


def fields_after(fields: Column, position: Column | int) -> Column:
    """Return the fields after ``position`` as a possibly empty array."""
    return F.slice(fields, position + 1, F.size(fields))


def text_after(fields: Column, position: Column, delimiter: str) -> Column:
    """Return the original text after ``position``, or null if no fields follow."""
    remainder = F.array_join(fields_after(fields, position), delimiter)
    return F.when(position < F.size(fields), remainder)


def code_positions(appetites: Column) -> Column:
    """Return the positions of code fields, skipping fields consumed as a code's value.

    ``appetites`` holds the ``CONSUMES_*`` arity marker each field would have as a code. A field
    consumed by an earlier code is always a value, even if it looks like a code. This left-to-right
    scan is equivalent to non-overlapping regex matching, so it runs as regex replacements on the
    concatenated markers, in time linear in the number of fields.
    """
    masked = F.regexp_replace(
        F.array_join(appetites, ""), f"{CONSUMES_NEXT}.", CONSUMES_NEXT + _CONSUMED
    )
    truncated = F.regexp_replace(masked, f"{CONSUMES_REST}.+", CONSUMES_REST)
    positions = F.transform(
        F.split(truncated, ""),
        lambda marker, index: F.when(~marker.isin(_CONSUMED, ""), index + 1),
    )
    return F.array_compact(positions)
