"""Default note normalisation and address parsing. Callers may supply their own routines."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.columns import with_columns_evaluated_once

# Suffixes that mark the end of a street name. Only needed when no comma delimits it.
_STREET_SUFFIXES = (
    "alley|avenue|ave|boulevard|close|court|crescent|drive|gardens|grove|lane|ln|mews|place|quay|"
    "rise|road|rd|row|square|street|st|terrace|walk|way|wharf|yard"
)
# All patterns are anchored or possessive to keep matching linear in the input length.
_HOUSE = r"\d++[a-z]?(?:[-/]\d++[a-z]?)?"
_ZONE = r"(?i)(?<=[ ,])([a-z]\d++)(?=[ ,]|\z)"
_STREET = rf"[^,;]++(?=,)|.*? (?:{_STREET_SUFFIXES})\b\.?|.*+"
_HOUSE_FIRST = rf"(?is)\A(?:flat )?({_HOUSE}),? ({_STREET})(.*+)"
_STREET_FIRST = rf"(?is)\A([^\d,;]++)(?<= )({_HOUSE})(?=[ ,]|\z)(.*+)"
_LOCKER = r"(?i)\A([^;]++); ?(locker \d++)\z"


def normalise_text(text: str) -> str:
    """Apply Unicode NFKC normalisation and case folding, and collapse whitespace."""
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def with_address_parts(df: DataFrame, address: Column) -> DataFrame:
    """Add a ``parts`` struct of house, street, town and zone, each null if not found.

    Supported formats are ``12 Mill Lane, Ostmere``, ``flat 4/12 mill lane ostmere``,
    ``Mill Lane 12-14 Ostmere`` and ``Ostmere; locker 7``. A zone such as ``Q101`` may appear
    anywhere after the first token.
    """
    cleaned = F.regexp_replace(F.regexp_replace(address, _ZONE, ""), r"(?U)\s++", " ")
    prepared = with_columns_evaluated_once(df, _rest=F.btrim(cleaned, F.lit("-, ")))
    zone = _extract_group(address, _ZONE, 1)

    def parse_format(pattern: str, **groups: int) -> Column:
        extracted = {
            part: _extract_group(F.col("_rest"), pattern, group)
            for part, group in groups.items()
        }
        parts = {"house": None, "street": None, "town": None, **extracted, "zone": zone}
        struct_fields = (
            F.lit(value).cast("string").alias(part) for part, value in parts.items()
        )
        return F.when(F.col("_rest").rlike(pattern), F.struct(*struct_fields))

    parts = F.coalesce(
        parse_format(_HOUSE_FIRST, house=1, street=2, town=3),
        parse_format(_LOCKER, town=1, house=2),
        parse_format(_STREET_FIRST, street=1, house=2, town=3),
    )
    return prepared.withColumn("parts", parts).drop("_rest")


def _extract_group(text: Column, pattern: str, group: int) -> Column:
    return F.nullif(
        F.btrim(F.regexp_extract(text, pattern, group), F.lit(",; ")), F.lit("")
    )
