"""Extract and process the free-text notes and addresses in transaction descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.columns import with_columns_evaluated_once
from tallyhouse.operators.external import TextParser, TextRoutine, map_text, parse_text
from tallyhouse.plans.packed.codes import extract_tag_value
from tallyhouse.plans.packed.routines import with_address_parts

ADDRESS_PARTS = ("house", "street", "town", "zone")

_NOTE_MARKER = "-NOTE-"
_ADDRESS_MARKER = "-ADDR-"


def clean_notes(txns: DataFrame, routine: TextRoutine) -> DataFrame:
    """Return the text after the first ``-NOTE-``, both raw and as cleaned by ``routine``."""
    description = F.col("raw_description")
    note = F.substr(description, F.instr(description, _NOTE_MARKER) + len(_NOTE_MARKER))
    return (
        txns.filter(description.contains(_NOTE_MARKER))
        .select("txn_id", note.alias("note"))
        .withColumn("clean_note", map_text(F.col("note"), routine))
        .withColumn("changed", ~F.col("clean_note").eqNullSafe(F.col("note")))
    )


def parse_addresses(txns: DataFrame, parser: TextParser | None = None) -> DataFrame:
    """Split each delivery address into parts; ``parsed`` is true if any part is found.

    Without a ``parser``, common formats are matched with native regexes, avoiding a Python UDF.
    """
    candidates = txns.filter(F.col("raw_description").contains(_ADDRESS_MARKER))
    addresses = with_columns_evaluated_once(
        candidates, address=extract_tag_value("ADDR")
    ).dropna(subset=["address"])
    if parser:
        parsed = addresses.withColumn(
            "parts", parse_text(F.col("address"), parser, ADDRESS_PARTS)
        )
    else:
        parsed = with_address_parts(addresses, F.col("address"))
    flattened = parsed.select("txn_id", "address", "parts.*")
    return flattened.withColumn("parsed", F.coalesce(*ADDRESS_PARTS).isNotNull())
