"""Parse the codes after a description's fixed fields, as in ``...-GIFT-QTY-2-NOTE-ring twice``.

Each code determines how the following fields are interpreted, so fields must be parsed from left
to right. Both parsers run entirely in the JVM, in time linear in the description length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import (
    CONSUMES_NEXT,
    CONSUMES_NONE,
    CONSUMES_REST,
    code_positions,
    get_field,
    fields_after,
    text_after,
)
from tallyhouse.functions.money import parse_number
from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.plans.packed.descriptions import DELIMITER, FIXED_FIELDS, with_fields

# Built-in tags and code table value kinds that consume the next field or all remaining fields.
NEXT_TAGS = ("QTY", "REF")
REST_TAGS = ("NOTE", "ADDR")
NEXT_KINDS = ("text", "amount", "cents", "percent")
REST_KINDS = ("rest",)

# Maximum number of codes to inline in the query plan. Larger code tables are joined instead.
MAX_LISTED_CODES = 500

_FIELD = "[^-]*+"
_FIXED_PART = rf"\A(?:{_FIELD}-){{{len(FIXED_FIELDS)}}}"


def extract_tagged_values(txns: DataFrame) -> DataFrame:
    """Extract quantity, referenced transaction, note and address from each tag's first match."""
    digits = F.regexp_substr(extract_tag_value("QTY"), F.lit(r"\A[0-9]{1,9}\z"))
    return txns.select(
        "txn_id",
        digits.cast("int").alias("quantity"),
        extract_tag_value("REF").alias("ref_txn_id"),
        extract_tag_value("NOTE").alias("note"),
        extract_tag_value("ADDR").alias("address"),
    )


def extract_tag_value(tag: str) -> Column:
    """Return the value at a built-in tag's first occurrence, or null if tag or value is missing.

    The regex skips whole entries: either another tag and its value, or a non-tag field. It never
    backtracks, so a value that looks like a tag is not mistaken for one.
    """
    other_tags = "|".join(other for other in NEXT_TAGS if other != tag)
    any_tag = "|".join(NEXT_TAGS + REST_TAGS)
    entry = f"(?:{other_tags})-{_FIELD}-|(?!(?:{any_tag})-){_FIELD}-"
    value = _FIELD if tag in NEXT_TAGS else "(?s:.*)"
    description = F.col("raw_description")
    # Capture the leading hyphen to distinguish an empty value from a missing one.
    match = F.regexp_extract(
        description, f"{_FIXED_PART}(?:{entry})*+{tag}(-{value})", 1
    )
    return F.when(
        description.contains(f"-{tag}-"), F.substr(F.nullif(match, F.lit("")), F.lit(2))
    )


def parse_adjustments(txns: DataFrame, codes: DataFrame) -> DataFrame:
    """Return one row per code in each description, with its value and surcharge or discount."""
    extended_txns = with_fields(
        txns.filter(F.col("raw_description").rlike(_FIXED_PART))
    ).select(
        "txn_id",
        "amount_text",
        fields_after(F.col("fields"), len(FIXED_FIELDS)).alias("tail"),
    )
    entries = F.transform(code_positions(F.col("appetites")), _parse_entry_at)
    parsed = _with_arities(extended_txns, codes).select(
        "txn_id", "amount_text", F.inline(entries)
    )
    kind = F.col("value_kind")
    value = parse_number(F.col("value_text"))
    adjustment_amount = (
        F.when(kind == "amount", value)
        .when(kind == "cents", value / 100)
        .when(kind == "percent", parse_number(F.col("amount_text")) * value / 100)
    )
    return lookup_join(parsed, codes, ["code"], "left").select(
        "txn_id",
        "field_no",
        "code",
        F.coalesce(kind, F.lit("unknown")).alias("value_kind"),
        "value_text",
        (F.col("direction") * adjustment_amount).alias("adjustment"),
    )


def _parse_entry_at(position: Column) -> Column:
    tail = F.col("tail")
    arity = get_field(F.col("appetites"), position)
    value = F.coalesce(
        F.when(arity == CONSUMES_NEXT, get_field(tail, position + 1)),
        F.when(arity == CONSUMES_REST, text_after(tail, position, DELIMITER)),
    )
    return F.struct(
        (position + len(FIXED_FIELDS)).alias("field_no"),
        get_field(tail, position).alias("code"),
        value.alias("value_text"),
    )


def _get_arity(consumes_next: Column, consumes_rest: Column) -> Column:
    return (
        F.when(consumes_next, CONSUMES_NEXT)
        .when(consumes_rest, CONSUMES_REST)
        .otherwise(CONSUMES_NONE)
    )


def _with_arities(txns: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``appetites``: the arity (fields consumed) of each ``tail`` field if read as a code."""
    code_rows = codes.take(MAX_LISTED_CODES + 1)
    if len(code_rows) > MAX_LISTED_CODES:
        return _with_joined_arities(txns, codes)
    next_codes = [row.code for row in code_rows if row.value_kind in NEXT_KINDS]
    rest_codes = [row.code for row in code_rows if row.value_kind in REST_KINDS]
    arities = F.transform(
        "tail", lambda f: _get_arity(f.isin(next_codes), f.isin(rest_codes))
    )
    return txns.withColumn("appetites", arities)


def _with_joined_arities(txns: DataFrame, codes: DataFrame) -> DataFrame:
    # Use a hash of the tail as the join key to avoid repeating the array on every exploded row.
    hashed_txns = txns.withColumn(
        "digest", F.sha2(F.array_join("tail", DELIMITER), 256)
    )
    tails = hashed_txns.select("digest", "tail").distinct()
    fields = tails.select("digest", F.posexplode("tail").alias("index", "code"))
    kind = F.col("value_kind")
    arity = _get_arity(kind.isin(*NEXT_KINDS), kind.isin(*REST_KINDS)).alias("appetite")
    sorted_arities = F.sort_array(F.collect_list(F.struct("index", arity)))
    arities_by_tail = (
        lookup_join(fields, codes.select("code", "value_kind"), ["code"], "left")
        .groupBy("digest")
        .agg(sorted_arities["appetite"].alias("appetites"))
    )
    return salted_join(hashed_txns, arities_by_tail, ["digest"]).drop("digest")
