"""Join helpers that broadcast tables measured to be small and salt hot keys otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tallyhouse.functions.hashing import salt_bucket
from tallyhouse.operators.hot_keys import find_split_points

MAX_BROADCAST_BYTES = 64 * 2**20

_ROW_OVERHEAD_BYTES, _FIELD_BYTES = 32, 16
_LEFT_DRIVEN_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast.

    The size is computed from the rows, since compressed file size is a poor estimate of it.
    """
    fixed_bytes = _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(rows.columns)
    row_bytes = sum(
        map(_estimate_column_bytes, rows.schema), F.lit(fixed_bytes).cast("long")
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Equi-join two DataFrames, keeping the left side's key columns. Null-safe by default."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) if null_safe else F.col(key) == F.col(alias)
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    is_small: bool | None = None,
) -> DataFrame:
    """Join facts to a lookup table, broadcasting it if small and using :func:`salted_join` if not.

    To avoid measuring a reused lookup again, pass the :func:`fits_broadcast` result as ``is_small``.
    """
    _require_left_driven_join(how)
    if fits_broadcast(lookup) if is_small is None else is_small:
        return equi_join(facts, F.broadcast(lookup), keys, how, null_safe=null_safe)
    return salted_join(facts, lookup, keys, how, null_safe=null_safe)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join facts to a lookup table, salting hot keys to spread them across tasks.

    Each hot key gets salt buckets in proportion to its share of the facts. Only the lookup rows of
    hot keys are replicated, once per bucket. Unlike AQE skew join handling, this works regardless
    of downstream operators. ``facts`` is sampled first; if it is expensive to compute, pass a
    cheaper ``source`` with the same join keys to sample instead.
    """
    _require_left_driven_join(how)
    splits = find_split_points(facts if source is None else source, keys)
    if splits is None:
        return equi_join(facts, lookup, keys, how, null_safe=null_safe)
    salt_counts = splits.points.groupBy(*keys).agg((F.count("*") + 1).alias("_salts"))
    hot_keys = F.broadcast(salt_counts)
    num_salts = F.coalesce(F.col("_salts").cast("int"), F.lit(1))
    salted_facts = equi_join(facts, hot_keys, keys, "left").select(
        *facts.columns,
        F.when(num_salts > 1, salt_bucket(facts.columns, num_salts))
        .otherwise(0)
        .alias("_salt"),
    )
    salted_lookup = equi_join(lookup, hot_keys, keys, "left").select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return equi_join(
        salted_facts, salted_lookup, [*keys, "_salt"], how, null_safe=null_safe
    ).drop("_salt")


def _estimate_column_bytes(column: StructField) -> Column:
    if isinstance(column.dataType, StringType | BinaryType):
        return F.zeroifnull(F.octet_length(column.name))
    if isinstance(column.dataType, AtomicType):
        return F.lit(0)
    return F.zeroifnull(F.octet_length(F.col(column.name).cast("string")))


def _require_left_driven_join(how: str) -> None:
    if how not in _LEFT_DRIVEN_JOIN_TYPES:
        raise ValueError(
            f"a {how} join would return lookup rows once per copy made of them"
        )
