"""Apply a Python text routine, such as a third-party parser or a model, to a column.

This is the slow path, for work that Spark's built-in functions can't do. Text is sent to Python in
Arrow batches. The routine processes each distinct text once per batch and never receives nulls.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.operators.python_tasks import prepare_workers


@dataclass(frozen=True)
class BatchedRoutine:
    """A routine that is expensive to initialize or processes texts in batches.

    ``load`` runs once per task and returns a function that maps a list of texts to one result each.
    """

    load: Callable[[], Callable[[list[str]], Sequence[Any]]]


TextRoutine = Callable[[str], str | None] | BatchedRoutine
TextParser = Callable[[str], Mapping[str, str | None] | None] | BatchedRoutine


def map_text(text: Column, routine: TextRoutine) -> Column:
    """Apply ``routine`` to each text and return a string column."""
    return _apply_routine(text, routine, pa.string())


def parse_text(text: Column, parser: TextParser, fields: Sequence[str]) -> Column:
    """Parse each text with ``parser`` into a struct of ``fields``. Missing fields are null."""
    return _apply_routine(
        text, parser, pa.struct([(field, pa.string()) for field in fields])
    )


def _apply_routine(
    text: Column, routine: TextRoutine | TextParser, result_type: pa.DataType
) -> Column:
    def apply_elementwise(texts: list[str]) -> list[Any]:
        return list(map(routine, texts))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = (
            routine.load() if isinstance(routine, BatchedRoutine) else apply_elementwise
        )
        for texts in batches:
            encoded = texts.dictionary_encode()
            results = pa.array(batch_fn(encoded.dictionary.to_pylist()), result_type)
            if len(results) != len(encoded.dictionary):
                raise ValueError(
                    f"{len(results)} results came for {len(encoded.dictionary)} texts"
                )
            yield results.take(encoded.indices)

    prepare_workers()
    return F.arrow_udf(process_batches, from_arrow_type(result_type))(text)
