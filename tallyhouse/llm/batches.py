"""Process Arrow batches in chunks so that task memory does not grow with batch size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tallyhouse.operators.python_tasks import make_single_eval_udf

CHUNK_BYTES = 2 * 2**20


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``chunk_bytes``, never splitting a string or id list."""
    if pa.types.is_list(values.type):
        sizes = pc.multiply(
            pc.list_value_length(values), values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values)
    chunk_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // chunk_bytes
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
    )


def chunked_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap an Arrow array function as a UDF that processes one chunk at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                func(batch[chunk]) for chunk in iter_chunk_slices(batch, chunk_bytes)
            )

    return make_single_eval_udf(process_batches, return_type)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each string as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_texts(texts: list[bytes], split_mask: np.ndarray) -> pa.ListArray:
    """Split each text into fragments, given a mask of fragment starts in the concatenated bytes."""
    data = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)], dtype=np.int32)
    is_boundary = np.append(split_mask, True)
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    fragments = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return to_list_array(fragments, np.diff(offsets.searchsorted(text_offsets)))


def lookup_byte_pair_flags(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Look up each (previous byte, current byte) pair in a 256 x 256 table."""
    return table[np.roll(data, 1), data]
