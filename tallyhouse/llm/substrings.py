"""Exact substring deduplication using difference-cover anchors.

A difference cover modulo ``period`` is a set of residues whose differences give all residues. Any
two positions can therefore be advanced by the same number of words, fewer than ``period``, so that
both lie in the cover. Regardless of position, two identical windows thus share an anchor: an n-gram
of ``window - period + 1`` words starting at a cover position. The first pass counts only anchors
across the corpus; the second counts only the candidate windows that contain a duplicate anchor.

Both passes return the *unique* n-grams. This is a plain aggregation with map-side combining, so
even a very frequent passage never has all its occurrences shuffled to one task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import to_utf8_bytes, iter_chunk_slices
from tallyhouse.llm.rows import ROW, nest_row, stored, text_or_empty, unnest_row
from tallyhouse.operators.python_tasks import Batches, make_arrow_udf, map_batches

_KEY = ["id_hash", "text_hash"]
_NGRAM_SCHEMA = pa.schema(
    dict.fromkeys(_KEY, pa.int64())
    | {"start": pa.int32(), "high": pa.int64(), "low": pa.int64()}
)
_REMOVAL_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


@dataclass(frozen=True)
class AnchorScheme:
    """The window size in words and the difference cover that determines anchor positions.

    The default is a perfect cover, which hashes 5 of every 21 positions.
    """

    window: int = 35
    period: int = 21
    cover: Sequence[int] = (0, 1, 4, 14, 16)

    def __post_init__(self) -> None:
        if not 1 <= self.period <= self.window:
            raise ValueError("the period must lie between 1 and the length of a window")
        if (
            len({(a - b) % self.period for a in self.cover for b in self.cover})
            < self.period
        ):
            raise ValueError(
                f"{self.cover} is no difference cover modulo {self.period}"
            )

    @property
    def length(self) -> int:
        return self.window - self.period + 1

    def starts(self, num_words: int) -> np.ndarray:
        """Return a text's anchor start positions. Texts shorter than a window have none."""
        stop = num_words - self.length + 1 if num_words >= self.window else 0
        starts = np.add.outer(
            np.arange(0, stop, self.period), np.mod(self.cover, self.period)
        )
        return starts[starts < stop]

    def extend(self, num_words: int, lone_anchors: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the windows that contain a duplicate anchor."""
        is_duplicate = np.zeros(num_words, bool)
        is_duplicate[self.starts(num_words)] = True
        is_duplicate[lone_anchors] = False
        return _rolling_any(is_duplicate, self.period)[
            : max(num_words - self.window + 1, 0)
        ]


def remove_repeats(
    docs: DataFrame,
    anchors: AnchorScheme = AnchorScheme(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove all words covered by a window that is duplicated within or across documents.

    Words are split on ASCII whitespace and compared exactly, using 128-bit hashes of the windows.
    Duplicates are detected on the input and every occurrence is removed, including in duplicate
    rows. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based, end-exclusive word
    positions). Text with nothing to remove, such as null text or text shorter than a window, is
    unchanged; otherwise, the remaining words keep the whitespace that follows them.

    ``key`` only distributes the work and may be null or non-unique. Input columns are preserved
    unless an output column has the same name. Empty input produces empty output.
    """
    keyed_df = nest_row(docs, id_hash=F.xxhash64(key), text_hash=F.xxhash64(text))
    text_col = text_or_empty(F.col(ROW)[text]).alias("text")

    def hash_anchors(words: _NormalizedText) -> tuple[np.ndarray, np.ndarray]:
        return words.hash_runs(anchors.starts(words.count), anchors.length)

    def hash_windows(
        words: _NormalizedText, lone_anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return words.hash_runs(
            np.flatnonzero(anchors.extend(words.count, lone_anchors)), anchors.window
        )

    def deduplicate_batch(texts: pa.Array, *unique_starts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _remove_repeated_spans,
                repeat(anchors),
                to_utf8_bytes(texts),
                *map(_to_numpy_arrays, unique_starts),
            ),
            _REMOVAL_TYPE,
        )

    # 64 bits are enough for anchors: a hash collision only adds a few candidate windows to check.
    anchor_hashes_df = _hash_ngrams(
        keyed_df.select(*_KEY, text_col), hash_anchors
    ).drop("low")
    with_anchors_df = keyed_df.join(
        stored(_find_unique_ngram_starts(anchor_hashes_df, "anchors")), _KEY, "left"
    )
    window_hashes_df = _hash_ngrams(
        with_anchors_df.select(*_KEY, text_col, "anchors"), hash_windows
    )
    with_windows_df = with_anchors_df.join(
        stored(_find_unique_ngram_starts(window_hashes_df, "windows")), _KEY, "left"
    )
    removal = make_arrow_udf(deduplicate_batch, _REMOVAL_TYPE)(
        text_col, "anchors", "windows"
    )
    return unnest_row(
        with_windows_df.select(ROW, removal.alias("removal")),
        **{text: F.coalesce("removal.text", F.col(ROW)[text])},
        n_words=F.col("removal.n_words"),
        n_removed=F.col("removal.n_removed"),
        removed_spans=F.col("removal.spans"),
    )


class _NormalizedText:
    """Text with whitespace normalized to a single space around each word."""

    def __init__(self, text: bytes):
        words = text.split()
        self.count = len(words)
        self._text = b" ".join([b"", *words, b""])

    def hash_runs(
        self, starts: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``starts`` and the hash of the ``length``-word n-gram at each, as two int64s."""
        text, digest = self._text, xxhash.xxh3_128_digest
        spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
        bounds = zip(
            spaces[starts].tolist(), spaces[starts + length].tolist(), strict=True
        )
        hashes = b"".join([digest(text[begin:end]) for begin, end in bounds])
        return starts, np.frombuffer(hashes, "<i8").reshape(-1, 2)


def _hash_ngrams(
    texts_df: DataFrame, hash_fn: Callable[..., tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Apply ``hash_fn`` to each text and any columns after it, returning one row per n-gram."""

    def hash_partition(batches: Batches) -> Batches:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["text"])
        ):
            id_hashes, text_hashes, texts, *extra_cols = chunk.columns
            ngrams = list(
                map(
                    hash_fn,
                    map(_NormalizedText, to_utf8_bytes(texts)),
                    *map(_to_numpy_arrays, extra_cols),
                )
            )
            doc_idx = np.repeat(
                np.arange(len(ngrams)), [len(starts) for starts, _ in ngrams]
            )
            if len(doc_idx):
                starts, hashes = map(np.concatenate, zip(*ngrams, strict=True))
                keys = [id_hashes.take(doc_idx), text_hashes.take(doc_idx)]
                yield pa.record_batch(
                    [*keys, starts.astype(np.int32), *hashes.T], _NGRAM_SCHEMA
                )

    return map_batches(texts_df, hash_partition, _NGRAM_SCHEMA)


def _find_unique_ngram_starts(ngrams_df: DataFrame, output_col: str) -> DataFrame:
    """Collect, per document, the start positions of n-grams that occur exactly once overall."""
    location_cols = [*_KEY, "start"]
    counts_df = ngrams_df.groupBy(*ngrams_df.drop(*location_cols).columns).agg(
        F.count("*").alias("occurrences"),
        *(F.max(column).alias(column) for column in location_cols),
    )
    return (
        counts_df.filter("occurrences = 1")
        .groupBy(*_KEY)
        .agg(F.collect_list("start").alias(output_col))
    )


def _remove_repeated_spans(
    anchors: AnchorScheme,
    text: bytes,
    lone_anchors: np.ndarray,
    lone_windows: np.ndarray,
) -> tuple:
    """Remove duplicate spans and return a ``_REMOVAL_TYPE`` tuple, with null text if unchanged."""
    data = np.frombuffer(text, np.uint8)
    is_space = np.append(
        True, (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    )
    word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    is_duplicate = anchors.extend(len(word_starts), lone_anchors)
    is_duplicate[lone_windows] = False
    if not is_duplicate.any():
        return None, len(word_starts), 0, []
    is_removed = _rolling_any(np.pad(is_duplicate, anchors.window - 1), anchors.window)
    edges = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    bounds = [0, *np.append(word_starts, len(text))[edges].tolist(), len(text)]
    deduped = b"".join(
        text[begin:end] for begin, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    deduped = deduped.rstrip() if is_removed[-1] else deduped
    spans = [tuple(span) for span in edges.reshape(-1, 2).tolist()]
    return deduped.decode(), len(word_starts), int(is_removed.sum()), spans


def _rolling_any(flags: np.ndarray, width: int) -> np.ndarray:
    """Return whether any flag is set in each sliding window of size ``width``."""
    prefix_sums = np.append(0, np.cumsum(flags))
    return prefix_sums[width:] > prefix_sums[:-width]


def _to_numpy_arrays(column: pa.Array) -> list[np.ndarray]:
    """Convert an Arrow list column to one NumPy array per row; nulls become empty arrays."""
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy())
    return np.split(column.flatten().to_numpy(), ends[:-1])
