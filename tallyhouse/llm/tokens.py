"""Tokenize text with a public tokenizer file, packing the ids as little-endian 32-bit integers."""

import os
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, product
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    to_utf8_bytes,
    split_texts,
    lookup_byte_pair_flags,
    iter_chunk_slices,
)

ID_BYTES = 4
ID_TYPE = "<u4"
# Each distinct word is looked up once per batch of this many bytes of text.
ENCODE_BATCH_BYTES = 8 * 2**20

# Each Python worker caches the ids of short words up to this limit (about 100 MB, no eviction).
MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 64
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = b" \x00 "
_PROBE_TEXT = "It's a  word,\tor two.\n\n 42\x0bÜber\x0cx\r\n"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes whole documents with the ``tokenizers`` library and appends ``end_id`` to each.

    ``definition`` is the tokenizer's JSON. It is serialized with the tasks, so executors don't need
    the file. Its truncation and padding settings are ignored, and no special tokens are added.
    """

    definition: str
    end_id: int

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token ids of each text."""
        encoder = _get_encoder(self.definition)
        end_bytes = pack("<I", self.end_id)
        for chunk in iter_chunk_slices(texts, ENCODE_BATCH_BYTES):
            yield from (
                ids + end_bytes for ids in encoder.encode(to_utf8_bytes(texts[chunk]))
            )


class _CachingEncoder:
    """Caches token ids per word, since most words recur.

    Caching applies only if the tokenizer drops whitespace, so that a text's ids are the
    concatenation of its words' ids.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._divider_ids = self._ids_of(_WORD_SEPARATOR)
        self._word_breaks = self._find_word_breaks()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self._word_breaks.any():
            return list(map(self._ids_of, texts))
        text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        words = split_texts(
            texts, lookup_byte_pair_flags(text_bytes, self._word_breaks)
        )
        dict_encoded = words.flatten().dictionary_encode()
        ids = pa.array(self._look_up(dict_encoded.dictionary.to_pylist()), pa.binary())
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        cache = self._known
        results = list(map(self._known.get, words))
        miss_indices = [index for index, ids in enumerate(results) if ids is None]
        for indices in batched(miss_indices, _WORDS_PER_CALL):
            uncached = [words[index] for index in indices]
            for index, word, ids in zip(
                indices, uncached, self._ids_of_each(uncached), strict=True
            ):
                results[index] = ids
                if (
                    len(cache) < MAX_CACHED_WORDS
                    and len(word) <= _MAX_CACHED_WORD_BYTES
                ):
                    cache[word] = ids
        return results

    def _ids_of_each(self, words: Sequence[bytes]) -> list[bytes]:
        """Tokenize all words in one call, which is much cheaper than one call per word.

        Falls back to per-word calls if the result can't be split reliably, such as when a word
        contains the separator.
        """
        if self._divider_ids:
            parts = self._ids_of(_WORD_SEPARATOR.join(words)).split(self._divider_ids)
            if len(parts) == len(words) and not any(
                len(part) % ID_BYTES for part in parts
            ):
                return parts
        return list(map(self._ids_of, words))

    def _ids_of(self, text: bytes) -> bytes:
        ids = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids
        return pack(f"<{len(ids)}I", *ids)

    def _find_word_breaks(self) -> np.ndarray:
        """Probe the tokenizer to build a lookup table of byte pairs that mark a word boundary."""
        boundaries = np.zeros((256, 256), bool)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = " ".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        probe = f"{_PROBE_TEXT} {added_tokens}".encode()
        if not pre_tokenizer or b"".join(
            map(self._ids_of, probe.split())
        ) != self._ids_of(probe):
            return boundaries
        boundaries[:, list(string.whitespace.encode())] = True

        def pre_tokenize(*texts: str) -> list[str]:
            return [
                piece
                for text in texts
                for piece, _ in pre_tokenizer.pre_tokenize_str(text)
            ]

        for letter, punct in product(string.ascii_letters, string.punctuation):
            is_boundary = pre_tokenize(letter, punct + letter) == pre_tokenize(
                letter + punct + letter
            )
            boundaries[ord(letter), ord(punct)] = (
                is_boundary and punct not in added_tokens
            )
        return boundaries


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)
