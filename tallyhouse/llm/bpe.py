"""Byte-level BPE that pre-splits text at boundaries no token can span.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so the text can be
split there and its fragments encoded independently. Fragments are short and often repeated, so they
are deduplicated within each batch and then merged together in vectorized passes.
"""

import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tallyhouse.llm.batches import (
    to_utf8_bytes,
    to_list_array,
    split_texts,
    chunked_udf,
    lookup_byte_pair_flags,
)
from tallyhouse.llm.rows import text_or_empty

# Standard byte-level pre-tokenizer pattern, applied after mapping characters to ASCII placeholders.
_WORD_PATTERN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+",
    re.ASCII,
)
_CHAR_CLASS_BY_PLACEHOLDER = {
    "x": r"\p{L}",
    "0": r"\p{N}",
    "\t": r"\s",
    "!": r"[^\s\p{L}\p{N}]",
}
_NO_MERGE = np.iinfo(np.int64).max


class _AsciiPlaceholderMap(dict):
    """A ``str.translate`` table mapping non-ASCII characters to ASCII ones of the same class.

    Character classes come from the tokenizers library, whose Unicode version may differ from
    Python's.
    """

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        placeholders = (
            placeholder
            for placeholder, pattern in _CHAR_CLASS_BY_PLACEHOLDER.items()
            if not Split(Regex(pattern), "removed").pre_tokenize_str(character)
        )
        self[code_point] = character if character.isascii() else next(placeholders)
        return self[code_point]


class ByteBpe:
    """Column tokenizer that matches the tokenizers library given the same JSON definition.

    Special tokens in the text are recognised but never added, and there is no truncation or
    padding. Definitions other than plain byte-level BPE are rejected. Each value is processed whole
    and independently, so other columns, duplicate rows and empty tables need no special handling.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _require_plain_byte_bpe(config)
        vocabulary = config["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        id_to_bytes = {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in vocabulary.items()
        }
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in special_tokens.items()}
        # Append an empty sentinel entry that all unknown ids map to.
        self._tokens = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
        )
        self._id_of_byte = np.array([vocabulary[char] for char in char_to_byte])

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        merge_ids = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges
        ]
        left, right, self._merged = np.array(merge_ids, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)

        self._joinable = np.zeros((256, 256), bool)
        byte_pairs = {
            pair for token in id_to_bytes.values() for pair in zip(token, token[1:])
        }
        self._joinable[tuple(np.array(list(byte_pairs), int).reshape(-1, 2).T)] = True

        self._special_ids = np.array(list(special_tokens.values()), np.int32)
        special_patterns = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._stand_ins = _AsciiPlaceholderMap()

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids. Null or empty text yields an empty array."""
        return chunked_udf(self.encode_batch, pa.list_(pa.int32()))(text_or_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. A null array yields an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        return chunked_udf(self.decode_batch, pa.string())(ids)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow batch within a task. See :meth:`encode`."""
        fragments = self.fragments(texts)
        dict_array = fragments.flatten().dictionary_encode()
        encoded = self._encode_fragments(dict_array.dictionary).take(dict_array.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(fragments.offsets), encoded.values
        )

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        """Decode an Arrow batch within a task. See :meth:`decode`."""
        unknown_id = len(self._tokens) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        joined = pc.binary_join(
            to_list_array(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def fragments(self, texts: pa.Array) -> pa.ListArray:
        """Split each text's bytes at word boundaries and between bytes that cannot be merged."""
        encoded = to_utf8_bytes(texts)
        data = np.frombuffer(b"".join(encoded), np.uint8)
        split_mask = ~lookup_byte_pair_flags(data, self._joinable)
        word_starts = np.cumsum([0, *self._word_lengths(texts)])[:-1]
        split_mask[np.flatnonzero(data & 0xC0 != 0x80)[word_starts]] = True
        return split_texts(encoded, split_mask)

    def _word_lengths(self, texts: pa.Array) -> list[int]:
        lengths = []
        for text in texts.to_pylist():
            for index, segment in enumerate(self._special.split(text)):
                is_special = index % 2
                ascii_text = segment.translate(self._stand_ins)
                lengths += map(
                    len,
                    [ascii_text] if is_special else _WORD_PATTERN.findall(ascii_text),
                )
        return lengths

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(fragments).to_numpy()
        data = np.frombuffer(b"".join(fragments.to_pylist()), np.uint8)
        ids, fragment_ids = self._merge(
            self._id_of_byte[data], np.arange(len(lengths)).repeat(lengths)
        )
        merged_ids = to_list_array(
            ids.astype(np.int32), np.bincount(fragment_ids, minlength=len(lengths))
        )
        special_ids = to_list_array(self._special_ids, np.ones_like(self._special_ids))
        special_indices = pc.index_in(fragments, self._tokens.take(self._special_ids))
        return pc.coalesce(special_ids.take(special_indices), merged_ids)

    def _merge(
        self, ids: np.ndarray, fragment_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each fragment's lowest-rank merge in every pass until no merges remain."""
        finished = [(ids[:0], fragment_ids[:0])]
        while len(ids):
            starts = np.flatnonzero(np.diff(fragment_ids, prepend=-1))
            ranks = np.append(self._pairs.get_indexer(ids[:-1] << 32 | ids[1:]), -1)
            ranks[starts - 1] = -1
            ranks[ranks < 0] = _NO_MERGE
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ids))
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((ids[~is_active], fragment_ids[~is_active]))
            positions = np.flatnonzero((ranks == min_ranks) & is_active)
            # Pairs overlap in a run such as "aaa", so merge alternate pairs starting from the left.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
            )
            positions = positions[(positions - run_starts) % 2 == 0]
            ids[positions] = self._merged[ranks[positions]]
            is_active[positions + 1] = False
            ids = ids[is_active]
            fragment_ids = fragment_ids[is_active]
        ids, fragment_ids = map(np.concatenate, zip(*finished, strict=True))
        return ids[np.argsort(fragment_ids, kind="stable")], fragment_ids


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes 0-255. Printable non-space bytes represent themselves."""
    substitutes = map(chr, range(256, 512))
    return {
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(substitutes)
        ): byte
        for byte in range(256)
    }


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported = [
        *(option for option in model_options if model.get(option)),
        *(
            name
            for token in config["added_tokens"]
            for name in token_options
            if token[name]
        ),
        *(["normalizer"] if config["normalizer"] else []),
        *(["add_prefix_space"] if pre_tokenizer.get("add_prefix_space") else []),
    ]
    tokenizer_type = (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True):
        unsupported.append("its model or pre-tokenizer")
    if unsupported:
        raise ValueError(
            f"not a plain byte-level BPE tokenizer: {', '.join(unsupported)}"
        )
