"""A compressed wavelet matrix file format for querying a token sequence without decoding it.

Tokens are remapped to symbols by descending frequency, so the number of bit planes depends only on
the number of distinct tokens, and the upper planes compress well. Plane 0 holds each symbol's most
significant bit. Symbols are then stably partitioned by that bit, zeros first, and the next plane
holds their next bit. Planes are split into independently compressed blocks, and a rank directory
counts the set bits before each, so rank and select decompress only the blocks they need.

File layout: blocks, footer (Arrow IPC stream), footer size, signature.
"""

from collections.abc import Callable, Iterator, Mapping
from struct import Struct

import numpy as np
import pyarrow as pa
import zstandard

from tallyhouse.llm.batches import to_list_array

BLOCK_BITS = 2**16

_SIGNATURE = b"WAVELET1"
_TRAILER = Struct("<Q8s")


def write_matrix(
    write: Callable[[bytes], object],
    tokens: np.ndarray,
    metadata: Mapping[str, pa.Array],
) -> None:
    """Write a non-empty token sequence, storing the ``metadata`` arrays in the footer."""
    alphabet, blocks = _symbols_by_frequency(tokens)
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    popcounts, sizes = [], []
    for bit in reversed(range(_planes(alphabet))):
        zero_symbols, one_symbols = [], []
        for symbols in blocks:
            bits = symbols & (1 << bit) != 0
            zero_symbols.append(symbols.compress(~bits))
            one_symbols.append(symbols.compress(bits))
            compressed = compressor.compress(np.packbits(bits))
            write(compressed)
            popcounts.append(len(one_symbols[-1]))
            sizes.append(len(compressed))
        blocks = _split_into_blocks(
            np.concatenate(zero_symbols + one_symbols), BLOCK_BITS
        )
    shape = [len(tokens), BLOCK_BITS]
    arrays = {
        **metadata,
        "alphabet": alphabet,
        "ones": popcounts,
        "sizes": sizes,
        "shape": shape,
    }
    footer = pa.table(
        {name: to_list_array(values, [len(values)]) for name, values in arrays.items()}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, footer.schema, options=options) as stream:
        stream.write(footer)
    footer_bytes = sink.getvalue().to_pybytes()
    write(footer_bytes + _TRAILER.pack(len(footer_bytes), _SIGNATURE))


class WaveletMatrix:
    """Queries an open matrix file. Positions are zero-based and passed and returned as arrays."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_end = file.size() - _TRAILER.size
        footer_size, signature = _TRAILER.unpack(
            file.read_at(_TRAILER.size, footer_end)
        )
        if signature != _SIGNATURE:
            raise ValueError("not a wavelet matrix file")
        self._footer = pa.ipc.open_stream(
            file.read_at(footer_size, footer_end - footer_size)
        ).read_all()
        self.length, self._block_bits = self.attached("shape").to_pylist()
        self._alphabet = self.attached("alphabet").to_numpy().astype(np.uint32)
        self._planes = _planes(self._alphabet)
        popcounts = self.attached("ones").to_numpy().reshape(self._planes, -1)
        self._blocks = popcounts.shape[1]
        self._ones_before = np.pad(np.cumsum(popcounts, axis=1), ((0, 0), (1, 0)))
        self._zeros = self.length - self._ones_before[:, -1]
        self._offsets = np.append(0, np.cumsum(self.attached("sizes").to_numpy()))

    def attached(self, name: str) -> pa.Array:
        """Return the named array from the footer."""
        return self._footer[name][0].values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in range(self._planes):
            ranks, next_ranks = np.split(
                self._rank(plane, np.append(positions, positions + 1)), 2
            )
            symbols = symbols << 1 | (next_ranks - ranks)
            positions = np.where(
                next_ranks > ranks, self._zeros[plane] + ranks, positions - ranks
            )
        return self._alphabet[symbols]

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``token`` in ``[start, stop)``."""
        return len(self._descend(token, start, stop)[1])

    def find(self, token: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the positions of ``token`` in ``[start, stop)``, in ascending order."""
        bits, match_range = self._descend(token, start, stop)
        positions = np.arange(match_range.start, match_range.stop)
        for plane, bit in reversed(list(enumerate(bits))):
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def decode(self) -> np.ndarray:
        """Decode all tokens by inverting each plane's stable partition, last plane first."""
        symbols = np.zeros(self.length, np.min_scalar_type(len(self._alphabet) - 1))
        for plane in reversed(range(self._planes)):
            zero_symbols, one_symbols = np.split(symbols, [self._zeros[plane]])
            one_symbols |= 1 << (self._planes - 1 - plane)
            symbols = np.empty_like(symbols)
            for block, target in enumerate(
                _split_into_blocks(symbols, self._block_bits)
            ):
                bits = self._bits(plane, block)
                zeros = np.flatnonzero(~bits)
                ones = np.flatnonzero(bits)
                target[zeros], zero_symbols = (
                    zero_symbols[: len(zeros)],
                    zero_symbols[len(zeros) :],
                )
                target[ones], one_symbols = (
                    one_symbols[: len(ones)],
                    one_symbols[len(ones) :],
                )
        return self._alphabet[symbols]

    def _descend(
        self, token: int, start: int, stop: int | None
    ) -> tuple[list[int], range]:
        """Return a token's symbol bits and the range its matches occupy after the last plane."""
        symbols = np.flatnonzero(self._alphabet == token)
        if not len(symbols):
            return [], range(0)
        bits = [int(digit) for digit in f"{symbols[0]:0{self._planes}b}"]
        bounds = np.clip([start, self.length if stop is None else stop], 0, self.length)
        for plane, bit in enumerate(bits):
            ranks = self._rank(plane, bounds)
            bounds = self._zeros[plane] + ranks if bit else bounds - ranks
        return bits, range(*bounds)

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks = np.minimum(positions // self._block_bits, self._blocks - 1)
        ranks = self._ones_before[plane, blocks]
        for block, indices in _group_indices_by_key(blocks):
            ones = np.flatnonzero(self._bits(plane, block)) + block * self._block_bits
            ranks[indices] += np.searchsorted(ones, positions[indices])
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``bit`` for each zero-based k in ``ranks``."""
        ones_before = self._ones_before[plane, :-1]
        block_ranks = (
            ones_before
            if bit
            else np.arange(self._blocks) * self._block_bits - ones_before
        )
        blocks = np.searchsorted(block_ranks, ranks, side="right") - 1
        positions = blocks * self._block_bits
        for block, indices in _group_indices_by_key(blocks):
            match_offsets = np.flatnonzero(self._bits(plane, block) == bool(bit))
            positions[indices] += match_offsets[ranks[indices] - block_ranks[block]]
        return positions

    def _bits(self, plane: int, block: int) -> np.ndarray:
        begin, end = self._offsets[plane * self._blocks + block :][:2]
        packed = self._decompressor.decompress(self._file.read_at(end - begin, begin))
        num_bits = min(self._block_bits, self.length - block * self._block_bits)
        return np.unpackbits(np.frombuffer(packed, np.uint8), count=num_bits).view(bool)


def _symbols_by_frequency(tokens: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the alphabet, most frequent first, and the sequence as blocks of indices into it."""
    vocab_size = int(tokens.max()) + 1
    blocks = _split_into_blocks(tokens, BLOCK_BITS)
    counts = sum(np.bincount(block, minlength=vocab_size) for block in blocks)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    token_to_symbol = np.zeros(vocab_size, np.min_scalar_type(len(alphabet) - 1))
    token_to_symbol[alphabet] = np.arange(len(alphabet))
    return alphabet, [token_to_symbol.take(block) for block in blocks]


def _planes(alphabet: np.ndarray) -> int:
    return max(len(alphabet) - 1, 1).bit_length()


def _split_into_blocks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return np.split(values, range(size, len(values), size))


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct key with the indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]), strict=False)
