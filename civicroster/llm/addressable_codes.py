"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each value is split into chunks, least significant bits first. Level k stores the k-th chunk of
every value that has one, plus a bitmap marking which values continue. The next chunk's index is
the number of preceding set bits, which a rank directory provides in constant time. Random access
therefore costs a few lookups per level.

Binary layout (little-endian):

====================  ==========================================================================
header                ``DAC1``, the number of levels, then each level's width and length (uint32)
per level: chunks     ``width`` bits each, in 64-bit words, padded to a multiple of 64 chunks
continuation bitmap   one bit per chunk, in blocks of 512 bits; absent from the last level
rank directory        count of set bits before each block (uint32); absent from the last level
====================  ==========================================================================
"""

from typing import NamedTuple

import numpy as np

from civicroster.llm.arrays import lengths_to_offsets

MAGIC = b"DAC1"
_WORD, _COUNT = np.dtype("<u8"), np.dtype("<u4")
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_BITS_PER_FLAG = 1 + 8 * _COUNT.itemsize / _BLOCK_BITS


def encode(values: np.ndarray) -> bytes:
    """Encode the values using the chunk widths that minimize the encoded size."""
    widths = optimal_chunk_widths(values)
    shapes, buffers = [], []
    for level, width in enumerate(widths):
        shapes += [width, len(values)]
        buffers.append(_pack_bits(values & np.uint32((1 << width) - 1), width))
        if level < len(widths) - 1:
            values = values >> np.uint32(width)
            has_next = values > 0
            flags = np.pad(has_next, (0, -len(values) % _BLOCK_BITS))
            bitmap = np.packbits(flags, bitorder="little").view(_WORD)
            popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _BLOCK_WORDS)
                .sum(axis=1, dtype=int)
            )
            buffers += [bitmap, lengths_to_offsets(popcounts)[:-1].astype(_COUNT)]
            values = values[np.flatnonzero(has_next)]
    return b"".join([MAGIC, np.array([len(widths), *shapes], _COUNT), *buffers])


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Compute each level's optimal chunk width by dynamic programming over its start bit."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    chunk_counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for bit in reversed(range(max_bits)):
        best[bit] = min(
            (
                chunk_counts[bit] * (end - bit + _BITS_PER_FLAG * (end < max_bits))
                + cost,
                [end - bit, *widths],
            )
            for end, (cost, widths) in best.items()
        )
    return best[0][1]


class _Level(NamedTuple):
    width: int
    length: int
    words: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks(self, indices: np.ndarray) -> np.ndarray:
        word, shift = np.divmod(indices * self.width, 64)
        shift = shift.view(np.uint64)
        high_bits = (
            self.words.take(word + 1, mode="clip")
            << np.uint64(1)
            << np.uint64(63) - shift
        )
        return (self.words[word] >> shift | high_bits) & np.uint64(
            (1 << self.width) - 1
        )

    def all_chunks(self) -> np.ndarray:
        words = self.words.reshape(-1, self.width).T.copy()
        lanes = np.empty((64, words.shape[1]), np.uint32)
        for lane in range(64):
            word, shift = divmod(lane * self.width, 64)
            high_bits = words[word + 1] << 64 - shift if shift + self.width > 64 else 0
            lanes[lane] = (words[word] >> shift | high_bits) & (1 << self.width) - 1
        return lanes.T.ravel()[: self.length]

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[indices >> 6] >> (indices & 63).view(np.uint64) & np.uint64(1)
        ) > 0

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the chunks before each index that continue to the next level."""
        block, bit_offset = np.divmod(indices, _BLOCK_BITS)
        bits = np.clip(
            bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        masks = np.where(
            bits == 64, ~np.uint64(0), (np.uint64(1) << bits) - np.uint64(1)
        )
        words = self.bitmap.reshape(-1, _BLOCK_WORDS)[block] & masks
        return self.directory[block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )


class DirectlyAddressableCode:
    """A zero-copy view of encoded bytes. The constructor reads only the header."""

    def __init__(self, data: bytes | memoryview):
        if bytes(data[: len(MAGIC)]) != MAGIC:
            raise ValueError("these bytes are not a directly addressable code")
        offset = len(MAGIC)

        def read_array(dtype: np.dtype, count: int) -> np.ndarray:
            nonlocal offset
            array = np.frombuffer(data, dtype, count, offset)
            offset += array.nbytes
            return array

        shapes = (
            read_array(_COUNT, 2 * int(read_array(_COUNT, 1)[0]))
            .reshape(-1, 2)
            .tolist()
        )
        self._levels = []
        for level_number, (width, length) in enumerate(shapes, 1):
            block_count = -(-length // _BLOCK_BITS) if level_number < len(shapes) else 0
            words = read_array(_WORD, -(-length // 64) * width)
            bitmap, directory = read_array(
                _WORD, block_count * _BLOCK_WORDS
            ), read_array(_COUNT, block_count)
            self._levels.append(_Level(width, length, words, bitmap, directory))

    def __len__(self) -> int:
        return self._levels[0].length

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode only the values at the given positions."""
        indices = np.asarray(positions, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < len(self):
            raise IndexError(f"positions must lie between 0 and {len(self) - 1}")
        values = np.zeros(len(indices), np.uint64)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            values[pending] |= level.chunks(indices) << np.uint64(shift)
            if len(level.bitmap):
                has_next = level.goes_on(indices)
                pending = pending[has_next]
                indices = level.rank(indices[has_next])
                shift += level.width
        return values.astype(np.uint32)

    def decode(self) -> np.ndarray:
        """Decode all values in order, without rank lookups."""
        values = self._levels[-1].all_chunks()
        for level in reversed(self._levels[:-1]):
            flags = np.unpackbits(level.bitmap.view(np.uint8), bitorder="little").view(
                bool
            )
            high_bits, values = values, level.all_chunks()
            values[np.flatnonzero(flags)] |= high_bits << np.uint32(level.width)
        return values


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack every 64 chunks into exactly ``width`` words, giving each lane a fixed shift."""
    lanes = (
        np.pad(chunks, (0, -len(chunks) % 64))
        .reshape(-1, 64)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((width, lanes.shape[1]), _WORD)
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, 64)
        words[word] |= values << shift
        if shift + width > 64:
            words[word + 1] |= values >> 64 - shift
    return words.T.ravel()
