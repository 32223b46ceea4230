"""Vectorized word splitting and word n-gram hashing for batches of texts."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civicroster.llm.arrays import (
    LOW_BYTE_MASKS,
    to_binary_array,
    split_by_budget,
    sliding_uint64,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    parent_indices,
    ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"
SLICE_BYTES = 2 << 20


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes of text each.

    This bounds a task's working memory by the slice size, or by a single text if that is larger.
    """
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        for start, stop in split_by_budget(lengths, size):
            yield batch.slice(start, stop - start)


class Words:
    """The words in a batch of non-null texts, defined as maximal runs of non-separator bytes.

    Words are indexed across the batch. Text i spans the words ``offsets[i]:offsets[i + 1]``.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
    ):
        data, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        self.data = data.tobytes()
        word_mask = self.data.translate(
            bytes(byte not in separators for byte in range(256))
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(word_mask, bool), prepend=False)
        )
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(boundaries, text_offsets) // 2
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def array(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_separators = to_binary_array(
            np.frombuffer(self.data, np.uint8), boundaries
        )
        return words_and_separators.take(2 * np.arange(len(self))).view(pa.string())

    def spelled(self, start: int, stop: int) -> list[bytes]:
        spans = zip(
            self.starts[start:stop].tolist(),
            self.ends[start:stop].tolist(),
            strict=True,
        )
        return [self.data[begin:end] for begin, end in spans]

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        chunk_offsets = 8 * ranges(1, tail_counts)
        tail_chunks = (
            chunks[self.starts[word_indices] + chunk_offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_chunks + mix64(chunk_offsets)),
            lengths_to_offsets(tail_counts)[:-1],
        )
        return mix64(hashes + lengths.view(np.uint64))

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def window_hashes(self, width: int, seed: int = 0) -> np.ndarray:
        """Hash the window of ``width`` words starting at each word, truncated at its text's end.

        Different seeds give independent hashes.
        """
        multipliers = mix64(np.arange(width) + (seed << 32)) | np.uint64(1)
        positions = np.arange(len(self)) + self.text_numbers * (width - 1)
        size = len(self) + len(self.counts) * (width - 1)
        padded_hashes = np.zeros(size + width, np.uint64)
        padded_hashes[positions] = self.hashes
        total = np.zeros(size, np.uint64)
        term = np.empty(size, np.uint64)
        for shift, multiplier in enumerate(multipliers):
            total += np.multiply(
                padded_hashes[shift : shift + size], multiplier, out=term
            )
        return total[positions]
