"""Encodes texts with a ``tokenizers`` file. Token ids are serialized as little-endian uint32.

Most tokenizers pre-tokenize text into words and encode each word independently. For those, texts
are split at guaranteed pre-tokenizer boundaries and each distinct fragment is encoded once. This
yields the same ids as encoding the whole text, several times faster. Other tokenizers receive
unsplit texts.
"""

import json
import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from civicroster.llm.arrays import (
    LOW_BYTE_MASKS,
    to_binary_array,
    sliding_uint64,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    ranges,
)
from civicroster.llm.words import WHITE_SPACE

TOKEN_DTYPE = np.dtype("<u4")
END_ID = 1

# Each worker keeps short fragments in a 128 MB direct-mapped cache. A slot holds sixteen 32-bit
# integers: the key (fragment bytes and length), the token count, and the token ids.
MEMORY_SLOTS = 1 << 21
_KEY_BYTES = 24
_COUNT = 6
_FIRST_ID = 7
_SLOT_SIZE = 16
FRAGMENTS_PER_CALL = 4096

# Tokenizer pipeline steps that never depend on context across a split point.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_SPLITTERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
)

_OTHER, _SPACE, _LEAD, _DIGIT, _MARK, _LETTER = range(6)
_CLASS_MEMBERS = {
    _SPACE: WHITE_SPACE,
    _LEAD: range(
        0xC3, 0xE0
    ),  # UTF-8 lead bytes of U+00C0 to U+07FF, a range with no whitespace
    _DIGIT: string.digits.encode(),
    _MARK: string.punctuation.encode(),
    _LETTER: string.ascii_letters.encode(),
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            byte_class
            for byte_class, members in _CLASS_MEMBERS.items()
            if byte in members
        ),
        _OTHER,
    )
    for byte in range(256)
)


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer JSON for :func:`encoder_for`, so executors need no local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """A tokenizer with a bounded fragment cache. Treats special tokens in input as plain text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.cuts_texts = _tokenizes_words_independently(json.loads(definition))
        self._memory = np.zeros((MEMORY_SLOTS, _SLOT_SIZE), TOKEN_DTYPE)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending ``end_id`` to each. Return ids and per-text counts."""
        data, text_offsets = flatten_bytes(texts)
        is_split = (
            _safe_split_points(data)
            if self.cuts_texts
            else np.zeros(len(data) + 1, bool)
        )
        is_split[text_offsets] = True
        split_points = np.flatnonzero(is_split)
        fragments = to_binary_array(data, split_points).dictionary_encode()
        id_buffer, starts, counts = self._ids_of(fragments.dictionary)
        indices = fragments.indices.to_numpy()
        lengths = counts[indices]
        ids = id_buffer[ranges(starts[indices], lengths)]
        token_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(split_points, text_offsets)
        ]
        return np.insert(ids, token_offsets[1:], end_id), np.diff(token_offsets) + 1

    def _ids_of(
        self, unique_fragments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return an id buffer and each fragment's start and count in it, updating the cache."""
        slots, keys = _slots_and_keys(unique_fragments)
        entries = self._memory.take(slots, axis=0)
        starts = np.arange(_FIRST_ID, entries.size, _SLOT_SIZE)
        counts = entries[:, _COUNT].astype(np.int64)
        misses = np.flatnonzero((entries[:, :_COUNT] != keys).any(axis=1))
        new_ids, counts[misses] = self._tokenize(unique_fragments.take(misses))
        starts[misses] = entries.size + lengths_to_offsets(counts[misses])[:-1]
        id_buffer = np.concatenate([entries.ravel(), new_ids])

        id_offsets = np.arange(_SLOT_SIZE - _FIRST_ID)
        misses = misses[
            (counts[misses] <= len(id_offsets))
            & (keys.view(np.uint8)[misses, -1] < _KEY_BYTES)
        ]
        ids_to_cache = id_buffer.take(starts[misses, None] + id_offsets, mode="clip")
        self._memory[slots[misses]] = np.column_stack(
            [keys[misses], counts[misses], ids_to_cache]
        ).astype(TOKEN_DTYPE)
        return id_buffer, starts, counts

    def _tokenize(self, fragments: pa.Array) -> tuple[np.ndarray, list[int]]:
        ids, counts = [], []
        for start in range(0, len(fragments), FRAGMENTS_PER_CALL):
            batch = fragments[start : start + FRAGMENTS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            texts = [fragment.decode(errors="replace") for fragment in batch]
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            ):
                ids += encoding.ids
                counts.append(len(encoding))
        return np.array(ids, TOKEN_DTYPE), counts


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's encoder, cached across tasks and limited to the task's single core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)


def _slots_and_keys(fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each fragment's cache slot and key (bytes, then length). Long fragments never hit."""
    data, offsets = flatten_bytes(fragments)
    lengths = np.diff(offsets)
    chunk_offsets = np.arange(0, _KEY_BYTES, 8)
    positions = np.minimum(offsets[:-1, None] + chunk_offsets, len(data))
    keys = (
        sliding_uint64(data)[positions]
        & LOW_BYTE_MASKS[np.clip(lengths[:, None] - chunk_offsets, 0, 8)]
    )
    keys.view(np.uint8)[:, -1] = np.minimum(lengths, _KEY_BYTES)
    hashes = mix64(mix64(mix64(keys[:, 0]) + keys[:, 1]) + keys[:, 2])
    return hashes.view(np.int64) % MEMORY_SLOTS, keys.view(TOKEN_DTYPE)


def _tokenizes_words_independently(definition: dict) -> bool:
    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            definition[stage].get(steps_key, [definition[stage]])
            if definition.get(stage)
            else []
        )

    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and get_steps("pre_tokenizer", "pretokenizers") in _LOCAL_SPLITTERS
        and all(token["special"] for token in definition["added_tokens"])
        and not definition["model"].get("dropout")
    )


def _safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of whitespace after a visible character and punctuation after a letter."""
    classes = np.frombuffer(
        bytes(2) + data.tobytes().translate(_BYTE_TO_CLASS) + bytes(1), np.uint8
    )
    prev2 = classes[:-2]
    prev = classes[1:-1]
    current = classes[2:]
    after_visible = (prev >= _DIGIT) | (prev2 == _LEAD)
    return (current == _SPACE) & after_visible | (current == _MARK) & (prev == _LETTER)
