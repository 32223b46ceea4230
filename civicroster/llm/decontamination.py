"""Detect benchmark contamination in documents using word-level fuzzy matching.

Benchmark items are indexed by sampled CGK embeddings, with enough repetitions to reach a target
recall. Sliding windows of each indexed length are embedded the same way and looked up, and every
collision is verified by exact edit distance. Executors build and materialize the index in
size-bounded partitions, which are broadcast one at a time to avoid shuffling the documents.

An edit changes at most two word bigrams. A window with too few benchmark bigrams therefore cannot
match and is pruned before embedding.

Embedding distortion grows with edit distance, so long items are indexed as consecutive sections.
If an item matches, at least one section has no more than its proportional share of the edits.
Verification always uses the full item.
"""

import pickle
import string
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicroster.llm.arrays import parent_indices, ranges, find_runs
from civicroster.llm.frames import (
    add_library_to_worker_path,
    select_id_and_text,
    empty_if_null,
    materialize,
)
from civicroster.llm.random_walks import PADDING, min_edit_distance, sampling_for
from civicroster.llm.words import WHITE_SPACE, Words, text_slices
from civicroster.operators.frames import create_report_df, union_all
from civicroster.operators.joins import skew_join, repartition_for_compute

MAX_EDIT_PERCENT = 20
RECALL = 0.99

# Target bytes of benchmark text per broadcast index partition. Each partition costs a corpus scan.
PART_BYTES = 8 << 20

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_SECTION_WORDS = 63
_WALKS_PER_STEP = 1 << 15
_CHUNK_BYTES = 1 << 14
_CHUNK_SCHEMA = "part long, start long, chunk binary"
_MATCH_SCHEMA = (
    "doc_id long, text_hash long, item_id long, item_words long, edit_distance long"
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_percent: int = MAX_EDIT_PERCENT,
    recall: float = RECALL,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return one row per (document, benchmark item) pair where a passage fuzzy-matches the item.

    Matching ignores case and ASCII punctuation. A passage matches if its word-level edit distance
    is at most ``max_edit_percent`` of the item's word count. Exact matches are always found, and
    matches at the edit limit are found with a probability of roughly ``recall`` or higher. Output
    columns are ``doc_id``, ``text_hash``, ``item_id``, ``item_words`` and ``edit_distance``.

    In either input, null texts and texts without words never match. Null ids are preserved.
    Duplicate documents produce duplicate matches; benchmark items are deduplicated. Other columns
    are ignored.
    """
    if not (0 <= max_edit_percent < 50 and 0 < recall < 1):
        raise ValueError(
            "max_edit_percent must be below 50, and recall between 0 and 1"
        )
    spark = docs.sparkSession
    add_library_to_worker_path(spark)
    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    items = benchmark.select(
        F.col("item_id").cast("long"), empty_if_null("text")
    ).filter("text != ''")
    items = items.distinct()
    num_partitions = (
        1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes
    )
    items = items.withColumn(
        "part", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions))
    )

    def build_index_chunks(partition: pa.Table) -> pa.Table:
        data = pickle.dumps(_BenchmarkIndex(partition, max_edit_percent, recall))
        starts = np.arange(0, len(data), _CHUNK_BYTES)
        chunks = [data[start : start + _CHUNK_BYTES] for start in starts]
        partition_ids = pa.repeat(partition["part"][0], len(starts))
        return pa.table({"part": partition_ids, "start": starts, "chunk": chunks})

    indexes = (
        repartition_for_compute(items, "part")
        .groupBy("part")
        .applyInArrow(build_index_chunks, _CHUNK_SCHEMA)
    )
    indexes = materialize(indexes, "indexes")

    def find_partition_matches(partition_id: int) -> DataFrame:
        chunks = indexes.filter(F.col("part") == partition_id).toLocalIterator()
        if not (data := b"".join(row.chunk for row in sorted(chunks))):
            return create_report_df(spark, [], _MATCH_SCHEMA)
        index = spark.sparkContext.broadcast(_Pickled(data))
        matches = materialize(
            texts.mapInArrow(partial(_search_batches, index), _MATCH_SCHEMA), "matches"
        )
        index.destroy()
        return matches

    return union_all(map(find_partition_matches, range(num_partitions)))


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the minimum ``edit_distance`` per row.

    See :func:`find_benchmark_matches` for options and edge cases.
    """
    match_stats = (
        find_benchmark_matches(docs, benchmark, **options)
        .groupBy("text_hash", "item_id")
        .agg(F.min("edit_distance").alias("edit_distance"))
        .groupBy("text_hash")
        .agg(
            F.count("*").alias("n_items"), F.min("edit_distance").alias("edit_distance")
        )
    )
    hashed_docs = select_id_and_text(docs).select(
        "doc_id", F.xxhash64("text").alias("text_hash")
    )
    doc_stats = skew_join(hashed_docs, match_stats, "text_hash", "left").fillna(
        {"n_items": 0}
    )
    contaminated = (F.col("n_items") > 0).alias("contaminated")
    return doc_stats.select("doc_id", contaminated, "n_items", "edit_distance")


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents matched by :func:`find_benchmark_matches`, preserving all columns."""
    matched_hashes = (
        find_benchmark_matches(docs, benchmark, **options)
        .select("text_hash")
        .distinct()
    )
    hashed_docs = docs.select(
        F.struct("*").alias("doc"), F.xxhash64(empty_if_null("text")).alias("text_hash")
    )
    return skew_join(
        hashed_docs, materialize(matched_hashes, "leaks"), "text_hash", "anti"
    ).select("doc.*")


class _Pickled:
    """Wrapper that forwards already pickled bytes and unpickles as the original object."""

    def __init__(self, data: bytes):
        self.data = data

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.data,)


class _SignatureTable:
    """Signature lookup table for equal-length sections, identified by starting word offset."""

    def __init__(
        self, items: Words, starts: np.ndarray, length: int, edits: int, recall: float
    ):
        self.length, self.edits = length, edits
        self.sampling = sampling_for(length, edits, recall)
        signatures = self.sampling.signatures(
            items.hashes[starts[:, None] + np.arange(length)]
        )
        order = np.argsort(signatures, axis=None)
        self.signatures = signatures.ravel()[order]
        self.sections = starts[order // signatures.shape[1]].astype(np.int32)

    def plausible_starts(
        self, words: Words, bigram_positions: np.ndarray
    ) -> np.ndarray:
        """Return the start offsets of windows with enough benchmark bigrams to be candidates."""
        min_bigrams = self.length - 1 - 2 * self.edits
        if min_bigrams <= 0:
            return np.arange(len(words))
        last = bigram_positions[min_bigrams - 1 :]
        first = bigram_positions[: len(last)]
        min_start = last - (self.length + self.edits - 2)
        first, last, min_start = (
            pos[min_start <= first] for pos in (first, last, min_start)
        )
        min_start = np.maximum(min_start, words.offsets[words.text_numbers[last]])
        min_start[1:] = np.maximum(min_start[1:], first[:-1] + 1)
        return ranges(min_start, np.maximum(first - min_start + 1, 0))

    def collisions(
        self, words: Words, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (section, first start, last start) for each run of nearby colliding windows."""
        batch_size = _WALKS_PER_STEP // len(self.sampling.repetitions)
        for offset in range(0, len(starts), batch_size):
            batch_starts = starts[offset : offset + batch_size]
            positions = batch_starts[:, None] + np.arange(self.length)
            ends = words.offsets[1:]
            in_bounds = positions < ends[words.text_numbers[batch_starts], None]
            windows = np.where(
                in_bounds, words.hashes.take(positions, mode="clip"), PADDING
            )
            signatures = self.sampling.signatures(windows).ravel()

            low = np.searchsorted(self.signatures, signatures)
            hits = np.flatnonzero(self.signatures.take(low, mode="clip") == signatures)
            counts = (
                np.searchsorted(self.signatures, signatures[hits], "right") - low[hits]
            )
            start = batch_starts[hits // len(self.sampling.repetitions)][
                parent_indices(counts)
            ]
            section = self.sections[ranges(low[hits], counts)].astype(np.int64)
            section, start = np.divmod(
                np.unique(section * len(words) + start), len(words)
            )
            cluster_ids = np.cumsum(np.diff(start, prepend=0) > self.length)
            run_starts, sizes = find_runs(
                section, words.text_numbers[start], cluster_ids
            )
            yield from zip(
                section[run_starts],
                start[run_starts],
                start[run_starts + sizes - 1],
                strict=True,
            )


class _BenchmarkIndex:
    """One signature table per section length, plus a bigram filter of section-length bitmasks."""

    def __init__(self, items: pa.Table, max_edit_percent: int, recall: float):
        self.ids = items["item_id"].combine_chunks()
        self.items = _normalize_words(items["text"])
        self.max_edits = self.items.counts * max_edit_percent // 100
        num_sections = -(-self.items.counts // _SECTION_WORDS)
        item = parent_indices(num_sections)
        section_idx = ranges(0, num_sections)
        starts = (
            self.items.offsets[item]
            + section_idx * self.items.counts[item] // num_sections[item]
        )
        lengths = np.diff(starts, append=len(self.items))
        self.tables = [
            _SignatureTable(
                self.items, starts[lengths == n], n, n * max_edit_percent // 100, recall
            )
            for n in np.unique(lengths).tolist()
        ]
        self.slot_bits = max(18, (4 * len(self.items)).bit_length())
        self.lengths_with_pair = np.zeros(1 << self.slot_bits, np.int64)
        length_masks = np.repeat(1 << lengths - 1, lengths)
        np.bitwise_or.at(
            self.lengths_with_pair, self._pair_slots(self.items), length_masks
        )

    def search(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Return the edit distance for each matching (text index, item index) pair."""
        words, matches = _normalize_words(texts), {}
        for (text_idx, item_idx), spans in self._suspect_spans(words).items():
            pattern = self.items.spelled(*self.items.offsets[item_idx : item_idx + 2])
            distance = min(
                min_edit_distance(pattern, words.spelled(*span))
                for span in _merge_spans(spans)
            )
            if distance <= self.max_edits[item_idx]:
                matches[text_idx, item_idx] = distance
        return matches

    def _suspect_spans(
        self, words: Words
    ) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """Return candidate spans covering the full item for each colliding (text, item) pair."""
        length_masks = self.lengths_with_pair[self._pair_slots(words)]
        hits = np.flatnonzero(length_masks)
        length_masks = length_masks[hits]
        spans = defaultdict(list)
        for table in self.tables:
            starts = table.plausible_starts(
                words, hits[length_masks & 1 << table.length - 1 > 0]
            )
            for section, first, last in table.collisions(words, starts):
                text_idx = words.text_numbers[first]
                item_idx = self.items.text_numbers[section]
                start_offset, end_offset = (
                    self.items.offsets[item_idx : item_idx + 2] - section
                )
                begin, end = words.offsets[text_idx : text_idx + 2]
                margin = table.length + self.max_edits[item_idx]
                spans[text_idx, item_idx].append(
                    (
                        max(first + start_offset - margin, begin),
                        min(last + end_offset + margin, end),
                    )
                )
        return spans

    def _pair_slots(self, words: Words) -> np.ndarray:
        return (words.window_hashes(2) >> np.uint64(64 - self.slot_bits)).view(np.int64)


def _merge_spans(spans: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def _normalize_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    raw = texts.cast(pa.binary()).to_pylist()
    casefolded = [text.decode(errors="replace").casefold().encode() for text in raw]
    return Words(pa.array(casefolded, pa.binary()).view(pa.string()), _SEPARATORS)


def _search_batches(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        if matches := index.value.search(batch["text"]):
            text_idx, item_idx = np.array(list(matches)).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx),
                    "text_hash": batch["text_hash"].take(text_idx),
                    "item_id": index.value.ids.take(item_idx),
                    "item_words": index.value.items.counts[item_idx],
                    "edit_distance": list(matches.values()),
                }
            )
