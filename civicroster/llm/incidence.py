"""Build a sparse document-by-shingle (word n-gram) matrix, pruned for similarity joins.

These reductions preserve the overlap between any two distinct documents that could match:

* Shingles that occur in only one document are dropped.
* Shingles that occur in exactly the same documents are merged into one column, weighted by count.
* Documents whose fraction of shared shingles is below the threshold are dropped.

Column ids are ordered from rare to frequent. Shingles are hash-partitioned so that all occurrences
land in the same bucket. Hot shingles are identified up front and salted instead.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicroster.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    ranges,
    find_runs,
)
from civicroster.llm.frames import choose_group_count, materialize
from civicroster.llm.packets import PACKET_SCHEMA, hash_partition, gather, scatter
from civicroster.llm.words import Words, text_slices

ENTRIES_PER_BUCKET = 1_000_000

# Salt shingles with at least this document frequency, counting only slices where they occur in 3+
# documents. The cap bounds the broadcast size; shingles beyond it are hash-partitioned as usual.
SALTED_FROM_DOCUMENTS = 2000
MAX_SALTED_SHINGLES = 1 << 20

# Within a bucket, a shingle's key is its low hash bits plus this flag, or its rank if salted.
_UNSALTED_BIT = 1 << 47
# A column id packs log2 of its document frequency (high bits) and a hash of its documents.
_HASH_BITS = 57
_FIRST_SALTED_COLUMN = 63 << _HASH_BITS
# Multiplicative hash of row ids that gives identical results in Spark and NumPy.
_PRIME, _FACTOR = (1 << 31) - 1, 1_103_515_245

_SHINGLE_STATS_SCHEMA = "row long, doc_id long, size long, recurring array<struct<shingle: long, count: long>>"
_MATRIX_SCHEMA = """
    row long, size long, copies long, columns array<long>, weights array<int>, reaches array<long>
"""


def build_incidence_matrix(
    texts: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return each input row's shingle set ``size`` and the incidence matrix.

    The input has ``row``, ``doc_id`` and ``text``; rows with the same ``row`` must be identical.
    Each matrix row has ``row``, ``size``, its number of ``copies`` in the input, its ``columns`` in
    ascending order and their ``weights``.

    Two rows with at least ``percent`` Jaccard similarity share a column in their prefixes (prefix
    filtering). For each prefix column, ``reaches`` holds the maximum size of a matching row whose
    first shared column is that one.
    """
    spark = texts.sparkSession
    stats = materialize(
        texts.mapInArrow(partial(_compute_shingle_stats, width), _SHINGLE_STATS_SCHEMA),
        "census",
    )
    salted = spark.sparkContext.broadcast(_find_hot_shingles(stats))
    buckets = choose_group_count(
        spark, stats.agg(F.sum("size")).first()[0], ENTRIES_PER_BUCKET
    )

    entries = texts.mapInArrow(
        partial(_to_buckets, width, salted, buckets), PACKET_SCHEMA
    )
    merged = entries.groupBy("destination").applyInArrow(
        lambda packets: _merge_columns(packets, buckets), PACKET_SCHEMA
    )
    row_bucket = F.pmod("row", F.lit(_PRIME)) * _FACTOR % _PRIME % buckets
    sizes = stats.groupBy("row", "size").agg(F.count("*").alias("copies"))
    matrix = (
        sizes.withColumn("destination", row_bucket)
        .groupBy("destination")
        .cogroup(merged.groupBy("destination"))
        .applyInArrow(
            lambda row_sizes, packets: _assemble_rows(row_sizes, packets, percent),
            _MATRIX_SCHEMA,
        )
    )
    return stats.drop("recurring"), materialize(matrix, "matrix")


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, shingle hash) pairs. A short text yields a single shingle."""
    words = Words(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = ranges(words.offsets[:-1], counts)
    text_idx = parent_indices(counts)
    hashes = mix64(words.window_hashes(width)[starts])
    for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
        text_hashes.sort()
    distinct_idx, _ = find_runs(text_idx, hashes)
    return text_idx[distinct_idx], hashes[distinct_idx].view(np.int64)


def _compute_shingle_stats(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each row's shingle set size, with a slice's recurring shingles on its first row."""
    for batch in text_slices(batches):
        text_idx, hashes = _hash_shingles(batch["text"], width)
        hashes.sort()
        starts, counts = find_runs(hashes)
        is_recurring = counts >= 3
        recurring = pa.StructArray.from_arrays(
            [hashes[starts[is_recurring]], counts[is_recurring]], ["shingle", "count"]
        )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "doc_id": batch["doc_id"],
                "size": np.bincount(text_idx, minlength=len(batch)),
                "recurring": to_list_array(
                    recurring, len(recurring) * (np.arange(len(batch)) == 0)
                ),
            }
        )


def _find_hot_shingles(stats: DataFrame) -> pa.Array:
    """Return the shingles to salt, in ascending order of frequency."""
    totals = (
        stats.select(F.inline("recurring"))
        .groupBy("shingle")
        .agg(F.sum("count").alias("n"))
    )
    hot_shingles = totals.filter(F.col("n") >= SALTED_FROM_DOCUMENTS).orderBy(
        F.desc("n"), "shingle"
    )
    return (
        hot_shingles.limit(MAX_SALTED_SHINGLES)
        .toArrow()["shingle"]
        .combine_chunks()[::-1]
    )


def _to_buckets(
    width: int, salted: Broadcast, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        text_idx, hashes = _hash_shingles(batch["text"], width)
        row = batch["row"].to_numpy()[text_idx]
        key = hashes & _UNSALTED_BIT - 1 | _UNSALTED_BIT
        rank = pc.index_in(hashes, salted.value).fill_null(-1).to_numpy()
        hot_idx = np.flatnonzero(rank >= 0)
        key[hot_idx], hashes[hot_idx] = rank[hot_idx], mix64(row[hot_idx]).view(
            np.int64
        )
        yield from scatter(
            hash_partition(hashes.view(np.uint64), buckets), key, row
        ).to_batches()


def _merge_columns(packets: pa.Table, buckets: int) -> pa.Table:
    """Merge a bucket's shared shingles into weighted columns and partition the entries by row."""
    key, row = gather(packets, 2)
    order = np.argsort(key)
    key, row = key[order], row[order]
    starts, doc_freqs = find_runs(key)
    doc_set_hash = np.add.reduceat(mix64(row), starts) >> np.uint64(64 - _HASH_BITS)
    shared = np.flatnonzero((doc_freqs > 1) | (key[starts] < _UNSALTED_BIT))
    starts = starts[shared]
    doc_freqs = doc_freqs[shared]
    doc_set_hash = doc_set_hash[shared].view(np.int64)

    unsalted_id = np.log2(doc_freqs).astype(np.int64) << _HASH_BITS | doc_set_hash
    column = np.where(
        key[starts] < _UNSALTED_BIT, _FIRST_SALTED_COLUMN + key[starts], unsalted_id
    )
    column, first, weight = np.unique(column, return_index=True, return_counts=True)
    row = row[ranges(starts[first], doc_freqs[first])]
    column_idx = parent_indices(doc_freqs[first])
    return scatter(
        row % _PRIME * _FACTOR % _PRIME % buckets,
        row,
        column[column_idx],
        weight[column_idx],
    )


def _assemble_rows(sizes: pa.Table, packets: pa.Table, percent: int) -> pa.Table:
    sizes = sizes.select(["row", "size", "copies"]).sort_by("row")
    row_ids, size, copies = (column.to_numpy() for column in sizes.columns)
    row, column, weight = gather(packets, 3)
    order = np.lexsort((column, row))
    starts, _ = find_runs(row[order], column[order])
    row_idx, column = (
        np.searchsorted(row_ids, row[order[starts]]),
        column[order[starts]],
    )
    weight = np.add.reduceat(weight[order], starts) // copies[row_idx]

    # Prefix filter: a match needs an overlap of percent * size / 100, so the suffix starting at
    # the first shared column must have at least that total weight.
    counts = np.bincount(row_idx, minlength=len(row_ids))
    cumulative_weight = lengths_to_offsets(weight)
    suffix_weight = (
        cumulative_weight[lengths_to_offsets(counts)[row_idx + 1]]
        - cumulative_weight[:-1]
    )
    prefix_idx = np.flatnonzero(100 * suffix_weight >= percent * size[row_idx])
    max_match_size = (100 + percent) * suffix_weight[prefix_idx] // percent - size[
        row_idx[prefix_idx]
    ]
    prefix_lengths = np.bincount(row_idx[prefix_idx], minlength=len(row_ids))
    return (
        sizes.append_column("columns", to_list_array(column, counts))
        .append_column("weights", to_list_array(weight.astype(np.int32), counts))
        .append_column("reaches", to_list_array(max_match_size, prefix_lengths))
        .filter(prefix_lengths > 0)
    )
