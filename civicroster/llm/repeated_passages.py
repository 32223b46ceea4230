"""Deduplicates exact passages across the corpus, using fixed-size blocks as anchors.

Each document is indexed by its non-overlapping half-window blocks. A window contains a full block
at any alignment, so probing the index with the block at every word offset finds an anchor for each
duplicate window. Each hit is then extended to the surrounding windows, and those that match an
earlier window are merged into maximal exact repeats.

Hits are never materialised as pairs, which would take O(n^2) rows for a passage in n documents.
Instead, documents are hash-partitioned into shards of bounded size. Each shard looks up its
distinct blocks and windows once, and only the earliest document id is returned.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicroster.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    find_runs,
)
from civicroster.llm.frames import (
    add_library_to_worker_path,
    choose_group_count,
    select_id_and_text,
    explode_copies,
)
from civicroster.llm.packets import PACKET_SCHEMA, hash_partition, gather, scatter
from civicroster.llm.words import Words

WINDOW_WORDS = 20
SHARD_BYTES = 4 << 20
# Per-row overhead counted towards the shard size, in addition to the text.
_ROW_BYTES = 16

# Block fingerprint width within a bucket. A hash collision only costs a failed extension.
_BLOCK_BITS = 30
_ANCHOR, _SEVERAL, _FLAG_BITS = 1, 2, 2

_RESULT_SCHEMA = """
    doc_id long, text string, n_words long, n_removed long,
    repeats array<struct<start: long, end: long>>, copies long
"""


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also starts earlier in the input.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Each output row has ``doc_id``, the remaining ``text`` with its formatting preserved,
    ``n_words``, ``n_removed`` and the maximal ``repeats`` as end-exclusive word offsets. Windows
    are compared by 64-bit hashes.

    Null text is treated as empty. Rows with the same id are tied, so duplicate rows get identical
    results. Null ids sort last. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    texts_df = select_id_and_text(docs)
    add_library_to_worker_path(spark)
    row_size = (F.octet_length("text").cast("long") + _ROW_BYTES).alias("size")
    sizes_df = texts_df.groupBy(F.xxhash64("doc_id", "text"), row_size).count()
    total_bytes, max_duplicate_bytes = sizes_df.selectExpr(
        "sum(count * size)", "max((count - 1) * size)"
    ).first()
    n_shards = choose_group_count(spark, total_bytes, shard_bytes)
    if (max_duplicate_bytes or 0) <= shard_bytes:
        single_copy_df = texts_df.withColumn("copies", F.lit(1).cast("long"))
        return _remove_in_shards(single_copy_df, window, n_shards).drop("copies")
    # Identical rows hash to one shard and would overfill it, so collapse them in an extra shuffle.
    distinct_df = texts_df.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    return explode_copies(_remove_in_shards(distinct_df, window, n_shards), "doc_id")


def _remove_in_shards(texts_df: DataFrame, window: int, n_shards: int) -> DataFrame:
    sharded_df = texts_df.withColumn(
        "destination", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_shards))
    )
    # All three passes over the shards reuse this shuffle.
    shards = sharded_df.repartition("destination").groupBy("destination")

    def build_probes(rows: pa.Table) -> pa.Table:
        return _Shard(rows, window, n_shards).blocks()

    def extend_hits(rows: pa.Table, hits: pa.Table) -> pa.Table:
        return _Shard(rows, window, n_shards).windows_around(hits)

    def remove_repeats(rows: pa.Table, first_occurrences: pa.Table) -> pa.Table:
        return _Shard(rows, window, n_shards).without(first_occurrences)

    probes_df = shards.applyInArrow(build_probes, PACKET_SCHEMA)
    hits_df = probes_df.groupBy("destination").applyInArrow(_find_hits, PACKET_SCHEMA)
    extensions_df = shards.cogroup(hits_df.groupBy("destination")).applyInArrow(
        extend_hits, PACKET_SCHEMA
    )
    first_occurrences_df = extensions_df.groupBy("destination").applyInArrow(
        _find_earliest, PACKET_SCHEMA
    )
    return shards.cogroup(first_occurrences_df.groupBy("destination")).applyInArrow(
        remove_repeats, _RESULT_SCHEMA
    )


class _Shard:
    """Builds index lookups for one shard of documents and applies their results."""

    def __init__(self, rows: pa.Table, window: int, n_buckets: int):
        self.rows = rows
        self.window = window
        self.buckets = n_buckets
        self.block = (window + 1) // 2
        self.number = rows["destination"][0].as_py()
        self.ages = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self.words = Words(rows["text"])

    @cached_property
    def _rolling_blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """The start offset and key (bucket and fingerprint) of every sliding block."""
        starts = self.words.window_starts(self.block)
        hashes = self.words.window_hashes(self.block)[starts]
        fingerprints = hashes.view(np.int64) & (1 << _BLOCK_BITS) - 1
        return (
            starts,
            hash_partition(hashes, self.buckets) << _BLOCK_BITS | fingerprints,
        )

    def blocks(self) -> pa.Table:
        """Emit each distinct block, flagging those that are anchors or repeated in this shard."""
        starts, keys = self._rolling_blocks
        is_anchor = (
            starts - self.words.offsets[self.words.text_numbers[starts]]
        ) % self.block == 0
        flagged_keys = np.sort(keys << _FLAG_BITS | _ANCHOR * is_anchor)
        run_starts, run_lengths = find_runs(flagged_keys >> _FLAG_BITS)
        distinct_keys = flagged_keys[run_starts + run_lengths - 1] | _SEVERAL * (
            run_lengths > 1
        )
        payload_bits = _BLOCK_BITS + _FLAG_BITS
        return self._send(
            distinct_keys >> payload_bits, distinct_keys & (1 << payload_bits) - 1
        )

    def windows_around(self, hits: pa.Table) -> pa.Table:
        """Emit each distinct window whose first full block may be a hit, with its local min id."""
        starts, keys = self._rolling_blocks
        is_hit = np.zeros(len(self.words), bool)
        is_hit[starts] = pc.is_in(keys, pa.array(gather(hits, 1)[0])).to_numpy(
            zero_copy_only=False
        )
        cumulative_hits = lengths_to_offsets(is_hit)
        starts = self.words.window_starts(self.window)
        starts = starts[cumulative_hits[starts + self.block] > cumulative_hits[starts]]

        hashes = self.words.window_hashes(self.window)
        starts = starts[np.argsort(hashes[starts])]
        run_starts, run_lengths = find_runs(hashes[starts])
        min_doc_ids = np.minimum.reduceat(
            self.ages[self.words.text_numbers[starts]], run_starts
        )
        # Partition by a second hash, so more buckets give more bits to distinguish windows.
        bucket_hashes = self.words.window_hashes(self.window, seed=1)[
            starts[run_starts]
        ]
        bucket_ids = hash_partition(bucket_hashes, self.buckets)
        return self._send(
            bucket_ids, hashes[starts[run_starts]], min_doc_ids, run_lengths > 1
        )

    def without(self, first_occurrences: pa.Table) -> pa.Table:
        """Remove repeats from the documents, given the earliest doc id of each repeated window."""
        doc_idx, start, end = self._repeats(*gather(first_occurrences, 2))
        words = self.words
        doc_offsets = self.words.offsets[doc_idx]
        spans = pa.StructArray.from_arrays(
            [start - doc_offsets, end - doc_offsets], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "text": self._cut(doc_idx, start, end),
                "n_words": words.counts,
                "n_removed": np.bincount(doc_idx, end - start, len(self.rows)).astype(
                    np.int64
                ),
                "repeats": to_list_array(
                    spans, np.bincount(doc_idx, minlength=len(self.rows))
                ),
                "copies": self.rows["copies"],
            }
        )

    def _send(self, bucket_ids: np.ndarray, *fields: np.ndarray) -> pa.Table:
        return scatter(bucket_ids, *fields, np.full(len(bucket_ids), self.number))

    def _repeats(
        self, repeated_hashes: np.ndarray, min_doc_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge repeated windows into maximal spans of (document index, start word, end word)."""
        starts = self.words.window_starts(self.window)
        hashes = self.words.window_hashes(self.window)[starts].view(np.int64)
        match_idx = (
            pc.index_in(hashes, pa.array(repeated_hashes)).fill_null(-1).to_numpy()
        )
        starts = starts[match_idx >= 0]
        match_idx = match_idx[match_idx >= 0]
        doc_idx = self.words.text_numbers[starts]

        in_earliest_doc = np.flatnonzero(self.ages[doc_idx] == min_doc_ids[match_idx])
        _, first_idx = np.unique(
            (doc_idx << 32 | match_idx)[in_earliest_doc], return_index=True
        )
        starts = np.delete(starts, in_earliest_doc[first_idx])
        doc_idx = np.delete(doc_idx, in_earliest_doc[first_idx])
        span_ids = np.cumsum(np.diff(starts, prepend=0) > self.window)
        run_starts, run_lengths = find_runs(doc_idx, span_ids)
        return (
            doc_idx[run_starts],
            starts[run_starts],
            starts[run_starts + run_lengths - 1] + self.window,
        )

    def _cut(self, doc_idx: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
        """Remove the given word spans and their trailing whitespace from the texts."""
        data, byte_offsets = flatten_bytes(self.rows["text"])
        # Word positions include one separator after each text, but the flattened buffer has none.
        next_word_start = (
            np.append(self.words.starts, len(self.words.data))[end] - doc_idx
        )
        byte_start = self.words.starts[start] - doc_idx
        byte_end = np.minimum(next_word_start, byte_offsets[doc_idx + 1])
        segment_lengths = np.diff(
            np.column_stack([byte_start, byte_end]).ravel(), prepend=0, append=len(data)
        )
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        n_removed_bytes = np.bincount(
            doc_idx, byte_end - byte_start, len(self.rows)
        ).astype(np.int64)
        return to_binary_array(
            retained_bytes, byte_offsets - lengths_to_offsets(n_removed_bytes)
        ).view(pa.string())


def _find_hits(packets: pa.Table) -> pa.Table:
    """Find a bucket's anchor blocks that occur more than once, and send them to their shards."""
    flagged_keys, shard_ids = gather(packets, 2)
    fingerprints = flagged_keys >> _FLAG_BITS
    anchors = pa.array(fingerprints[flagged_keys & _ANCHOR > 0])
    anchor_idx = pc.index_in(fingerprints, anchors).fill_null(-1).to_numpy()
    match_idx = np.flatnonzero(anchor_idx >= 0)
    occurrences = np.bincount(
        anchor_idx[match_idx], 1 + (flagged_keys[match_idx] & _SEVERAL)
    )
    hit_idx = match_idx[occurrences[anchor_idx[match_idx]] > 1]
    return scatter(
        shard_ids[hit_idx],
        packets["destination"][0].as_py() << _BLOCK_BITS | fingerprints[hit_idx],
    )


def _find_earliest(packets: pa.Table) -> pa.Table:
    """Send each window's minimum doc id to the shards that may contain a duplicate of it."""
    hashes, doc_ids, repeated_in_shard, shard_ids = gather(packets, 4)
    order = np.argsort(hashes)
    run_starts, run_lengths = find_runs(hashes[order])
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.repeat(
        np.minimum.reduceat(doc_ids[order], run_starts), run_lengths
    )
    may_have_duplicate = (doc_ids > min_doc_ids) | (repeated_in_shard > 0)
    return scatter(
        shard_ids[may_have_duplicate],
        hashes[may_have_duplicate],
        min_doc_ids[may_have_duplicate],
    )
