"""Pack documents into training sequences with little padding by solving a cutting-stock problem.

Only documents longer than a sequence are split. Spark counts the chunks by length, a linear program
over that histogram chooses how to combine lengths, and each chunk is assigned to a sequence by its
rank among chunks of the same length. Only the histogram is collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicroster.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    ranges,
)
from civicroster.llm.cutting_stock import plan_bins
from civicroster.llm.frames import (
    add_library_to_worker_path,
    select_id_and_text,
    materialize,
    flatten_struct,
    with_running_total,
)
from civicroster.llm.tokens import END_ID, TOKEN_DTYPE, encoder_for, broadcast_tokenizer
from civicroster.llm.words import text_slices
from civicroster.operators.frames import create_report_df

SEQUENCE_TOKENS = 2048
LENGTH_CLASSES = 256

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_SCHEMA = (
    "size long, first_rank long, end_rank long, per_sequence long, first_sequence long"
)


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id`` and split every ``capacity`` tokens.

    Each chunk has ``doc_id``, ``start`` within its document, ``length``, ``doc_tokens`` and binary
    ``ids``. A null or empty text yields one chunk containing only the end id. Each row is a
    document, even if its id is null or duplicated. Other columns are ignored.
    """
    add_library_to_worker_path(docs.sparkSession)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            token_ids, token_counts = encoder_for(tokenizer.value).encode(
                batch["text"], end_id
            )
            chunk_counts = -(-token_counts // capacity)
            doc_index = parent_indices(chunk_counts)
            start = ranges(0, chunk_counts) * capacity
            length = np.minimum(token_counts[doc_index] - start, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "start": start,
                    "length": length,
                    "doc_tokens": token_counts[doc_index],
                    "ids": to_binary_array(token_ids, lengths_to_offsets(length)),
                }
            )

    return select_id_and_text(docs).mapInArrow(tokenize_and_chunk, _PIECE_SCHEMA)


def assign_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, classes: int = LENGTH_CLASSES
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` in it, leaving no gaps.

    Chunks need ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Other columns are
    shuffled once and preserved, but the two new columns overwrite any with the same name. Duplicate
    chunks each get their own position, and empty input returns an empty result.

    The plan rounds lengths up into ``classes`` size buckets, which wastes fewer than
    ``capacity / classes`` tokens per chunk. More buckets waste less but take longer to plan.
    """
    bucket_width = -(-capacity // classes)
    capacity_units = capacity // bucket_width
    length = F.col("length")
    size = F.when(
        length.between(1, capacity),
        F.least(F.ceil(length / bucket_width), F.lit(capacity_units)),
    )
    bucketed = chunks.select(
        F.struct("*").alias("piece"),
        size.alias("size"),
        "doc_id",
        "start",
        "length",
        F.monotonically_increasing_id().alias("serial"),
    )
    bucketed = materialize(bucketed, "pieces")
    histogram = dict(bucketed.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    # The slot count depends only on the size buckets, which bounds the broadcast size.
    slots = create_report_df(
        chunks.sparkSession, _allocate_slots(histogram, capacity_units), _SLOT_SCHEMA
    )
    sort_keys = ["size", "length", "doc_id", "start", "serial"]
    assignments = (
        with_running_total(bucketed.drop("piece"), sort_keys, F.lit(1), "rank")
        .join(F.broadcast(slots), "size")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("rank"))
    )
    positions = assignments.select(
        "serial", "sequence_id", (end_offset - length).alias("offset")
    )
    assigned_chunks = bucketed.select("serial", "piece").join(positions, "serial")
    return flatten_struct(
        assigned_chunks,
        "piece",
        {name: F.col(name) for name in ("sequence_id", "offset")},
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and chunk ``lengths``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        token_ids,
        capacity * TOKEN_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces")
    )
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def _allocate_slots(
    histogram: dict[int, int], capacity_units: int
) -> Iterator[tuple[int, ...]]:
    """Allocate ranges of chunk ranks, ordered by ascending size, to the packing patterns."""
    sizes, demand = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    plan = plan_bins(sizes, demand, capacity_units)
    rank = 0
    for size_index, size in enumerate(sizes.tolist()):
        first_sequence = 0
        for pattern, num_bins in plan:
            if per_sequence := int(pattern[size_index]):
                yield size, rank, rank + per_sequence * num_bins, per_sequence, first_sequence
                rank += per_sequence * num_bins
            first_sequence += num_bins
