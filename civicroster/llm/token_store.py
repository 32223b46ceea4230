"""Stores a corpus as a single stream of token ids with random access by position.

A store is a directory with two Parquet tables. ``segments`` has one row per batch of whole
documents, with their ids encoded as one directly addressable code. ``index`` maps each partition
to its start offset in the stream. It is written last, so its presence marks the store as complete.
Parquet serves only as an uncompressed container, which lets Spark commit the files on any file
system and retry failed tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicroster.llm.addressable_codes import DirectlyAddressableCode, encode
from civicroster.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from civicroster.llm.frames import add_library_to_worker_path, select_id_and_text
from civicroster.llm.tokens import END_ID, TOKEN_DTYPE, encoder_for, broadcast_tokenizer
from civicroster.llm.words import SLICE_BYTES, text_slices
from civicroster.operators.joins import skew_join
from civicroster.sources.folders import literal_path

# ``part`` is the writing task's partition id. A segment holds its tokens in [offset, end).
_SEGMENT_SCHEMA = "part int, offset long, end long, doc_ids array<long>, lengths array<long>, code binary"
_INDEX_SCHEMA = "part int, part_start long"

# Segments are large values, so the Parquet writer must check its buffer size after every row.
_SMALL_ROW_GROUPS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_CELL_TOKENS = 1 << 18


class TokenStore:
    """A tokenized corpus stored under ``path``, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, path: str):
        add_library_to_worker_path(spark)
        self.spark = spark
        self.path = path.rstrip("/")

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int = END_ID,
        segment_bytes: int = SLICE_BYTES,
    ) -> None:
        """Tokenize each ``text`` in full, append ``end_id`` and write in ascending ``doc_id`` order.

        A segment covers about ``segment_bytes`` of text. Null or empty text yields only the end id.
        Rows are not deduplicated: null ids sort last, and rows with the same id are ordered by a
        hash of their text. Other columns are ignored, and empty input produces an empty store.
        Fails if the store already exists.
        """
        tokenizer = broadcast_tokenizer(self.spark, tokenizer_file)

        def encode_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            offset = 0
            for batch in text_slices(batches, size=segment_bytes):
                ids, lengths = encoder_for(tokenizer.value).encode(
                    batch["text"], end_id
                )
                yield pa.record_batch(
                    {
                        "part": pa.array([partition_id], pa.int32()),
                        "offset": [offset],
                        "end": [offset + len(ids)],
                        "doc_ids": to_list_array(batch["doc_id"], [len(batch)]),
                        "lengths": to_list_array(lengths, [len(batch)]),
                        "code": [encode(ids)],
                    }
                )
                offset += len(ids)

        # Break ties by source partition so that duplicate rows do not all land in one task.
        tiebreakers = {
            "text_hash": F.xxhash64("text"),
            "origin": F.spark_partition_id(),
        }
        sort_keys = (F.col("doc_id").asc_nulls_last(), *tiebreakers)
        keyed_docs = select_id_and_text(docs).withColumns(tiebreakers)
        sorted_docs = keyed_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        segments = sorted_docs.mapInArrow(encode_segments, _SEGMENT_SCHEMA)
        segments.write.options(**_SMALL_ROW_GROUPS).parquet(f"{self.path}/segments")

        part_sizes = (
            self._table("segments", _SEGMENT_SCHEMA)
            .groupBy("part")
            .agg(F.max("end").alias("n"))
        )
        part_start = F.sum("n").over(Window.orderBy("part")) - F.col("n")
        part_sizes.select("part", part_start.alias("part_start")).write.parquet(
            f"{self.path}/index"
        )

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start`` position, ``n_tokens`` and binary ``ids``."""
        segments = self._segments().select("start", "doc_ids", "lengths", "code")
        return segments.mapInArrow(
            _decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def token_at(self, position: int) -> int:
        """Decode only the token at ``position``, using Parquet statistics to find its segment."""
        partitions = self._table("index", _INDEX_SCHEMA).filter(
            F.col("part_start") <= position
        )
        for partition_id, part_start in partitions.orderBy(F.desc("part")).take(1):
            offset = position - part_start
            contains_offset = (
                (F.col("part") == partition_id)
                & (F.col("offset") <= offset)
                & (F.col("end") > offset)
            )
            for segment in (
                self._table("segments", _SEGMENT_SCHEMA)
                .filter(contains_offset)
                .collect()
            ):
                return int(
                    DirectlyAddressableCode(segment.code).at([offset - segment.offset])[
                        0
                    ]
                )
        raise IndexError(f"the stream has no position {position}")

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position`` without decoding other tokens.

        Null and out-of-range positions are dropped.
        """
        segments = self._segments()
        end = F.col("part_start") + F.col("end")
        bins = F.sequence(
            F.floor(F.col("start") / _CELL_TOKENS), F.floor(end / _CELL_TOKENS)
        )
        segment_ranges = segments.select(
            "start", end.alias("end"), F.explode(bins).alias("cell")
        )
        lookups = positions.select(F.col("position").cast("long")).distinct()
        lookups = lookups.withColumn("cell", F.floor(F.col("position") / _CELL_TOKENS))
        positions_by_segment = (
            skew_join(lookups, segment_ranges, "cell")
            .filter(F.col("position").between(F.col("start"), F.col("end") - 1))
            .groupBy("start")
            .agg(F.collect_list("position").alias("positions"))
        )
        matched_segments = segments.join(positions_by_segment, "start").select(
            "start", "positions", "code"
        )
        return matched_segments.mapInArrow(
            _decode_tokens, "position long, token_id long"
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            literal_path(f"{self.path}/{name}")
        )

    def _segments(self) -> DataFrame:
        # The index has one row per shuffle partition of the write, which bounds the broadcast size.
        index = F.broadcast(self._table("index", _INDEX_SCHEMA))
        indexed_segments = self._table("segments", _SEGMENT_SCHEMA).join(index, "part")
        return indexed_segments.withColumn(
            "start", F.col("part_start") + F.col("offset")
        )


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, code in zip(*batch.columns, strict=True):
            ids = (
                DirectlyAddressableCode(memoryview(code.as_buffer()))
                .decode()
                .astype(TOKEN_DTYPE, copy=False)
            )
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": to_binary_array(ids, offsets),
                }
            )


def _decode_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, positions, code in zip(*batch.columns, strict=True):
            offsets = positions.values.to_numpy() - start.as_py()
            ids = DirectlyAddressableCode(memoryview(code.as_buffer())).at(offsets)
            yield pa.record_batch(
                {"position": positions.values, "token_id": ids.astype(np.int64)}
            )
