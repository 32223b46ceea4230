import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from civicroster.llm.tokens import TOKEN_DTYPE
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_prose,
)
from tests.llm.test_quality import generate_low_quality_texts
from tests.llm.test_tokens import BYTE_PIECES, encode_whole_text


def write_corpus(spark, data_dir: Path, rows: list[tuple]) -> str:
    pq.write_table(documents(spark, rows).toArrow(), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_prose(77, 25)]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [(i, generate_prose(i, 150)) for i in range(30)]
    duplicate_rows = [
        (40, generate_prose(3, 150)),
        (41, apply_random_edits(generate_prose(4, 150), 1, 0)),
    ]
    contaminated_row = (
        42,
        f"{generate_prose(42, 60)} {apply_random_edits(generate_prose(77, 25), 2, 0)}",
    )
    # The email address is synthetic.
    pii_row = (43, f"{generate_prose(43, 90)} jo@example.org")
    edge_case_rows = make_edge_case_rows(100)
    rows = [
        *clean_rows,
        *duplicate_rows,
        contaminated_row,
        pii_row,
        *enumerate(generate_low_quality_texts(50), 50),
        *edge_case_rows,
    ]

    expected_rows = [
        *clean_rows,
        (43, f"{generate_prose(43, 90)} [EMAIL]"),
        *edge_case_rows[-5:-1],
    ]
    encoded_rows = [
        (doc_id, np.array(encode_whole_text(BYTE_PIECES, text), TOKEN_DTYPE))
        for doc_id, text in expected_rows
    ]
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert collect_sorted_rows(
        packed_df.select("doc_id", "length", "ids_crc32")
    ) == sort_rows((doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded_rows)


def test_stages_handle_empty_input_and_preserve_schema(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.isEmpty() and (
            name == "packing" or result_df.dtypes == docs_df.dtypes
        )
