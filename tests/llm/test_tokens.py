import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from civicroster.llm import tokens
from civicroster.llm.addressable_codes import (
    DirectlyAddressableCode,
    optimal_chunk_widths,
    encode,
)
from civicroster.llm.token_store import TokenStore
from civicroster.llm.tokens import TOKEN_DTYPE, Encoder, vocabulary_file
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_prose,
)

WORD_PIECES = "word_bpe_49k.json"
BYTE_PIECES = "byte_bpe_50k.json"


def read_tokenizer_definition(name: str) -> str:
    return Path(vocabulary_file(name)).read_text(encoding="utf-8")


@cache
def tokenizers(name: str) -> tuple[Tokenizer, Encoder]:
    reference_tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer, Encoder(read_tokenizer_definition(name))


def encode_whole_text(name: str, text: str | None) -> list[int]:
    return [*tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", [WORD_PIECES, BYTE_PIECES])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("".join(EDGE_CASE_TEXTS[2:-1]) + "\u3000\u0338=", max_size=30),
        max_size=5,
    )
)
def test_fragment_encoding_matches_whole_text_encoding(name, texts):
    encoder = tokenizers(name)[1]
    ids, lengths = encoder.encode(pa.array(texts, pa.string()), 1)
    expected = [encode_whole_text(name, text) for text in texts]
    assert encoder.cuts_texts
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("slots", [3, 10_000])
def test_fragment_cache_distinguishes_similar_fragments(monkeypatch, slots):
    monkeypatch.setattr(tokens, "MEMORY_SLOTS", slots)
    encoder = Encoder(read_tokenizer_definition(BYTE_PIECES))
    stems = [
        "internationalization"[:n] + "s" * suffix_length
        for n in (7, 20)
        for suffix_length in range(6)
    ]
    for ending in ["", "a", "\x00", "b", "a", ""]:
        text = " ".join([generate_prose(1, 200), *(stem + ending for stem in stems)])
        assert encoder.encode(pa.array([text]), 1)[0].tolist() == encode_whole_text(
            BYTE_PIECES, text
        )


def test_unrecognized_tokenizer_falls_back_to_whole_text_encoding():
    definition = json.loads(read_tokenizer_definition(BYTE_PIECES))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = Encoder(json.dumps(definition)).encode(pa.array(["one, two"]), 1)
    assert ids.tolist() == encode_whole_text(BYTE_PIECES, " one, two")


@pytest.mark.parametrize("length", [0, 1, 63, 64, 512, 513, 5000])
@pytest.mark.parametrize("bits", [0, 5, 16, 32])
def test_addressable_codes_round_trip_and_support_random_access(length, bits):
    rng = np.random.default_rng(length + bits)
    values = (
        rng.integers(0, 1 << bits, length) >> rng.integers(0, bits + 1, length)
    ).astype(TOKEN_DTYPE)
    code = DirectlyAddressableCode(encode(values))
    positions = rng.permutation(length)
    assert code.decode().tolist() == values.tolist()
    assert code.at(positions).tolist() == values[positions].tolist()
    with pytest.raises(IndexError):
        code.at([length])


def test_mostly_small_values_are_encoded_compactly():
    values = np.array([7] * 9900 + [60_000] * 100, TOKEN_DTYPE)
    assert optimal_chunk_widths(values) == [3, 13] and len(encode(values)) < 0.55 * len(
        values
    )


def test_token_store_orders_documents_and_supports_random_access(spark, tmp_path):
    rows = (
        [(40 - i, generate_prose(i, 30)) for i in range(40)]
        + [(-1, generate_prose(0, 20_000))]
        + make_edge_case_rows(100)
    )
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents(spark, rows), vocabulary_file(WORD_PIECES), segment_bytes=500)

    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    token_stream = []
    for row in stored_rows:
        assert (row.start, row.n_tokens) == (len(token_stream), len(row.ids) // 4)
        token_stream += np.frombuffer(row.ids, TOKEN_DTYPE).tolist()
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    actual = sort_rows(
        (row.doc_id, np.frombuffer(row.ids, TOKEN_DTYPE).tolist())
        for row in stored_rows
    )
    assert actual == sort_rows(
        (doc_id, encode_whole_text(WORD_PIECES, text)) for doc_id, text in rows
    )

    positions_df = spark.range(-7, len(token_stream) + 50, 7).toDF("position")
    assert (
        collect_sorted_rows(store.tokens_at(positions_df))
        == list(enumerate(token_stream))[::7]
    )
    assert store.token_at(len(token_stream) - 2) == token_stream[-2]
    with pytest.raises(IndexError):
        store.token_at(len(token_stream))
    with pytest.raises(AnalysisException):
        store.write(documents(spark, []), vocabulary_file(WORD_PIECES))


def test_token_store_handles_empty_input(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents(spark, []), vocabulary_file(WORD_PIECES))
    assert store.documents().collect() == []
