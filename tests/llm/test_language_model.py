import math
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from civicroster.llm.language_model import fit_language_model, score_documents
from civicroster.llm.lattice import PieceModel
from civicroster.llm.tokens import vocabulary_file
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_prose,
    split_into_words,
)

VOCABULARY = "piece_bpe_32k.model"


def get_piece_node_ids(model: PieceModel) -> dict[bytes, int]:
    prefixes = [b""]
    for transition in model.transitions:
        prefixes.append(prefixes[transition // 256] + bytes([transition % 256]))
    return {
        piece: node
        for node, piece in enumerate(prefixes)
        if model.log_probs[node] > -np.inf
    }


def spellings(data: bytes, nodes: dict[bytes, int]) -> list[list[int]]:
    prefixes = [data[:n] for n in range(1, len(data) + 1) if data[:n] in nodes]
    return [
        [nodes[prefix], *rest]
        for prefix in prefixes
        for rest in spellings(data[len(prefix) :], nodes)
    ] or [[]]


def test_lattice_sums_over_all_segmentations():
    weights = {
        b" a": 5,
        b"a": 3,
        b"b": 2,
        b"ab": 4,
        b"bab": 2,
        b" abab": 1,
        "é".encode(): 2,
        b"  ": 1,
    }
    model = PieceModel.from_weights(weights)
    words = ["abab", "b", "ébabab", "zz"]
    counts = [2, 1, 3, 1]
    nodes = get_piece_node_ids(model)
    log_likelihoods = []
    expected_counts = np.zeros(len(model.log_probs))
    for word, count in zip(words, counts, strict=True):
        paths = spellings(f" {word}".encode(), nodes)
        path_probs = [np.exp(model.log_probs[path].sum()) for path in paths]
        log_likelihoods.append(math.log(sum(path_probs)))
        for path, prob in zip(paths, path_probs, strict=True):
            np.add.at(expected_counts, path, count * prob / sum(path_probs))
    assert model.log_likelihoods(pa.array(words)) == pytest.approx(log_likelihoods)
    assert model.expected_uses(pa.array(words), np.array(counts)) == pytest.approx(
        expected_counts
    )


def test_text_without_spaces_matches_reference_forward_algorithm():
    model = PieceModel.from_sentencepiece(vocabulary_file(VOCABULARY))
    word = (
        "".join(split_into_words(generate_prose(1, 300))) + "中文句子" * 200 + "a" * 300
    )
    nodes = get_piece_node_ids(model)
    data = f" {word}".encode()
    forward = [0.0]
    max_piece_len = max(map(len, nodes))
    for end in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(end - max_piece_len, 0), end)
            if data[start:end] in nodes
        ]
        path_log_probs = [
            forward[start] + model.log_probs[nodes[data[start:end]]] for start in starts
        ]
        forward.append(np.logaddexp.reduce(path_log_probs))
    assert model.log_likelihoods(pa.array(["a", word, "b"]))[1] == pytest.approx(
        forward[-1]
    )


def test_unigram_model_uses_scores_from_file(tmp_path):
    def serialize_piece(piece: str, score: float, piece_type: int = 1) -> bytes:
        """Serialize a piece in SentencePiece's protobuf format. Type 2 is the unknown piece."""
        text = piece.replace(" ", "\N{LOWER ONE EIGHTH BLOCK}").encode()
        fields = (
            bytes([0x0A, len(text)])
            + text
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    scores = {" ": -2.5, "a": -1.5, "b": -2.0, " a": -3.25, "ab": -1.75}
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        serialize_piece("<unk>", 0, piece_type=2)
        + b"".join(map(serialize_piece, scores, scores.values()))
    )
    model = PieceModel.from_sentencepiece(str(model_path))

    nodes = get_piece_node_ids(model)
    shift = model.log_probs[nodes[b"a"]] - scores["a"]
    paths = [(" ", "a", "b"), (" a", "b"), (" ", "ab")]
    expected = np.logaddexp.reduce(
        [sum(scores[piece] + shift for piece in path) for path in paths]
    )
    assert model.log_likelihoods(pa.array(["ab"])) == pytest.approx([expected])


def test_scores_match_forward_algorithm_over_full_text(spark):
    train_rows = [(i, generate_prose(i, 80)) for i in range(20)] + make_edge_case_rows(
        100
    )
    rows = [*train_rows, (30, generate_prose(30, 4000)), (31, "qzxj vvkq")]
    model = fit_language_model(
        documents(spark, train_rows), vocabulary_file(VOCABULARY)
    )
    assert np.exp(model.pieces.log_probs).sum() == pytest.approx(1)

    nodes = get_piece_node_ids(model.pieces)
    log_probs = model.pieces.log_probs
    counts = Counter(
        token
        for _, text in train_rows
        for token in [*split_into_words(lower_ascii(text)), None]
    )
    expected = []
    for doc_id, text in rows:
        words = split_into_words(lower_ascii(text))
        data, forward = "".join(f" {word}" for word in words).encode(), [0.0]
        for end in range(1, len(data) + 1):
            starts = [i for i in range(max(end - 20, 0), end) if data[i:end] in nodes]
            forward.append(
                np.logaddexp.reduce(
                    [forward[i] + log_probs[nodes[data[i:end]]] for i in starts]
                )
            )
        train_counts = [counts[token] for token in [*words, None]]
        baseline_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in train_counts
        )
        score = (forward[-1] + log_probs[0]) / math.log(10)
        expected.append(
            (
                doc_id,
                len(train_counts),
                sum(map(bool, train_counts)),
                baseline_score,
                float(score),
            )
        )

    actual = collect_sorted_rows(
        score_documents(documents(spark, rows), model, max_frequent_words=300)
    )
    assert actual == [pytest.approx(row) for row in sort_rows(expected)]

    held_out = pa.array(split_into_words(lower_ascii(generate_prose(30, 500))))
    base_model = PieceModel.from_sentencepiece(vocabulary_file(VOCABULARY))
    assert (
        model.pieces.log_likelihoods(held_out).sum()
        > base_model.log_likelihoods(held_out).sum()
    )


def test_empty_training_set_falls_back_to_vocabulary_scores(spark):
    model = fit_language_model(documents(spark, []), vocabulary_file(VOCABULARY))
    natural_row, scrambled_row = collect_sorted_rows(
        score_documents(documents(spark, [(1, "the house"), (2, "hte ueohs")]), model)
    )
    assert natural_row[:4] == (1, 3, 0, 0) and scrambled_row[4] < natural_row[4] < 0
    assert score_documents(documents(spark, []), model).isEmpty()
