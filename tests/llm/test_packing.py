from collections import defaultdict

import numpy as np
import pytest

from civicroster.llm.cutting_stock import plan_bins, solve_relaxation
from civicroster.llm.packing import (
    assemble_sequences,
    chunk_documents,
    assign_sequences,
)
from civicroster.llm.tokens import TOKEN_DTYPE, vocabulary_file
from civicroster.operators.frames import create_report_df
from tests.compare import sort_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_tokens import BYTE_PIECES, encode_whole_text
from tests.session import LARGE_DATA_CONF, settings


def test_plan_is_optimal_on_first_fit_decreasing_worst_case():
    # First-fit decreasing uses 11/9 of the optimal bin count on this input (Johnson, 1973).
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([12, 6, 6, 6]) * 10**9
    assert sum(n_bins for _, n_bins in plan_bins(sizes, demand, 100)) <= 9 * 10**9 + 1


def test_lp_relaxation_matches_textbook_solution():
    _, bin_counts = solve_relaxation(
        np.array([14, 31, 36, 45]), np.array([211, 395, 610, 97]), 100
    )
    assert bin_counts.sum() == pytest.approx(452.25)


@pytest.mark.parametrize("seed", range(20))
def test_plan_satisfies_demand_exactly(seed):
    rng = np.random.default_rng(seed)
    sizes = np.unique(rng.integers(1 + seed, 65, 1 + 2 * seed))
    demand = rng.integers(1, 10 ** (1 + seed % 6), len(sizes))
    plan = plan_bins(sizes, demand, 64)
    assert all(pattern @ sizes <= 64 for pattern, _ in plan)
    assert (sum(pattern * n_bins for pattern, n_bins in plan) == demand).all()
    assert (
        sum(n_bins for _, n_bins in plan)
        <= solve_relaxation(sizes, demand, 64)[1].sum() + 3
    )


def test_packs_each_token_exactly_once_with_high_utilization(spark):
    rows = [(i, generate_prose(i, i % 45)) for i in range(300)] + [
        (300, generate_prose(0, 5000))
    ]
    rows += [(400 + i, "the same few words") for i in range(150)] + make_edge_case_rows(
        1000
    )
    chunks_df = chunk_documents(
        documents(spark, rows), vocabulary_file(BYTE_PIECES), capacity=127
    )
    with settings(spark, LARGE_DATA_CONF):
        assigned_df = assign_sequences(
            with_conflicting_columns(chunks_df), capacity=127, classes=64
        )
        chunks = sorted(assigned_df.collect(), key=lambda chunk: chunk.offset)

    encoded = [
        (doc_id, np.array(encode_whole_text(BYTE_PIECES, text), TOKEN_DTYPE))
        for doc_id, text in rows
    ]
    assert sort_rows(
        (c.doc_id, c.start, c.doc_tokens, c.ids) for c in chunks
    ) == sort_rows(
        (doc_id, start, len(ids), ids[start : start + 127].tobytes())
        for doc_id, ids in encoded
        for start in range(0, len(ids), 127)
    )
    sequences = defaultdict(bytes)
    for chunk in chunks:
        assert (4 * chunk.offset, 4 * chunk.length) == (
            len(sequences[chunk.sequence_id]),
            len(chunk.ids),
        )
        sequences[chunk.sequence_id] += chunk.ids
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(chunk.length for chunk in chunks) > 0.97 * 127 * len(sequences)
    assembled = {
        row.sequence_id: row.ids
        for row in assemble_sequences(assigned_df, 127).collect()
    }
    assert assembled == {
        sequence_id: ids.ljust(4 * 127, b"\0") for sequence_id, ids in sequences.items()
    }


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="no length between"):
        assign_sequences(
            create_report_df(
                spark, [(1, 0, 2049)], "doc_id long, start long, length long"
            )
        )
