"""Compute the overlaps of two row blocks: one tile of the incidence matrix times its transpose."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civicroster.llm.arrays import split_by_budget, parent_indices, ranges, find_runs

# Dense multiplication is cheaper for columns that affect over 1 / _DENSE_THRESHOLD of the cells.
_DENSE_THRESHOLD = 256
_COLUMNS_PER_STEP = 512
_CELLS_PER_STEP = 1 << 19


class _Columns(NamedTuple):
    """A matrix block in compressed sparse column (CSC) format."""

    row_count: int
    rows: np.ndarray
    numbers: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    heights: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> "_Columns":
        col_ids, weights = (
            pc.list_flatten(block[name]).to_numpy() for name in ("columns", "weights")
        )
        order = np.argsort(col_ids)
        starts, col_nnz = find_runs(col_ids[order])
        rows = parent_indices(pc.list_value_length(block["columns"]).to_numpy())[order]
        return cls(
            len(block),
            rows,
            col_ids[order[starts]],
            weights[order[starts]],
            starts,
            col_nnz,
        )

    def only(self, indices: np.ndarray) -> "_Columns":
        return _Columns(
            self.row_count, self.rows, *(field[indices] for field in self[2:])
        )

    def dense(self) -> np.ndarray:
        matrix = np.zeros((len(self.numbers), self.row_count))
        matrix[
            parent_indices(self.heights), self.rows[ranges(self.starts, self.heights)]
        ] = 1
        return matrix


def weighted_overlaps(left_block: pa.Table, right_block: pa.Table) -> np.ndarray:
    """Return the total weight of the shared columns for each (left row, right row) pair."""
    left, right = _Columns.of(left_block), _Columns.of(right_block)
    _, left_idx, right_idx = np.intersect1d(
        left.numbers, right.numbers, True, return_indices=True
    )
    left, right = left.only(left_idx), right.only(right_idx)
    overlaps = np.zeros((len(left_block), len(right_block)))
    pair_counts = left.heights * right.heights

    dense_cols = np.flatnonzero(pair_counts * _DENSE_THRESHOLD > overlaps.size)
    for start in range(0, len(dense_cols), _COLUMNS_PER_STEP):
        a, b = (
            side.only(dense_cols[start : start + _COLUMNS_PER_STEP])
            for side in (left, right)
        )
        overlaps += a.dense().T * a.weights @ b.dense()

    sparse_cols = np.flatnonzero(pair_counts * _DENSE_THRESHOLD <= overlaps.size)
    for start, stop in split_by_budget(pair_counts[sparse_cols], _CELLS_PER_STEP):
        a, b = (side.only(sparse_cols[start:stop]) for side in (left, right))
        col_idx = parent_indices(a.heights * b.heights)
        i, j = np.divmod(ranges(0, a.heights * b.heights), b.heights[col_idx])
        flat_idx = (
            a.rows[a.starts[col_idx] + i] * b.row_count + b.rows[b.starts[col_idx] + j]
        )
        overlaps += np.bincount(flat_idx, a.weights[col_idx], overlaps.size).reshape(
            overlaps.shape
        )
    return overlaps


def label_components(src: np.ndarray, dst: np.ndarray, node_count: int) -> np.ndarray:
    """Label each node with the minimum node ID in its connected component."""
    labels = np.arange(node_count)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        labels_differ = labels[src] != labels[dst]
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
    return labels
