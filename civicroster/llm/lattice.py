"""Unigram subword model, marginalized over all segmentations of a word (Kudo, ACL 2018).

A text is a sequence of independent pieces terminated by an end token. Each word is prefixed with a
space. Pieces never cross word boundaries, so a text's probability is the product of its word and
end-token probabilities. Every byte is a piece (byte fallback), so any word can be segmented.
"""

from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from civicroster.llm.arrays import (
    split_by_budget,
    flatten_bytes,
    parent_indices,
    ranges,
    find_runs,
    stable_argsort,
)

# Default end-token probability until fitted, since a vocabulary has no text length information.
_END_PROBABILITY = 1e-3
_BYTES_PER_LATTICE = 1 << 17


@dataclass(frozen=True)
class PieceModel:
    """A byte trie of pieces with their natural log probabilities.

    Node 0 is the root. Entry i of ``transitions`` is ``256 * parent + byte`` and leads to node
    i + 1. ``log_probs`` is indexed by node and is ``-inf`` for non-terminal nodes. The root (the
    empty string) represents the end token.
    """

    transitions: pd.Index
    log_probs: np.ndarray

    @classmethod
    def from_weights(cls, weights: dict[bytes, float]) -> "PieceModel":
        """Build a model from unnormalized piece weights. Missing bytes get the minimum weight."""
        weights = {
            bytes([byte]): min(weights.values()) for byte in range(256)
        } | weights
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in weights:
            node = 0
            for byte in piece:
                node = children.setdefault(256 * node + byte, len(children) + 1)
            terminal_nodes.append(node)
        raw_weights = np.array(list(weights.values()))
        log_probs = np.full(len(children) + 1, -np.inf)
        log_probs[terminal_nodes] = np.log(
            raw_weights / raw_weights.sum() * (1 - _END_PROBABILITY)
        )
        log_probs[0] = np.log(_END_PROBABILITY)
        return cls(pd.Index(list(children)), log_probs)

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceModel":
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces by
        frequency, so they are converted to weights using Zipf's law.
        """
        sp = SentencePieceProcessor(model_file=path)
        special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        ids = [
            i for i in range(len(sp)) if not any(check(i) for check in special_checks)
        ]
        scores = pd.Series(sp.get_score(ids))
        are_ranks = (scores % 1 == 0).all()
        raw_weights = 1 / scores.rank(ascending=False) if are_ranks else np.exp(scores)
        weights: Counter = Counter()
        for piece, weight in zip(sp.id_to_piece(ids), raw_weights, strict=True):
            weights[piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()] += weight
        return cls.from_weights(dict(weights))

    @property
    def end_log_prob(self) -> float:
        return float(self.log_probs[0])

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural log probability, marginalized over all segmentations."""
        batch_scores = (
            _Lattice(self, words[start:stop]).totals()
            for start, stop in _batch_spans(words)
        )
        return np.concatenate([np.zeros(0), *batch_scores])

    def expected_uses(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected piece count for each trie node, weighted by ``word_counts``."""
        piece_counts = np.zeros(len(self.log_probs))
        for start, stop in _batch_spans(words):
            piece_counts += _Lattice(self, words[start:stop]).expected_uses(
                word_counts[start:stop]
            )
        return piece_counts

    def adapted(self, piece_counts: np.ndarray, prior_weight: float) -> "PieceModel":
        """Return a model with the same pieces, re-estimated from ``piece_counts``.

        The current distribution acts as a prior with ``prior_weight`` pseudo-counts.
        """
        weights = piece_counts + prior_weight * np.exp(self.log_probs)
        with np.errstate(divide="ignore"):
            return replace(self, log_probs=np.log(weights / weights.sum()))


def _batch_spans(words: pa.Array) -> list[tuple[int, int]]:
    return split_by_budget(pc.binary_length(words).to_numpy() + 2, _BYTES_PER_LATTICE)


def _find_piece_occurrences(
    model: PieceModel, words: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return each piece's start, length and trie node in the concatenated space-prefixed words."""
    data, offsets = flatten_bytes(pc.binary_join_element_wise("", words, "", " "))
    word_idx = parent_indices(np.diff(offsets))

    # Traverse the trie from all byte offsets at once. A sentinel after each word stops traversal.
    data = data.astype(np.int64)
    data[offsets[1:] - 1] = -256 * len(model.log_probs)
    position = np.arange(len(data))
    node = np.zeros(len(data), np.int64)
    length = 0
    matches = []
    while len(position):
        node = model.transitions.get_indexer(256 * node + data[position + length]) + 1
        active, length = np.flatnonzero(node), length + 1
        position, node = position[active], node[active]
        terminal = np.flatnonzero(model.log_probs[node] > -np.inf)
        starts = position[terminal]
        matches.append(
            (starts - word_idx[starts], np.full(len(terminal), length), node[terminal])
        )
    return tuple(map(np.concatenate, zip(*matches, strict=True)))


class _Lattice:
    """Segmentation lattice for a batch of words. Nodes are byte boundaries and edges are pieces.

    Every segmentation passes through each cut point (a boundary that no piece crosses), so a word's
    probability factorizes over the spans between cut points. Nodes are ordered by depth within
    their span, and each vectorized step processes one depth across all spans. This keeps the number
    of steps low even for text without spaces.
    """

    def __init__(self, model: PieceModel, words: pa.Array):
        starts, lengths, self.pieces = _find_piece_occurrences(model, words)
        word_ends = np.cumsum(pc.binary_length(words).to_numpy() + 1)
        start_counts = np.bincount(starts + 1, minlength=word_ends[-1] + 1)
        is_cut = np.cumsum(start_counts - np.bincount(starts + lengths)) == 0
        cuts = np.flatnonzero(is_cut)
        self.stretch = np.cumsum(is_cut)[starts] - 1
        self.word = np.searchsorted(word_ends, cuts[1:])

        # Split each cut point into two nodes: the end of one span and the start of the next.
        offsets = cuts + np.arange(len(cuts))
        starts = starts + self.stretch
        depth = ranges(0, np.diff(offsets))
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        node_ids = np.empty(len(order), np.int32)
        node_ids[order] = np.arange(len(order))
        self.model, self.depth = model, depth[order]
        self.firsts = node_ids[offsets[:-1]]
        self.lasts = node_ids[offsets[1:] - 1]
        self.sources = node_ids[starts]
        self.targets = node_ids[starts + lengths]

    def totals(self) -> np.ndarray:
        return np.bincount(self.word, self._forward()[self.lasts])

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        forward = self._forward()
        order = stable_argsort(self.sources)[::-1]
        backward = self._sweep(
            self.lasts, self.targets[order], self.sources[order], order
        )
        edge_scores = (
            forward[self.sources]
            + self.model.log_probs[self.pieces]
            + backward[self.targets]
        )
        edge_counts = word_counts[self.word[self.stretch]] * np.exp(
            edge_scores - forward[self.lasts][self.stretch]
        )
        return np.bincount(self.pieces, edge_counts, len(self.model.log_probs))

    def _forward(self) -> np.ndarray:
        order = stable_argsort(self.targets)
        return self._sweep(self.firsts, self.sources[order], self.targets[order], order)

    def _sweep(
        self,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        order: np.ndarray,
    ) -> np.ndarray:
        """Return each node's log total probability over all paths from its span's start node."""
        node_scores = np.full(len(self.depth), -np.inf)
        node_scores[start_nodes] = 0
        weights = self.model.log_probs[self.pieces[order]]
        offsets, counts = find_runs(targets)
        nodes, ends = targets[offsets], offsets + counts
        for start, size in zip(*find_runs(self.depth[nodes]), strict=True):
            level = slice(start, start + size)
            edges = slice(offsets[start], ends[start + size - 1])
            path_scores = node_scores[sources[edges]] + weights[edges]
            node_scores[nodes[level]] = np.logaddexp.reduceat(
                path_scores, offsets[level] - edges.start
            )
        return node_scores
