"""Lattices of all possible segmentations of words into the pieces of a subword vocabulary."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from spokewise.llm.arrays import (
    HashIndex,
    mix64,
    sizes_to_group_ids,
    find_runs,
    pack_texts,
)
from spokewise.llm.tasks import slice_by_bytes

_WORD_START = "▁"
_LATTICE_BYTES = 2**16


def read_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """Load the SentencePiece pieces that can occur in a lowercased word, and their probabilities.

    A leading space marks the start of a word. Unigram models store log probabilities. BPE models
    store only ranks, which are converted using Zipf's law. Every single byte is added as a fallback
    piece, so that any word can be segmented.
    """
    processor = SentencePieceProcessor(model_file=path)
    reserved_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in reserved_checks)
    ]
    scores = np.array([processor.get_score(piece_id) for piece_id in piece_ids])
    are_ranks = np.array_equal(scores, np.floor(scores))
    weights = 1 / (1 + np.abs(scores)) if are_ranks else np.exp(scores)
    piece_weights = defaultdict(float)
    for piece_id, weight in zip(piece_ids, weights.tolist()):
        piece = processor.id_to_piece(piece_id).replace(_WORD_START, " ").encode()
        if piece == piece.lower() and b" " not in piece[1:]:
            piece_weights[piece] += weight
    min_weight = min(piece_weights.values(), default=1.0)
    for byte in range(256):
        piece_weights[bytes([byte])] += min_weight
    weights = np.array(list(piece_weights.values()))
    return list(piece_weights), weights / weights.sum()


class _Lattice(NamedTuple):
    """Segmentation lattice for a batch of words. Nodes are byte boundaries and edges are pieces."""

    first_nodes: np.ndarray
    last_nodes: np.ndarray
    words: np.ndarray
    pieces: np.ndarray
    sources: np.ndarray
    targets: np.ndarray

    def forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log total weight of all paths from the start of the word to each node."""
        depths = self.sources - self.first_nodes[self.words]
        return self._sweep(
            self.first_nodes, self.sources, self.targets, log_weights, depths
        )

    def backward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log total weight of all paths from each node to the end of the word."""
        depths = self.last_nodes[self.words] - self.targets
        return self._sweep(
            self.last_nodes, self.targets, self.sources, log_weights, depths
        )

    def _sweep(
        self,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        log_weights: np.ndarray,
        depths: np.ndarray,
    ) -> np.ndarray:
        """Accumulate log path weights for all words at once, one byte position per step.

        The edges within a step have distinct targets, so the vectorised update is safe.
        """
        log_totals = np.full(self.last_nodes[-1] + 1, -np.inf)
        log_totals[start_nodes] = 0
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        log_weights = log_weights[order]
        for start, size in zip(*find_runs(depths[order])):
            step = slice(start, start + size)
            step_targets = targets[step]
            log_totals[step_targets] = np.logaddexp(
                log_totals[step_targets], log_totals[sources[step]] + log_weights[step]
            )
        return log_totals


class PieceVocabulary:
    """Subword vocabulary stored as a trie for batched lookups. Must include every single byte."""

    def __init__(self, pieces: list[bytes]):
        transitions, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._branches = HashIndex(mix64(np.array(list(transitions))))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def log_likelihoods(self, words: pa.Array, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        word_log_probs = np.empty(len(words))
        for batch, lattice in self._lattices(words):
            word_log_probs[batch] = lattice.forward(log_probs[lattice.pieces])[
                lattice.last_nodes
            ]
        return word_log_probs

    def expected_uses(
        self, words: pa.Array, counts: np.ndarray, log_probs: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighting each word by its count."""
        expected_counts = np.zeros(len(log_probs))
        for batch, lattice in self._lattices(words):
            log_weights = log_probs[lattice.pieces]
            log_alpha = lattice.forward(log_weights)
            log_beta = lattice.backward(log_weights)
            edge_log_probs = (
                log_alpha[lattice.sources] + log_weights + log_beta[lattice.targets]
            )
            log_scale = np.log(counts[batch]) - log_alpha[lattice.last_nodes]
            expected_counts += np.bincount(
                lattice.pieces,
                np.exp(edge_log_probs + log_scale[lattice.words]),
                len(expected_counts),
            )
        return expected_counts

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, _Lattice]]:
        for batch in slice_by_bytes(words, _LATTICE_BYTES):
            packed, offsets = pack_texts(words[batch])
            data = np.frombuffer(packed, np.uint8)
            byte_to_word = sizes_to_group_ids(np.diff(offsets))
            starts = ends = np.arange(offsets[-1])
            word_ends = offsets[1:][byte_to_word]
            trie_nodes = np.zeros(len(starts), np.int64)
            edges = []
            while len(starts):
                trie_nodes = (
                    self._branches.find(mix64(256 * trie_nodes + data[ends])) + 1
                )
                ends = ends + 1
                pieces = self._piece_at[trie_nodes]
                matched = np.flatnonzero(pieces >= 0)
                edges.append((pieces[matched], starts[matched], ends[matched]))
                active = np.flatnonzero((trie_nodes > 0) & (ends < word_ends[starts]))
                starts = starts[active]
                ends = ends[active]
                trie_nodes = trie_nodes[active]
            pieces, starts, ends = map(np.concatenate, zip(*edges))
            # A word of n bytes has n + 1 nodes, so a node id is the byte offset plus the word index.
            word_indices = byte_to_word[starts]
            shifts = np.arange(len(offsets) - 1)
            bounds = offsets[:-1] + shifts, offsets[1:] + shifts
            yield batch, _Lattice(
                *bounds,
                word_indices,
                pieces,
                starts + word_indices,
                ends + word_indices
            )
