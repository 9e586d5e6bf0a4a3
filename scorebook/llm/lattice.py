"""A unigram model over a fixed vocabulary of subword pieces (Kudo, ACL 2018).

Each word is prefixed with a space. Its probability is the sum over all its segmentations, computed in log space
by the forward algorithm on the lattice of matching pieces. Pieces never cross word boundaries, so the probability
of a text is the product of its word probabilities and the end-of-text probability.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa

from scorebook.llm.arrays import segment_ids, slices, start_offsets, utf8_bytes

DEFAULT_VOCABULARY = "piece_bpe_32k.model"

# Texts are lowercased and split on whitespace, so only pieces of this form can occur.
_USABLE_PIECE = re.compile(rb" ?[^A-Z\s]*")
# A lattice uses on the order of a hundred bytes of memory per byte of text.
_LATTICE_BYTES = 2**19


@dataclass(frozen=True)
class PieceModel:
    """A byte-level trie of subword pieces. Each terminal node stores its piece's natural log probability.

    Node n is reached by ``transitions[n - 1]``, encoded as ``256 * parent + byte``. The root, node 0, holds
    the end-of-text probability.
    """

    transitions: pd.Index
    log_probs: np.ndarray

    @classmethod
    def of(
        cls, weights: Mapping[bytes, float], end_probability: float = 1e-3
    ) -> PieceModel:
        """Build a model from relative weights. Missing bytes get the minimum weight, so any word can be segmented."""
        min_weight = min(weights.values())
        weights = {bytes([byte]): min_weight for byte in range(256)} | dict(weights)
        nodes: dict[int, int] = {}
        terminal_nodes = []
        for piece in weights:
            node = 0
            for byte in piece:
                node = nodes.setdefault(256 * node + byte, len(nodes) + 1)
            terminal_nodes.append(node)
        log_probs = np.full(len(nodes) + 1, -np.inf)
        piece_weights = np.array(list(weights.values()))
        log_probs[terminal_nodes] = np.log(
            piece_weights / piece_weights.sum() * (1 - end_probability)
        )
        log_probs[0] = np.log(end_probability)
        return cls(pd.Index(list(nodes)), log_probs)

    def word_log_probs(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural log probability, marginalised over all its segmentations."""
        result = np.empty(len(words))
        for rows, chunk in slices(words, _LATTICE_BYTES):
            lattice = _Lattice(self, chunk)
            result[rows] = lattice.forward()[lattice.lasts]
        return result

    def expected_uses(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected piece count for each trie node, given the word frequencies in ``counts``."""
        expected_counts = np.zeros(len(self.log_probs))
        for rows, chunk in slices(words, _LATTICE_BYTES):
            lattice = _Lattice(self, chunk)
            expected_counts += np.bincount(
                lattice.nodes,
                lattice.posteriors() * counts[rows][lattice.words],
                len(expected_counts),
            )
        return expected_counts

    def reweighted(self, counts: np.ndarray, prior_count: float) -> PieceModel:
        """Return a copy re-estimated from ``counts``, with this model as a prior of ``prior_count`` pseudo-counts."""
        weights = counts + prior_count * np.exp(self.log_probs)
        with np.errstate(divide="ignore"):
            return replace(self, log_probs=np.log(weights / weights.sum()))


def load_pieces(path: str | None = None) -> PieceModel:
    """Load pieces and scores from a SentencePiece file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

    Unigram scores are log probabilities. BPE scores are ranks, which are converted to weights using Zipf's law.
    """
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    all_ids = list(range(processor.get_piece_size()))
    is_special = np.any(
        [
            predicate(all_ids)
            for predicate in (
                processor.is_control,
                processor.is_unknown,
                processor.is_byte,
            )
        ],
        axis=0,
    )
    ids = np.flatnonzero(~is_special).tolist()
    scores = np.array(processor.get_score(ids))
    are_ranks = (scores == scores.round()).all()
    piece_weights = (
        1 / (np.argsort(np.argsort(-scores, kind="stable")) + 10)
        if are_ranks
        else np.exp(scores)
    )

    weights: Counter[bytes] = Counter()
    for piece, weight in zip(
        processor.id_to_piece(ids), piece_weights.tolist(), strict=True
    ):
        if _USABLE_PIECE.fullmatch(
            piece_bytes := piece.replace("\u2581", " ").encode()
        ):
            weights[piece_bytes] += weight
    return PieceModel.of(weights)


class _Lattice:
    """Segmentation lattice for a batch of words. States are byte boundaries and edges are piece occurrences."""

    def __init__(self, model: PieceModel, words: pa.Array) -> None:
        data, offsets = utf8_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        lengths = np.diff(offsets) + 1
        word_ids = segment_ids(lengths)
        word_ends = np.cumsum(lengths)

        # Traverse the trie from all byte offsets at once.
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches = [np.empty((3, 0), np.int64)]
        while len(starts):
            ends = starts + len(matches)
            nodes = model.transitions.get_indexer(256 * nodes + data[ends - 1]) + 1
            is_piece = (nodes > 0) & (model.log_probs[nodes] > -np.inf)
            matches.append(
                np.stack([starts[is_piece], ends[is_piece], nodes[is_piece]])
            )
            can_extend = (nodes > 0) & (ends < word_ends[word_ids[starts]])
            starts = starts[can_extend]
            nodes = nodes[can_extend]

        starts, ends, self.nodes = np.concatenate(matches, axis=1)
        self.words, self.weights = word_ids[starts], model.log_probs[self.nodes]
        self.sources, self.targets = starts + self.words, ends + self.words
        self.firsts = start_offsets(lengths + 1)
        self.lasts = self.firsts + lengths
        self.states = len(data) + len(lengths)

    def forward(self) -> np.ndarray:
        """Return each state's forward log probability, over all paths from the start of its word."""
        return self._sweep(self.firsts, self.sources, self.targets)

    def posteriors(self) -> np.ndarray:
        """Return each edge's posterior probability given its word, using the forward-backward algorithm."""
        log_alpha = self.forward()
        log_beta = self._sweep(self.lasts, self.targets, self.sources)
        return np.exp(
            log_alpha[self.sources]
            + self.weights
            + log_beta[self.targets]
            - log_alpha[self.lasts][self.words]
        )

    def _sweep(
        self, origins: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Accumulate path log probabilities from ``origins`` to every state.

        Edges starting at the same distance from their origins have distinct targets, so they can be batched.
        """
        log_probs = np.full(self.states, -np.inf)
        log_probs[origins] = 0
        distances = np.abs(sources - origins[self.words])
        order = np.argsort(
            distances.astype(np.min_scalar_type(distances.max(initial=0))),
            kind="stable",
        )
        for edges in np.split(order, np.cumsum(np.bincount(distances))[:-1]):
            next_states = targets[edges]
            log_probs[next_states] = np.logaddexp(
                log_probs[next_states], log_probs[sources[edges]] + self.weights[edges]
            )
        return log_probs
