"""Marginal probability of a string under a unigram subword model, summed over all segmentations.

The model follows Kudo, "Subword Regularization" (2018). Pieces and strings are UTF-8 bytes, and each
word starts with a space.
"""

import os
from collections.abc import Iterable, Mapping, Sequence
from math import exp, inf, log, log1p
from pathlib import Path

import ahocorasick
import numpy as np
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from creditloom.llm.tokenizing import TOKENIZER_DIR_ENV_VAR

# SentencePiece uses this character to represent a space.
_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Total pseudocount given to the current probabilities in re-estimation, so no piece gets zero probability.
PRIOR_PSEUDOCOUNT = 1000

# A piece match: (index of its last byte, (length, score, piece id)).
_Edge = tuple[int, tuple[int, float, int]]


class PieceLattice:
    """A subword vocabulary whose ``scores`` map each piece to its natural log probability.

    Single bytes missing from the vocabulary are added with the minimum score, so every string has a
    segmentation. The probabilities are then normalised to sum to 1.
    """

    def __init__(self, scores: Mapping[bytes, float]) -> None:
        min_score = min(scores.values(), default=0.0)
        scores = {bytes([byte]): min_score for byte in range(256)} | dict(scores)
        log_total = float(np.logaddexp.reduce(list(scores.values())))
        self.scores = {piece: score - log_total for piece, score in scores.items()}

        # The automaton matches strings, so decode as Latin-1, which maps each byte to one character.
        self._matcher = ahocorasick.Automaton()
        for piece_id, (piece, score) in enumerate(self.scores.items()):
            self._matcher.add_word(
                piece.decode("latin-1"), (len(piece), score, piece_id)
            )
        self._matcher.make_automaton()

    @classmethod
    def from_sentencepiece(cls, model: bytes) -> "PieceLattice":
        """Build a lattice from the pieces and scores of a serialised SentencePiece model.

        Unigram scores are already log probabilities. BPE scores are ranks and are converted using Zipf's law.
        """
        processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in regular_ids
        }
        if all(score.is_integer() for score in scores.values()):
            scores = _compute_zipf_prior(scores)
        return cls(
            {
                piece.replace(_WORD_BOUNDARY_MARKER, " ").encode(): score
                for piece, score in scores.items()
            }
        )

    def log_probability(self, content: bytes) -> float:
        """Return the natural log probability of ``content``, summed over all segmentations."""
        return _compute_forward_log_probs(
            self._matcher.iter(content.decode("latin-1")), len(content)
        )[-1]

    def expected_uses(self, contents: Iterable[bytes]) -> np.ndarray:
        """Return the expected count of each piece in ``scores``, weighting segmentations by posterior probability.

        The backward pass distributes each position's posterior probability among the edges that end there.
        """
        expected_counts = [0.0] * len(self.scores)
        for content in contents:
            edges = list(self._matcher.iter(content.decode("latin-1")))
            forward = _compute_forward_log_probs(edges, len(content))
            node_posteriors = [0.0] * len(content) + [1.0]
            for last_index, (length, score, piece_id) in reversed(edges):
                end = last_index + 1
                edge_posterior = node_posteriors[end] * exp(
                    forward[end - length] + score - forward[end]
                )
                node_posteriors[end - length] += edge_posterior
                expected_counts[piece_id] += edge_posterior
        return np.array(expected_counts)

    def re_estimated(self, expected_counts: Sequence[float]) -> "PieceLattice":
        """Return a new lattice with scores re-estimated from the output of ``expected_uses`` (the M-step of EM)."""
        with np.errstate(divide="ignore"):
            scores = np.logaddexp(
                np.log(expected_counts),
                log(PRIOR_PSEUDOCOUNT) + np.array(list(self.scores.values())),
            )
        return PieceLattice(dict(zip(self.scores, scores.tolist())))


def read_lattice(
    spark: SparkSession, name: str, folder: str | None = None
) -> PieceLattice:
    """Load a SentencePiece model as a lattice. ``folder`` is a local path or URI and defaults to ``TOKENIZER_DIR``."""
    path = f"{folder or os.environ[TOKENIZER_DIR_ENV_VAR]}/{name}"
    model = (
        spark.read.format("binaryFile").load(path).first().content
        if "://" in path
        else Path(path).read_bytes()
    )
    return PieceLattice.from_sentencepiece(bytes(model))


def _compute_forward_log_probs(edges: Iterable[_Edge], n_bytes: int) -> list[float]:
    """Run the forward algorithm, in log space to avoid underflow on long strings.

    Edges are ordered by end position, so the sum at an edge's start is final by the time the edge is processed.
    """
    forward = [0.0] + [-inf] * n_bytes
    for last_index, (length, score, _) in edges:
        larger = forward[last_index + 1]
        smaller = forward[last_index + 1 - length] + score
        if larger < smaller:
            larger, smaller = smaller, larger
        forward[last_index + 1] = larger + log1p(exp(smaller - larger))
    return forward


def _compute_zipf_prior(ranks: Mapping[str, float]) -> dict[str, float]:
    """Convert BPE ranks to unnormalised log probabilities using Zipf's law.

    BPE lists its alphabet after all merges regardless of frequency, so the two groups are ranked separately.
    """
    sorted_pieces = sorted(ranks, key=ranks.get, reverse=True)
    alphabet = [piece for piece in sorted_pieces if len(piece) == 1]
    merges = [piece for piece in sorted_pieces if len(piece) > 1]
    return {
        piece: -log(rank)
        for pieces in (alphabet, merges)
        for rank, piece in enumerate(pieces, start=1)
    }
