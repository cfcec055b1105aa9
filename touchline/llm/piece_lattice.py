"""An array-backed SentencePiece vocabulary and the segmentation lattice for a batch of texts.

Texts are split into *words* between adjacent bytes that never occur consecutively in any piece. No piece can span
such a split, so a text's lattice is the concatenation of its words'. Each distinct word's lattice is built once.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from touchline.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    to_ragged_bytes,
    offsets_to_row_indices,
    ranges,
)

# Probabilities and log probabilities are fixed-point multiples of 1 / UNIT, so sums are exact regardless of batching.
UNIT = 1 << 32


@dataclass(frozen=True)
class Trie:
    """A byte trie where each state has a dense row of children starting at its ``lowest`` byte. State 0 is the root."""

    row: np.ndarray
    lowest: np.ndarray
    width: np.ndarray
    children: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, pieces: dict[bytes, int]) -> "Trie":
        """Build a trie from a mapping of piece bytes to piece ids."""
        transitions, terminals = [{}], {}
        for surface, piece_id in pieces.items():
            state = 0
            for byte in surface:
                state = transitions[state].setdefault(byte, len(transitions))
                if state == len(transitions):
                    transitions.append({})
            terminals[state] = piece_id
        spans = [
            range(min(edges, default=0), max(edges, default=-1) + 1)
            for edges in transitions
        ]
        rows = [
            [*(edges.get(byte, 0) for byte in span), 0]
            for edges, span in zip(transitions, spans, strict=True)
        ]
        return cls(
            row=lengths_to_offsets(list(map(len, rows))).astype(np.int32),
            lowest=np.array([span.start for span in spans], np.uint8),
            width=np.array(list(map(len, spans)), np.uint8),
            children=np.array([child for row in rows for child in row], np.int32),
            piece=np.array(
                [terminals.get(state, -1) for state in range(len(transitions))],
                np.int32,
            ),
        )

    def step(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return the next state for each state and input byte, or 0 if there is no transition."""
        column = np.minimum(data - self.lowest.take(states), self.width.take(states))
        return self.children.take(self.row.take(states) + column)


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a model with byte fallback. Texts are not normalised, so decoding is lossless."""

    surfaces: pa.Array
    log_probs: np.ndarray
    byte_pieces: np.ndarray
    trie: Trie
    separable: np.ndarray
    leading_space: bool

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load the vocabulary from a SentencePiece ``.model`` file.

        A unigram model's scores are log probabilities. A BPE model only ranks its pieces by frequency, so their
        probabilities are estimated with Zipf's law.
        """
        model = SentencePieceProcessor(model_file=str(path))
        ids = range(model.get_piece_size())
        fallback = {
            int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)
        }
        if len(fallback) < 256:
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(i).replace("▁", " ").encode(): i
            for i in ids
            if not any(f(i) for f in special_checks)
        }
        surfaces = {i: surface for surface, i in pieces.items()} | {
            i: bytes([byte]) for byte, i in fallback.items()
        }

        scores = np.array([model.get_score(i) for i in pieces.values()])
        if np.array_equal(scores, np.round(scores)):
            weights = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(weights / weights.sum())
        log_probs = np.full(len(ids), scores.min())
        log_probs[list(pieces.values())] = scores

        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        separable[
            tuple(
                zip(
                    *{pair for surface in pieces for pair in pairwise(surface)},
                    strict=True,
                )
            )
        ] = False
        return cls(
            surfaces=pa.array([surfaces.get(i, b"") for i in ids], pa.large_binary()),
            log_probs=log_probs,
            byte_pieces=np.array([fallback[byte] for byte in range(256)], np.int32),
            trie=Trie.of(pieces),
            separable=separable.ravel(),
            leading_space=model.encode("a", out_type=str)[0].startswith("▁"),
        )

    def prepare(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert texts to ragged bytes, prepending a space to non-empty texts if the model expects one."""
        data, offsets = to_ragged_bytes(texts)
        needs_prefix = (np.diff(offsets) > 0) & self.leading_space
        return np.insert(
            data, offsets[:-1][needs_prefix], ord(" ")
        ), offsets + lengths_to_offsets(needs_prefix)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode ragged piece ids to bytes and strip the leading space. Control pieces and unknown ids are skipped."""
        data, piece_offsets = to_ragged_bytes(
            self.surfaces.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(self.surfaces)))
            )
        )
        offsets = piece_offsets[offsets]
        has_prefix = (np.diff(offsets) > 0) & self.leading_space
        has_prefix[has_prefix] = data[offsets[:-1][has_prefix]] == ord(" ")
        return to_binary_column(
            np.delete(data, offsets[:-1][has_prefix]),
            offsets - lengths_to_offsets(has_prefix),
        )


class Lattice:
    """All segmentations of ragged bytes, each weighted by the product of its piece probabilities raised to ``alpha``.

    A node is a suffix of a distinct word; node 0 is the shared terminal node. The outgoing edges of node ``n`` are
    ``first_edge[n]`` up to ``first_edge[n + 1]``, longest piece first. Each has a ``piece``, a ``length``, a
    ``source``, a ``target``, a transition ``log_prob``, and an ``upper`` bound in its source's cumulative distribution.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        offsets: np.ndarray,
        alpha: float,
    ):
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = vocabulary.separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        self.text_bounds = offsets
        self.word_bounds = np.flatnonzero(is_boundary)
        words = to_binary_column(data, self.word_bounds).dictionary_encode()
        word_bytes, word_offsets = to_ragged_bytes(words.dictionary)

        # Number nodes by suffix length and then by word, longest first, so that levels are contiguous.
        by_length = np.argsort(-np.diff(word_offsets))
        rank = np.empty_like(by_length)
        rank[by_length] = np.arange(len(rank))
        level_sizes = np.append(
            1, np.cumsum(np.bincount(np.diff(word_offsets))[:0:-1])[::-1]
        )
        level_offsets = lengths_to_offsets(level_sizes)
        suffix_lengths = offsets_to_row_indices(level_offsets)
        word_ranks = ranges(0 * level_sizes, level_sizes)
        self.word_node = (level_offsets[np.diff(word_offsets)] + rank).take(
            words.indices.to_numpy()
        )

        self._add_edges(
            vocabulary,
            word_bytes,
            word_offsets[1:][by_length].take(word_ranks[1:]) - suffix_lengths[1:],
            suffix_lengths,
        )
        self.source = source = offsets_to_row_indices(self.first_edge)
        remaining = suffix_lengths.take(source) - self.length
        self.target = np.where(
            remaining > 0, level_offsets.take(remaining) + word_ranks.take(source), 0
        ).astype(np.int32)
        self._weigh(alpha * vocabulary.log_probs.take(self.piece), level_offsets)

    def _add_edges(
        self,
        vocabulary: Vocabulary,
        word_bytes: np.ndarray,
        positions: np.ndarray,
        suffix_lengths: np.ndarray,
    ) -> None:
        """Traverse the trie from all nodes at once, using byte fallback where no single-character piece matches."""
        positions, lead_bytes = np.append(0, positions), np.append(
            0, word_bytes[positions]
        )
        char_length = (
            1
            + (lead_bytes >= 0xC0).astype(np.uint8)
            + (lead_bytes >= 0xE0)
            + (lead_bytes >= 0xF0)
        )
        nodes = np.arange(1, len(suffix_lengths))
        states = np.zeros(len(suffix_lengths) - 1, np.int32)
        needs_fallback = suffix_lengths > 0
        edge_groups = []
        length = 0
        while len(nodes):
            states = vocabulary.trie.step(
                states, word_bytes.take(positions.take(nodes) + length)
            )
            length += 1
            pieces = vocabulary.trie.piece.take(states)
            matches = np.flatnonzero(pieces >= 0)
            sources = nodes.take(matches)
            edge_groups.append((sources, pieces.take(matches), length))
            needs_fallback[sources[char_length.take(sources) == length]] = False
            active = np.flatnonzero(
                (states > 0) & (suffix_lengths.take(nodes) > length)
            )
            nodes = nodes.take(active)
            states = states.take(active)
        edge_groups.insert(
            0,
            (
                np.flatnonzero(needs_fallback),
                vocabulary.byte_pieces[lead_bytes[needs_fallback]],
                1,
            ),
        )

        out_degrees = np.bincount(
            np.concatenate([sources for sources, _, _ in edge_groups]),
            minlength=len(suffix_lengths),
        )
        self.first_edge = lengths_to_offsets(out_degrees)
        self.piece, self.length = np.empty(self.first_edge[-1], np.int32), np.empty(
            self.first_edge[-1], np.int16
        )
        next_slot = self.first_edge.copy()
        for sources, pieces, length in reversed(edge_groups):
            edges = next_slot.take(sources)
            self.piece[edges], self.length[edges], next_slot[sources] = (
                pieces,
                length,
                edges + 1,
            )

    def _weigh(self, scores: np.ndarray, level_offsets: np.ndarray) -> None:
        """Compute edge probabilities with the backward algorithm, normalising over all paths to the end of the word."""
        log_beta = np.zeros(level_offsets[-1])
        for start, end in pairwise(level_offsets[1:].tolist()):
            edges = slice(self.first_edge[start], self.first_edge[end])
            scores[edges] += log_beta.take(self.target[edges])
            log_beta[start:end] = np.logaddexp.reduceat(
                scores[edges], self.first_edge[start:end] - edges.start
            )
        scores -= log_beta.take(self.source)
        self.log_prob = np.rint(scores * UNIT).astype(np.int64)
        cumulative = lengths_to_offsets(np.rint(np.exp(scores) * UNIT).astype(np.int64))
        self.upper = cumulative[1:] - cumulative.take(self.first_edge).take(self.source)
        self.upper[self.first_edge[2:] - 1] = UNIT
