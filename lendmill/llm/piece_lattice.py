"""Subword segmentation lattices and n-best path search (Nagata, 1994).

A forward Viterbi pass computes the best score from the start of a word to each of its nodes. These scores are an
exact heuristic for a backward A* search, which therefore yields complete paths in descending score order.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from itertools import count

import numpy as np
import pandas as pd

from lendmill.llm.tasks import cumulative_offsets

NO_EDGE, UNKNOWN = -1, -2

_CODE_BITS = 21
# Sentinel placed before each word. It is outside the Unicode range, so no piece can match across it.
_WORD_START = 0x110000
# Unknown characters get the minimum piece score minus this penalty, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0


class PieceTrie:
    """Trie of reversed vocabulary pieces. ``scores`` is indexed by piece id, ``UNKNOWN`` or ``NO_EDGE``."""

    def __init__(self, pieces: Mapping[str, int], scores: Sequence[float]) -> None:
        transitions: dict[int, int] = {}
        terminals: dict[int, int] = {}
        for piece, piece_id in pieces.items():
            state = 0
            for character in reversed(piece):
                state = transitions.setdefault(
                    state << _CODE_BITS | ord(character), len(transitions) + 1
                )
            terminals[state] = piece_id
        self._steps = pd.Index(list(transitions), dtype=np.int64)
        self._ending = np.array(
            [terminals.get(state, NO_EDGE) for state in range(len(transitions) + 1)],
            np.int32,
        )
        min_score = min(scores[piece_id] for piece_id in pieces.values())
        self.scores = np.array([*scores, min_score - _UNKNOWN_PENALTY, -np.inf])

    def edges(self, code_points: np.ndarray) -> np.ndarray:
        """Return a matrix whose row ``n`` holds the id of the piece of length ``n + 1`` ending at each position."""
        rows = []
        nodes = np.arange(len(code_points))
        states = np.zeros(len(code_points), np.int64)
        while len(nodes) or not rows:
            states = (
                self._steps.get_indexer(
                    states << _CODE_BITS | code_points[nodes - len(rows)]
                )
                + 1
            )
            active = np.flatnonzero(states)
            nodes, states = nodes[active], states[active]
            rows.append(np.full(len(code_points), NO_EDGE, np.int32))
            rows[-1][nodes] = self._ending[states]
        rows[0][(rows[0] == NO_EDGE) & (code_points != _WORD_START)] = UNKNOWN
        return np.array(rows)


class Lattice:
    """Concatenated lattices for a batch of words. Node ``i`` follows ``codes[i]``; ``origins`` are the start nodes."""

    def __init__(self, trie: PieceTrie, words: Sequence[str]) -> None:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.origins = cumulative_offsets(lengths + 1)[:-1]
        self.finals = self.origins + lengths
        self.codes = np.frombuffer(
            " ".join(("", *words)).encode("utf-32-le"), np.uint32
        ).copy()
        self.codes[self.origins] = _WORD_START
        self._scores, self._edges = trie.scores, trie.edges(self.codes)

        self.forward = np.zeros(len(self.codes))
        self._best_length = np.zeros(len(self.codes), np.int64)
        self._runner_up_loss = np.zeros(len(self.codes))
        nodes, final_nodes = self.origins, self.finals
        for depth in range(1, lengths.max(initial=0) + 1):
            active = nodes < final_nodes
            nodes = nodes[active] + 1
            final_nodes = final_nodes[active]
            self._relax(nodes, min(depth, len(self._edges)))

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the Viterbi paths' sorted end nodes and piece ids, and each word's margin over its next best path."""
        on_path = np.zeros(len(self.codes), bool)
        nodes = self.finals
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - self._best_length[nodes]
            nodes = nodes[self._best_length[nodes] > 0]
        nodes = np.flatnonzero(on_path)
        margins = np.minimum.reduceat(
            np.where(on_path, self._runner_up_loss, np.inf), self.origins
        )
        return nodes, self._edges[self._best_length[nodes] - 1, nodes], margins

    def paths(
        self, words: Sequence[int]
    ) -> Iterator[tuple[float, list[list[tuple[int, int]]]]]:
        """Yield all paths through a word sequence, best first, as (loss relative to the best path, edges per word).

        An edge is an (end node, piece id) pair. Hypotheses are ranked by their backward score plus their node's
        forward score, stored as a loss so that it is exactly zero along a best path. Ties are broken by expanding
        the hypothesis closest to the start, so they do not widen the search.
        """
        counter = count()
        queue = [(0.0, len(words), 0, next(counter), None)]
        while queue:
            loss, word_idx, depth, _, tail = heapq.heappop(queue)
            if depth == 0 and word_idx == 0:
                yield loss, _backtrack_paths(tail, len(words))
                continue
            if depth == 0:
                word_idx -= 1
                depth = self.finals.item(words[word_idx]) - self.origins.item(
                    words[word_idx]
                )
            node = self.origins.item(words[word_idx]) + depth
            for length, piece_id in enumerate(self._edges[:depth, node].tolist(), 1):
                if piece_id != NO_EDGE:
                    edge_loss = self.forward.item(node) - (
                        self.forward.item(node - length) + self._scores.item(piece_id)
                    )
                    heapq.heappush(
                        queue,
                        (
                            loss + edge_loss,
                            word_idx,
                            depth - length,
                            next(counter),
                            (word_idx, node, piece_id, tail),
                        ),
                    )

    def _relax(self, nodes: np.ndarray, max_length: int) -> None:
        sources = nodes - np.arange(1, max_length + 1)[:, None]
        path_scores = (
            self.forward[sources]
            + self._scores[self._edges[:max_length].take(nodes, axis=1)]
        )
        best_idx = path_scores.argmax(axis=0), np.arange(len(nodes))
        self.forward[nodes], self._best_length[nodes] = (
            path_scores[best_idx],
            best_idx[0] + 1,
        )
        path_scores[best_idx] = -np.inf
        self._runner_up_loss[nodes] = self.forward[nodes] - path_scores.max(axis=0)


def _backtrack_paths(tail: tuple | None, words: int) -> list[list[tuple[int, int]]]:
    edges: list[list[tuple[int, int]]] = [[] for _ in range(words)]
    while tail is not None:
        word_idx, node, piece_id, tail = tail
        edges[word_idx].append((node, piece_id))
    return edges
