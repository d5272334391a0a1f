"""Apply BPE merges using a segment tree over the ranks of adjacent token pairs.

Each leaf stores the rank and position of the pair starting at a token, and each internal node stores
the minimum of its children, so the root is the leftmost pair with the lowest rank. A merge updates
three leaves, so a piece of n bytes takes O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from ordermill.llm.batches import find_sorted, lengths_to_offsets

_NO_MERGE = 1 << 62
# Sentinel token that never merges. Used as padding and to mark tokens removed by a merge.
_GAP = -1
# Minimum number of same-size pieces at which vectorized merging is faster than a per-piece loop.
_FOREST_PIECES = 48
_FOREST_LEAVES = 1 << 16


class MergeRules:
    """BPE merge rules in rank order, each a (left, right, merged) token triple."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules)
        }
        self._results = np.array([result for _, _, result in rules], np.int64)
        pairs = np.array([left << 32 | right for left, right in self._ranks], np.int64)
        self._sorted_pairs = np.sort(pairs)
        self._sorted_ranks = np.array(list(self._ranks.values()))[np.argsort(pairs)]

    def apply(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs within each piece until no rule applies, and return the new tokens and offsets."""
        tokens = np.append(tokens, _GAP)
        lengths = np.diff(offsets)
        heights = np.frexp(np.maximum(lengths - 1, 0))[1]
        for height in np.unique(heights[heights > 0]).tolist():
            piece_indices = np.flatnonzero(heights == height)
            columns = np.arange(1 << height)
            merge = (
                self._merge_forest
                if len(piece_indices) >= _FOREST_PIECES
                else self._merge_each
            )
            batch_size = max(_FOREST_LEAVES >> height, _FOREST_PIECES)
            for batch in np.array_split(
                piece_indices, max(len(piece_indices) // batch_size, 1)
            ):
                token_indices = np.where(
                    columns < lengths[batch, None], offsets[batch, None] + columns, -1
                )
                tokens[token_indices] = merge(tokens[token_indices])
        is_token = tokens != _GAP
        return tokens[is_token], lengths_to_offsets(is_token)[offsets]

    def _merge_each(self, pieces: np.ndarray) -> list[list[int]]:
        return [self._merge_piece(piece.tolist()) for piece in pieces]

    def _merge_piece(self, tokens: list[int]) -> list[int]:
        size = len(tokens)
        tokens = [*tokens, _GAP]
        next_idx = list(range(1, size + 2))
        prev_idx = list(range(-1, size))

        def compute_leaf(position: int) -> int:
            rank = self._ranks.get((tokens[position], tokens[next_idx[position]]))
            return _NO_MERGE if rank is None else rank * size + position

        tree = [_NO_MERGE] * size + [compute_leaf(position) for position in range(size)]
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] != _NO_MERGE:
            rank, left = divmod(tree[1], size)
            right = next_idx[left]
            tokens[left], tokens[right] = self._results.item(rank), _GAP
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for position in (right, left, max(prev_idx[left], 0)):
                node = size + position
                min_value = compute_leaf(position)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return tokens[:-1]

    def _merge_forest(self, pieces: np.ndarray) -> np.ndarray:
        """Vectorized ``_merge_piece`` for same-size pieces, updating all segment trees in lockstep."""
        num_pieces, size = pieces.shape
        tokens = np.pad(pieces, ((0, 0), (0, 1)), constant_values=_GAP).ravel()
        next_idx = np.arange(len(tokens)) + 1
        prev_idx = np.arange(len(tokens)) - 1

        def compute_leaves(
            token_indices: np.ndarray, positions: np.ndarray
        ) -> np.ndarray:
            rule_idx = find_sorted(
                self._sorted_pairs,
                tokens[token_indices] << 32 | tokens[next_idx[token_indices]],
            )
            return np.where(
                rule_idx < 0, _NO_MERGE, self._sorted_ranks[rule_idx] * size + positions
            )

        piece_offsets = np.arange(num_pieces) * (size + 1)
        tree_offsets = np.arange(num_pieces) * 2 * size
        levels = [
            compute_leaves(piece_offsets[:, None] + np.arange(size), np.arange(size))
        ]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        trees = np.hstack([levels[0], *levels]).ravel()

        while (is_active := trees[tree_offsets + 1] != _NO_MERGE).any():
            piece_offsets = piece_offsets[is_active]
            tree_offsets = tree_offsets[is_active]
            rank, position = np.divmod(trees[tree_offsets + 1], size)
            left = piece_offsets + position
            right = next_idx[left]
            tokens[left], tokens[right] = self._results[rank], _GAP
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for indices in (right, left, np.maximum(prev_idx[left], piece_offsets)):
                node = size + indices - piece_offsets
                min_value = (
                    _NO_MERGE
                    if indices is right
                    else compute_leaves(indices, indices - piece_offsets)
                )
                for _ in levels:
                    trees[tree_offsets + node] = min_value
                    node, min_value = node >> 1, np.minimum(
                        min_value, trees[tree_offsets + (node ^ 1)]
                    )
        return tokens.reshape(num_pieces, size + 1)[:, :-1]
