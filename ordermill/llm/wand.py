"""An inverted index with block-max WAND search (Ding and Suel, 2011) and BM25 weighting."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from operator import attrgetter

import numpy as np

from ordermill.llm.batches import lengths_to_offsets

# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75


def bm25_weights(
    terms: np.ndarray, items: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """Compute the BM25 weight of each posting from its term frequency."""
    lengths = np.bincount(items, term_freqs)
    doc_freqs = np.bincount(terms)[terms]
    num_items = max(np.count_nonzero(lengths), 1)
    idf = np.log1p((num_items - doc_freqs + 0.5) / (doc_freqs + 0.5))
    relative_length = lengths[items] * num_items / lengths.sum()
    return (
        idf
        * term_freqs
        * (_K1 + 1)
        / (term_freqs + _K1 * (1 - _B + _B * relative_length))
    )


class BlockMaxIndex:
    """Postings sorted by term and item, with the maximum impact per term and per block."""

    def __init__(
        self, terms: np.ndarray, items: np.ndarray, impacts: np.ndarray, block: int = 32
    ):
        """Build the index. ``terms`` must hold contiguous IDs starting at 0."""
        self.items = items
        self.impacts = impacts
        self.starts = lengths_to_offsets(np.bincount(terms))
        self.term_maxima = np.maximum.reduceat(impacts, self.starts[:-1])
        block_offsets = np.flatnonzero(
            (np.arange(len(terms)) - self.starts[terms]) % block == 0
        )
        self.block_starts = np.searchsorted(block_offsets, self.starts)
        self.block_maxima = np.maximum.reduceat(impacts, block_offsets)
        self.block_lasts = np.maximum.reduceat(items, block_offsets)

    def search(
        self, terms: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield ``(item, score)`` for every item that scores at least ``threshold``.

        The score is the sum of the item's impacts for ``terms``, which must be distinct.
        """
        cursors = [_PostingCursor(self, term) for term in terms]
        while True:
            cursors = sorted(
                (c for c in cursors if c.item != math.inf), key=attrgetter("item")
            )
            upper_bounds = accumulate(cursor.maximum for cursor in cursors)
            pivot = next(
                (
                    c.item
                    for c, bound in zip(cursors, upper_bounds)
                    if bound >= threshold
                ),
                None,
            )
            if pivot is None:
                return
            leading = [cursor for cursor in cursors if cursor.item <= pivot]
            block_maxima, last_items = zip(
                *(cursor.block_of(pivot) for cursor in leading)
            )
            if sum(block_maxima) < threshold:
                target = min(
                    [min(last_items) + 1, *(c.item for c in cursors[len(leading) :])]
                )
            elif leading[0].item < pivot:
                target = pivot
            else:
                target = pivot + 1
                score = sum(cursor.impact() for cursor in leading)
                if score >= threshold:
                    yield pivot, score
            for cursor in leading:
                cursor.advance(target)


class _PostingCursor:
    """A cursor over one term's posting list. ``item`` is infinity once the list is exhausted."""

    def __init__(self, index: BlockMaxIndex, term: int):
        self._index = index
        self._place, self._end = index.starts[term : term + 2].tolist()
        self._blocks = index.block_starts[term : term + 2].tolist()
        self.maximum = float(index.term_maxima[term])
        self.item = int(index.items[self._place])

    def impact(self) -> float:
        return float(self._index.impacts[self._place])

    def advance(self, target: float) -> None:
        self._place = bisect_left(self._index.items, target, self._place, self._end)
        self.item = (
            int(self._index.items[self._place]) if self._place < self._end else math.inf
        )

    def block_of(self, item: int) -> tuple[float, float]:
        """Return the maximum impact and last item of the block that would contain ``item``."""
        block = bisect_left(self._index.block_lasts, item, *self._blocks)
        if block == self._blocks[1]:
            return 0.0, math.inf
        return float(self._index.block_maxima[block]), int(
            self._index.block_lasts[block]
        )
