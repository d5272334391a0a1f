"""Sparse suffix sampling that still detects every duplicate window of a given length.

A window's anchor (minimizer) is its short substring with the lowest hash, as in winnowing
(Schleimer, Wilkerson and Aiken, 2003). Equal windows have their anchors at the same offset, and
adjacent windows usually share one. An *anchor span* (or *stretch*) covers all windows of one anchor.
Its *record* is the suffix starting at the anchor, followed by the preceding bytes in reverse, both
truncated to the span and padded. Two windows are equal if and only if their records match over the
window's extent on both sides of the anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ordermill.llm.batches import concat_ranges
from ordermill.llm.sorted_runs import argsort_byte_rows, common_prefix_lengths

ANCHOR_SPAN_DTYPE = np.dtype(
    [("hash", np.int64), ("anchor", np.int32), ("start", np.int32), ("end", np.int32)]
)
# This byte never occurs in valid UTF-8.
_PADDING = 0xFF
# Hash windows in batches of this size so the arrays fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 15
_POSITION_BITS = np.uint64(20)

_random = np.random.RandomState(2003)
_BYTE_HASHES = _random.randint(0, 1 << 64, 256, np.uint64)
_HASH_MULTIPLIERS = _random.randint(0, 1 << 64, 16, np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class AnchorSampler:
    """Selects anchors and builds records for windows of ``length`` bytes."""

    length: int

    @property
    def anchor_bytes(self) -> int:
        """Anchor size: a power of two near ``length / 3``, balancing chance matches and sparsity."""
        return 1 << max((self.length // 3).bit_length() - 1, 0)

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor from the start of its window."""
        return self.length - self.anchor_bytes

    @property
    def width(self) -> int:
        """Record width in bytes."""
        return self.length + self.reach

    def stretches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return anchor spans that together cover each window within a text exactly once."""
        lengths = np.diff(offsets)
        window_counts = np.maximum(lengths - self.length + 1, 0)
        run_lengths = np.column_stack([window_counts, lengths - window_counts]).ravel()
        is_valid_start = np.repeat(np.tile([True, False], len(lengths)), run_lengths)

        span_batches = [np.empty(0, ANCHOR_SPAN_DTYPE)]
        for batch_start in range(0, len(data) - self.length + 1, _WINDOWS_PER_BATCH):
            hashes = self._anchor_hashes(
                data[batch_start : batch_start + _WINDOWS_PER_BATCH + self.length - 1]
            )
            anchors = self._lowest_places(hashes)
            anchors[~is_valid_start[batch_start : batch_start + len(anchors)]] = -1
            boundaries = np.flatnonzero(np.diff(anchors, prepend=-2, append=-2))
            has_anchor = anchors[boundaries[:-1]] >= 0
            starts = boundaries[:-1][has_anchor]
            ends = boundaries[1:][has_anchor] + self.length - 1
            fields = [
                hashes[anchors[starts]].view(np.int64),
                anchors[starts],
                starts,
                ends,
            ]
            span_batches.append(
                np.rec.fromarrays(
                    [fields[0], *(f + batch_start for f in fields[1:])],
                    ANCHOR_SPAN_DTYPE,
                )
            )
        return np.concatenate(span_batches)

    def single_windows(self, spans: np.ndarray) -> np.ndarray:
        """Expand anchor spans into one span per window."""
        counts = spans["end"] - spans["start"] - self.length + 1
        windows = np.repeat(spans, counts)
        windows["start"] = concat_ranges(spans["start"], counts)
        windows["end"] = windows["start"] + self.length
        return windows

    def surroundings(self, data: np.ndarray) -> np.ndarray:
        """Return a sliding view of the record-width context around every possible anchor position."""
        return sliding_window_view(np.pad(data, (self.reach, self.length)), self.width)

    def records(self, contexts: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Build a byte matrix with one record row per anchor span."""
        anchors = spans["anchor"]
        before, after = np.hsplit(contexts[anchors], [self.reach])
        after[np.arange(self.length) >= (spans["end"] - anchors)[:, None]] = _PADDING
        before[np.arange(self.reach, 0, -1) > (anchors - spans["start"])[:, None]] = (
            _PADDING
        )
        return np.hstack([after, before[:, ::-1]])

    def extents(self, records: np.ndarray) -> np.ndarray:
        """Count each record's non-padding bytes before its anchor and from the anchor onwards."""
        after, before = np.hsplit(records != _PADDING, [self.length])
        return np.column_stack([before.sum(axis=1), after.sum(axis=1)])

    def repeated_extents(
        self, records: np.ndarray, lcps: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Return :meth:`extents` restricted to windows that also occur in a record of lower rank.

        ``records`` must be distinct and sorted, and ``lcps`` holds their common prefix lengths. All
        windows of a record contain its anchor, so the duplicates form a single span around it.
        """
        duplicate_extents = np.zeros((len(records), 2), np.int64)
        shares_previous_anchor = lcps >= self.anchor_bytes
        candidates = np.flatnonzero(
            shares_previous_anchor | np.roll(shares_previous_anchor, -1)
        )
        records = records[candidates]
        lcps = lcps[candidates]
        rank_order = np.argsort(ranks[candidates])
        backward_order = argsort_byte_rows(records[:, self.length :])
        backward_lcps = common_prefix_lengths(records[backward_order, self.length :])
        backward_positions = np.argsort(backward_order)
        extents = self.extents(records)[rank_order]

        for before in range(self.reach + 1):
            after = self.length - before
            covering_rows = rank_order[
                (extents[:, 0] >= before) & (extents[:, 1] >= after)
            ]
            window_ids = np.cumsum(lcps < after)[covering_rows] * (len(records) + 1)
            window_ids += np.cumsum(backward_lcps < before)[
                backward_positions[covering_rows]
            ]
            duplicates = candidates[
                np.delete(covering_rows, np.unique(window_ids, return_index=True)[1])
            ]
            duplicate_extents[duplicates] = np.maximum(
                duplicate_extents[duplicates], (before, after)
            )
        return duplicate_extents

    def _anchor_hashes(self, data: np.ndarray) -> np.ndarray:
        """Hash the candidate anchor at every position, doubling the hashed length at each step."""
        hashes = _BYTE_HASHES[data]
        for level in range(self.anchor_bytes.bit_length() - 1):
            hashes = (
                hashes[: -(1 << level)] * _HASH_MULTIPLIERS[level]
                + hashes[1 << level :]
            )
        return hashes

    def _lowest_places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of the leftmost minimum hash in each window."""
        minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        while step := min(covered, self.reach + 1 - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return (minima & (1 << _POSITION_BITS) - 1).view(np.int64)
