"""Front-coded sorted runs, merged with a longest-common-prefix (LCP) aware loser tree.

Records are fixed-width byte strings. The tree follows Bingmann, Eberle and Sanders, "Engineering
parallel string sorting" (2017).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# A record and the length of its LCP with the previous record.
Entry = tuple[bytes, int]
_EXHAUSTED = (b"", -1)


def argsort_byte_rows(records: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of a byte matrix."""
    strings = np.ascontiguousarray(records).view(f"S{records.shape[1]}")
    return np.argsort(strings.ravel(), kind="stable")


def common_prefix_lengths(records: np.ndarray) -> np.ndarray:
    """Return each row's LCP length with the previous row, or 0 for the first row."""
    differs = np.ones((len(records), records.shape[1] + 1), bool)
    np.not_equal(records[1:], records[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1)


def front_code(records: np.ndarray, lcps: np.ndarray) -> np.ndarray:
    """Strip each row's common prefix, whose length is in ``lcps``, and concatenate the suffixes."""
    return records[np.arange(records.shape[1]) >= lcps[:, None]]


def decode_run(suffixes: bytes, lcps: Iterable[int], width: int) -> Iterator[Entry]:
    """Lazily decode the entries of a front-coded run."""
    record, start = b"", 0
    for lcp in lcps:
        end = start + width - lcp
        record = record[:lcp] + suffixes[start:end]
        start = end
        yield record, lcp


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[tuple[bytes, int, int]]:
    """Merge sorted runs, yielding each record, its LCP with the previous one and its run index.

    Every node stores the loser of its comparison, and ``lcps`` holds that loser's LCP with the
    winner. Along the path of the last output, all LCPs are relative to that output, so the longer
    LCP wins without comparing records, and ties compare only the bytes after the prefix.
    """
    if not runs:
        return
    heads, lcps = map(list, zip(*(next(run, _EXHAUSTED) for run in runs)))

    def compare(left: int, right: int) -> tuple[int, int]:
        lcp = lcps[left]
        if lcp < 0:
            return left, right
        left_suffix = int.from_bytes(heads[left][lcp:])
        right_suffix = int.from_bytes(heads[right][lcp:])
        winner, loser = (left, right) if left_suffix <= right_suffix else (right, left)
        lcps[loser] = len(heads[loser]) - (
            (left_suffix ^ right_suffix).bit_length() + 7 >> 3
        )
        return winner, loser

    num_runs = len(runs)
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        pair = sorted(
            winners[2 * node : 2 * node + 2], key=lcps.__getitem__, reverse=True
        )
        winners[node], losers[node] = (
            compare(*pair) if lcps[pair[0]] == lcps[pair[1]] else pair
        )

    winner = winners[1]
    while lcps[winner] >= 0:
        yield heads[winner], lcps[winner], winner
        heads[winner], lcps[winner] = next(runs[winner], _EXHAUSTED)
        node = num_runs + winner
        while node := node >> 1:
            lcp_diff = lcps[losers[node]] - lcps[winner]
            if lcp_diff > 0:
                winner, losers[node] = losers[node], winner
            elif lcp_diff == 0:
                winner, losers[node] = compare(winner, losers[node])
