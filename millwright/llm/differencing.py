"""Multiway number partitioning by the largest differencing method of Karmarkar and Karp (1982)."""

import heapq
from bisect import insort
from collections.abc import Sequence
from typing import NamedTuple

# A partial partition lists its non-empty windows as (load, items), in ascending order of load.
PartialPartition = list[tuple[int, tuple[int, ...]]]


class Piece(NamedTuple):
    item: int
    start: int
    length: int


def pack_windows(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Pack items into balanced windows of at most ``capacity``. No item may be longer than ``capacity``.

    The window count starts at the minimum that could hold the total length and grows while any window overflows.
    Once another window would push the padding ratio above ``max_padding``, the remaining overflow is split off and
    moved to the least loaded windows. With a ``max_padding`` of 1, items are never split.
    """
    n_windows = -(-sum(lengths) // capacity)
    max_windows = (
        sum(lengths) / capacity // (1 - max_padding)
        if max_padding < 1
        else len(lengths)
    )
    while True:
        windows = partition_by_differencing(lengths, n_windows)
        overflow = sum(load - capacity for load, _ in windows if load > capacity)
        if not overflow or n_windows >= max_windows:
            return _redistribute_overflow(
                [
                    [Piece(item, 0, lengths[item]) for item in items]
                    for _, items in windows
                ],
                capacity,
            )
        n_windows = int(min(max_windows, n_windows + -(-overflow // capacity)))


def partition_by_differencing(
    lengths: Sequence[int], n_windows: int
) -> PartialPartition:
    """Partition items into ``n_windows`` windows by repeatedly merging the two most imbalanced partial partitions."""
    heap = [(-length, item, [(length, (item,))]) for item, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, item, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        merged = (
            _merge_partitions(left, right, n_windows)
            if len(left) >= len(right)
            else _merge_partitions(right, left, n_windows)
        )
        min_load = merged[0][0] if len(merged) == n_windows else 0
        heapq.heappush(heap, (min_load - merged[-1][0], item, merged))
    return heap[0][2] if heap else []


def _merge_partitions(
    larger: PartialPartition, smaller: PartialPartition, n_windows: int
) -> PartialPartition:
    """Pair the most loaded windows of one partition with the least loaded of the other to cancel their imbalances.

    Windows paired with an empty window are unchanged. Modifies ``larger`` in place.
    """
    n_pairs = max(len(larger) + len(smaller) - n_windows, 0)
    merged = [
        (load + other_load, items + other_items)
        for (load, items), (other_load, other_items) in zip(
            larger[:n_pairs], reversed(smaller[:n_pairs]), strict=True
        )
    ]
    del larger[:n_pairs]
    for window in merged + smaller[n_pairs:]:
        insort(larger, window)
    return larger


def _redistribute_overflow(
    windows: list[list[Piece]], capacity: int
) -> list[list[Piece]]:
    """Move overflow into the first windows with spare capacity, with at most one split per window."""
    overflow_pieces = [
        piece for window in windows for piece in _trim_overflow(window, capacity)
    ]
    for window in windows:
        window += overflow_pieces
        overflow_pieces = _trim_overflow(window, capacity)
    return windows


def _trim_overflow(window: list[Piece], capacity: int) -> list[Piece]:
    overflow_pieces = []
    excess = sum(piece.length for piece in window) - capacity
    while excess > 0:
        item, start, length = window.pop()
        retained_length = max(length - excess, 0)
        if retained_length:
            window.append(Piece(item, start, retained_length))
        overflow_pieces.append(
            Piece(item, start + retained_length, length - retained_length)
        )
        excess -= length - retained_length
    return overflow_pieces[::-1]
