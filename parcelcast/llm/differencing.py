"""Balanced partitioning of items into windows using the multiway differencing method (Karmarkar and Karp, 1982)."""

import heapq
import math
from bisect import insort
from collections.abc import Sequence

type Window = tuple[int, tuple[int, ...]]


def partition_balanced_windows(sizes: Sequence[int], num_windows: int) -> list[Window]:
    """Partition items into at most ``num_windows`` balanced windows, as (load, item indices) in ascending load order.

    Each item starts as its own partial partition. The two partitions with the largest load imbalance are
    merged repeatedly, pairing the heaviest window of one with the lightest of the other so that the
    imbalances cancel. Empty windows are not stored, so merge cost scales with the smaller partition.
    """
    heap = [(-size, index, [(size, (index,))]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, index, larger), (_, _, smaller) = heapq.heappop(heap), heapq.heappop(heap)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        # The heavier windows pair with implicit empty windows on the other side, so only the lightest need merging.
        overlap = max(len(larger) + len(smaller) - num_windows, 0)
        pairs = zip(larger[:overlap], reversed(smaller[:overlap]), strict=True)
        smaller[:overlap] = [
            (load_a + load_b, items_a + items_b)
            for (load_a, items_a), (load_b, items_b) in pairs
        ]
        del larger[:overlap]
        for window in smaller:
            insort(larger, window)
        min_load = larger[0][0] if len(larger) == num_windows else 0
        heapq.heappush(heap, (min_load - larger[-1][0], index, larger))
    return heap[0][2] if heap else []


def partition_within_capacity(
    sizes: Sequence[int], capacity: int, max_count: float = math.inf
) -> list[Window] | None:
    """Return balanced windows that fit ``capacity``, or ``None`` if the window count would exceed ``max_count``.

    The window count starts at the lower bound implied by the total size and increases until no window overflows.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError("an item is larger than a window")
    num_windows = max(-(-sum(sizes) // capacity), 1)
    while num_windows <= max_count:
        windows = partition_balanced_windows(sizes, num_windows)
        excess = sum(load - capacity for load, _ in windows if load > capacity)
        if excess == 0:
            return windows
        num_windows += -(-excess // capacity)
    return None
