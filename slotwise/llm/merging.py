"""Byte-pair merging with a heap of adjacent pairs and a linked list of symbols."""

from __future__ import annotations

from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import pairwise


def merge_pairs[S: (str, bytes)](symbols: list[S], rank: Callable[[tuple[S, S]], int | None]) -> int:
    """Merge the adjacent pair of lowest rank, leftmost first, until no pair has a rank.

    ``symbols`` is changed in place: a merged symbol stands where its first part stood and its
    other part becomes empty.  Returns the number of merges.  Takes n log n steps, so a
    "word" of a whole document's length does no harm.
    """
    n, merges = len(symbols), 0
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    # An entry is the rank and, in the low 32 bits, the place of the pair.
    heap = [r << 32 | i for i, r in enumerate(map(rank, pairwise(symbols))) if r is not None]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        i = entry & 0xFFFFFFFF
        left, j = symbols[i], after[i]
        # An entry is stale when its pair has meanwhile been merged with a neighbour.
        if not left or j == n or rank((left, symbols[j])) != entry >> 32:
            continue
        symbols[i] = left = left + symbols[j]
        symbols[j] = left[:0]
        k = after[i] = after[j]
        merges += 1
        if k < n:
            before[k] = i
            if (r := rank((left, symbols[k]))) is not None:
                heappush(heap, r << 32 | i)
        if (h := before[i]) >= 0 and (r := rank((symbols[h], left))) is not None:
            heappush(heap, r << 32 | h)
    return merges
