"""Two-stage suffix sorting of a byte string, to a limited depth."""

from __future__ import annotations

import numpy as np


def suffix_order(text: bytes, depth: int) -> list[int]:
    """The starts of all suffixes, ordered by their first ``depth`` bytes at least.

    Only suffixes smaller than their successor are sorted directly. Among the
    suffixes with one first byte the others come first, and their order is that
    of their successors. So one scan from the left, which meets every suffix
    after all smaller ones, puts each of them in the next free place of its
    first byte's bucket.
    """
    if not text:
        return []
    size = len(text)
    data = np.frombuffer(text, np.uint8)
    step = np.sign(np.diff(data.astype(np.int16), append=-1))
    # A run of equal bytes is decided by what follows it; the end counts as smaller than any byte.
    decided = np.flatnonzero(step)
    rises = step[decided[np.searchsorted(decided, np.arange(size))]] > 0
    direct = np.flatnonzero(rises)
    # Put in order of their first eight bytes, the suffixes need few comparisons.
    padded = np.zeros(size + 8, np.uint8)
    padded[:size] = data
    opening = sum(padded[direct + i].astype(np.uint64) << np.uint64(56 - 8 * i) for i in range(8))
    direct = sorted(direct[np.argsort(opening, kind="stable")].tolist(), key=lambda start: text[start : start + depth])
    counts = np.bincount(data, minlength=256)
    ends = np.cumsum(counts)
    order = np.full(size, -1)
    first_bytes = data[direct] if direct else np.zeros(0, np.uint8)
    smaller = np.bincount(first_bytes, minlength=256)
    order[np.arange(len(direct)) + np.repeat(ends - np.cumsum(smaller), smaller)] = direct
    order, free, induced = order.tolist(), (ends - counts).tolist(), (~rises).tobytes()
    free[text[-1]] += 1
    order[free[text[-1]] - 1] = size - 1
    for start in order:
        before = start - 1
        if before >= 0 and induced[before]:
            byte = text[before]
            order[free[byte]] = before
            free[byte] += 1
    return order
