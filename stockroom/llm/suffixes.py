"""Suffix arrays by two-stage sorting."""

from __future__ import annotations

import numpy as np


def suffix_array(text: bytes, longest: int) -> list[int]:
    """The places of ``text`` in the order of the suffixes that start there.

    Byte 0 ends a piece: suffixes are compared up to the next one, and pieces must be no
    longer than ``longest``.  Only suffixes smaller than their successor (the suffix one byte
    on) are sorted by comparison.  One scan over the buckets of first bytes then places the
    others: when a suffix is reached, the larger one that starts a byte before it takes the
    next free place at the front of its own bucket.
    """
    codes = np.frombuffer(text, np.uint8)
    n = len(codes)
    if not n:
        return []
    # A byte equal to the next one has the next one's answer, so each run takes that of its end.
    following = np.append(codes[1:], 0)
    ends = np.flatnonzero(codes != following) if codes[-1] else np.append(np.flatnonzero(codes[:-1] != codes[1:]), n - 1)
    smaller = (codes < following)[ends[np.searchsorted(ends, np.arange(n))]] | (codes == 0)
    counts = np.bincount(codes, minlength=256)
    fronts = np.concatenate(([0], np.cumsum(counts)[:-1])).tolist()
    direct = sorted(np.flatnonzero(smaller & (codes > 0)).tolist(), key=lambda i: text[i:text.index(0, i, i + longest + 1)])
    out = np.full(n, -1)
    out[:counts[0]] = np.flatnonzero(codes == 0)
    # The smaller suffixes of a bucket stand at its back.
    first = codes[direct] if direct else np.empty(0, np.uint8)
    backs = np.cumsum(counts) - np.bincount(first, minlength=256)
    within = np.arange(len(direct)) - np.searchsorted(first, first)
    out[backs[first] + within] = direct
    order, is_smaller = out.tolist(), smaller.tolist()
    for i in range(n):
        before = order[i] - 1
        if before >= 0 and not is_smaller[before]:
            bucket = text[before]
            order[fronts[bucket]] = before
            fronts[bucket] += 1
    return order


def equal_starts(text: bytes, order: list[int], size: int) -> list[list[int]]:
    """Groups of places whose suffixes share their first ``size`` bytes, from neighbours' common prefixes."""
    groups: list[list[int]] = []
    last, held = None, []
    for place in order:
        start = text[place:place + size]
        if start != last:
            if len(held) > 1:
                groups.append(held)
            last, held = start, []
        if len(start) == size and 0 not in start:
            held.append(place)
    return groups + [held] * (len(held) > 1)
