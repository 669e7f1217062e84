"""Burrows-Wheeler transform and common prefixes of many short strings, built column by column."""

from __future__ import annotations

import numpy as np


def _range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """``min(values[first : last + 1])`` for each pair; ``first <= last``."""
    order = np.argsort(first, kind="stable")
    edges = np.empty(2 * len(first), np.int64)
    edges[0::2], edges[1::2] = first[order], last[order] + 1
    found = np.empty(len(first), values.dtype)
    found[order] = np.minimum.reduceat(np.append(values, values.dtype.type(0)), edges)[0::2]
    return found


def suffix_order(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of all strings in sorted order: string number, length, common prefix with the one before.

    Round ``j`` inserts the suffix of length ``j`` of every string at once.
    Where it goes follows from the transform of the round before: the suffix
    ``cS`` has the rank that this ``c`` has among all ``c`` in it, behind all
    smaller symbols. Its common prefix with a neighbour is one more than the
    least common prefix between the two places their ``S`` had. Empty suffixes
    come first. Strings have at most 250 bytes, so lengths fit one byte.
    """
    count = len(strings)
    sizes = np.fromiter(map(len, strings), np.int64, count)
    longest = int(sizes.max(initial=0))
    # Aligned at their ends: column j holds what stands j + 1 from the end, plus one; 0 is the start of a string.
    columns = np.zeros((longest + 1, count), np.int16)
    for i, s in enumerate(strings):
        columns[: len(s), i] = np.frombuffer(s, np.uint8)[::-1]
        columns[: len(s), i] += 1
    transform = columns[0].copy()
    common = np.zeros(count, np.uint8)
    owner = np.arange(count, dtype=np.int32)
    length = np.zeros(count, np.uint8)
    place = np.arange(count)  # of each string's latest suffix
    for j in range(1, longest + 1):
        growing = np.flatnonzero(sizes >= j)
        at = place[growing]
        order = np.argsort(transform, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        starts = int(np.count_nonzero(transform == 0))
        mine = rank[at]
        new = count + mine - starts

        def beside(step: int) -> tuple[np.ndarray, np.ndarray]:
            """For new suffixes whose neighbour starts alike: their number, and the neighbour's place."""
            other = np.clip(mine + step, 0, len(order) - 1)
            alike = (other != mine) & (transform[order[other]] == transform[at])
            return np.flatnonzero(alike), order[other[alike]]

        total = len(transform) + len(growing)
        old = np.ones(total, bool)
        old[new] = False
        before, after = beside(-1), beside(1)
        low = _range_minima(common, before[1] + 1, at[before[0]]) if len(before[0]) else common[:0]
        high = _range_minima(common, at[after[0]] + 1, after[1]) if len(after[0]) else common[:0]

        def grown(values: np.ndarray, added: np.ndarray | int) -> np.ndarray:
            out = np.empty(total, values.dtype)
            out[old], out[new] = values, added
            return out

        transform = grown(transform, columns[j][growing])
        common = grown(common, 0)
        common[new[before[0]]] = low + 1
        common[new[after[0]] + 1] = high + 1
        owner, length = grown(owner, growing), grown(length, j)
        # Every string's latest suffix is one of the new ones; finished strings are not looked at again.
        place[growing] = new
    return owner, length, common


def later_windows(strings: list[bytes], window: int, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """String number and offset of every window that also starts at a lower ``rank``.

    ``rank`` orders the strings' first bytes in the corpus as ``(document,
    revision, byte)``, one row each; the offset is added to the last column.
    """
    owner, length, common = suffix_order(strings)
    group = np.cumsum(common < window)
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    full = length >= window
    full &= (np.bincount(group)[group] > 1)
    owner, group = owner[full], group[full]
    offset = sizes[owner] - length[full]
    where = rank[owner].copy()
    where[:, 2] += offset
    order = np.lexsort((where[:, 2], where[:, 1], where[:, 0], group))
    sorted_group, sorted_where = group[order], where[order]
    head = np.r_[True, sorted_group[1:] != sorted_group[:-1]] if len(order) else np.empty(0, bool)
    first = np.maximum.accumulate(np.where(head, np.arange(len(order)), 0)) if len(order) else order
    # The same place seen twice is not an earlier one.
    later = (sorted_where != sorted_where[first]).any(axis=1)
    return owner[order][later], offset[order][later]
