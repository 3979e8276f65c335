"""Windows that many short strings share, by sorting the strings' suffixes column by column.

The strings are laid out so that equal windows stand in the same columns. Each round puts one more
symbol in front of every suffix, from the last column to the first. The order of the longer
suffixes follows from that of the shorter ones, as in building the Burrows-Wheeler transform of a
collection: suffixes that begin with the same symbol stay in the order of what comes behind it.
The length that neighbours share is kept up to date in the same pass; it is one more than the
least shared length between their former places. No two strings are ever compared letter by letter.
"""

from __future__ import annotations

import numpy as np

NONE = 0xFF  # stands in no UTF-8 text


def least(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first..last]`` for many ranges at once."""
    power = np.frexp(last - first + 1)[1] - 1
    found, table = np.empty(len(first), values.dtype), values
    for k in range(int(power.max(initial=-1)) + 1):
        own = np.flatnonzero(power == k)
        found[own] = np.minimum(table[first[own]], table[last[own] - (1 << k) + 1])
        table = np.minimum(table[:-(1 << k)], table[1 << k:])
    return found


def laid_out(strings: list[bytes], offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of symbols for every string, with position ``offsets`` of each in one column; and
    the column that each string begins in."""
    sizes = np.array([len(s) for s in strings])
    begins = offsets.max() - offsets
    table = np.full((len(strings), int((begins + sizes).max())), NONE, np.uint8)
    columns = np.arange(table.shape[1])
    inside = (columns >= begins[:, None]) & (columns < (begins + sizes)[:, None])
    table[inside] = np.frombuffer(b"".join(strings), np.uint8)
    return table, begins


def repeated_windows(strings: list[bytes], offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(string, start) of every window of ``size`` bytes that an earlier string holds in the same
    columns, in order. ``offsets`` gives a position of each string that goes to one column."""
    table, begins = laid_out(strings, offsets)
    symbols = np.ascontiguousarray(table.T)
    order, shared = np.arange(len(strings)), np.zeros(len(strings), np.uint16)
    again: list[tuple[np.ndarray, np.ndarray]] = []
    for column in range(len(symbols) - 1, -1, -1):
        own = symbols[column][order]
        moved = np.argsort(own, kind="stable")
        left, right = moved[:-1], moved[1:]
        same = np.flatnonzero(own[left] == own[right])
        common = np.zeros(len(order), np.uint16)
        common[same + 1] = 1 + least(shared, left[same] + 1, right[same])
        order, shared = order[moved], common
        if column + size > len(symbols):
            continue
        opens = shared < size
        opens[0] = True
        first = np.minimum.reduceat(order, np.flatnonzero(opens))[np.cumsum(opens) - 1]
        # a window has no gaps, or it would share them with others that have none there
        whole = (symbols[column][order] != NONE) & (symbols[column + size - 1][order] != NONE)
        later = order[whole & (order > first)]
        again.append((later, column - begins[later]))
    string, start = (np.concatenate(part) for part in zip(*again)) if again else (order[:0], order[:0])
    sorted_by = np.lexsort((start, string))
    return string[sorted_by], start[sorted_by]
