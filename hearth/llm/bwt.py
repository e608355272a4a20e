"""Strings that occur more than once, from a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys and each one's rank; equal keys have one rank."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(keys.size, np.int64)
    ranks[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
    return order, ranks


def suffix_order(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions in the order of the strings that start there, told apart up to ``length``.

    Also each position's rank by its first symbols alone, and how many these are: fewer
    than ``length``, 0 at least.
    """
    n = symbols.size
    # Seven symbols fit into one number.
    padded = np.append(symbols.astype(np.int64), np.zeros(6, np.int64))
    keys, step = np.zeros(n, np.int64), min(7, length)
    for i in range(step):
        keys = keys * 257 + padded[i : n + i]
    order, ranks = _ranked(keys)
    shorter, depth = np.zeros(n, np.int64), 0
    while step < length:
        shorter, depth = ranks, step
        following = np.zeros(n, np.int64)
        following[: n - step] = ranks[step:] + 1
        order, ranks = _ranked(ranks * (n + 1) + following)
        step *= 2
    return order, shorter, depth


def repeated_starts(symbols: np.ndarray, length: int) -> np.ndarray:
    """Marks each position whose next ``length`` symbols also start at another position.

    Symbol 0 ends a string: no match contains it.

    The common prefixes of neighbours in suffix order are derived by increasing value.
    An interval of the order holds all places of one string; extending it backward by
    the symbols in front of them gives the intervals of strings one longer. Where such an
    interval ends for the first time, the neighbours there have just that many symbols
    in common. The first intervals are those of the longest strings that sorting has told
    apart on its way. Once strings of ``length`` are reached, neighbours without a value
    share ``length``.
    """
    size = symbols.size
    symbols = np.append(symbols, 0)
    n = size + 1
    order, shorter, depth = suffix_order(symbols, length)
    before = symbols[order - 1]
    # Where the string one symbol longer, to the left, stands in the order.
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    longer = place[order - 1]

    ordered = shorter[order]
    parted = np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])
    edges = np.flatnonzero(parted)
    starts, ends = edges[:-1], edges[1:]
    for reached in range(depth, length):
        widths = ends - starts
        total = int(widths.sum())
        if not total:
            break
        which = np.repeat(np.arange(starts.size), widths)
        at = np.arange(total) - np.repeat(np.cumsum(widths) - widths, widths) + starts[which]
        # A string may end with symbol 0 but not go on behind it.
        kept = before[at] != 0 if reached else np.ones(total, bool)
        at, which = at[kept], which[kept]
        group = which * 257 + before[at]
        by_group = np.argsort(group)
        group, targets = group[by_group], longer[at[by_group]]
        edges = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if group.size else np.zeros(0, np.int64)
        if not edges.size:
            break
        lows, highs = np.minimum.reduceat(targets, edges), np.maximum.reduceat(targets, edges) + 1
        new = ~parted[highs]
        # The last interval of a round has no neighbour behind it but still has to be extended.
        new |= highs == n
        parted[highs] = True
        starts, ends = lows[new], highs[new]
    shared = ~parted[1:n]
    found = np.zeros(n, bool)
    found[order[1:][shared]] = True
    found[order[:-1][shared]] = True
    ends_at = np.flatnonzero(symbols == 0)
    rest = ends_at[np.searchsorted(ends_at, np.arange(size))] - np.arange(size)
    return found[:size] & (rest >= length)
