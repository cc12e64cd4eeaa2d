"""Anchors that equal passages share wherever they stand.

Every window of ``WINDOW`` bytes is named after the smallest hash of the
``GRAM``-byte strings in it. Equal windows have equal names, and neighbouring
windows mostly share theirs, so a text falls into few runs of windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 100
GRAM = 32
GRAMS = WINDOW - GRAM + 1
MIX = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on; the last GRAM - 1 positions have none."""
    eight = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    h = eight * MIX
    h ^= h >> np.uint64(29)
    size = 8
    while size < GRAM:
        h = (h[:-size] ^ (h[size:] << np.uint64(17) | h[size:] >> np.uint64(47))) * MIX
        h ^= h >> np.uint64(32)
        size *= 2
    return h


def over_each_window(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """``pick`` (minimum or maximum) of every GRAMS values in a row."""
    width = 1
    while 2 * width <= GRAMS:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[: len(values) - (GRAMS - width)], values[GRAMS - width :])


@dataclass
class WindowRuns:
    """Runs of windows with one name: ``first`` position, ``size`` in windows, number of the ``text``.

    ``periodic`` runs hold their name's string more than once, so their own
    windows may be equal.
    """

    name: np.ndarray
    first: np.ndarray
    size: np.ndarray
    text: np.ndarray
    periodic: np.ndarray


def window_runs(raw: np.ndarray, at: np.ndarray) -> WindowRuns:
    """All runs in some texts, whose offsets in ``raw`` are ``at``; windows never cross texts."""
    if len(raw) < WINDOW:
        none = np.zeros(0, np.int64)
        return WindowRuns(none.astype(np.uint64), none, none, none, none.astype(bool))
    grams = gram_hashes(np.ascontiguousarray(raw)) | np.uint64(1)
    names = over_each_window(np.minimum, grams)
    # Positions too close to the end of their text start no window.
    edge = np.zeros(len(names) + 1, np.int32)
    np.add.at(edge, np.minimum(at[:-1], len(names)), 1)
    np.add.at(edge, np.minimum(np.maximum(at[1:] - WINDOW + 1, at[:-1]), len(names)), -1)
    names = np.where(np.cumsum(edge[:-1]) > 0, names, np.uint64(0))
    fresh = np.concatenate([[True], names[1:] != names[:-1]])
    fresh[at[:-1][at[:-1] < len(names)]] = True
    first = np.flatnonzero(fresh)
    size = np.diff(np.append(first, len(names)))
    used = names[first] > 0
    first, size = first[used], size[used]
    margin = np.zeros(GRAMS - 1, np.uint64)
    place = np.flatnonzero(over_each_window(np.maximum, np.concatenate([margin, names, margin])) == grams)
    again = np.concatenate([[0, 0], np.cumsum(grams[place][1:] == grams[place][:-1])])
    low, high = np.searchsorted(place, first), np.searchsorted(place, first + size + GRAMS - 1)
    # Minima crowd near zero; the product spreads them over all 64 bits, so that their leading bits tell them apart.
    return WindowRuns(
        names[first] * MIX, first, size, np.searchsorted(at, first, "right") - 1, again[high] > again[np.minimum(low + 1, high)]
    )
