"""Runs of different lengths in flat numpy arrays."""

from __future__ import annotations

import numpy as np


def take_runs(values: np.ndarray, start: np.ndarray, size: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``which`` of ``values``, one after the other, and the place where each begins (and the last ends)."""
    length = size[which]
    at = np.concatenate([[0], np.cumsum(length)])
    return values[np.repeat(start[which] - at[:-1], length) + np.arange(at[-1])], at
