"""String similarity: unrestricted Damerau-Levenshtein distance as an Arrow-batched UDF.

Spark's built-in ``levenshtein`` has no transposition, so 'bolt'/'blot' would
score 2 instead of 1. The distance runs in a pandas UDF over distinct pairs
only, a whole Arrow batch at a time in numpy; the similarity arithmetic and
rounding stay in Spark expressions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalexis.functions.text import col_


def _codes(words: list[str]) -> np.ndarray:
    """Code points of each word, one row per word, padded with zeros."""
    width = max(1, max(map(len, words)))
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)


def _distances(a: list[str], b: list[str]) -> np.ndarray:
    """Distances of all pairs at once: every step fills one table cell of each pair."""
    la, lb = np.array([len(w) for w in a]), np.array([len(w) for w in b])
    ca, cb = _codes(a), _codes(b)
    n, rows, cols = len(a), ca.shape[1], cb.shape[1]
    each = np.arange(n)
    # Row and column 0 hold a bound that no real path reaches.
    d = np.empty((rows + 2, cols + 2, n), dtype=np.int32)
    d[0], d[:, 0] = rows + cols, rows + cols
    d[1:, 1] = np.arange(rows + 1)[:, None]
    d[1, 1:] = np.arange(cols + 1)[:, None]
    last_row = np.zeros((cols, n), dtype=np.int64)  # last earlier row whose letter is b's letter of the column
    for i in range(1, rows + 1):
        same = (ca[:, i - 1] == cb.T)
        last_col = np.zeros(n, dtype=np.int64)
        for j in range(1, cols + 1):
            k = last_row[j - 1]
            swapped = d[k, last_col, each] + (i - k - 1) + 1 + (j - last_col - 1)
            edited = np.minimum(d[i, j] + ~same[j - 1], np.minimum(d[i + 1, j], d[i, j + 1]) + 1)
            d[i + 1, j + 1] = np.minimum(edited, swapped)
            last_col[same[j - 1]] = j
        last_row[same] = i
    return d[la + 1, lb + 1, each]


def damerau_levenshtein(a: list[str], b: list[str], cells: int = 1 << 22) -> np.ndarray:
    """Unrestricted Damerau-Levenshtein distance over code points of each pair (a[i], b[i]).

    Insertions, deletions, substitutions and transpositions of adjacent
    characters cost 1 each, and a transposed pair may be edited further
    ('ca' -> 'abc' is 2). Pairs are taken in order of length, as many at a time
    as fit into ``cells`` table cells (at least one), which bounds memory.
    """
    size = np.array([max(len(x), len(y)) + 2 for x, y in zip(a, b)], dtype=np.int64)
    order = np.argsort(size, kind="stable")
    out = np.zeros(len(a), dtype=np.int32)
    start = 0
    while start < len(order):
        room = np.arange(1, len(order) - start + 1) * size[order[start:]] ** 2 <= cells
        part = order[start:start + max(1, int(room.sum()))]
        out[part] = _distances([a[i] for i in part], [b[i] for i in part])
        start += len(part)
    return out


@F.pandas_udf(T.IntegerType())
def _dl_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    out = pd.Series(pd.NA, index=a.index, dtype="Int32")
    known = a.notna() & b.notna()
    out[known] = damerau_levenshtein(a[known].tolist(), b[known].tolist())
    return out


def dl_distance(a: str | Column, b: str | Column) -> Column:
    return _dl_udf(col_(a), col_(b))


def dl_similarity(a: str | Column, b: str | Column, digits: int = 6) -> Column:
    """1 - d / max(len a, len b), rounded; two empty strings score 1; null in, null out."""
    a, b = col_(a), col_(b)
    longest = F.greatest(F.length(a), F.length(b))
    sim = F.when(longest == 0, F.lit(1.0)).otherwise(1 - dl_distance(a, b) / longest)
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).otherwise(F.round(sim, digits))
