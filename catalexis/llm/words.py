"""Finding and hashing the words of many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Digits, a-z and every non-ASCII byte belong to words.
WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[0x30:0x3A] = WORD_BYTE[0x61:0x7B] = WORD_BYTE[0x80:] = True
LOWER_BYTE = np.arange(256, dtype=np.uint8)
LOWER_BYTE[0x41:0x5B] += 32
CHUNK_BYTES = 4 << 20


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and len(texts) + 1 offsets into them; null counts as empty."""
    texts = texts.fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return raw, at - at[0]


def in_chunks(batch: pa.RecordBatch, column: str = "text", most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about ``most`` bytes of text each; a longer text is a slice of its own."""
    _, at = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


@dataclass
class Words:
    """Words of some texts: ``start`` and ``end`` are positions in ``data``, ``text`` is the text's number."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    count: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, from eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        keep = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
        length = self.end - self.start
        out = length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        active, done = np.arange(len(length)), 0
        while len(active):
            part = eight[self.start[active] + done] & keep[np.minimum(length[active] - done, 8)]
            mixed = (out[active] ^ part) * np.uint64(0xD6E8FEB86659FD93)
            out[active] = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            done += 8
            active = active[length[active] > done]
        return out ^ (out >> np.uint64(29))


def find_words(texts: pa.Array) -> Words:
    """Maximal runs of word bytes in each text, A-Z in lower case, other bytes as spaces."""
    raw, at = text_bytes(texts)
    data = LOWER_BYTE[raw]
    inside = WORD_BYTE[data]
    data[~inside] = 0x20
    edges = np.zeros(len(data) + 1, bool)
    edges[at] = True
    start = np.flatnonzero(inside & (edges[:-1] | ~np.concatenate([[False], inside[:-1]])))
    end = np.flatnonzero(inside & (edges[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    before = np.searchsorted(start, at)
    count = np.diff(before)
    return Words(data, start, end, np.repeat(np.arange(len(count)), count), count)
