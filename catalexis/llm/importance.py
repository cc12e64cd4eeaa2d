"""Drawing documents in proportion to how much they resemble a target set.

A document's features are its runs of one to three words, counted in a fixed
number of buckets. A bucket's gain is the logarithm of how much more often the
target set uses it than the corpus does. The weight of a document is the sum of
its features' gains; adding Gumbel noise to the weights and taking the highest
scores draws without replacement, in proportion to the exponential weights.

The features of a batch are interned in an open-addressed hash table held in
numpy arrays, so that each distinct one is bucketed once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalexis.functions.ordering import numbered
from catalexis.llm.checksums import crc32_joined, eight_bytes, xxh64
from catalexis.llm.ragged import take_runs
from catalexis.llm.storage import stored
from catalexis.llm.words import find_words, in_chunks

BUCKETS = 10_000
LONGEST = 3
SCALE = 1000
BATCH_BYTES = 1 << 20


class FeatureTable:
    """The features of some texts.

    ``slot`` holds the table slot of every occurrence and ``text`` its text's
    number; ``bucket`` and ``count`` are the slots' own.
    """

    def __init__(self, texts: pa.Array, buckets: int):
        words = find_words(texts)
        self.words_in_text = words.count
        # All words with one space after each, so that a feature is one run of bytes.
        joined, at = take_runs(np.append(words.data, np.uint8(0x20)), words.start, words.end - words.start + 1, np.arange(len(words.start)))
        joined[at[1:] - 1] = 0x20
        first = [np.arange(max(0, len(words.start) - n)) for n in range(LONGEST)]
        first = [f[words.text[f] == words.text[f + n]] for n, f in enumerate(first)]
        more = np.repeat(np.arange(LONGEST), [len(f) for f in first])
        first = np.concatenate(first)
        self.text = words.text[first]
        start, size = at[first], at[first + more + 1] - 1 - at[first]
        self.key = xxh64(joined, start, size)
        self._intern(eight_bytes(joined), start, size)
        self.bucket = self._checksums(joined, at, first, more).astype(np.int64) % buckets
        self.count = np.bincount(self.slot, minlength=len(self.owner))

    def _checksums(self, data: np.ndarray, at: np.ndarray, first: np.ndarray, more: np.ndarray) -> np.ndarray:
        """CRC-32 of the feature in each slot, from the checksums of its distinct words; 0 in free slots."""
        out = np.zeros(len(self.owner), np.uint32)
        used = np.flatnonzero(self.owner >= 0)
        word, more = first[self.owner[used]], more[self.owner[used]]
        single, size = used[more == 0], np.diff(at) - 1
        begins = at[word[more == 0]]
        text = data.tobytes()
        out[single] = [zlib.crc32(text[s:e]) for s, e in zip(begins.tolist(), (begins + size[word[more == 0]]).tolist(), strict=True)]
        # Every word is a feature itself, and these come first.
        of_word = out[self.slot[: len(size)]]
        spaced = crc32_joined(np.full(len(size), zlib.crc32(b" "), np.uint32), of_word, size)
        found = of_word[word]
        for n in range(1, LONGEST):
            longer = np.flatnonzero(more >= n)
            follower = word[longer] + n
            found[longer] = crc32_joined(found[longer], spaced[follower], size[follower] + 1)
        out[used] = found
        return out

    def _intern(self, eight: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        """Finds a slot for every occurrence: its hash's, or the next one that is free or holds the same bytes."""
        n = len(start)
        mask = (1 << max(4, (2 * n).bit_length())) - 1
        self.owner, self.slot = np.full(mask + 1, -1), (self.key & np.uint64(mask)).astype(np.int64)
        open_ = np.arange(n)
        while len(open_):
            slot = self.slot[open_]
            free = self.owner[slot] < 0
            self.owner[slot[free]] = open_[free]
            owner = self.owner[slot]
            same = self.key[owner] == self.key[open_]
            same[same] = _same_bytes(eight, start, size, owner[same], open_[same])
            open_ = open_[~same]
            self.slot[open_] = (self.slot[open_] + 1) & mask


def _same_bytes(eight: np.ndarray, start: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the features a and b, pair by pair, are equal."""
    keep = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
    same = size[a] == size[b]
    open_, done = np.flatnonzero(same & (a != b)), 0
    while len(open_):
        left = size[a[open_]] - done
        differ = (eight[start[a[open_]] + done] ^ eight[start[b[open_]] + done]) & keep[np.minimum(left, 8)]
        same[open_[differ > 0]] = False
        done += 8
        open_ = open_[(differ == 0) & (left > 8)]
    return same


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows' ``text`` fall into each bucket; a row of counts from each task is summed up."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in in_chunks(batch, most=BATCH_BYTES):
                table = FeatureTable(part.column("text"), buckets)
                np.add.at(total, table.bucket, table.count)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(of, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, np.int64)
    out[[r.bucket for r in rows]] = [r.n for r in rows]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket in thousandths, with one feature added to every count."""
    corpus_size, target_size = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([
        math.floor(SCALE * math.log((t + 1) * corpus_size / ((s + 1) * target_size))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
    ])


def document_weights(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document row."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch, most=BATCH_BYTES):
                table, n = FeatureTable(part.column("text"), len(gains)), part.num_rows
                weight = np.zeros(n, np.int64)
                np.add.at(weight, table.text, gains[table.bucket][table.slot])
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(table.words_in_text.astype(np.int64)),
                    pa.array(np.bincount(table.text, minlength=n)), pa.array(weight),
                ], ["doc_id", "n_words", "n_features", "weight"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> Column:
    """Gumbel noise in thousandths, from a digest of the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    part = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((part + 0.5) / 4294967296.0)))


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draws ``percent`` % of the documents that have ``least_words`` words, the likelier the more they resemble ``target``.

    Both tables have a column text, ``documents`` also doc_id; other columns are
    ignored. Returns every document row: doc_id, n_features, weight, score, and
    rank, from 1 for the highest score among those drawn; the others have none.
    Equal scores go to the smaller doc_id, null first. Null and empty texts have no
    features and a weight of 0. An empty target makes rare features count more.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    scored = stored(document_weights(documents, gains).withColumn("score", F.col("weight") + gumbel_noise(seed)), "importance-scores")
    fit = F.col("n_words") >= least_words
    ranked = numbered(scored.filter(fit).withColumn("all", F.lit(0)), "all", F.col("score").desc(), F.col("doc_id"), F.col("n_features"))
    drawn = F.col("place") < F.floor(F.col("n") * percent / 100)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(drawn, F.col("place") + 1).alias("rank")).unionByName(
        scored.filter(~fit).select(*columns, F.lit(None).cast("long").alias("rank"))
    )
