"""Near-duplicate documents by SimHash fingerprints.

A fingerprint takes each bit by majority over the hashes of a text's word
shingles. Two fingerprints at most ``max_bits`` apart agree in some of their
blocks of bits, so every fingerprint goes to one bucket for each choice of blocks;
the more fingerprints there are, the longer these keys. Within a bucket a Gray-order hierarchical index finds the links: the
fingerprints are sorted by Gray rank, which puts those with few differing bits
side by side, and every node keeps the bits that all fingerprints below it
share and that no node above it holds already. A search adds up the differences
on its way down and drops a whole group as soon as they exceed the limit.

Equal fingerprints are one entry. Buckets over ``BUCKET`` entries are cut into
slices that meet pairwise, so no task gets an unbounded bucket. Tasks return a
star for each group of linked fingerprints, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalexis.llm.links import connected_components
from catalexis.llm.storage import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BUCKET = 512
FAN_OUT = 8


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text; 0 if it has no words.

    Words are separated by ASCII white space, A-Z count as a-z. A text of fewer
    than ``words`` words is one shingle.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined, size = b" ".join(found), min(words, len(found))
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[s:e], SEED) for s, e in zip(starts[: len(found) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)], ">u8"
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_hash and fingerprint (64 bits as a signed long) of every document row."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(bits.view(np.int64))], ["doc_id", "text_hash", "fingerprint"]
            )

    docs = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return docs.mapInArrow(of, "doc_id long, text_hash long, fingerprint long")


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Places of the values in the Gray sequence, in which neighbours differ in one bit."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchical index over (bucket, fingerprint) entries."""

    def __init__(self, bucket: np.ndarray, bits: np.ndarray):
        order = np.lexsort((gray_rank(bits), bucket))
        self.bits, group = bits[order], bucket[order]
        every = np.uint64(2**64 - 1)
        levels = [(self.bits, np.full(len(bits), every), None)]
        while len(group) > 1:
            fresh = np.concatenate([[True], group[1:] != group[:-1]])
            start = np.flatnonzero(fresh)
            if len(start) == len(group):
                break
            place = np.arange(len(group)) - np.repeat(start, np.diff(np.append(start, len(group))))
            first = np.flatnonzero(place % FAN_OUT == 0)
            bits_below, shared_below, _ = levels[-1]
            all_set = np.bitwise_and.reduceat(bits_below & shared_below, first)
            all_clear = np.bitwise_and.reduceat(~bits_below & shared_below, first)
            levels.append((all_set, all_set | all_clear, np.append(first, len(group))))
            group = group[first]
        self.levels, self.top_bucket = levels, group
        # A node keeps only the shared bits that its parent doesn't hold.
        self.own = [shared for _, shared, _ in levels]
        for k in range(len(levels) - 1):
            below = levels[k + 1][2]
            self.own[k] = self.own[k] & ~np.repeat(levels[k + 1][1], np.diff(below))
        self.bucket = bucket[order]

    def links(self, max_bits: int, queries: int = 4096) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of places (in ``self.bits``) in the same bucket at most ``max_bits`` apart, in blocks of queries."""
        low = np.searchsorted(self.top_bucket, self.bucket, "left")
        high = np.searchsorted(self.top_bucket, self.bucket, "right")
        for at in range(0, len(self.bits), queries):
            query = np.arange(at, min(at + queries, len(self.bits)))
            query, node = _expand(query, low[query], high[query])
            apart = np.zeros(len(query), np.uint8)
            for k in range(len(self.levels) - 1, -1, -1):
                apart = apart + np.bitwise_count((self.bits[query] ^ self.levels[k][0][node]) & self.own[k][node])
                near = apart <= max_bits
                query, node, apart = query[near], node[near], apart[near]
                if k:
                    below = self.levels[k][2]
                    apart = np.repeat(apart, below[node + 1] - below[node])
                    query, node = _expand(query, below[node], below[node + 1])
            forward = node > query
            yield query[forward], node[forward]


def _expand(query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every query with each of the nodes low to high."""
    size = high - low
    start = np.repeat(low - np.concatenate([[0], np.cumsum(size)[:-1]]), size) if len(size) else low
    return np.repeat(query, size), np.arange(int(size.sum())) + start


def _stars(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links each fingerprint of a partition to the smallest one that its buckets connect it with."""
    parts = [(b.column("bucket").to_numpy(), b.column("fingerprint").to_numpy()) for b in batches]
    if not parts:
        return
    bucket, bits = (np.concatenate(x) for x in zip(*parts, strict=True))
    index = GrayIndex(bucket, bits.view(np.uint64))
    node, number = np.unique(index.bits.view(np.int64), return_inverse=True)
    root = np.arange(len(node))
    for left, right in index.links(max_bits):
        a, b = number[left], number[right]
        while len(a):
            a, b = root[a], root[b]
            open_ = a != b
            a, b = a[open_], b[open_]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(shorter := root[root], root):
                root = shorter
    linked = np.flatnonzero(root != np.arange(len(node)))
    yield pa.RecordBatch.from_arrays([pa.array(node[root[linked]]), pa.array(node[linked])], ["a", "b"])


def key_masks(n: int, max_bits: int = MAX_BITS) -> list[int]:
    """Masks of the bits that make up the keys of ``n`` fingerprints.

    Fingerprints at most ``max_bits`` apart agree in all but ``max_bits`` of their
    blocks, so in every bit of at least one mask. More and smaller blocks give more
    keys of more bits; there are as many as keep an average bucket below ``BUCKET``.
    """
    for blocks in range(max_bits + 1, max_bits + 5):
        agree = blocks - max_bits
        if n >> (64 * agree // blocks) < BUCKET:
            break
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(some) for some in combinations(parts, agree)]


def bucketed(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, bucket): close fingerprints share a bucket; large buckets are cut into slices that meet pairwise."""
    keys = [
        F.struct(F.lit(i).alias("no"), F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("value"))
        for i, mask in enumerate(key_masks(distinct.count(), max_bits))
    ]
    spread = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    large = spread.groupBy("key").count().filter(F.col("count") > BUCKET).select("key", F.ceil(F.col("count") / BUCKET).alias("slices"))
    slices = F.coalesce("slices", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), slices)
    meeting = F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("other")
    placed = spread.join(large, "key", "left").select("fingerprint", "key", own.alias("own"), meeting)
    return placed.select("fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all of the ``distinct`` fingerprints at most ``max_bits`` apart."""
    return bucketed(distinct, max_bits).repartition("bucket").mapInArrow(lambda b: _stars(b, max_bits), "a long, b long")


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near-duplicates that each document row belongs to.

    ``documents`` has doc_id and text; other columns are ignored. Returns doc_id,
    fingerprint (16 hex digits), component_id (the smallest doc_id that can be
    reached over links, itself included), text_hash and group (the fingerprint
    that stands for the group). Null, empty and blank texts have fingerprint 0.
    """
    docs = stored(fingerprints(documents, words), "fingerprints")
    distinct = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    grouped = stored(
        distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group")),
        "fingerprint-groups",
    )
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return (
        docs.join(grouped.join(smallest, "group").select("fingerprint", "group", "component_id"), "fingerprint")
        .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "text_hash", "group")
    )


def keep_first(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document row of each group of near-duplicates, with all its columns.

    It is the one with the smallest doc_id (null first); equal ids are told apart
    by a hash of the text, and of equal rows any one stays.
    """
    first = near_duplicates(documents, words, max_bits).groupBy("group").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept"))
    kept = first.select(F.col("kept.doc_id").alias("id"), F.col("kept.text_hash").alias("hash"))
    rows = documents.select(F.col("doc_id").cast("long").alias("own_id"), F.xxhash64("text").alias("own_hash"), F.struct("*").alias("row"))
    return (
        rows.join(kept, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("hash")), "left_semi")
        .dropDuplicates(["own_id", "own_hash"]).select("row.*")
    )
