"""Quality classifier trained without labelled documents.

Seven simple measures of a text (share of symbols, of capitals, of repeated words
and so on) each vote good, bad or nothing. Expectation-maximisation over the
counts of all vote patterns estimates how far each of these labellers can be
trusted, and from that how likely each document is good. These probabilities
train a linear scorer on hashed byte n-grams and hashed measures, which then
judges every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalexis.llm.storage import stored
from catalexis.llm.words import in_chunks, text_bytes

#: measure: (votes bad below, votes good from, votes good up to, votes bad above)
LABELLERS: dict[str, tuple[float, float, float, float]] = {
    "symbols": (-1, 0, 0.045, 0.08),
    "capitals": (-1, 0, 0.08, 0.3),
    "word repeats the last": (-1, 0, 0.02, 0.2),
    "distinct words": (0.4, 0.55, 1, 2),
    "distinct lines": (0.6, 0.9, 1, 2),
    "lines that end a sentence": (0.5, 0.9, 1, 2),
    "short words": (0.1, 0.2, 0.46, 0.65),
}
BUCKETS = 1 << 14
BINS = 20
THRESHOLD = 0.25
FEATURES = "doc_id long, text_hash long, good double, buckets binary, shares binary"
KEEP_SYMBOLS = bytes(b for b in range(256) if b >= 0x80 or chr(b).isalnum() or chr(b).isspace())
KEEP_CAPITALS = bytes(b for b in range(256) if not 0x41 <= b < 0x5B)
SENTENCE_ENDS = (b".", b"!", b"?")


def measures(text: bytes) -> list[float]:
    """The values of all labellers' measures, in order; a text without words has zeros."""
    words = text.split()
    if not words:
        return [0.0] * len(LABELLERS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        len(text.translate(None, KEEP_SYMBOLS)) / len(text),
        len(text.translate(None, KEEP_CAPITALS)) / len(text),
        sum(map(bytes.__eq__, words[1:], words)) / len(words),
        # Long texts repeat more of their words, so each part is measured alone.
        sum(len(set(words[i : i + 500])) for i in range(0, len(words), 500)) / len(words),
        len(set(lines)) / len(lines),
        sum(line.rstrip().endswith(SENTENCE_ENDS) for line in lines) / len(lines),
        sum(len(word) <= 3 for word in words) / len(words),
    ]


def measure_all(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of each text, all bytes, and the texts' offsets in them."""
    raw, at = text_bytes(texts)
    data, ends = raw.tobytes(), at.tolist()
    found = [measures(data[s:e]) for s, e in zip(ends[:-1], ends[1:], strict=True)]
    return np.array(found, float).reshape(-1, len(LABELLERS)), raw, at


def vote_pattern(values: np.ndarray) -> np.ndarray:
    """The votes of all labellers as one number in base 3: 0 no vote, 1 bad, 2 good."""
    bad_below, good_from, good_to, bad_above = np.array(list(LABELLERS.values())).T
    votes = np.where((values < bad_below) | (values > bad_above), 1, np.where((values >= good_from) & (values <= good_to), 2, 0))
    return votes @ 3 ** np.arange(len(LABELLERS))


def trust_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns the probability that a document is good for every possible pattern,
    and the labellers' chances of voting good on good and on bad documents.
    """
    every = np.arange(3 ** len(LABELLERS))
    votes = every[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    weight = np.bincount(patterns, counts, len(every))
    cast, said_good = votes > 0, votes == 2
    # The start is the majority; ties and silence count as undecided.
    good = (1 + said_good.sum(axis=1)) / (2 + cast.sum(axis=1))
    chances = np.zeros((2, len(LABELLERS)))
    for _ in range(rounds):
        prior = ((weight * good).sum() + 1) / (weight.sum() + 2)
        log = np.log([prior, 1 - prior])[:, None]
        for side, share in enumerate((good, 1 - good)):
            mass = (weight * share)[:, None]
            chances[side] = ((mass * said_good).sum(axis=0) + 1) / ((mass * cast).sum(axis=0) + 2)
        log = log + (cast * np.where(said_good, np.log(chances)[:, None], np.log(1 - chances)[:, None])).sum(axis=2)
        good = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
    return good, chances


def hashed_grams(raw: np.ndarray) -> np.ndarray:
    """Bucket of the four bytes from each position on."""
    padded = np.concatenate([raw, np.zeros(4, np.uint8)])
    four = np.ndarray(len(raw), "<u4", padded, strides=(1,))
    return ((four * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int32)


def hashed_measures(values: np.ndarray) -> np.ndarray:
    """Buckets of the measures, each rounded to one of a few bins."""
    bins = np.clip(values * BINS, 0, BINS).astype(np.uint32) + np.arange(len(LABELLERS), dtype=np.uint32) * (BINS + 1)
    return (((bins + 1) * np.uint32(2246822519)) >> np.uint32(18)).astype(np.int32)


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability that each text is good; 0 for texts without words. The last weight is the constant."""
    values, raw, at = measure_all(texts)
    total = np.concatenate([[0.0], np.cumsum(weights[hashed_grams(raw)])])
    size = np.maximum(np.diff(at), 1)
    linear = (total[at[1:]] - total[at[:-1]]) / size + weights[hashed_measures(values)].sum(axis=1) + weights[-1]
    return np.where(values.any(axis=1), 1 / (1 + np.exp(-np.clip(linear, -50, 50))), 0.0)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in in_chunks(batch):
            values, _, _ = measure_all(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(vote_pattern(values))], ["doc_id", "text_hash", "pattern"]
            )


def _features(batches: Iterator[pa.RecordBatch], good: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each training document as the buckets it fills, the share of each, and the probability that it is good.

    However long a text is, it fills at most BUCKETS buckets, or about 100 KB.
    """
    for batch in batches:
        for part in in_chunks(batch):
            values, raw, at = measure_all(part.column("text"))
            grams, own, buckets, shares = hashed_grams(raw), hashed_measures(values), [], []
            for i in range(part.num_rows):
                used, count = np.unique(grams[at[i] : at[i + 1]], return_counts=True)
                buckets.append(np.concatenate([used, own[i]]).astype(np.uint16).tobytes())
                shares.append(np.concatenate([count / max(count.sum(), 1), np.ones(len(LABELLERS))]).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("text_hash"), pa.array(good[part.column("pattern").to_numpy()]),
                pa.array(buckets, pa.binary()), pa.array(shares, pa.binary()),
            ], ["doc_id", "text_hash", "good", "buckets", "shares"])


def _fit(batches: Iterator[pa.RecordBatch], rounds: int = 60) -> Iterator[pa.RecordBatch]:
    """Logistic regression by adaptive gradient steps over all training documents, some at a time."""
    portions, n = [], 0
    for batch in batches:
        for part in in_chunks(batch, "buckets"):
            bucket, share = (np.frombuffer(b"".join(part.column(c).to_pylist()), t) for c, t in (("buckets", np.uint16), ("shares", np.float32)))
            size = pc.binary_length(part.column("buckets")).to_numpy() // 2
            portions.append((bucket, share, size, part.column("good").to_numpy()))
            n += part.num_rows
    if not n:
        return
    weights, spread = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    for _ in range(rounds):
        slope = np.zeros(BUCKETS + 1)
        for bucket, share, size, goal in portions:
            linear = np.add.reduceat(share * weights[bucket], np.cumsum(size) - size) + weights[-1]
            gap = 1 / (1 + np.exp(-np.clip(linear, -50, 50))) - goal
            slope += np.bincount(bucket, share * np.repeat(gap, size), BUCKETS + 1)
            slope[-1] += gap.sum()
        slope = slope / n + 1e-5 * weights
        spread += slope**2
        weights -= 0.2 * slope / np.sqrt(spread)
    yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()]})


def train_scorer(documents: DataFrame, max_training_rows: int = 4000) -> np.ndarray:
    """Weights of a scorer for documents like these (doc_id, text).

    The labellers' accuracies come from all documents, the scorer from the
    ``max_training_rows`` documents with the smallest hashes; of repeated rows one
    is enough.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    votes = stored(docs.mapInArrow(_votes, "doc_id long, text_hash long, pattern long"), "quality-votes")
    seen = votes.groupBy("pattern").count().toPandas()
    good, _ = trust_labellers(seen["pattern"].to_numpy(int), seen["count"].to_numpy(float))
    chosen = votes.orderBy(F.xxhash64("doc_id", "text_hash"), "doc_id", "text_hash").limit(max_training_rows).select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "pattern"
    )
    sample = docs.join(chosen.distinct(), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    features = sample.select("doc_id", "text_hash", "text", "pattern").mapInArrow(partial(_features, good=good), FEATURES)
    fitted = features.dropDuplicates(["doc_id", "text_hash"]).repartition(1).mapInArrow(_fit, "weights binary").collect()
    return np.frombuffer(fitted[0]["weights"]) if fitted else np.zeros(BUCKETS + 1)


def judge_quality(documents: DataFrame, max_training_rows: int = 4000, threshold: float = THRESHOLD) -> DataFrame:
    """Quality of every document row (doc_id, text; other columns are ignored).

    Returns doc_id, quality (0 to 1) and accepted (quality of at least
    ``threshold``). Null, empty and blank texts have quality 0.
    """
    weights = train_scorer(documents, max_training_rows)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch):
                quality = scores(part.column("text"), weights)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(quality), pa.array(quality >= threshold)], ["doc_id", "quality", "accepted"]
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, "doc_id long, quality double, accepted boolean")


def keep_accepted(documents: DataFrame, max_training_rows: int = 4000, threshold: float = THRESHOLD) -> DataFrame:
    """The document rows that ``judge_quality`` accepts, with all their columns."""
    weights = train_scorer(documents, max_training_rows)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch):
                yield part.filter(pa.array(scores(part.column("text"), weights) >= threshold))

    return documents.mapInArrow(keep, documents.schema)
