"""Finds documents that contain passages of benchmark items.

Every run of 13 item words is a window (a shorter item is one window), and a
document word inside an occurrence of a window is hit. The search is a
prefix-filtered join. A window can only occur where its rarest word does, so
documents contribute just the places of such words, each with the words around
it that a window can reach. The places are joined to the windows on that word,
and a pair counts only if the whole window stands at the position it implies.

Word counts come from all documents. Two bitmaps of fixed size (1 MB) tell the
tasks which word hashes matter, however many items there are; nothing else is
sent to them. Hash collisions only add candidates, which the exact comparison
removes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalexis.llm.storage import stored
from catalexis.llm.words import find_words, in_chunks

WINDOW_WORDS = 13
BITMAP_BITS = 23
PLACES = "doc_id long, text_hash long, n_words long, places array<struct<at:long,word:long,nth:int,near:string>>"


def _bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _bitmap(words: DataFrame) -> np.ndarray:
    """Which of the 2**BITMAP_BITS hash prefixes occur in ``words`` (word: hash)."""
    found = words.select(F.shiftrightunsigned("word", 64 - BITMAP_BITS).alias("bit")).distinct().toPandas()["bit"]
    bitmap = np.zeros(1 << BITMAP_BITS, bool)
    bitmap[found.to_numpy(np.int64)] = True
    return np.packbits(bitmap)


def _item_windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in in_chunks(batch):
            found = find_words(part.column("text"))
            words = bytes(found.data)
            names = [words[s:e].decode() for s, e in zip(found.start.tolist(), found.end.tolist(), strict=True)]
            hashes, first = found.hashes().view(np.int64).tolist(), 0
            rows: dict[str, list] = {"item_id": [], "words": [], "hashes": []}
            for item, n in zip(part.column("item_id").to_pylist(), found.count.tolist(), strict=True):
                for at in range(first, first + (max(n - size, 0) + 1 if n else 0)):
                    end = min(at + size, first + n)
                    rows["item_id"].append(item)
                    rows["words"].append(" ".join(names[at:end]))
                    rows["hashes"].append(hashes[at:end])
                first += n
            yield pa.RecordBatch.from_pydict(rows, pa.schema(
                [("item_id", pa.int64()), ("words", pa.string()), ("hashes", pa.list_(pa.int64()))]
            ))


def _word_counts(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    wanted = np.unpackbits(bitmap).view(bool)
    for batch in batches:
        for part in in_chunks(batch, most=16 << 20):
            hashes = find_words(part.column("text")).hashes()
            word, count = np.unique(hashes[wanted[_bits(hashes)]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(count.astype(np.int64))], ["word", "n"])


def _places(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    wanted = np.unpackbits(bitmap).view(bool)
    schema = pa.schema([("at", pa.int64()), ("word", pa.int64()), ("nth", pa.int32()), ("near", pa.string())])
    for batch in batches:
        for part in in_chunks(batch):
            found = find_words(part.column("text"))
            hashes = found.hashes()
            hit = np.flatnonzero(wanted[_bits(hashes)])
            first = np.concatenate([[0], np.cumsum(found.count)])
            low = np.maximum(first[found.text[hit]], hit - size + 1)
            high = np.minimum(first[found.text[hit] + 1], hit + size)
            data = bytes(found.data)
            near = [b" ".join(data[s:e].split()).decode() for s, e in zip(found.start[low].tolist(), found.end[high - 1].tolist(), strict=True)]
            rows = pa.RecordBatch.from_arrays([
                pa.array(hit - first[found.text[hit]]), pa.array(hashes[hit].view(np.int64)),
                pa.array((hit - low).astype(np.int32)), pa.array(near, pa.string()),
            ], schema=schema)
            offsets = np.searchsorted(found.text[hit], np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("text_hash"), pa.array(found.count.astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), rows.to_struct_array()),
            ], ["doc_id", "text_hash", "n_words", "places"])


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, one_in: int = 20) -> DataFrame:
    """How much of each document stands in the benchmark.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. Returns one row for each document row: doc_id, n_words,
    n_hit, n_items (distinct non-null item ids with an occurring window),
    items_sha256 (of these ids, sorted as strings and comma-joined),
    contaminated (at least one in ``one_in`` of its words is hit) and
    text_hash. Null or empty texts have no words and are never contaminated.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    windows = stored(
        benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(
            lambda b: _item_windows(b, size), "item_id long, words string, hashes array<long>"
        ),
        "benchmark-windows",
    )
    words = windows.select("words", F.posexplode("hashes").alias("nth", "word")).distinct()
    vocabulary = _bitmap(words)
    counts = (
        docs.select("text").mapInArrow(lambda b: _word_counts(b, vocabulary), "word long, n long")
        .groupBy("word").agg(F.sum("n").alias("n"))
    )
    rarest = stored(
        words.join(counts, "word", "left").groupBy("words")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "nth")).alias("key"))
        .filter("key.n > 0")  # a window with a word that no document has occurs nowhere
        .select("words", F.col("key.word").alias("word"), F.col("key.nth").alias("key_nth"), F.size(F.split("words", " ")).alias("length")),
        "window-keys",
    )
    keys = _bitmap(rarest)
    read = stored(
        docs.mapInArrow(lambda b: _places(b, keys, size), PLACES).withColumn("row", F.monotonically_increasing_id()),
        "key-places",
    )
    occurring = (
        read.select("row", F.explode("places").alias("p")).select("row", "p.*")
        .join(rarest, "word")
        .filter(F.col("nth") >= F.col("key_nth"))
        .filter(F.array_join(F.slice(F.split("near", " "), F.col("nth") - F.col("key_nth") + 1, F.col("length")), " ") == F.col("words"))
        .select("row", "words", (F.col("at") - F.col("key_nth")).alias("start"), (F.col("at") - F.col("key_nth") + F.col("length")).alias("end"))
    )
    occurring = stored(occurring, "benchmark-passages")
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    hits = (
        occurring.select("row", "start", "end")
        .withColumn("fresh", F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
        .groupBy("row").agg(F.sum(F.greatest(F.col("end") - F.col("fresh"), F.lit(0))).alias("n_hit"))
    )
    items = (
        occurring.select("row", "words").distinct()
        .join(windows.select("words", F.col("item_id").cast("string").alias("item")).distinct(), "words")
        .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    n_hit, none = F.coalesce("n_hit", F.lit(0)), F.array().cast("array<string>")
    return (
        read.select("row", "doc_id", "n_words", "text_hash").join(hits, "row", "left").join(items, "row", "left")
        .select(
            "doc_id", "n_words", n_hit.cast("long").alias("n_hit"),
            F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
            F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
            ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
            "text_hash",
        )
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The document rows that aren't contaminated, with all their columns."""
    found = stored(
        benchmark_overlap(documents, benchmark).filter("contaminated").select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")),
        "contaminated-documents",
    )
    rows = documents.select(F.col("doc_id").cast("long").alias("own_id"), F.xxhash64("text").alias("own_hash"), F.struct("*").alias("row"))
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("hash"))
    return rows.join(found, same, "left_anti").select("row.*")
