"""Exact top-k search by inner product, for many queries at once.

Every query is scored against every vector, block against block. Tasks don't
return scores but histograms of them. Their sums over all tasks say which bin
holds a query's kth highest score, the next pass splits that bin, and after two or
three passes the kth score is known exactly. A last pass returns the rows above
it and, of those that tie with it, the ones with the smallest ids.

Components are scaled and rounded down to whole numbers first, so that scores are
exact and don't depend on the order of summation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalexis.llm.storage import stored

SCALE = 1024
BINS = 4096
QUERY_BLOCK = 2048
SLICE = 256
SMALL_QUERIES = 8 << 20
GROUP_CHUNKS = 64
PACKED = "dims int, ids binary, cells binary, norm double"


def _pack(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """One row for all usable vectors of a batch that have the same length."""
    for batch in batches:
        keys, lists = batch.column("vec_id"), batch.column("embedding")
        size = lists.value_lengths().fill_null(0).to_numpy()
        cells = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        end = np.cumsum(size)
        odd = np.concatenate([[0], np.cumsum(~np.isfinite(cells))])
        good = keys.is_valid().to_numpy(zero_copy_only=False) & (size > 0) & (odd[end] == odd[end - size])
        for dims in np.unique(size[good]).tolist():
            rows = np.flatnonzero(good & (size == dims))
            whole = np.floor(scale * cells[(end - size)[rows][:, None] + np.arange(dims)])
            ids = keys.take(pa.array(rows)).to_numpy().astype(np.int64)
            yield pa.RecordBatch.from_pydict({
                "dims": pa.array([dims], pa.int32()), "ids": [ids.tobytes()], "cells": [whole.tobytes()],
                "norm": [float(np.sqrt((whole**2).sum(axis=1).max()))],
            })


def _whole(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """_pack over all of a partition's rows together."""
    if parts := list(batches):
        table = pa.Table.from_batches(parts).combine_chunks()
        yield from _pack(iter(table.to_batches()), scale)


def _scores(row: dict) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """(places of the queries, their ids, ids of the vectors, whole scores), some queries at a time.

    A query's own row scores below every other one.
    """
    ids, asked = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
    vectors, queries = (np.frombuffer(row[c]).reshape(-1, row["dims"]) for c in ("cells", "query_cells"))
    if row["reach"] >= 2**52:  # beyond that doubles aren't exact
        vectors, queries = vectors.astype(np.int64), queries.astype(np.int64)
    for at in range(0, len(asked), SLICE):
        part = slice(at, at + SLICE)
        score = (queries[part] @ vectors.T).astype(np.int64)
        score[asked[part][:, None] == ids] = np.iinfo(np.int64).min // 2
        yield part, asked[part], ids, score


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by bin from each query's range, from the top down to the bin that could hold the kth score."""
    for batch in batches:
        for row in batch.to_pylist():
            low, span, need = (np.frombuffer(row[c], np.int64) for c in ("low", "span", "need"))
            for part, asked, _, score in _scores(row):
                past = score - low[part][:, None]
                inside = (past >= 0) & (past < span[part][:, None])
                flat = (past // -(-span[part] // BINS)[:, None] + BINS * np.arange(len(asked))[:, None])[inside]
                count = np.bincount(flat, minlength=BINS * len(asked)).reshape(-1, BINS)
                above = count[:, ::-1].cumsum(axis=1)[:, ::-1] - count
                query, at = np.nonzero((count > 0) & (above < need[part][:, None]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(query), row["block"])), pa.array(query + part.start),
                    pa.array(at), pa.array(count[query, at].astype(np.int64)),
                ], ["block", "place", "bin", "n"])


def _winners(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """All rows above each query's kth score, and the ``k`` smallest ids of those equal to it."""
    lowest = np.iinfo(np.int64).min // 2
    for batch in batches:
        for row in batch.to_pylist():
            low = np.frombuffer(row["low"], np.int64)
            for part, asked, ids, score in _scores(row):
                query, at = np.nonzero((score >= low[part][:, None]) & (score > lowest))
                value = score[query, at]
                order = np.lexsort((ids[at], -value, query))
                query, at, value = query[order], at[order], value[order]
                first = np.arange(len(query)) - np.searchsorted(query, query)
                keep = first < k
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked[query[keep]]), pa.array(ids[at[keep]]), pa.array(value[keep])], ["query_id", "vec_id", "score"]
                )


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = SCALE) -> DataFrame:
    """The ``k`` highest scores of each query over all other rows.

    ``vectors`` has vec_id and embedding; rows for which ``is_query`` holds are
    the queries. Returns query_id, rank (from 1), vec_id and score, ties to the
    smaller vec_id; a query with fewer candidates gets all of them. Rows with a
    null id, and vectors that are null, empty or hold null or non-finite
    components take no part. Vectors are compared with those of their own length.
    Rows with a query's own id aren't its candidates.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    chunks = stored(rows.mapInArrow(partial(_pack, scale=scale), PACKED), "vector-chunks")
    asked = rows.filter(is_query).dropDuplicates(["vec_id"])
    n_asked, longest = asked.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    blocks = -(-n_asked // QUERY_BLOCK)
    spark = vectors.sparkSession
    if not blocks or chunks.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # No score exceeds the product of the largest norms.
    reach = int(chunks.agg(F.max("norm")).first()[0] ** 2) + 2
    # Few queries are sent to all tasks as they are.
    groups = 1 if 8 * n_asked * (longest or 0) < SMALL_QUERIES else max(1, chunks.count() // GROUP_CHUNKS)
    n = F.length("ids") / 8
    queries = stored(
        asked.repartition(blocks, "vec_id").mapInArrow(partial(_whole, scale=scale), PACKED)
        .select(
            F.monotonically_increasing_id().alias("block"), F.col("dims").alias("query_dims"), F.col("ids").alias("query_ids"),
            F.col("cells").alias("query_cells"), n.cast("int").alias("n"), F.lit(reach).cast("double").alias("reach"),
        ),
        "query-blocks",
    )
    state = queries.select(
        "block", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("place"), F.lit(-reach).cast("long").alias("low"),
        F.lit(2 * reach).cast("long").alias("span"), F.lit(k).cast("long").alias("need"),
    )

    def over_all(task: Callable, schema: str) -> DataFrame:
        packed = state.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("place", "low", "span", "need"))).alias("s"))
        to_bytes = F.udf(lambda x: np.array(x, np.int64).tobytes(), "binary")
        known = queries.join(packed, "block").select(
            "block", "query_dims", "query_ids", "query_cells", "reach", *(to_bytes(f"s.{c}").alias(c) for c in ("low", "span", "need"))
        )
        # All queries meet every chunk. They are copied for each group of chunks, so that no task gets the whole table.
        asking = stored(known, "query-state").withColumn("query_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        pairs = chunks.drop("norm").withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups))).join(
            asking, (F.col("dims") == F.col("query_dims")) & (F.col("group") == F.col("query_group"))
        ).drop("group", "query_group")
        return pairs.mapInArrow(task, schema)

    span = 2 * reach
    while span > 1:
        span = width = -(-span // BINS)
        counts = over_all(_histograms, "block long, place long, bin long, n long").groupBy("block", "place", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("block", "place").orderBy(F.desc("bin"))
        kth = (
            counts.withColumn("upto", F.sum("n").over(down))
            .join(state, ["block", "place"])
            .filter((F.col("upto") >= F.col("need")) & (F.col("upto") - F.col("n") < F.col("need")))
            .select(
                "block", "place", (F.col("low") + F.col("bin") * width).alias("new_low"),
                (F.col("need") - F.col("upto") + F.col("n")).alias("new_need"),
            )
        )
        # A query with fewer than k candidates has no kth score and keeps its whole range.
        state = stored(
            state.join(kth, ["block", "place"], "left").select(
                "block", "place", F.coalesce("new_low", "low").alias("low"),
                F.when(F.col("new_low").isNull(), F.col("span")).otherwise(width).alias("span"), F.coalesce("new_need", "need").alias("need"),
            ),
            "kth-scores",
        )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        over_all(partial(_winners, k=k), "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
