"""Nearest neighbours through an index of cells, for vocabularies too large to compare in full.

Every candidate belongs to the cell whose centre is nearest. A query looks only
into the few cells nearest to itself. How many that must be depends on the data:
it is measured on some queries whose exact best is known, so that the index also
finds neighbours that aren't close, if need be by looking into all cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalexis.functions.vectors import _top_k_block

#: Cells are placed by this many candidates at most, and tried out with this many queries; every candidate is indexed.
PLACING, TRIED = 50_000, 400
#: Groups of more rows are cut into blocks that meet pairwise.
BLOCK = 4096
SEED = 17


def _unit(vectors: pd.Series | list) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _sample(rows: DataFrame, id_col: str, n: int) -> DataFrame:
    """At most ``n`` rows, the same in every run."""
    return rows.orderBy(F.xxhash64(id_col), id_col).limit(n)


def cell_centres(candidates: DataFrame, id_col: str, vector_col: str, cells: int) -> np.ndarray:
    """Unit vectors in the middle of each cell."""
    placing = _sample(candidates, id_col, PLACING).select(array_to_vector(F.col(vector_col).cast("array<double>")).alias("features"))
    if cells == 1:
        return _unit([placing.first().features.toArray()])
    return _unit(KMeans(k=cells, distanceMeasure="cosine", maxIter=10, seed=SEED).fit(placing).clusterCenters())


def in_cells(rows: DataFrame, vector_col: str, centres: np.ndarray, cells: int) -> DataFrame:
    """``rows`` once for each of the ``cells`` nearest cells, numbered in ``cell``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in batches:
            near = np.argsort(-(_unit(found[vector_col]) @ centres.T), axis=1, kind="stable")[:, :cells]
            yield found.loc[found.index.repeat(near.shape[1])].assign(cell=near.ravel().astype(np.int32))

    return rows.mapInPandas(run, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, cell int")


def cells_needed(queries: DataFrame, placed: DataFrame, id_col: str, vector_col: str, centres: np.ndarray, tolerance: float, recall: float) -> int:
    """In how many cells a query must look so that ``recall`` of them come within ``tolerance`` of their best neighbour."""
    tried = _sample(queries, id_col, TRIED).select(vector_col).toPandas()[vector_col]
    if not len(tried):
        return 1
    vectors = _unit(tried)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.full((len(vectors), len(centres)), -2.0)
        for rows in batches:
            for cell, members in rows.groupby("cell"):
                best[:, cell] = np.maximum(best[:, cell], (vectors @ _unit(members[vector_col]).T).max(axis=1))
        query, cell = np.nonzero(best > -2)
        yield pd.DataFrame({"query": query, "cell": cell, "similarity": best[query, cell]})

    found = placed.select(vector_col, "cell").mapInPandas(run, "query int, cell int, similarity double").groupBy("query", "cell").agg(
        F.max("similarity").alias("similarity")
    ).toPandas()
    best = np.full((len(vectors), len(centres)), -2.0)
    best[found["query"], found["cell"]] = found["similarity"]
    order = np.argsort(-(vectors @ centres.T), axis=1, kind="stable")
    so_far = np.maximum.accumulate(np.take_along_axis(best, order, axis=1), axis=1)
    needed = 1 + (so_far < best.max(axis=1, keepdims=True) - tolerance).sum(axis=1)
    return int(np.sort(needed)[math.ceil(recall * len(needed)) - 1])


def nearest_in_cells(
    queries: DataFrame, candidates: DataFrame, id_col: str, vector_col: str, tolerance: float = 0.02, recall: float = 0.97, per_cell: int = 1000
) -> DataFrame:
    """(id, neighbour, similarity): for each query the most similar candidate that the index finds.

    Both tables have the columns ``id_col`` and ``vector_col``; vectors are neither null
    nor all zeros. Similarities are exact cosines, ties go to the smaller neighbour.
    Without candidates the result is empty.
    """
    kind = queries.schema[id_col].dataType.simpleString()
    n = candidates.count()
    if not n:
        return queries.select(id_col, F.col(id_col).alias("neighbour"), F.lit(0.0).alias("similarity")).limit(0)
    centres = cell_centres(candidates, id_col, vector_col, min(math.ceil(n / per_cell), 1 + math.isqrt(n)))
    placed = in_cells(candidates.select(id_col, vector_col), vector_col, centres, 1)
    look_into = cells_needed(queries, placed, id_col, vector_col, centres, tolerance, recall)
    asking = in_cells(queries.select(id_col, vector_col), vector_col, centres, look_into)

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))

    sizes = blocks(placed, "c").join(blocks(asking, "q"), "cell")

    def dealt(rows: DataFrame, is_query: bool) -> DataFrame:
        """Each row in one block of its own kind, once for every block of the other."""
        own, other = ("q", "c") if is_query else ("c", "q")
        return rows.join(sizes, "cell").select(
            "cell", F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.lit(is_query).alias("_is_query"),
            F.pmod(F.xxhash64(id_col), F.col(own)).cast("int").alias(own + "_block"),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other + "_block"),
        )

    found = dealt(asking, True).unionByName(dealt(placed, False)).groupBy("cell", "q_block", "c_block").applyInPandas(
        _top_k_block(1, []), f"id {kind}, neighbour {kind}, similarity double"
    )
    return found.groupBy(F.col("id").alias(id_col)).agg(F.min(F.struct((-F.col("similarity")).alias("apart"), "neighbour")).alias("best")).select(
        id_col, "best.neighbour", (-F.col("best.apart")).alias("similarity")
    )
