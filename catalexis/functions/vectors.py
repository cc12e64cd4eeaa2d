"""Nearest neighbours by cosine similarity, computed block against block.

Rows of one group are hashed into blocks of at most ``block_size`` rows. Every
(query block, candidate block) pair of a group becomes one task that multiplies
the two blocks in numpy and emits only each query row's top k, so the number of
rows leaving a task is bounded by k per query row, never by the group size
squared. The per-block winners are then reduced to the global top k per row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _top_k_block(k: int, group_cols: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        q = pdf[pdf["_is_query"]].sort_values("id")
        c = pdf[~pdf["_is_query"]].sort_values("id")
        cols = [*group_cols, "id", "neighbour", "similarity"]
        if q.empty or c.empty:
            return pd.DataFrame(columns=cols)
        qv = np.stack(q["vector"].to_numpy()).astype(np.float64)
        cv = np.stack(c["vector"].to_numpy()).astype(np.float64)
        qv /= np.linalg.norm(qv, axis=1, keepdims=True)
        cv /= np.linalg.norm(cv, axis=1, keepdims=True)
        sims = qv @ cv.T
        qid = q["id"].to_numpy()
        cid = c["id"].to_numpy()
        sims[qid[:, None] == cid[None, :]] = -np.inf
        kk = min(k, len(cid))
        each = np.arange(len(qid))
        order = np.empty((len(qid), kk), dtype=np.int64)
        best = np.empty((len(qid), kk))
        for r in range(kk):
            # Candidates are sorted by id and the first maximum wins, so ties go to the smaller neighbour.
            order[:, r] = sims.argmax(axis=1)
            best[:, r] = sims[each, order[:, r]]
            sims[each, order[:, r]] = -np.inf
        rows = np.repeat(each, kk)
        out = pd.DataFrame(
            {"id": qid[rows], "neighbour": cid[order.ravel()], "similarity": best.ravel()}
        )
        out = out[np.isfinite(out["similarity"])]
        for g in group_cols:
            out.insert(0, g, pdf[g].iloc[0])
        return out[cols]

    return run


def blocked_top_k(
    df: DataFrame,
    group_cols: list[str],
    id_col: str,
    vector_col: str,
    k: int = 1,
    block_size: int = 2048,
) -> DataFrame:
    """Top-k other rows of the same group by cosine similarity of ``vector_col``.

    Returns (group cols, id_col, neighbour, similarity, rank); ties break by
    neighbour ascending. Vectors must be non-null and non-zero.
    """
    rows = df.select(*group_cols, F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    sizes = rows.groupBy(*group_cols).agg(F.count("*").alias("_n"))
    rows = rows.join(sizes, group_cols).withColumn(
        "_nb", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_size))).cast("int")
    ).withColumn("_b", F.pmod(F.xxhash64("id"), F.col("_nb")).cast("int"))
    others = F.sequence(F.lit(0), F.col("_nb") - 1)
    as_query = rows.select(
        *group_cols, "id", "vector", F.col("_b").alias("_qb"), F.explode(others).alias("_cb"), F.lit(True).alias("_is_query")
    )
    as_cand = rows.select(
        *group_cols, "id", "vector", F.explode(others).alias("_qb"), F.col("_b").alias("_cb"), F.lit(False).alias("_is_query")
    )
    schema = ", ".join(
        [f"{f.name} {f.dataType.simpleString()}" for f in df.select(*group_cols).schema.fields]
        + [f"id {df.schema[id_col].dataType.simpleString()}", f"neighbour {df.schema[id_col].dataType.simpleString()}", "similarity double"]
    )
    tops = as_query.unionByName(as_cand).groupBy(*group_cols, "_qb", "_cb").applyInPandas(
        _top_k_block(k, group_cols), schema
    )
    w = Window.partitionBy(*group_cols, "id").orderBy(F.col("similarity").desc(), F.col("neighbour").asc())
    return (
        tops.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .withColumnRenamed("id", id_col)
    )


def hyperplane_codes(df: DataFrame, vector_col: str, seed: int) -> DataFrame:
    """Add ``codes``, one bucket number per hash table: the sides of ``_bits`` random hyperplanes.

    The columns ``_bits`` and ``_tables`` say how many hyperplanes and tables a
    row needs. A table's hyperplanes follow from ``seed`` and its number alone,
    so every task draws the same ones.
    """
    schema = T.StructType([*df.schema.fields, T.StructField("codes", T.ArrayType(T.LongType()))])

    def run(batches):
        planes: dict[tuple[int, int, int], np.ndarray] = {}
        for pdf in batches:
            for (bits, tables), rows in pdf.groupby(["_bits", "_tables"]):
                v = np.stack(rows[vector_col].to_numpy()).astype(np.float64)
                codes = np.zeros((len(rows), tables), dtype=np.int64)
                for t in range(tables):
                    key = (t, int(bits), v.shape[1])
                    if key not in planes:
                        planes[key] = np.random.default_rng([seed, t]).standard_normal(key[1:])
                    codes[:, t] = (v @ planes[key].T > 0) @ (1 << np.arange(bits, dtype=np.int64))
                yield rows.assign(codes=list(codes))

    return df.mapInPandas(run, schema)


def approximate_top_1(
    df: DataFrame,
    group_cols: list[str],
    id_col: str,
    vector_col: str,
    target_bucket: int = 2048,
    similarity: float = 0.6,
    miss: float = 0.05,
    seed: int = 17,
    block_size: int = 2048,
) -> DataFrame:
    """Approximate nearest other row by cosine, through random-hyperplane hashing.

    Each doubling of a group beyond ``target_bucket`` rows adds one hyperplane,
    which keeps buckets at about that size. Two vectors of cosine c lie on the
    same side of a random hyperplane with probability p = 1 - acos(c) / pi, so
    they share a bucket of b hyperplanes with probability p^b. The number of
    hash tables follows from that: a neighbour at ``similarity`` or closer is
    missed in all tables with probability ``miss`` at most, however large the
    group. Rows are compared exactly within each bucket and the best candidate
    wins; every reported similarity is the true cosine of the returned pair.
    """
    together = 1 - math.acos(similarity) / math.pi
    sizes = df.groupBy(*group_cols).agg(F.count("*").alias("_n")).select(
        *group_cols, F.greatest(F.lit(0), F.ceil(F.log2(F.col("_n") / target_bucket))).cast("int").alias("_bits")
    )
    # Without hyperplanes all rows share the one bucket of one table.
    shared = F.pow(F.lit(together), F.col("_bits"))
    tables = F.when(F.col("_bits") == 0, 1).otherwise(F.ceil(math.log(miss) / F.log1p(-shared))).cast("int")
    rows = df.select(*group_cols, id_col, vector_col).join(sizes.withColumn("_tables", tables), group_cols)
    buckets = hyperplane_codes(rows, vector_col, seed).select(
        *group_cols, id_col, vector_col, F.posexplode("codes").alias("_table", "_code")
    )
    cands = blocked_top_k(
        buckets, [*group_cols, "_table", "_code"], id_col, vector_col, k=1, block_size=block_size
    )
    return cands.groupBy(*group_cols, id_col).agg(
        F.min(F.struct((-F.col("similarity")).alias("distance"), "neighbour")).alias("best")
    ).select(*group_cols, id_col, "best.neighbour", (-F.col("best.distance")).alias("similarity"), F.lit(1).alias("rank"))
