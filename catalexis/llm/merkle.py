"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Every row is a leaf. The leaves of a source stand in order of their ids, and
every ``fanout`` neighbours are hashed into a node of the next level until one
node is left; the nodes of all sources make up a last tree in the same way. To
hash a level, conditional aggregates spread the children of each parent over
``fanout`` columns. All columns, one after the other, give the parent's digest;
all but a child's own column are its siblings.

Digests are SHA-256 in lowercase hex, and are hashed as that text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalexis.functions.ordering import numbered
from catalexis.llm.storage import stored

FANOUT = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "struct<before string, after string>"


class Manifest(NamedTuple):
    """Two tables, which can be kept as Parquet.

    ``leaves``: doc_id, tree (of the source), place, leaf.
    ``branches``: one row for each run of up to ``fanout`` leaves, with the digests
    in columns c0, c1, ..., the siblings of the run on the way to the root (path),
    and the digests subroot and root.
    """

    leaves: DataFrame
    branches: DataFrame
    fanout: int


def row_digest(columns: tuple[str, ...] = COLUMNS) -> Column:
    """Digest of a row: each value is written with its length in bytes, a null as ``-``."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The next level of each tree; a node that is alone in its tree stays as it is."""
    slots = [F.max(F.when(F.col("place") % fanout == i, F.col("node"))).alias(f"c{i}") for i in range(fanout)]
    spread = nodes.groupBy("tree", F.floor(F.col("place") / fanout).alias("place")).agg(F.max("n").alias("below"), *slots)
    together = F.sha2(F.concat_ws("", *[f"c{i}" for i in range(fanout)]), 256)
    return spread.withColumn("n", F.ceil(F.col("below") / fanout)).withColumn("node", F.when(F.col("below") == 1, F.col("c0")).otherwise(together))


def _levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels above ``nodes`` (tree, place, n, node), each written once."""
    levels = [stored(_parents(nodes, fanout), "tree-level")]
    while not (rest := levels[-1].filter("n > 1")).isEmpty():
        levels.append(stored(_parents(rest, fanout), "tree-level"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree."""
    tops = levels[0].filter("n = 1").select("tree", "node")
    for level in levels[1:]:
        tops = tops.union(level.filter("n = 1").select("tree", "node"))
    return tops


def _with_path(nodes: DataFrame, branches: DataFrame, fanout: int) -> DataFrame:
    """Each node with the siblings that stand before and after it, on every level up to the root."""
    slot = F.col("place") % fanout
    step = F.struct(
        F.concat_ws("", *[F.when(slot > i, F.col(f"c{i}")) for i in range(fanout)]).alias("before"),
        F.concat_ws("", *[F.when(slot < i, F.col(f"c{i}")) for i in range(fanout)]).alias("after"),
    )
    above = branches.withColumnRenamed("place", "parent").withColumnRenamed("path", "path_above")
    path = F.when(F.col("below") == 1, F.col("path_above")).otherwise(F.concat(F.array(step), "path_above"))
    return (
        nodes.withColumn("parent", F.floor(F.col("place") / fanout)).join(above, ["tree", "parent"])
        .withColumn("path", path).drop("parent", "path_above", "below", *[f"c{i}" for i in range(fanout)])
    )


def _branches(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The lowest level with the path of each of its nodes; ``tops`` (tree, path, ...) are the trees' own."""
    above = None
    for level in reversed(levels):
        rows = level.filter("n = 1").drop("n", "node").join(tops, "tree")
        if above is not None:
            own = [c for c in level.columns if c not in ("tree", "place", "n", "node")]
            inner = _with_path(level.filter("n > 1").select("tree", "place", F.struct(*own).alias("own")), above, fanout)
            rows = rows.unionByName(inner.select("*", "own.*").drop("own"))
        above = rows
    return above


def build_manifest(documents: DataFrame, fanout: int = FANOUT, columns: tuple[str, ...] = COLUMNS) -> Manifest:
    """The manifest of all document rows, over ``columns``; other columns are ignored.

    Sources are ordered bytewise, null first. Rows that share an id stand in order
    of their digests, rows without an id come first. An empty table has no root
    and gives empty tables.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = stored(documents.select(F.col("doc_id").cast("long"), tree.alias("tree"), row_digest(columns).alias("node")), "leaves")
    leaves = stored(numbered(leaves, "tree", F.col("doc_id"), F.col("node")), "numbered-leaves")
    levels = _levels(leaves, fanout)
    subroots = stored(
        numbered(_tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node"), "tree", F.col("source")), "subroots"
    )
    upper = _levels(subroots, fanout)
    root = _tops(upper).select("tree", F.col("node").alias("root"), F.lit(None).cast(f"array<{STEP}>").alias("path"))
    root = root.withColumn("path", F.coalesce("path", F.array().cast(f"array<{STEP}>")))
    tops = _with_path(subroots.drop("n"), _branches(upper, root, fanout), fanout)
    tops = stored(tops.select(F.col("source").alias("tree"), "path", F.col("node").alias("subroot"), "root"), "source-paths")
    return Manifest(
        leaves.select("doc_id", "tree", "place", F.col("node").alias("leaf")), stored(_branches(levels, tops, fanout), "branches"), fanout
    )


def verify(manifest: Manifest, documents: DataFrame, columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """Checks the rows that ``documents`` holds now against the manifest.

    Returns one row for each recorded leaf: doc_id, leaf, subroot, root, proof (the
    siblings before and after it on each level), folded_root (the root as it follows
    from the present row and the recorded siblings) and verified (whether that is
    the recorded root). A row that is gone has no folded_root. If several rows
    share an id, one that still equals the recorded row is taken, otherwise any.
    Rows with ids that the manifest doesn't hold are ignored.
    """
    now = documents.select(F.col("doc_id").cast("long").alias("id_now"), row_digest(columns).alias("leaf_now"))
    now = stored(now.groupBy("id_now", "leaf_now").agg(F.lit(True).alias("same")), "present-leaves")
    leaves = manifest.leaves
    same = leaves.join(now, leaves.doc_id.eqNullSafe(now.id_now) & (leaves.leaf == now.leaf_now), "left").drop("id_now")
    any_now = now.groupBy("id_now").agg(F.min("leaf_now").alias("changed"))
    lost = same.filter("same IS NULL").drop("leaf_now")
    found = same.filter("same").unionByName(
        lost.join(any_now, lost.doc_id.eqNullSafe(any_now.id_now), "left").drop("id_now").withColumnRenamed("changed", "leaf_now")
    )
    folded = F.aggregate("path", F.col("leaf_now"), lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))
    return _with_path(found.drop("same"), manifest.branches, manifest.fanout).select(
        "doc_id", "leaf", "subroot", "root", F.col("path").alias("proof"), folded.alias("folded_root")
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def proof_digest(proof: str = "proof") -> Column:
    """Digest of all siblings of a proof, from the leaf's level to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)
