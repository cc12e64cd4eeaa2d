"""Keyed unions of several tables that describe the same kind of row.

Both modes keep one row per key and let the earliest input win; inside one
input the remaining columns break ties (smallest first). The winner is picked
with a single ``min`` over an ordering struct, which Spark aggregates partially
on the map side before the shuffle, instead of a window over all rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _conform(df: DataFrame, columns: list[str], types: dict[str, str]) -> DataFrame:
    return df.select(
        *[
            (F.col(c).cast(types[c]) if c in df.columns else F.lit(None).cast(types[c])).alias(c)
            for c in columns
        ]
    )


def _keyed(
    inputs: list[tuple[str, DataFrame]],
    keys: list[str],
    columns: list[str],
    types: dict[str, str],
    source: str | None,
) -> DataFrame:
    parts = [
        _conform(df, columns, types).withColumn("_priority", F.lit(i)).withColumn("_source", F.lit(name))
        for i, (name, df) in enumerate(inputs)
    ]
    union = reduce(DataFrame.unionByName, parts)
    others = [c for c in columns if c not in keys]
    winner = F.min(F.struct("_priority", *others, "_source")).alias("_w")
    out = union.groupBy(*keys).agg(winner)
    cols = [F.col(k) for k in keys] + [F.col(f"_w.{c}").alias(c) for c in others]
    if source:
        cols.append(F.col("_w._source").alias(source))
    return out.select(*cols)


def union_reference(
    inputs: list[tuple[str, DataFrame]],
    reference: DataFrame,
    keys: list[str],
    source: str | None = "source",
) -> DataFrame:
    """Conform every input to the reference table's columns, then union on ``keys``.

    Columns the reference lacks are dropped; missing ones become null.
    """
    columns = reference.columns
    types = {f.name: f.dataType.simpleString() for f in reference.schema.fields}
    return _keyed(inputs, keys, columns, types, source)


def union_common(
    inputs: list[tuple[str, DataFrame]],
    keys: list[str],
    source: str | None = "source",
) -> DataFrame:
    """Union on the columns every input shares (in the first input's order), keyed by ``keys``."""
    first = inputs[0][1]
    columns = [c for c in first.columns if all(c in df.columns for _, df in inputs[1:])]
    types = {f.name: f.dataType.simpleString() for f in first.schema.fields}
    return _keyed(inputs, keys, columns, types, source)
