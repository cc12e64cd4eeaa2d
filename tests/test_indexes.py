"""The stored search index, the index of vector cells, and quartiles of groups too large for one task."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalexis.functions.cells import nearest_in_cells
from catalexis.operators import entities, index_store

CHANGE = "l1_name string, attribute string, entry string, product_id long, change string"


def index_of(spark, store: str) -> dict[tuple, list[int]]:
    none = spark.createDataFrame([], CHANGE)
    return {(r.l1_name, r.attribute, r.entry): r.products for r in index_store.index_rows(index_store.read_index(spark, store), none).collect()}


def files_of(store: str) -> set[str]:
    return {os.path.join(folder, f) for folder, _, names in os.walk(store) for f in names if f.endswith(".parquet") and "lists-" in folder}


def test_patched_index_equals_a_new_one(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="catalexis-test-"), "index")
    rng = np.random.default_rng(2)
    far = 5 << index_store.RANGE_BITS  # ids of two ranges
    old = {(v, "name_text", f"w{w}", int(i)) for v in ("A", None) for w in range(60) for i in rng.integers(0, 90, 3)} | {("A", "colour", "red", far)}
    new = {e for e in old if e[2] not in ("w1", "red")} | {("A", "name_text", "w2", far), (None, "colour", "red", 7)}
    index_store.build_index(spark.createDataFrame(sorted(old, key=str), "l1_name string, attribute string, entry string, product_id long"), store)
    before, files = index_of(spark, store), files_of(store)

    changes = [(*e, "add") for e in new - old] + [(*e, "remove") for e in old - new]
    delta = spark.createDataFrame(changes, CHANGE)
    # What a stopped patch leaves behind is no part of the index.
    index_store._write_parts(index_store.read_index(spark, store).limit(3), 64, store)
    assert index_of(spark, store) == before

    stray = files_of(store) - files
    touched = index_store.patch_index(spark, store, delta)
    want: dict[tuple, list[int]] = {}
    for *key, product in sorted(new, key=lambda e: e[3]):
        want.setdefault(tuple(key), []).append(product)
    assert index_of(spark, store) == want
    fresh = {f for f in files_of(store) - files - stray}
    assert {f.split("part=")[1].split("/")[0] for f in fresh} <= {str(p) for p in touched}
    assert len(touched) < 20
    rows = index_store.index_rows(index_store.read_index(spark, store), delta).collect()
    assert {(r.l1_name, r.attribute, r.entry) for r in rows if r.changed} == {e[:3] for e in new ^ old} & want.keys()

    index_store.patch_index(spark, store, delta)
    assert index_of(spark, store) == want
    unchanged = files_of(store)
    assert index_store.patch_index(spark, store, delta.limit(0)) == []
    assert files_of(store) == unchanged


def test_patch_needs_an_index(spark):
    with pytest.raises(ValueError, match="no index"):
        index_store.patch_index(spark, tempfile.mkdtemp(prefix="catalexis-test-"), spark.createDataFrame([], CHANGE))


@pytest.mark.parametrize(("dims", "centres"), [(96, 0), (32, 40)])
def test_cells_find_near_and_distant_neighbours(spark, dims, centres):
    """50,000 candidates, scattered (best cosines near 0.4) or in heaps, one of which holds a third of them."""
    rng = np.random.default_rng(4)
    known, asked = rng.standard_normal((50_000, dims)), rng.standard_normal((500, dims))
    if centres:
        heaps = 3 * rng.standard_normal((centres, dims))
        known += heaps[np.where(rng.random(len(known)) < 0.33, 0, rng.integers(0, centres, len(known)))]
        asked += heaps[rng.integers(0, centres, len(asked))]
    known, asked = ((v / np.linalg.norm(v, axis=1, keepdims=True)).astype(np.float32) for v in (known, asked))
    exact = asked.astype(float) @ known.T.astype(float)

    def table(rows: np.ndarray):
        return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "id long, vector array<float>").repartition(8)

    found = {r.id: r for r in nearest_in_cells(table(asked), table(known).withColumn("id", F.col("id") + 1000), "id", "vector").collect()}
    assert len(found) == len(asked)
    assert all(abs(exact[i, r.neighbour - 1000] - r.similarity) < 1e-6 for i, r in found.items())
    best = exact.max(axis=1)
    assert np.mean([found[i].similarity > best[i] - 0.02 for i in found]) >= 0.9
    if not centres:
        assert 0.35 < np.median(best) < 0.5


def test_no_candidates(spark):
    rows = spark.createDataFrame([("a", [1.0, 0.0])], "word string, vector array<float>")
    assert nearest_in_cells(rows, rows.limit(0), "word", "vector").count() == 0
    assert nearest_in_cells(rows.limit(0), rows, "word", "vector").count() == 0
    assert [tuple(r) for r in nearest_in_cells(rows, rows.withColumn("word", F.lit("b")), "word", "vector").collect()] == [("a", "b", 1.0)]


def test_quartiles_of_one_large_group(spark):
    """A million distinct numbers in one group: results are exact, and no value range holds more than a small part."""
    n = 1_000_000
    numbers = spark.range(0, n, 1, 8).select(
        F.lit("A").alias("l1_name"), F.lit("c").alias("category"), F.lit("price").alias("attribute"), F.col("id").alias("product_id"),
        # In mixed order, from 0 upwards.
        (F.pmod(F.col("id") * 7919, F.lit(n)) / 100).cast("decimal(12,2)").cast("string").alias("value"),
    )
    found = {r.bucket: (r.lo, r.hi, r.support) for r in entities.numeric_ranges(numbers).collect()}
    values = np.arange(n) / 100
    cuts = np.quantile(values, [0.25, 0.5, 0.75])
    bucket = 1 + (values[:, None] > cuts).sum(axis=1)
    assert found == {b: (values[bucket == b].min(), values[bucket == b].max(), int((bucket == b).sum())) for b in (1, 2, 3, 4)}
    ranges = np.unique(np.floor(np.log(values[1:]) * entities.RANGES_PER_E), return_counts=True)[1]
    assert ranges.max() < n / 500
