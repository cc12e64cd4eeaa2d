"""A stored search index that is patched, not rebuilt.

The product ids of an index entry lie in lists of one id range each, so that no
row grows with the catalogue. A hash deals these lists out to numbered parts, and
every part is a folder of its own. A patch writes the parts that hold a changed
list into new folders; then one record names the folders that make up the index
from now on. Readers follow the latest record, so they see the index before the
patch or after it, never a mixture, and a patch that was stopped leaves no trace.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalexis.operators.catalogue import FILTER_WORD_INDEX_SQL, INDEX_DELTA_SQL, OPEN_TOKEN_INDEX_SQL
from catalexis.sources.records import note, noted

KEYS = ["l1_name", "attribute", "entry"]
LISTS = "l1_name string, attribute string, entry string, range long, products array<long>"
COMMIT = "version long, n_parts int, folders map<int,string>"
RANGE_BITS = 20


def _part(n_parts: int) -> F.Column:
    return F.pmod(F.xxhash64(*KEYS, "range"), F.lit(n_parts)).cast("int").alias("part")


def _range() -> F.Column:
    return F.shiftright("product_id", RANGE_BITS).alias("range")


def _latest(spark: SparkSession, store: str) -> tuple[int, int, dict[int, str]]:
    """Version, number of parts, and the folder of every part that isn't empty."""
    commits = noted(spark, os.path.join(store, "commits"), COMMIT)
    return tuple(max(commits, key=lambda c: c["version"])) if commits else (0, 0, {})


def _write_parts(lists: DataFrame, n_parts: int, store: str) -> dict[int, str]:
    """Writes lists into a new folder; returns the parts that came out."""
    folder = os.path.join(store, f"lists-{uuid.uuid4().hex[:12]}")
    lists.select("*", _part(n_parts)).repartition("part").write.partitionBy("part").parquet(folder)
    found = lists.sparkSession.read.schema(f"{LISTS}, part int").parquet(folder).select("part").distinct().collect()
    return {r.part: os.path.join(folder, f"part={r.part}") for r in found}


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(LISTS).parquet(*folders) if folders else spark.createDataFrame([], LISTS)


def build_index(entries: DataFrame, store: str, ids_per_part: int = 2_000_000) -> None:
    """Stores the index over ``entries``, distinct (l1_name, attribute, entry, product_id), unless ``store`` holds one."""
    spark = entries.sparkSession
    if _latest(spark, store)[0]:
        return
    lists = entries.groupBy(*KEYS, _range()).agg(F.array_sort(F.collect_list("product_id")).alias("products"))
    n_parts = max(64, -(-entries.count() // ids_per_part))
    note(spark, os.path.join(store, "commits"), COMMIT, 1, n_parts, _write_parts(lists, n_parts, store))


def patch_index(spark: SparkSession, store: str, changes: DataFrame) -> list[int]:
    """Applies ``changes`` (l1_name, attribute, entry, product_id, change: add or remove); returns the parts rewritten.

    Adding an id that is there, or removing one that isn't, changes nothing, so the
    same changes may be applied again.
    """
    version, n_parts, folders = _latest(spark, store)
    if not version:
        raise ValueError(f"no index is stored in {store}")

    def ids(change: str) -> F.Column:
        return F.collect_list(F.when(F.col("change") == change, F.col("product_id")))

    lists = changes.groupBy(*KEYS, _range()).agg(ids("add").alias("added"), ids("remove").alias("removed"))
    touched = [r.part for r in lists.select(_part(n_parts)).distinct().collect()]
    if not touched:
        return []
    none = F.array().cast("array<long>")
    stored = _read(spark, [folders[p] for p in touched if p in folders]).withColumns({"added": none, "removed": none})
    # A union and a grouping, since joins don't match entries of a vertical without a name.
    patched = stored.unionByName(lists.withColumn("products", none)).groupBy(*KEYS, "range").agg(
        *[F.flatten(F.collect_list(c)).alias(c) for c in ("products", "added", "removed")]
    ).select(*KEYS, "range", F.array_sort(F.array_except(F.array_union("products", "added"), "removed")).alias("products"))
    written = _write_parts(patched.filter(F.size("products") > 0), n_parts, store)
    kept = {part: folder for part, folder in folders.items() if part not in touched}
    note(spark, os.path.join(store, "commits"), COMMIT, version + 1, n_parts, kept | written)
    return sorted(touched)


def read_index(spark: SparkSession, store: str) -> DataFrame:
    """The lists of the latest index: l1_name, attribute, entry, range, products."""
    return _read(spark, list(_latest(spark, store)[2].values()))


def index_rows(lists: DataFrame, changes: DataFrame) -> DataFrame:
    """One row for each entry with all its products, and whether ``changes`` touched it."""
    piece = "struct<range:long,products:array<long>>"
    marks = changes.select(*KEYS).distinct().select(*KEYS, F.lit(None).cast(piece).alias("piece"), F.lit(True).alias("changed"))
    rows = lists.select(*KEYS, F.struct("range", "products").cast(piece).alias("piece"), F.lit(False).alias("changed")).unionByName(marks)
    entries = rows.groupBy(*KEYS).agg(F.array_sort(F.collect_list("piece")).alias("pieces"), F.max("changed").alias("changed"))
    return entries.filter(F.size("pieces") > 0).select(*KEYS, F.flatten(F.col("pieces.products")).alias("products"), "changed").select(
        *KEYS, F.size("products").cast("bigint").alias("product_count"), "products", "changed"
    )


# Reference SQL (DuckDB): both indexes of the current catalogue, and whether an entry differs from the previous one's.
SEARCH_INDEX_REFRESH_SQL = f"""WITH titles AS ({OPEN_TOKEN_INDEX_SQL}), vals AS ({FILTER_WORD_INDEX_SQL}), delta AS ({INDEX_DELTA_SQL}),
entries AS (SELECT l1_name, 'name_text' AS attribute, token AS entry, product_count, products FROM titles
            UNION ALL SELECT l1_name, attribute, value_key, product_count, products FROM vals)
SELECT e.*, EXISTS (SELECT 1 FROM delta d WHERE d.l1_name IS NOT DISTINCT FROM e.l1_name
                    AND d.attribute = e.attribute AND d.entry = e.entry) AS changed FROM entries e"""
